"""Find secrets such as keys, tokens and passwords in texts.

Each rule is a regular expression. From it follow three-letter sequences
(trigrams) that every match holds, as alternatives of which one must be
complete. An inverted index lists the documents of each such trigram; a rule
reads only documents that stand in all the lists of one of its alternatives. A
rule without such trigrams reads all documents.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import table_path

#: Kind of secret, pattern, and the least length of its last group (or of the match, if it has none).
BASE_RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
]
#: Published forms of other tokens and keys.
MORE_RULES = [
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    ("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 40),
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 27),
]
RULES = BASE_RULES + MORE_RULES
#: A character that no pattern matches, to mark matches with.
MARK, OTHER = "\x01", "\x02"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match holds completely; none if a match needs no trigram."""
    found = [_trigrams(texts) for texts in _required(_parser.parse(pattern))]
    return [] if not all(found) else sorted(set(found), key=sorted)


def _trigrams(texts: Iterable[str]) -> frozenset[str]:
    return frozenset(t[i : i + 3].lower() for t in texts for i in range(len(t) - 2))


def _required(parsed) -> list[tuple[str, ...]]:
    """For each way through the pattern, the literal texts that it must hold."""
    ways: list[tuple[str, ...]] = [("",)]
    for kind, value in parsed:
        if kind is sre.LITERAL:
            ways = [(*way[:-1], way[-1] + chr(value)) for way in ways]
            continue
        inner: list[tuple[str, ...]] = [()]
        if kind is sre.SUBPATTERN:
            inner = _required(value[-1])
        elif kind is sre.BRANCH:
            inner = [way for branch in value[1] for way in _required(branch)]
        elif kind is sre.MAX_REPEAT and value[0] > 0:
            inner = _required(value[2])
        ways = [(*a, *b, "") for a, b in product(ways, inner)]
    return ways


def trigram_index(texts: DataFrame, rules: list[tuple[str, str, int]] = RULES) -> DataFrame:
    """The inverted index (trigram, doc_id) of all trigrams that the rules ask for."""
    wanted = sorted({t for _, pattern, _ in rules for way in trigram_query(pattern) for t in way})
    low = texts.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in wanted]))
    return low.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, rules: list[tuple[str, str, int]] = RULES) -> DataFrame:
    """For each document the kinds of rules that may match it: doc_id, kinds. Rules without trigrams are left out."""
    rows = [
        (kind, way, trigram, len(trigrams))
        for kind, pattern, _ in rules
        for way, trigrams in enumerate(trigram_query(pattern))
        for trigram in trigrams
    ]
    # One row for each trigram of a rule: a few dozen.
    asked = F.broadcast(index.sparkSession.createDataFrame(rows, "kind string, way int, trigram string, needed int"))
    return (
        index.distinct()
        .join(asked, "trigram")
        .groupBy("doc_id", "kind", "way")
        .agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
        .where("n = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def running_ends(lengths: Column, before: Column) -> Column:
    """Where each of consecutive parts ends, by their lengths and what stands before them."""
    start = F.struct(before.cast("int").alias("at"), F.expr("cast(array() as array<int>)").alias("ends"))

    def step(held: Column, length: Column) -> Column:
        return F.struct((held["at"] + length).alias("at"), F.array_append(held["ends"], held["at"] + length).alias("ends"))

    return F.aggregate(lengths, start, step, lambda held: held["ends"])


def part_ends(parts: Column) -> Column:
    """Where each part of a text ends, in code points.

    An array is copied whenever a value is appended to it. So the parts are
    added up in blocks, as many as a block has parts, and texts with very many
    matches stay quick.
    """
    block = F.ceil(F.sqrt(F.size(parts))).cast("int")
    numbers = F.sequence(F.lit(0), F.ceil(F.size(parts) / block).cast("int") - 1)
    blocks = F.transform(numbers, lambda n: F.transform(F.slice(parts, n * block + 1, block), lambda part: F.char_length(part)))
    ends = running_ends(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y)), F.lit(0))
    before = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
    return F.flatten(F.zip_with(blocks, before, running_ends))


def matches(parts: Column, ends: Column, kind: str, order: int, pattern: str, least: int) -> Column:
    """Spans from a text split at its marks: every second part is a match. Starts and ends count code points."""
    group = 2 if kind == "assign" else 0

    def span(part: Column, n: Column) -> Column:
        stop = F.get(ends, n)
        counts = (n % 2 == 1) & (F.char_length(F.regexp_extract(part, pattern, group)) >= least)
        return F.when(counts, F.struct((stop - F.char_length(part)).alias("start"), F.lit(order).alias("kind"), stop.alias("stop")))

    return F.array_compact(F.transform(parts, span))


SPAN = "struct<start: int, kind: int, stop: int>"


def written(spans: Column, rules: list[tuple[str, str, int]] = RULES) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind, _, _ in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def find_secrets(docs: DataFrame, rules: list[tuple[str, str, int]] = RULES) -> DataFrame:
    """All rules' spans in every text: doc_id, spans (array of start, kind number and end, sorted).

    Null and empty texts have none. Within a rule matches are leftmost and
    don't overlap, and one that is too short is left out.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("own_id"),
        F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), MARK, OTHER).alias("text"),
    )
    # Rows without an id are told apart by their text. Should keys meet, both are searched for the kinds of either.
    texts = texts.withColumn("doc_id", F.coalesce("own_id", F.xxhash64("text")))
    found = texts.join(candidates(trigram_index(texts, rules), rules).hint("shuffle_hash"), "doc_id", "left")
    for order, (kind, pattern, _) in enumerate(rules):
        marked = F.split(F.regexp_replace("text", pattern, f"{MARK}$0{MARK}"), MARK)
        may = F.array_contains("kinds", kind) if trigram_query(pattern) else F.lit(True)
        parts = F.col(f"parts_{order}")
        found = found.withColumn(f"parts_{order}", F.when(may, marked)).withColumn(f"ends_{order}", F.when(F.size(parts) > 1, part_ends(parts)))
    spans = [
        F.when(F.size(f"parts_{order}") > 1, matches(F.col(f"parts_{order}"), F.col(f"ends_{order}"), kind, order, pattern, least)).otherwise(
            F.expr(f"cast(array() as array<{SPAN}>)")
        )
        for order, (kind, pattern, least) in enumerate(rules)
    ]
    return found.select(F.col("own_id").alias("doc_id"), F.array_sort(F.concat(*spans)).alias("spans"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all ``documents``: counts and checksum of the base rules' spans, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(tables, "documents")))

    def of_kinds(first: int, last: int) -> Column:
        return F.filter("spans", lambda s: s["kind"].between(first, last))

    base = of_kinds(0, len(BASE_RULES) - 1)
    counts = [F.size(of_kinds(k, k)).cast("long").alias(f"n_{kind}") for k, (kind, _, _) in enumerate(BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
