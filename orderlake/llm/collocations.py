"""Phrases whose words stand together more often than apart.

Counting follows the stripes pattern. A stripe belongs to two words in a row
and counts every word that comes next, the end of a piece included. Stripes
merge by adding up their counters. One structure then gives all that is needed:
its counts are the three-word phrases, its total is the two-word phrase, and
the totals of a first word add up to that word. The counts also tell whether
the two words mostly stand in one longer phrase.

A task counts a group of texts at once and hands on its stripes in blocks, one
for each shard of word pairs. Long stripes, those of very common pairs, are
merged in two steps: first in parts, dealt out by the next word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import slices
from orderlake.llm.groups import stored
from orderlake.session import scratch_lake
from orderlake.sources.tables import table_path

LEAST_COUNT = 10
#: A phrase goes if a longer one has at least this percentage of its places.
SUBSUMED_PERCENT = 50
TOP = 2_000
SCORE_SCALE = 1_000_000
NO_LANGUAGE = "und"

#: Bytes of text that a task counts before it hands on its stripes.
BYTES_AT_ONCE = 3_000_000
#: Bytes of text whose stripes a merging task holds on average.
BYTES_PER_SHARD = 5_000_000
#: A stripe with more next words than this, in one group of texts, is merged in two steps, first in PARTS parts.
LONG_STRIPE, PARTS = 256, 16
#: Parts of a language's phrases that are ranked before the best of all.
RANKED_PARTS = 64

# A-Z in lower case, tabs as spaces, and what stands between pieces as a byte that UTF-8 never has.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * _BREAK)
# Squares of numbers up to 10^15 and SCORE_SCALE times them fit a decimal.
_WIDE = "cast({} as decimal(15,0))"

#: ``part`` is null but for long stripes.
_BLOCKS = "lang string, shard int, part int, words binary, lengths binary, counts binary"
_PHRASES = "lang string, words array<string>, n long"


class _Numbers(dict):
    """Word to its number; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class Stripes:
    """Stripes in the order of their word pairs; ``lengths`` tells how many next words each has."""

    words: np.ndarray
    first: np.ndarray
    second: np.ndarray
    lengths: np.ndarray
    following: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, numbers: _Numbers, first: np.ndarray, second: np.ndarray, following: np.ndarray, counts: np.ndarray) -> Stripes:
        """Add up the counts of equal phrases."""
        size = len(numbers)
        pairs, pair = np.unique(first * size + second, return_inverse=True)
        phrase = pair * size + following
        order = np.argsort(phrase, kind="stable")
        starts = np.flatnonzero(np.diff(phrase[order], prepend=-1))
        counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
        phrase = phrase[order][starts]
        words = np.array([*numbers, None], object)[:-1]  # None keeps numpy from reading the words' bytes
        return cls(words, pairs // size, pairs % size, np.bincount(phrase // size, minlength=len(pairs)), phrase % size, counts)

    def chosen(self, entries: np.ndarray) -> Stripes:
        """Just these entries (a mask), in shorter stripes."""
        stripe = np.repeat(np.arange(len(self.first)), self.lengths)[entries]
        lengths = np.bincount(stripe, minlength=len(self.first))
        kept = lengths > 0
        return Stripes(self.words, self.first[kept], self.second[kept], lengths[kept], self.following[entries], self.counts[entries])

    def blocks(self, lang: str, shards: int, part: int | None = None) -> Iterator[tuple]:
        """Rows of _BLOCKS. A pair's words tell its shard, in every task alike."""
        hashes = np.array([crc32(word) for word in self.words], np.int64)
        shard = (hashes[self.first] * 31 + hashes[self.second] + crc32(lang.encode("utf-8", "surrogatepass"))) % shards
        order = np.argsort(shard, kind="stable")
        ends = np.cumsum(self.lengths)
        for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
            lengths = self.lengths[own]
            entries = np.repeat(ends[own] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
            written = self.words[np.concatenate([self.first[own], self.second[own], self.following[entries]])]
            words = zstandard.compress(b" ".join(written.tolist()))
            yield lang, int(shard[own[0]]), part, words, lengths.astype("<u4").tobytes(), self.counts[entries].astype("<u8").tobytes()


def stripes_of(texts: list[bytes]) -> Stripes:
    """Count the phrases of some texts."""
    numbers = _Numbers({_BREAK: 0})
    plain = b" \xff ".join(text.translate(_PLAIN).replace(_BREAK, b" \xff ") for text in texts)
    word = numbers.of([*plain.split(), _BREAK, _BREAK])
    starts = word[:-2] > 0
    # What follows the end of its piece is empty, too.
    following = np.where(word[1:-1] > 0, word[2:], 0)[starts]
    return Stripes.of(numbers, word[:-2][starts], word[1:-1][starts], following, np.ones(len(following), np.int64))


def merged(blocks: pa.Table) -> Stripes:
    """Add up the stripes of several blocks."""
    numbers = _Numbers({_BREAK: 0})
    columns = [[np.zeros(0, np.int64)] for _ in range(4)]
    for words, lengths, counts in zip(*(blocks[name].to_pylist() for name in ("words", "lengths", "counts"))):
        lengths, counts = np.frombuffer(lengths, "<u4"), np.frombuffer(counts, "<u8").astype(np.int64)
        number = numbers.of(zstandard.decompress(words).split(b" "))
        first, second, following = np.split(number, [len(lengths), 2 * len(lengths)])
        for column, values in zip(columns, (np.repeat(first, lengths), np.repeat(second, lengths), following, counts)):
            column.append(values)
    return Stripes.of(numbers, *map(np.concatenate, columns))


def _rows(rows: list[tuple]) -> pa.Table:
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "shard", "part", "words", "lengths", "counts"])


def _striped(shards: int, at_once: int, long_stripe: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            stripes = stripes_of(texts)
            is_long = np.repeat(stripes.lengths > long_stripe, stripes.lengths)
            rows = list(stripes.chosen(~is_long).blocks(lang, shards))
            if is_long.any():
                part = np.array([crc32(word) % PARTS for word in stripes.words])[stripes.following]
                for n in range(PARTS):
                    rows += stripes.chosen(is_long & (part == n)).blocks(lang, shards, n)
            yield from _rows(rows).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for some in (some for batch in batches for some in slices(batch, 1)):
            for lang, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                held[lang].append(text)
                size += len(text)
            if size >= at_once:
                yield from blocks(held)
                held, size = defaultdict(list), 0
        yield from blocks(held)

    return run


def _phrases(least: int) -> Callable[[pa.Table], pa.Table]:
    """A shard's phrases of two and three words with at least ``least`` places, and what it adds to each first word."""

    def run(blocks: pa.Table) -> pa.Table:
        stripes = merged(blocks)
        totals = np.add.reduceat(stripes.counts, np.cumsum(stripes.lengths) - stripes.lengths)
        first, at = np.unique(stripes.first, return_inverse=True)
        single = np.zeros(len(first), np.int64)
        np.add.at(single, at, totals)
        two = (stripes.second > 0) & (totals >= least)
        three = (stripes.following > 0) & (stripes.counts >= least)
        stripe = np.repeat(np.arange(len(totals)), stripes.lengths)[three]
        found = [
            ([first], single),
            ([stripes.first[two], stripes.second[two]], totals[two]),
            ([stripes.first[stripe], stripes.second[stripe], stripes.following[three]], stripes.counts[three]),
        ]
        words = [[w.decode("utf-8", "surrogatepass") for w in phrase] for ids, _ in found for phrase in stripes.words[np.stack(ids, axis=1)].tolist()]
        n = np.concatenate([counts for _, counts in found])
        return pa.table([pa.repeat(blocks["lang"][0], len(n)), pa.array(words, pa.list_(pa.string())), pa.array(n)], names=["lang", "words", "n"])

    return run


def phrase_counts(
    docs: DataFrame, root: str, least: int = LEAST_COUNT, shard_bytes: int = BYTES_PER_SHARD, at_once: int = BYTES_AT_ONCE, long_stripe: int = LONG_STRIPE
) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to three words with at least ``least`` places in a language's texts, and each language's number of words.

    The first result has lang, words (an array) and n; the second lang and n.
    The other parameters change how work is split, never the result.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    shards = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1
    stripes = stored(texts.mapInArrow(_striped(shards, at_once, long_stripe), _BLOCKS), f"{root}/stripes")

    def joined(blocks: pa.Table) -> pa.Table:
        return _rows(list(merged(blocks).blocks(blocks["lang"][0].as_py(), shards)))

    long = stripes.where("part is not null").groupBy("lang", "shard", "part").applyInArrow(joined, _BLOCKS)
    blocks = stripes.where("part is null").union(long)
    found = stored(blocks.groupBy("lang", "shard").applyInArrow(_phrases(least), _PHRASES), f"{root}/by_shard")
    single = found.where(F.size("words") == 1).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    frequent = single.where(F.col("n") >= least).union(found.where(F.size("words") > 1))
    return stored(frequent, f"{root}/phrases"), found.where(F.size("words") == 1).groupBy("lang").agg(F.sum("n").alias("n"))


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of two and three words that hold together best, for each language.

    Texts (null: empty) are put in lower case (A-Z) and split into pieces at
    line ends and ``.,;:!?``, and those into words at spaces and tabs. A phrase
    stands within one piece. Rows without a language count as NO_LANGUAGE, and
    repeated rows count each time.

    Returns lang, rank, phrase, a (its places), l and r (those of its two parts
    at the cut with the lowest score), n (all words of the language) and score,
    a * a / (l * r) in millionths, rounded down. A phrase is left out if one of
    three words that contains it has at least half of its places. Counts are
    exact up to 10^15 words.
    """
    phrases, words = phrase_counts(docs, scratch_lake(docs.sparkSession, "collocations"), least)
    known = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"))
    longer = (
        phrases.where(F.size("words") == 3)
        .select("lang", F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2))).alias("words"), "n")
        .groupBy("lang", F.array_join("words", " ").alias("phrase"))
        .agg(F.max("n").alias("longest"))
    )
    candidates = (
        phrases.where(F.size("words") > 1)
        .withColumn("phrase", F.array_join("words", " "))
        .join(longer, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longest") < SUBSUMED_PERCENT * F.col("n"), F.lit(True)))
        .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
        .select(
            *["lang", "phrase", "a", "k"],
            F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
            F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("right"),
        )
    )
    score = F.expr(f"({_WIDE.format('a')} * {_WIDE.format('a')} * {SCORE_SCALE}) div ({_WIDE.format('l')} * {_WIDE.format('r')})")
    cuts = (
        candidates.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .withColumn("score", score)
    )
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task ranks all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    in_part = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    first = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("in_part", in_part).where(F.col("in_part") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Collocations of each language in all ``documents``."""
    return find_collocations(spark.read.parquet(table_path(tables, "documents")))
