"""Fingerprints of documents that can be added up.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo a power of two. So the order
of paragraphs doesn't matter, and a paragraph is inserted or deleted by adding
or subtracting its vector, without reading the rest of the document.

A vector has two parts. The first ``IDENTITY`` lanes (modulo 2^64) come from a
hash of the whole paragraph: equal sums mean equal paragraphs. The other
``LIKENESS`` lanes (modulo 2^32, more than any text has words) count the paragraph's word pairs in random
places with random signs, so that the angle between two fingerprints tells how
much text two documents share.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlake.llm.batches import texts_of
from orderlake.llm.memory import Remembered, kept_by_worker
from orderlake.sources.tables import table_path

IDENTITY, LIKENESS = 4, 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Fingerprint:
    """A sum of paragraph vectors."""

    __slots__ = ("identity", "likeness")

    def __init__(self, identity: np.ndarray | None = None, likeness: np.ndarray | None = None):
        self.identity = np.zeros(IDENTITY, np.uint64) if identity is None else identity
        self.likeness = np.zeros(LIKENESS, np.uint32) if likeness is None else likeness

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity + other.identity, self.likeness + other.likeness)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity - other.identity, self.likeness - other.likeness)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and str(self) == str(other)

    def __hash__(self) -> int:
        return hash(str(self))

    def __str__(self) -> str:
        return base64.b64encode(self.identity.astype("<u8").tobytes() + self.likeness.astype("<u4").tobytes()).decode()


class _WordHashes(Remembered):
    """Word to a 40-bit hash."""

    def __missing__(self, word: str) -> int:
        return self.keep(word, xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) >> 24)


def fingerprint(text: str | None) -> Fingerprint:
    """The fingerprint of a text; its paragraphs are its lines, empty ones included."""
    paragraphs = (text or "").split("\n")
    hashes = b"".join(blake2b(p.encode("utf-8", "surrogatepass"), digest_size=8 * IDENTITY).digest() for p in paragraphs)
    identity = np.frombuffer(hashes, "<u8").reshape(-1, IDENTITY).sum(axis=0, dtype=np.uint64)
    words = [p.split() for p in paragraphs]
    ends = np.cumsum([len(w) for w in words])
    word_hash = kept_by_worker("fingerprints", _WordHashes).__getitem__
    hashed = np.fromiter((h for w in words for h in map(word_hash, w)), np.uint64, int(ends[-1]))
    if len(hashed) == 0:
        return Fingerprint(identity)
    # Each word with the one before it; a paragraph's first word stands alone.
    before = np.concatenate([np.zeros(1, np.uint64), hashed[:-1]])
    before[ends[ends < len(hashed)]] = 0
    mixed = (before * np.uint64(31) + hashed) * _MIX >> np.uint64(40)
    lane = (mixed % np.uint64(2 * LIKENESS)).astype(np.int64)
    counts = np.bincount(lane, minlength=2 * LIKENESS)
    return Fingerprint(identity, (counts[:LIKENESS] - counts[LIKENESS:]).astype(np.uint32))


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """How alike two documents are, from 0 to 1, by their fingerprints alone."""
    if (a.identity == b.identity).all():
        return 1.0
    x, y = a.likeness.view(np.int32).astype(np.float64), b.likeness.view(np.int32).astype(np.float64)
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of the following text."""
    changed = len(text) // 4
    return text[: len(text) - changed] + following[:changed]


def edited_fingerprint(text: str, own: Fingerprint, edited: str) -> Fingerprint:
    """The edited text's fingerprint: the changed paragraphs are taken from the old one and the new ones added."""
    same = text.rfind("\n", 0, len(text) - len(text) // 4) + 1
    return own - fingerprint(text[same:]) + fingerprint(edited[same:])


def compare_with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with both neighbours.

    The edit replaces a document's last quarter with the start of the next
    document by ascending id (after the last one: the first; rows without an id
    come first, equal ids are ordered by text). Null texts count as empty.

    The ids are split into as many ranges as the session has shuffle partitions
    (or ``ranges``). One task reads each range in order, and a range's first
    document also goes to the range before it, so texts are shuffled once.
    """
    spark = docs.sparkSession
    wanted = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts_of(docs).withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))))
    by_range = texts.select("place").repartitionByRange(wanted, "place").groupBy(F.spark_partition_id().alias("part"))
    firsts = sorted(row[0] for row in by_range.agg(F.min("place")).select("min(place)").collect())
    count = max(1, len(firsts))
    # A document's range is looked up among every width-th range first, then among those up to the next of these.
    width = math.isqrt(count)
    bounds, heads = (F.array(*[F.lit(x).cast("long") for x in some]) for some in (firsts or [0], (firsts or [0])[::width]))

    def last_before(starts: Column) -> Column:
        return F.greatest(F.size(F.filter(starts, lambda x: x <= F.col("place"))), F.lit(1)) - 1

    block = last_before(heads) * width
    texts = texts.withColumn("own", block + last_before(F.slice(bounds, block + 1, width)))
    own = F.col("own")

    def copy(part, guest):
        return F.struct(part.alias("range"), F.lit(guest).alias("guest"))

    here, before = copy(own, False), copy((own + count - 1) % count, True)
    copies = F.when(F.get(bounds, own) == F.col("place"), F.array(here, before)).otherwise(F.array(here))
    ordered = (
        texts.select("doc_id", "place", "text", F.inline(copies).alias("range", "guest"))
        .repartitionByRange(count, "range")
        .sortWithinPartitions("range", "guest", "place", "text")
        .select("doc_id", "text", "range", "guest")
    )
    return ordered.mapInArrow(_compared, COMPARED_SCHEMA)


COMPARED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_COLUMNS = [part.split()[0] for part in COMPARED_SCHEMA.split(", ")]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of compare_with_next; a guest row only serves as the next of the range's last row."""
    held = None  # doc_id, text, range and fingerprint of the row that waits for its next
    for batch in batches:
        rows = []
        for doc_id, text, part, guest in zip(*(column.to_pylist() for column in batch.columns)):
            if guest and held is None:
                continue
            own = fingerprint(text)
            if held is not None and held[2] == part:
                rows.append(_compared_row(*held[:2], held[3], text, own))
            held = None if guest else (doc_id, text, part, own)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=_COLUMNS) if rows else _NO_ROWS


def _compared_row(doc_id: int | None, text: str, own: Fingerprint, following: str, its: Fingerprint) -> tuple:
    edited = edited_text(text, following)
    changed = edited_fingerprint(text, own, edited)
    sha = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), sha, str(own), str(changed), likeness(own, changed), likeness(own, its)


_NO_ROWS = pa.RecordBatch.from_arrays(
    [pa.array([], t) for t in (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())], names=_COLUMNS
)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all ``documents``, of their edited texts, and how alike they are."""
    return compare_with_next(spark.read.parquet(table_path(tables, "documents")))
