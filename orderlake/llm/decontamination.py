"""Find benchmark items in documents, also when a few words differ.

A window of a document as long as an item is compared with the item in three
steps. Only windows that hold a five-word shingle of the item can be similar,
so an index of the items' shingles gives all candidates. Each gets a SimHash:
64 signs, each a majority over the window's shingles. Those that differ from
the item's in more than RADIUS bits are left out. The weighted shingle
similarity of the rest is then computed exactly; a shingle weighs more the
fewer items hold it.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import text_groups, texts_of, with_computed
from orderlake.llm.memory import kept_by_worker
from orderlake.llm.words import SHINGLE_WORDS, WordHashes, runs, utf8
from orderlake.sources.tables import table_path

SIMILARITY = 0.8
#: Windows as similar as SIMILARITY differ from their item in about 10 of 64 bits; 20 leaves out next to none.
RADIUS = 20
#: Items that are searched for at once, so that they fit in a task.
ITEMS_PER_BLOCK = 50_000

FOUND_SCHEMA = "doc_id long, item_id long, start_word long, end_word long, similarity double"

_MARKS = string.punctuation.encode()


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case, without the punctuation around them."""
    hashes = kept_by_worker("plain words", lambda: WordHashes(lambda word: word.strip(_MARKS)))
    hashed = hashes.of(utf8((text or "").lower()).split())
    return hashed[hashed != 0]


def _signs(shingles: np.ndarray) -> np.ndarray:
    """For each shingle 64 signs, from its hash's bits."""
    return np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def window_fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHash bits (one row of 64) of every window of ``size`` consecutive shingles."""
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(shingles), axis=0)])
    return sums[size:] - sums[:-size] > 0


class Items:
    """Benchmark items, indexed by their shingles.

    If they are a part of the benchmark, ``shared`` tells how many items of all
    hold a shingle, where it's more than one, and ``total`` how many there are.
    """

    def __init__(self, rows: list[tuple[int, str]], shared: dict[int, int] | None = None, total: int | None = None):
        self.ids: list[int] = []
        self.shingles: list[np.ndarray] = []
        self.lengths: list[int] = []
        for item_id, text in rows:
            words = plain_words(text)
            if len(words):
                self.ids.append(item_id)
                self.shingles.append(runs(words, SHINGLE_WORDS))
                self.lengths.append(len(words))
        self.holders: dict[int, list[int]] = defaultdict(list)
        for i, own in enumerate(self.shingles):
            for shingle in set(own.tolist()):
                self.holders[shingle].append(i)
        self.known = np.array(sorted(self.holders), np.uint64)
        self.short = any(n < SHINGLE_WORDS for n in self.lengths)
        self.shared = {s: len(held) for s, held in self.holders.items() if len(held) > 1} if shared is None else shared
        self.most = 1 + np.log(max(1, len(self.ids) if total is None else total))
        self.fingerprints = [window_fingerprints(s, len(s))[0] for s in self.shingles]
        self.blocks = np.array_split(np.arange(64), RADIUS + 1)

    def weight(self, shingle: int) -> float:
        return self.most - np.log(self.shared.get(shingle, 1))

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weight of the shingles in both over the weight of those in either."""
        a, b = set(self.shingles[item].tolist()), set(window.tolist())
        return round(sum(map(self.weight, a & b)) / sum(map(self.weight, a | b)), 9)

    def found(self, text: str) -> list[tuple[int, int, int, float]]:
        """The most similar window for each item that the text holds: item id, first word, end, similarity."""
        words = plain_words(text)
        if len(words) == 0 or len(self.known) == 0:
            return []
        out = []
        # Items below five words are one shorter shingle.
        for size in {SHINGLE_WORDS} | ({n for n in self.lengths if n < SHINGLE_WORDS} if self.short else set()):
            if len(words) < size and size == SHINGLE_WORDS:
                continue
            shingles = runs(words, size)
            at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
            hits = np.flatnonzero(self.known[at] == shingles)
            places: dict[int, list[int]] = defaultdict(list)
            for hit in hits.tolist():
                for item in self.holders[int(shingles[hit])]:
                    if min(self.lengths[item], SHINGLE_WORDS) == size:
                        places[item].append(hit)
            for item, own in places.items():
                best = self.best_window(item, shingles, own)
                if best:
                    start, similarity = best
                    out.append((self.ids[item], start, min(start + self.lengths[item], len(words)), similarity))
        return out

    def best_window(self, item: int, shingles: np.ndarray, hits: list[int]) -> tuple[int, float] | None:
        size = min(len(self.shingles[item]), len(shingles))
        best = None
        for first, last in _stretches(hits, size):
            begin, end = max(0, first - size + 1), min(len(shingles), last + size)
            near = shingles[begin:end]
            if len(near) < size:
                begin, near = max(0, end - size), shingles[max(0, end - size) : end]
            differ = window_fingerprints(near, size) != self.fingerprints[item]
            agree = np.zeros(len(differ), bool)
            for block in self.blocks:
                agree |= ~differ[:, block].any(axis=1)
            agree &= differ.sum(axis=1) <= RADIUS
            for start in np.flatnonzero(agree).tolist():
                similarity = self.similarity(item, near[start : start + size])
                if similarity >= SIMILARITY and (best is None or similarity > best[1]):
                    best = begin + start, similarity
                    if similarity == 1:
                        return best
        return best


def _stretches(hits: list[int], size: int) -> Iterator[tuple[int, int]]:
    """First and last of the hits that windows of ``size`` can hold together."""
    first = last = hits[0]
    for hit in hits[1:]:
        if hit - last >= size:
            yield first, last
            first = hit
        last = hit
    yield first, last


def shared_shingles(benchmark: DataFrame) -> tuple[dict[int, int], int]:
    """How many items hold each shingle that several hold, and how many items have words."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_groups(batches):
            own = [np.unique(runs(words, SHINGLE_WORDS)) for words in map(plain_words, texts) if len(words)]
            shingles = np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)
            # A null for each item counts the items.
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(shingles), pa.nulls(len(own), pa.int64())])], names=["shingle"])

    counts = benchmark.select("item_id", "text").mapInArrow(held, "shingle long").groupBy("shingle").count()
    rows = counts.where("shingle is null or count > 1").collect()
    return {s % 2**64: n for s, n in rows if s is not None}, sum(n for s, n in rows if s is None)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks that fit in a task. Items without an id or words are left out."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().dropDuplicates()
    blocks = max(1, -(-rows.count() // ITEMS_PER_BLOCK))
    shared, total = shared_shingles(rows) if blocks > 1 else (None, None)
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Items([tuple(r) for r in own], shared, total)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds, with the most similar window.

    Windows are counted in words that are more than punctuation. Null and empty
    texts hold nothing. Documents are read once for each block of items.
    """

    def search(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, texts in text_groups(batches):
                rows = [(doc_id, *found) for doc_id, text in zip(doc_ids, texts) for found in items.found(text)]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                    names=["doc_id", "item_id", "start_word", "end_word", "similarity"],
                )

        return texts_of(docs).mapInArrow(run, FOUND_SCHEMA)

    first, *others = map(search, item_blocks(benchmark))
    for other in others:
        first = first.unionByName(other)
    return first


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    for items in item_blocks(benchmark):
        holds = with_computed(docs, "__holds boolean", lambda texts, own=items: [pa.array([bool(own.found(t)) for t in texts], pa.bool_())])
        docs = holds.where(~F.col("__holds")).drop("__holds")
    return docs


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` hold."""
    return find_items(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))
