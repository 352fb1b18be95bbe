"""Remove passages of 20 words and more that stand earlier in the corpus.

Every window of 20 words has an anchor: the five-word run with the smallest
hash in it. Equal windows have equal anchors, so only text around anchors that
occur twice can repeat, and an anchor's hash tells which shard looks at it.
A shard builds a compressed index (see fm_index) over its stretches of text and
searches it for each of their windows. The places where a window was found tell
whether it also starts earlier. Text around an anchor with very many places is
cut into its windows, and each window's own hash tells the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlake.llm.batches import text_groups, texts_of
from orderlake.llm.fm_index import FmIndex
from orderlake.llm.words import runs, utf8, word_hashes
from orderlake.session import scratch_lake
from orderlake.sources.tables import table_path

WINDOW = 20
ANCHOR_WORDS = 5
#: Words that the index takes as one symbol; a window is WINDOW / SYMBOL_WORDS of them.
SYMBOL_WORDS = 4
#: Stretches of text that a shard holds on average.
STRETCHES_PER_SHARD = 40_000
#: An anchor with more places than this has its windows dealt out one by one.
COMMON_PLACES = STRETCHES_PER_SHARD // 4
#: Stretches that a task remembers, so as to pass on the words of equal ones only once.
REMEMBERED_STRETCHES = 200_000

_RUNS = WINDOW - ANCHOR_WORDS + 1  # in a window


def _sliding(take: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or largest of every _RUNS neighbouring values."""
    seen = 1
    while seen < _RUNS:
        step = min(seen, _RUNS - seen)
        values = take(values[:-step], values[step:])
        seen += step
    return values


def window_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with equal anchors: the anchor's hash, the first window and the one after the last."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _sliding(np.minimum, runs(hashes, ANCHOR_WORDS))
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.append(first[1:], len(least))


def anchor_places(hashes: np.ndarray) -> np.ndarray:
    """The anchor's hash for every place in the text where one stands, so that windows that repeat in one text count too."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.uint64)
    grams = runs(hashes, ANCHOR_WORDS)
    least, edge = _sliding(np.minimum, grams), np.zeros(_RUNS - 1, np.uint64)
    return grams[grams == _sliding(np.maximum, np.concatenate([edge, least, edge]))]


def _row_key(text: bytes) -> int:
    """Tells rows with the same id but other texts apart."""
    return xxh3_64_intdigest(text) >> 1


def _batch(names: str, kinds: list[pa.DataType], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names.split())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's words as they are, and its anchors."""
    for doc_ids, texts in text_groups(batches):
        rows = []
        for doc_id, text in zip(doc_ids, map(utf8, texts)):
            words = text.split()
            anchors = anchor_places(word_hashes(words))
            rows.append((doc_id, _row_key(text), len(words), sha256(b" ".join(words)).hexdigest(), anchors.view(np.int64)))
        yield _batch(
            "doc_id row_key n_words sha256 anchors", [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())], list(zip(*rows))
        )


def _earlier(met: dict[int, tuple[int, int]], windows: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each window (its hash) was met at an earlier place, in ``met`` or among these, which are in order of ids."""
    distinct, at, same = np.unique(windows, return_index=True, return_inverse=True)
    places = zip(doc_ids[at].tolist(), starts[at].tolist())
    first = [min(met.get(window, place), place) for window, place in zip(distinct.tolist(), places)]
    met.update(zip(distinct.tolist(), first))
    doc_id, start = np.array(first, np.int64).reshape(-1, 2)[same].T
    return (doc_id < doc_ids) | (doc_id == doc_ids) & (start < starts)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches around repeated anchors, and what deals them out: the anchor, or the window's hash at common anchors.

    A stretch has no words where an equal one that stands earlier was met before.
    """
    met: dict[int, tuple[int, int]] = {}
    met_windows: dict[int, tuple[int, int]] = {}
    for batch in batches:
        rows, texts = [], []
        none = np.zeros(0, np.int64)
        owners, starts, windows = [none], [none], [none]
        for doc_id, text, repeated, common in sorted(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[0]):
            text = utf8(text)
            hashes = word_hashes(text.split())
            anchors, first, end = window_anchors(hashes)
            anchors = anchors.view(np.int64)
            cut = np.isin(anchors, np.array(common, np.int64))
            whole = np.isin(anchors, np.array(repeated, np.int64)) & ~cut
            # 40 bits for a word: five of its eight bytes.
            written = (hashes >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
            key = _row_key(text)
            for anchor, a, b in zip(anchors[whole].tolist(), first[whole].tolist(), end[whole].tolist()):
                words = written[5 * a : 5 * (b + WINDOW - 1)]
                known = met.get(hash(words), (doc_id, a)) < (doc_id, a)
                if not known:
                    met[hash(words)] = doc_id, a
                rows.append((doc_id, key, anchor, a, b, None if known else words))
            if cut.any():
                starts.append(np.flatnonzero(np.repeat(cut, end - first)))
                windows.append(runs(hashes, WINDOW).view(np.int64)[starts[-1]])
                owners.append(np.full(len(starts[-1]), len(texts)))
                texts.append((doc_id, key, written))
        owner, start, window = np.concatenate(owners), np.concatenate(starts), np.concatenate(windows)
        if len(owner):
            known = _earlier(met_windows, window, np.array([t[0] for t in texts], np.int64)[owner], start)
            for i, a, by in zip(owner[~known].tolist(), start[~known].tolist(), window[~known].tolist()):
                rows.append((*texts[i][:2], by, a, a + 1, texts[i][2][5 * a : 5 * (a + WINDOW)]))
            # Known windows that follow each other are one stretch.
            owner, start = owner[known], start[known]
            new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            last = np.append(new[1:], len(start))[: len(new)] - 1
            for i, a, b in zip(owner[new].tolist(), start[new].tolist(), start[last].tolist()):
                rows.append((*texts[i][:2], None, a, b + 1, None))
        for held in (met, met_windows):
            if len(held) > REMEMBERED_STRETCHES:
                held.clear()
        columns = list(zip(*rows)) if rows else [[]] * 6
        yield _batch("doc_id row_key dealt_by first end words", [pa.int64()] * 5 + [pa.binary()], columns)


def repeated_windows(place: np.ndarray, first: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the stretches that also start earlier in one of them: the stretch and the window's first word.

    ``place`` orders the stretches' documents, and ``first`` is the word of its document that a stretch starts with.
    """
    codes = [np.frombuffer(w, np.uint8).reshape(-1, 5) for w in words]
    lengths = np.array([len(c) for c in codes])
    flat = np.zeros((int(lengths.sum()), 8), np.uint8)
    flat[:, :5] = np.concatenate(codes)
    hashes = flat.view("<u8").ravel()
    owner = np.repeat(np.arange(len(words)), lengths)
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # A symbol for each SYMBOL_WORDS words; 0 where the stretch ends before that.
    whole = within <= lengths[owner] - SYMBOL_WORDS
    symbol = np.zeros(len(hashes), np.int64)
    grams = np.concatenate([runs(hashes, SYMBOL_WORDS), np.zeros(SYMBOL_WORDS - 1, np.uint64)])
    symbol[whole] = np.unique(grams[whole], return_inverse=True)[1] + 1
    # Symbols that follow each other in a window stand together: by stretch, then start modulo SYMBOL_WORDS.
    order = np.lexsort((within, within % SYMBOL_WORDS, owner))
    # Every such sequence ends with a symbol 0, since its last start has too few words left.
    text = symbol[order]
    to = np.empty(len(order), np.int64)
    to[order] = np.arange(len(order))
    index = FmIndex(text, WINDOW // SYMBOL_WORDS)
    document = np.unique(place, return_inverse=True)[1][owner]
    at = first[owner] + within
    at += document * (int(at.max()) + 1)
    starts = np.flatnonzero(within <= lengths[owner] - WINDOW)
    low, _ = index.search(text[to[starts][:, None] + np.arange(WINDOW // SYMBOL_WORDS)])
    starts = starts[index.least(at[order], low) < at[starts]]
    return owner[starts], (first[owner] + within)[starts]


def _searched(rows: pa.Table) -> pa.Table:
    """Ranges of words to remove, from the stretches of one shard. Only the first of equal stretches is searched."""
    rows = rows.sort_by([("doc_id", "ascending"), ("first", "ascending")])
    places = list(zip(rows["doc_id"].to_pylist(), rows["first"].to_pylist()))
    met: dict[bytes, tuple[int, int]] = {}
    known = np.array([met.setdefault(w, at) < at for w, at in zip(rows["words"].to_pylist(), places)])
    copies = rows.filter(pa.array(known))
    rows = rows.filter(pa.array(~known))
    stretch, start = repeated_windows(rows["doc_id"].to_numpy(), rows["first"].to_numpy(), rows["words"].to_pylist())
    new = np.flatnonzero((np.diff(stretch, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    last = np.append(new[1:], len(start))[: len(new)] - 1
    found = rows.select(["doc_id", "row_key"]).take(pa.array(stretch[new]))
    found = found.append_column("start", pa.array(start[new])).append_column("end", pa.array(start[last] + WINDOW))
    ends = pa.array(copies["end"].to_numpy() + (WINDOW - 1))
    whole = copies.select(["doc_id", "row_key"]).append_column("start", copies["first"]).append_column("end", ends)
    return pa.concat_tables([found, whole])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, key, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
            words = utf8(text).split()
            gone = np.zeros(len(words), bool)
            for r in ranges:
                gone[r["start"] : r["end"]] = True
            left = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            rows.append((doc_id, key, int(gone.sum()), sha256(left).hexdigest(), left.decode("utf-8", "surrogatepass")))
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield _batch("doc_id row_key n_removed sha256 kept", [pa.int64()] * 3 + [pa.string()] * 2, columns)


def repeated_ranges(docs: DataFrame, root: str, common_places: int = COMMON_PLACES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All documents' summaries, the texts with repeated anchors, and the ranges of words to remove from them."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    # Rows without an id come before all others.
    texts = texts_of(docs).select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    summaries = stored(
        texts.mapInArrow(_summaries, "doc_id long, row_key long, n_words long, sha256 string, anchors array<long>"), "summaries"
    )
    # Counts are summed before the shuffle, and Spark can split the join where an anchor is very common.
    anchors = summaries.select(F.explode("anchors").alias("anchor"), "doc_id")
    twice = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "twice")
    repeated = anchors.join(twice, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("repeated"), F.collect_set(F.when(F.col("n") > common_places, F.col("anchor"))).alias("common")
    )
    affected = stored(texts.join(repeated, "doc_id").select("doc_id", "text", "repeated", "common"), "affected")

    schema = "doc_id long, row_key long, dealt_by long, first long, end long, words binary"
    stretches = stored(affected.mapInArrow(_stretches, schema), "stretches")
    known = stretches.where("words is null").select("doc_id", "row_key", F.col("first").alias("start"), (F.col("end") + WINDOW - 1).alias("end"))
    distinct = stretches.where("words is not null")
    shards = max(1, -(-distinct.count() // STRETCHES_PER_SHARD))
    searched = (
        distinct.withColumn("shard", F.pmod("dealt_by", F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_searched, "doc_id long, row_key long, start long, end long")
    )
    return summaries, affected, searched.union(known)


def without_repeats(docs: DataFrame, common_places: int = COMMON_PLACES) -> DataFrame:
    """Each document's words that stay: doc_id, n_words, n_removed, kept_sha256.

    A word goes if a window of 20 words around it also starts earlier: in a
    document with a smaller id, or earlier under the same id. Words are split
    at ASCII white space and compared as they are; windows are judged on the
    input. Documents of under 20 words stay whole. The checksum is of the kept
    words joined by single spaces. ``common_places`` changes only how the work
    is split (see COMMON_PLACES), never the result.
    """
    summaries, affected, ranges = repeated_ranges(docs, scratch_lake(docs.sparkSession, "passages"), common_places)
    by_row = ranges.groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    keyed = affected.select("doc_id", "text").mapInArrow(_with_key, "doc_id long, row_key long, text string")
    kept = (
        keyed.dropDuplicates(["doc_id", "row_key"])
        .join(by_row, ["doc_id", "row_key"])
        .select("doc_id", "row_key", "text", "ranges")
        .mapInArrow(_kept, "doc_id long, row_key long, n_removed long, sha256 string, kept string")
        .select("doc_id", "row_key", "n_removed", F.col("sha256").alias("left_sha256"))
    )
    return summaries.drop("anchors").join(kept, ["doc_id", "row_key"], "left").select(
        F.when(F.col("doc_id") > -(2**63), F.col("doc_id")).alias("doc_id"),
        "n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("left_sha256", "sha256").alias("kept_sha256"),
    )


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [_row_key(utf8(text)) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), batch.column(1)], names=["doc_id", "row_key", "text"])


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` without the passages that stand earlier."""
    return without_repeats(spark.read.parquet(table_path(tables, "documents")))
