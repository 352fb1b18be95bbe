"""Find documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The result is each document's component, not the links within it: documents
that are already in one component are not compared further. Components are
exact; only equal 64-bit hashes of different shingles could
change it. The steps:

1. Documents with the same set become one. Each set keeps a prefix: its first
   fifth in an order of all shingles. Similar sets share a shingle of their
   prefixes in any order that is the same for all; this one puts shingles last
   that repeat within a part of the corpus, so that common passages don't bring
   unrelated documents together.
2. Each shingle has a few hubs among its documents, and each document is
   compared with the hubs of most of its prefix. That joins groups of near
   copies without looking at all pairs.
3. Where a shingle's documents still lie in different components, a count tree
   (see count_tree) finds all pairs across components that may be similar, and
   their sets are compared. Shingles with the same documents count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from orderlake.llm.batches import text_groups, texts_of
from orderlake.llm.components import connected_components
from orderlake.llm.count_tree import candidate_pairs, group_counts, may_be_similar, similar_enough
from orderlake.llm.words import SHINGLE_WORDS, runs, utf8, word_hashes
from orderlake.session import scratch_lake
from orderlake.sources.tables import table_path

#: Shingles that go last in the order: at most so many, the most frequent ones.
COMMON_SHINGLES = 250_000
#: A part counts its shingles after so many.
COUNTED_AT_ONCE = 8_000_000
#: Documents of one shingle that are compared by one task; more are split into blocks, compared two by two.
BLOCK_DOCUMENTS = 4_096


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, with A-Z in lower case and words split at ASCII white space."""
    return np.unique(runs(word_hashes(utf8(text).lower().split()), SHINGLE_WORDS))


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that repeat most within parts of the corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, some in text_groups(batches):
            held += map(shingle_set, some)
            if sum(map(len, held)) >= COUNTED_AT_ONCE:
                yield repeated(held)
                held = []
        yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(shingles[n > 3].view(np.int64)), pa.array(n[n > 3].astype(np.int64))], names=["shingle", "n"]
        )

    counts = texts.mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def prefix(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The part of a set that shares a shingle with that of every similar set."""
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        is_common = common[at] == shingles
        shingles = np.concatenate([shingles[~is_common], shingles[is_common]])
    return shingles[: len(shingles) - -(-4 * len(shingles) // 5) + 1]


def sketches(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """For each document: size and hash of its shingle set, its prefix and its group counts."""
    sent = texts.sparkSession.sparkContext.broadcast(common)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, some in text_groups(batches):
            sets = [shingle_set(text) for text in some]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_hexdigest(s.tobytes()) for s in sets]),
                    pa.array([prefix(s, sent.value).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    pa.array([group_counts(s).tobytes() for s in sets], pa.binary()),
                ],
                names=["doc_id", "size", "set_hash", "prefix", "counts"],
            )

    return texts.mapInArrow(sketched, "doc_id long, size long, set_hash string, prefix array<long>, counts binary")


def stored_sets(texts: DataFrame) -> DataFrame:
    """Each document's whole shingle set as sorted 64-bit integers."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, some in text_groups(batches):
            sets = pa.array([shingle_set(text).tobytes() for text in some], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), sets], names=["doc_id", "shingles"])

    return texts.mapInArrow(whole, "doc_id long, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if not len(a) or not len(b):  # a row without words under an id that has others
                    similar.append(False)
                    continue
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                similar.append(bool(similar_enough((a[at] == b).sum(), len(a), len(b))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2]], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    own = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(own, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(compared, "a long, b long")


def possible_pairs(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs (a, b) whose group counts allow for enough shared shingles. Counts are far smaller than sets."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, m, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
                keep.append(may_be_similar(np.frombuffer(x, np.uint16), n, np.frombuffer(y, np.uint16), m))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    own = points.select(F.col("doc_id").alias("a"), F.col("size").alias("n"), F.col("counts").alias("x"))
    other = points.select(F.col("doc_id").alias("b"), F.col("size").alias("m"), F.col("counts").alias("y"))
    both = pairs.join(own, "a").join(other, "b").where("5 * n >= 4 * m and 5 * m >= 4 * n")
    return both.select("a", "b", "n", "x", "m", "y").mapInArrow(compared, "a long, b long").distinct()


def pairs_across(postings: DataFrame) -> DataFrame:
    """Pairs that may be similar among documents which share a shingle but no component.

    ``postings`` has shingle, doc_id, size, counts and component. A shingle with
    many documents is split into blocks, and every two blocks meet in a task of their own.
    """
    per_shingle = postings.groupBy("shingle").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    dealt = postings.join(per_shingle, "shingle").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "shingle", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own",
        "doc_id", "size", "counts", "component",
    )

    def compared(rows: pa.Table) -> pa.Table:
        doc_ids = rows["doc_id"].to_numpy()
        counts = [np.frombuffer(c, np.uint16) for c in rows["counts"].to_pylist()]
        _, labels = np.unique(rows["component"].to_numpy(), return_inverse=True)
        a, b = candidate_pairs(counts, rows["size"].to_numpy(), labels)
        if rows["first"][0].as_py() != rows["second"][0].as_py():
            own = rows["own"].to_numpy()
            a, b = a[own[a] != own[b]], b[own[a] != own[b]]
        x, y = doc_ids[a], doc_ids[b]
        return pa.table({"a": np.maximum(x, y), "b": np.minimum(x, y)})

    return met.groupBy("shingle", "first", "second").applyInArrow(compared, "a long, b long").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """For each document its set's size and its component: doc_id, n_shingles, component_id.

    The component is named by the smallest id that similar documents lead to,
    its own included. Texts without words have size 0 and link with nothing.
    Rows with the same id count as one document when components are made; rows
    without an id have no component.
    """
    spark, root = docs.sparkSession, scratch_lake(docs.sparkSession, "jaccard")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of ``pairs``. Only documents that stand in one have their whole sets stored."""
        pairs = stored(pairs, f"{name}-pairs")
        needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = stored(stored_sets(texts.join(needed, "doc_id", "left_semi")), f"{name}-sets")
        return stored(similar_pairs(pairs, sets), f"{name}-links")

    texts = texts_of(docs)
    all_sketches = stored(sketches(texts, common_shingles(texts)), "sketches")
    linked = all_sketches.where("size > 0 and doc_id is not null")
    copies = linked.groupBy("set_hash").agg(F.min("doc_id").alias("kept"))
    firsts = linked.join(copies, (F.col("doc_id") == F.col("kept")) & (linked["set_hash"] == copies["set_hash"]), "left_semi")
    points = firsts.select("doc_id", "size", "counts")
    postings = firsts.select(F.explode("prefix").alias("shingle"), "doc_id", "size").repartition("shingle")
    hubs = F.array(F.min("doc_id"), F.max("doc_id"), F.min_by("doc_id", F.xxhash64("doc_id")), F.max_by("doc_id", F.xxhash64("doc_id")))
    shared = postings.groupBy("shingle").agg(hubs.alias("hubs")).where("hubs[0] < hubs[1]")
    postings = stored(postings.join(shared, "shingle"), "postings")

    nearest = (
        postings.select("doc_id", F.posexplode("hubs").alias("nth", "hub")).where("doc_id <> hub")
        .groupBy("doc_id", "nth", "hub").count()
        .groupBy("doc_id", "nth").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
        .select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    )
    links = verified(possible_pairs(nearest, points), "near")
    near = stored(connected_components(links), "near-components")

    labelled = postings.join(near, F.col("doc_id") == F.col("node"), "left").select(
        "shingle", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")
    )
    members = [F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.bit_xor(F.xxhash64("doc_id")).alias("all")]
    mixed = (
        labelled.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"), *members).where("x < y")
        .groupBy("n", "least", "most", "all").agg(F.min("shingle").alias("shingle")).select("shingle")
    )
    across = labelled.join(mixed, "shingle").join(points, ["doc_id", "size"])
    more = verified(pairs_across(across), "more")
    same_set = linked.join(copies, "set_hash").select(F.col("doc_id").alias("a"), F.col("kept").alias("b"))
    components = connected_components(links.union(more).union(same_set))
    return all_sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all ``documents``."""
    return similar_documents(spark.read.parquet(table_path(tables, "documents")))
