"""Compress vectors to one byte for each of a few parts.

Every part position has a codebook, and a vector's code names the nearest entry
for each of its parts. All arithmetic is on integers, so the result does not
depend on how rows are spread over tasks. The search for the nearest entry is
that of ``pivots``: the distances from each part to fixed pivots are stored
with the vectors once and used in every turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.groups import stored, with_group_values
from orderlake.llm.pivots import choose_pivots, distances, nearest_entries
from orderlake.session import scratch_lake
from orderlake.sources.tables import table_path

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: A component becomes this many times its value, rounded down.
SCALE = 1024
#: Larger integer components count as this, so that squared distances fit 64 bits.
LARGEST = 2**27
PIVOTS = 8


def integer_parts(vectors: list, width: int) -> np.ndarray:
    """The vectors' integer components, by part and position within it; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.float64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.clip(np.floor(out * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), PARTS, width // PARTS)


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


class Codebooks:
    """Entries for each part position, and how far they are from the part's pivots."""

    def __init__(self, entries: np.ndarray, pivots: list[np.ndarray]):
        self.entries, self.pivots = entries, pivots
        self.reach = [distances(own, pivot) for own, pivot in zip(entries, pivots)]

    def nearest(self, parts: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part the nearest entry and the squared distance to it."""
        found = [nearest_entries(parts[:, i], reach[:, i], own, self.reach[i]) for i, own in enumerate(self.entries)]
        return np.stack([entry for entry, _ in found], axis=1), np.stack([error for _, error in found], axis=1)

    def nearest_to(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of stored vectors, with what ``nearest`` gives for them."""
        n, count = batch.num_rows, len(self.entries)
        parts = np.frombuffer(b"".join(batch["parts"].to_pylist()), "<i4").astype(np.int64).reshape(n, count, self.entries.shape[2])
        reach = np.frombuffer(b"".join(batch["reach"].to_pylist()), "<f4").reshape(n, count, len(self.pivots[0]))
        return parts, *self.nearest(parts, reach)

    def checksum(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means of their parts, rounded down; unused entries stay."""
    count, size = books.entries.shape[1:]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, used = np.zeros((PARTS * count, size), np.int64), np.zeros(PARTS * count, np.int64)
        for batch in batches:
            parts, nearest, _ = books.nearest_to(batch)
            entry = (nearest + np.arange(PARTS) * count).ravel()
            np.add.at(totals, entry, parts.reshape(-1, size))
            used += np.bincount(entry, minlength=PARTS * count)
        seen = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(used[seen]), *map(pa.array, np.ascontiguousarray(totals[seen].T))], names=["entry", "used", *names]
        )

    names = [f"total_{i}" for i in range(size)]
    by_task = vectors.select("parts", "reach").mapInArrow(summed, ", ".join(f"{name} long" for name in ["entry", "used", *names]))
    # One row for each entry of the codebooks.
    rows = by_task.groupBy("entry").agg(*[F.sum(name).alias(name) for name in ["used", *names]]).collect()
    entries = books.entries.reshape(-1, size).copy()
    for entry, used, *totals in rows:
        entries[entry] = np.array(totals) // used
    return Codebooks(entries.reshape(books.entries.shape), books.pivots)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """A code for every vector: vec_id, code, error, label_error and codebooks_sha256.

    Vectors that are null or hold a null or non-finite component are left out.
    The codebooks start with the vectors of the smallest ids (without an id:
    last; equal ids: by vector) and are moved ROUNDS times. With fewer vectors
    than ENTRIES, there are as many entries as vectors. ``code`` has two hex
    digits for each part, ``error`` is the squared distance to the coded
    vector, and ``label_error`` its sum over all vectors with the same label
    (null labels together). Vectors of other lengths than the longest one,
    made divisible by PARTS, end in zeros.
    """
    spark = vectors.sparkSession
    root = scratch_lake(spark, "codes")
    kept = vectors.where(usable(vector_col)).select(
        F.col(id_col).alias("vec_id"),
        F.coalesce(F.concat(F.lit("="), F.col(label_col).cast("string")), F.lit("")).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    entries = np.ascontiguousarray(integer_parts([row.vector for row in first], width).transpose(1, 0, 2))
    if not first:
        entries = np.zeros((PARTS, 1, width // PARTS), np.int64)
    books = Codebooks(entries, [choose_pivots(own, PIVOTS) for own in entries])
    pivots = books.pivots

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = integer_parts(batch["vector"].to_pylist(), width)
            reach = np.concatenate([distances(parts[:, i], pivot) for i, pivot in enumerate(pivots)], axis=1)
            made = [pa.array([row.tobytes() for row in own], pa.binary()) for own in (parts.astype("<i4"), reach.astype("<f4"))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *made], names=["vec_id", "label", "parts", "reach"])

    own = kept.schema["vec_id"]
    schema = T.StructType([own, *T.StructType.fromDDL("label string, parts binary, reach binary").fields])
    ready = stored(kept.mapInArrow(prepared, schema), f"{root}/parts")
    for _ in range(ROUNDS):
        books = _moved(ready, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entry, error = books.nearest_to(batch)
            codes = [row.tobytes().hex() for row in entry.astype(np.uint8)]
            columns = [batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(error.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    schema = T.StructType([own, *T.StructType.fromDDL("label string, code string, error long").fields])
    codes = stored(ready.mapInArrow(coded, schema), f"{root}/codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("vectors"))
    labelled = with_group_values(codes, stored(labels, f"{root}/labels"), "label", "vectors", codes.count())
    return labelled.select("vec_id", "code", "error", "label_error", F.lit(books.checksum()).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all ``embeddings``."""
    return compress(spark.read.parquet(table_path(tables, "embeddings")))
