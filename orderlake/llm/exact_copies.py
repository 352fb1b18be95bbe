"""Find documents with equal texts and tell which one stays.

Texts are compared by the SHA-256 digest of their normalised form. A task goes
through digests with a cuckoo index of the live ones (see cuckoo), each with
the document that stands for it: a later document with a larger id takes the
place of the live one. The tasks' live digests are then dealt out by digest and
merged the same way, so that a text with very many copies reaches the merging
task once from each task, not once from each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import texts_of
from orderlake.llm.cuckoo import CuckooIndex
from orderlake.llm.groups import stored, with_group_values
from orderlake.session import scratch_lake
from orderlake.sources.tables import table_path

#: Live digests that a task holds, about 250 bytes each.
LIVE_DIGESTS = 200_000
#: Stands for a missing id, below all others.
NO_ID = -(2**63)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LIVE = "digest binary, keep_id long, group_size long"


def text_digests(docs: DataFrame) -> DataFrame:
    """Each document's id and the digest of its text (null: empty), with A-Z in lower case: doc_id, digest."""
    normal = F.translate("text", _UPPER, _LOWER).cast("binary")
    return texts_of(docs).select("doc_id", F.unhex(F.sha2(normal, 256)).alias("digest"))


def _merge(index: CuckooIndex, digest: bytes, doc_id: int, size: int) -> None:
    live = index.get(digest)
    if live is None:
        index.insert(digest, (doc_id, size))
    else:
        index.delete(digest)
        index.insert(digest, (max(doc_id, live[0]), size + live[1]))


def _batch(index: CuckooIndex) -> pa.RecordBatch:
    digests, values = zip(*index) if len(index) else ((), ())
    ids, sizes = zip(*values) if values else ((), ())
    columns = [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["digest", "keep_id", "group_size"])


def _live(most: int | None):
    """A task's live digests; with ``most``, the index is handed on and started anew at that size."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                _merge(index, *row)
                if most and len(index) >= most:
                    yield _batch(index)
                    index = CuckooIndex()
        yield _batch(index)

    return merged


def live_texts(digests: DataFrame, root: str, most: int = LIVE_DIGESTS) -> DataFrame:
    """One row for each distinct text: digest, keep_id (the largest id, or NO_ID) and group_size.

    ``digests`` are those of ``text_digests``. They can be kept as a table:
    new documents' digests are added to it and deleted documents' taken out,
    and no text is read again. ``most`` bounds what a task holds at once.
    """
    rows = digests.select("digest", F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    by_task = stored(rows.mapInArrow(_live(most), _LIVE), f"{root}/by_task")
    shards = by_task.count() // most + 1
    return by_task.repartition(shards, "digest").mapInArrow(_live(None), _LIVE)


def find_copies(docs: DataFrame, most: int = LIVE_DIGESTS) -> DataFrame:
    """For every document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after A-Z are put in lower case; a
    null text is an empty one. Of equal texts the document with the largest id
    stays. Rows that repeat an id and its text are one document: all of them
    are kept or none, but each counts in ``group_size``. Rows without an id are
    kept only where no equal text has one, and ``keep_id`` is null there.
    """
    root = scratch_lake(docs.sparkSession, "copies")
    digests = stored(text_digests(docs), f"{root}/digests")
    # A text that stands once needs no look at its group.
    copied = stored(live_texts(digests, root, most).where("group_size > 1"), f"{root}/copied")
    found = with_group_values(digests, copied, "digest", "group_size", digests.count())
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).when(F.col("keep_id") > NO_ID, F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Equal texts in all ``documents``, and which of them stay."""
    return find_copies(spark.read.parquet(table_path(tables, "documents")))
