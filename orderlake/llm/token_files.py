"""Token ids of a corpus as files of Simple-8b words.

The format is a folder of Parquet files in ascending order of document id,
with one row per document:

* ``doc_id``, ``n_tokens`` and ``part``, the number of the file's task;
* ``start``: ids of the documents before it in the same part;
* ``words``: the ids as little-endian 64-bit Simple-8b words;
* ``blocks``: the first word of every block of 240 ids (little-endian 32-bit),
  for readers that need only a part of a long document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import simple8b
from orderlake.llm.batches import text_groups, texts_of
from orderlake.llm.bpe import read_vocabulary, worker_encoder
from orderlake.session import scratch_lake
from orderlake.sources.tables import table_path

FILE_SCHEMA = "doc_id long, part int, start long, n_tokens long, words binary, blocks binary"
END_ID = 2
#: Bytes of words and their ids that a worker remembers: rare words push out the others less often than with the usual bound.
REMEMBERED_BYTES = 192_000_000
#: Characters encoded together: the more, the fewer different words in proportion; a task's memory grows with them.
GROUP_CHARACTERS = 4_000_000


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text and write the ids, with ``end_id`` after each document, to a new folder.

    Null and empty texts hold just ``end_id``. Rows with the same id all stay,
    ordered by their text; rows without an id come first.
    """
    vocabulary_json = read_vocabulary(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = worker_encoder(vocabulary_json, REMEMBERED_BYTES), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for doc_ids, texts in text_groups(batches, GROUP_CHARACTERS):
            coded = [ids + end for ids in encoder.encode_all(texts).to_pylist()]
            lengths = np.array([len(x) // 4 for x in coded])
            words, n_words, block_starts, n_blocks, _ = simple8b.pack(np.frombuffer(b"".join(coded), "<u4"), lengths)
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            to_word, to_block = np.cumsum(n_words), np.cumsum(n_blocks)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(np.full(len(lengths), part, np.int32)),
                    pa.array(starts),
                    pa.array(lengths),
                    pa.array([words[b - n : b].astype("<u8").tobytes() for b, n in zip(to_word, n_words)], pa.binary()),
                    pa.array([block_starts[b - n : b].astype("<u4").tobytes() for b, n in zip(to_block, n_blocks)], pa.binary()),
                ],
                names=["doc_id", "part", "start", "n_tokens", "words", "blocks"],
            )

    # The text's start splits rows that share an id, or have none, in the order of whole texts.
    ordered = texts_of(docs).repartitionByRange("doc_id", F.substring("text", 1, 32)).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with their ids: doc_id, part, start, n_tokens, ids (array of LONG)."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [simple8b.unpack(np.frombuffer(x, "<u8")).astype(np.int64) for x in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(ids, pa.list_(pa.int64()))], names=["doc_id", "part", "start", "n_tokens", "ids"]
            )

    return spark.read.schema(FILE_SCHEMA).parquet(path).mapInArrow(
        decoded, "doc_id long, part int, start long, n_tokens long, ids array<long>"
    )


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """For each stored document: its place among all ids, its length and the crc32 of its ids.

    start counts the ids of all documents before it over all files; the
    checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = batch.column(4).to_pylist()
            sums: list[int] = []
            for some in range(0, len(stored), 500):
                rows = stored[some : some + 500]
                ids = simple8b.unpack(np.frombuffer(b"".join(rows), "<u8")).astype("<u4")
                ends = np.cumsum(batch.column(3).slice(some, len(rows)).to_numpy())
                sums += [zlib.crc32(x) for x in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sums, pa.int64())], names=["doc_id", "part", "start", "n_tokens", "ids_crc32"]
            )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    per_part = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    # One row per file: few enough for one window.
    before = per_part.select(
        "part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before")
    )
    sums = files.mapInArrow(summed, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    return sums.join(before, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of ``documents``, read them back and return each document's checksum."""
    path = scratch_lake(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables, "documents")), path)
    return token_checksums(spark, path)
