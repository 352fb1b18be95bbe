"""Pack documents into training sequences of even cost.

Attention makes a long document dearer than several short ones of the same
total length, so a sequence's cost has a linear and a quadratic part. Within
each group of documents, the longest go first, each to the cheapest sequence
that has room. A document is cut where a sequence is full, so a group leaves
less than one sequence of padding in all.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.batches import text_groups, texts_of
from orderlake.llm.bpe import TextEncoder, read_vocabulary, worker_encoder
from orderlake.sources.tables import table_path

CAPACITY = 2048
END_ID = 1
#: Characters packed together: enough for hundreds of sequences, few enough for a task's memory.
GROUP_CHARACTERS = 8_000_000
#: Cost of a token, and of a pair of tokens in one piece.
TOKEN_COST, PAIR_COST = 1.0, 1.0 / 1024

PACKED_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def piece_cost(length: int) -> float:
    """Estimated cost of one piece: linear layers and attention within the piece."""
    return TOKEN_COST * length + PAIR_COST * length * length


def assign(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for documents of the given lengths: (document, start, length, sequence, offset).

    Sequences are numbered from 0; there are as few as the total length allows.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    rest: list[tuple[int, int, int]] = []
    full = 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if length % capacity:
            rest.append((length % capacity, doc, length - length % capacity))
    open_sequences = [(0.0, full + i, 0) for i in range(-(-sum(r[0] for r in rest) // capacity))]
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            cost, sequence, used = heapq.heappop(open_sequences)
            here = min(length, capacity - used)
            pieces.append((doc, start, here, sequence, used))
            if used + here < capacity:
                heapq.heappush(open_sequences, (cost + piece_cost(here), sequence, used + here))
            start += here
            length -= here
    return pieces


def coded_groups(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int = END_ID, most: int = GROUP_CHARACTERS
) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and token ids of the texts, in groups of about ``most`` characters.

    Texts are encoded a part of a group at a time, and only their token ids are
    held until the group is full: encoding takes many times a text's own memory.
    """
    end = np.array([end_id], "<u4").tobytes()
    doc_ids: list = []
    coded: list[bytes] = []
    held = 0
    for some_ids, texts in text_groups(batches):
        for doc_id, text, ids in zip(some_ids, texts, encoder.encode_all(texts).to_pylist()):
            doc_ids.append(doc_id)
            coded.append(ids + end)
            held += len(text)
            if held >= most:
                yield doc_ids, coded
                doc_ids, coded, held = [], [], 0
    if doc_ids:
        yield doc_ids, coded


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Every document's ids are followed by ``end_id``; null and empty texts hold
    just that one. Sequences are made within a task, in groups of bounded size,
    so nothing is shuffled; sequence ids are unique over all tasks, not dense.
    """
    vocabulary_json = read_vocabulary(vocabulary)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = worker_encoder(vocabulary_json), TaskContext.get().partitionId() << 33
        for doc_ids, coded in coded_groups(batches, encoder, end_id):
            pieces = assign([len(x) // 4 for x in coded], capacity)
            doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
            sums = [zlib.crc32(memoryview(coded[d])[4 * s : 4 * (s + n)]) for d, s, n, _, _ in pieces]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_ids[d] for d in doc], pa.int64()),
                    pa.array(start),
                    pa.array(length),
                    pa.array(sums, pa.int64()),
                    pa.array(np.array([len(x) // 4 for x in coded], np.int64)[doc]),
                    pa.array(sequence + first),
                    pa.array(offset),
                ],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            first += int(sequence.max()) + 1

    return texts_of(docs).mapInArrow(packed, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables, "documents")))
