"""Helpers for Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters handled at once; one longer text is handled alone.
CHARACTERS_AT_ONCE = 2_000_000


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the ids (as LONG) and texts (null: empty) of ``docs``, as doc_id and text."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def slices(batch: pa.RecordBatch, column: int, most: int = CHARACTERS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batch's rows in parts of about ``most`` bytes of text in a column; a longer text is alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held + size > most and row > start:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


def text_groups(batches: Iterable[pa.RecordBatch], most: int = CHARACTERS_AT_ONCE) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the batches' first two columns, in groups of about ``most`` characters."""
    ids: list = []
    texts: list[str] = []
    held = 0
    for batch in (part for batch in batches for part in slices(batch, 1, most)):
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(doc_id)
            texts.append(text)
            held += len(text)
            if held >= most:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def with_computed(docs: DataFrame, fields: str, compute: Callable[[list[str]], list[pa.Array]], text_col: str = "text") -> DataFrame:
    """``docs`` with columns computed from its texts (null: empty), batch by batch.

    ``fields`` declares the new columns, and ``compute`` returns one array for
    each. All other columns pass through; one with a new column's name is replaced.
    """
    new = T.StructType.fromDDL(fields)
    texts = docs.withColumn("__text", F.coalesce(F.col(text_col).cast("string"), F.lit(""))).drop(*new.fieldNames())
    kept = [name for name in texts.columns if name != "__text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("__text")
            for part in slices(batch, at):
                own = [part.column(i) for i in range(part.num_columns) if i != at]
                yield pa.RecordBatch.from_arrays([*own, *compute(part.column(at).to_pylist())], names=[*kept, *new.fieldNames()])

    return texts.mapInArrow(run, T.StructType([*texts.select(*kept).schema.fields, *new.fields]))
