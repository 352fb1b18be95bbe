"""Prepare ``documents`` for language-model training, stage by stage.

Each stage takes (spark, docs, tables), works on all documents that the stage
before it kept, and returns a DataFrame. All but the last return the columns of
``documents``. Between stages the rows are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, jaccard_join, packing, personal_data, toxicity
from orderlake.session import scratch_lake
from orderlake.sources.tables import table_path

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that score as toxic; ``labels`` teach the score.

    Empty and null texts stay. Repeated rows share one score.
    """
    model = toxicity.train(docs, spark.read.parquet(table_path(tables, "labels")))
    return toxicity.with_toxicity(docs, model, "__score").where(F.col("__score") < TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows with the same id and text become one. Rows without an id take part
    too, and are kept only if no near copy has an id.
    """
    # Keys from the text's hash, above all usual ids.
    no_id = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(2**62))
    keyed = docs.withColumn("__copy_key", F.coalesce(F.col("doc_id").cast("long"), no_id))
    components = jaccard_join.similar_documents(keyed.select(F.col("__copy_key").alias("doc_id"), "text"))
    copies = components.where("doc_id <> component_id").select(F.col("doc_id").alias("__copy_key")).distinct()
    kept = keyed.join(copies.hint("shuffle_hash"), "__copy_key", "left_anti")
    return kept.dropDuplicates(["__copy_key", "text"]).select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold an item of ``benchmark``; empty and null texts stay."""
    return decontamination.without_items(docs, spark.read.parquet(table_path(tables, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind, such as [EMAIL], and count the characters again.

    Every row stays, repeated ones included; null texts stay null.
    """
    masked = personal_data.masked(docs, personal_data.fit(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens; empty and null texts have only their end."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_items),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to ``documents``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    root = scratch_lake(spark, "corpus")
    for name, stage in STAGES:
        path = f"{root}/{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
