"""Streaming bronze autoload: load files into the warehouse as they land.

Each micro-batch applies the backfill rules (invalid files and bad orders set
aside, dimensions keep the first arrival, facts the last) in arrival order
(path date, landing time, path, position) whatever order files stream in:

* stored facts keep the arrival of their winning order and only touched
  fact dates are rewritten;
* stored dimension rows keep the arrival of their first order, so an earlier
  order that lands late still wins. A micro-batch puts its new ids in a folder
  of its own, and rewrites only the folders of ids that such an order changes;
* quarantine rows are written per micro-batch, so a replayed micro-batch
  overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.operators import merge, quality
from orderlake.plans import warehouse as wh
from orderlake.plans.facts import ARRIVAL, FACT_TABLE, STORED_FACTS, upsert_facts
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import bronze
from orderlake.sources import tables as sources
from orderlake.streaming.runner import run_available

ARRIVAL_FIELDS = [STORED_FACTS[name] for name in ARRIVAL]


def _stored_dimension(spec: wh.DimensionSpec) -> T.StructType:
    return schemas.with_fields(spec.schema, *ARRIVAL_FIELDS, T.StructField("epoch", T.LongType()))


class BronzeStream:
    def __init__(self, lake: Lake):
        self.lake = lake

    def process(self, docs: DataFrame, epoch_id: int) -> None:
        lake = self.lake
        classified = bronze.classified(docs).checkpoint()
        files = classified.select(
            "path", F.col("status").alias("reason"), bronze.path_date(F.col("path")).alias("path_dt")
        )
        lake.replace_slice(files.where(F.col("reason").isin(*bronze.INVALID)), wh.BAD_FILES_TABLE, {"epoch": epoch_id})
        orders = wh.prepared_orders(docs, classified).withColumn("_reason", wh.order_reason()).checkpoint()
        bad = orders.where(F.col("_reason").isNotNull()).select(
            "path", "position", F.to_json("order").alias("order_json"), F.col("_reason").alias("reason"), "path_dt"
        )
        lake.replace_slice(bad, wh.BAD_ORDERS_TABLE, {"epoch": epoch_id})
        kept = orders.where(F.col("_reason").isNull())
        for spec in wh.DIMENSIONS:
            self._merge_dimension(kept, spec, epoch_id)
        upsert_facts(lake, kept)

    def _merge_dimension(self, orders: DataFrame, spec: wh.DimensionSpec, epoch_id: int) -> None:
        """Add unseen ids, and replace stored rows whose id has an earlier order in ``orders``."""
        lake = self.lake
        columns = _stored_dimension(spec).fieldNames()
        names = [name for name, _ in spec.attributes]
        candidates = orders.where(F.col(spec.key).isNotNull()).select(
            spec.key, *[F.col(f"_{src}").alias(name) for name, src in spec.attributes], *ARRIVAL
        )
        first = merge.earliest_per_key(candidates, [spec.key], ARRIVAL, names + ARRIVAL)
        first = first.select(spec.key, *names, *spec.constant_columns(), *ARRIVAL).checkpoint()
        stored = lake.read(spec.table, _stored_dimension(spec))
        arrived = merge.arrival_key(ARRIVAL)
        known = stored.select(spec.key, "epoch", arrived.alias("_stored")).join(first.select(spec.key), spec.key, "left_semi")
        changed = (
            first.join(known, spec.key, "left")
            .where(F.col("_stored").isNull() | (arrived < F.col("_stored")))
            .withColumn("epoch", F.coalesce("epoch", F.lit(epoch_id).cast("long")))
            .select(*columns)
            .checkpoint()
        )
        # One number for each folder that has to change.
        epochs = [r[0] for r in changed.select("epoch").distinct().collect()]
        same = stored.where(F.col("epoch").isin(epochs)).join(changed.select(spec.key), spec.key, "left_anti")
        # The old folders are replaced when all new files are written, so they can be read until then.
        lake.replace_partitions(same.select(*columns).unionByName(changed), spec.table, ["epoch"])

    def facts(self) -> DataFrame:
        return self.lake.read(FACT_TABLE, schemas.FACT_ORDERS)

    def dimension(self, table: str) -> DataFrame:
        spec = wh.DIMENSION_BY_TABLE[table]
        return self.lake.read(spec.table, _stored_dimension(spec)).select(*spec.schema.fieldNames())


def run_bronze_stream(spark: SparkSession, docs_path: str, lake: Lake, max_files_per_trigger: int | None = None) -> BronzeStream:
    """Stream landed bronze documents at ``docs_path`` into ``lake`` until all are processed."""
    stream = BronzeStream(lake)
    source = sources.stream_table(spark, docs_path, schemas.BRONZE_DOCS, max_files_per_trigger)
    run_available(source, stream.process, lake.path("_streams/bronze"))
    return stream


def stream_bronze_autoload(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after streaming every bronze document into the warehouse."""
    lake = Lake(spark, scratch_lake(spark, "stream-bronze"))
    return run_bronze_stream(spark, sources.table_glob(tables, "bronze_docs"), lake).facts()
