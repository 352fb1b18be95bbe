"""Session helpers: a tuned local session for tools and tests, and the shared
work folder that lake tables and checkpoints live under."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every session running these jobs should carry. AQE coalesces
# the many small shuffle partitions of daily runs and splits skewed ones (one
# seller may hold a large share of all orders).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Bytes per scan task and per shuffle partition: large enough to amortise
# task start-up, small enough that one task's sort or hash table fits in an
# executor's memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# With fewer initial shuffle partitions a cluster's cores idle.
MIN_SHUFFLE_PARTITIONS = 200


def cluster_conf(input_bytes: int, total_cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Session settings for jobs reading about ``input_bytes`` of Parquet on ``total_cores`` cores.

    The fact merge shuffles about as many bytes as it reads, so the initial
    shuffle partition count follows the input size (at least three waves of
    tasks over the cores); AQE then coalesces partitions that come out small
    and splits skewed ones, since one seller may hold a large share of rows.
    """
    by_size = math.ceil(input_bytes / target_bytes)
    partitions = max(MIN_SHUFFLE_PARTITIONS, 3 * total_cores, by_size)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
    }


def local_session(app: str = "orderlake", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for tools and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # One JVM lists a few thousand date folders faster than a listing job does.
    builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
    # Small local inputs still get several write tasks after AQE coalescing,
    # so a table with hundreds of date folders is not written by one thread.
    builder = builder.config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8KB")
    builder = builder.config("spark.driver.memory", os.environ.get("ORDERLAKE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; only when the session has
    none is one set: ``fallback`` when given (a folder on the same shared
    storage as the tables), else a fresh local folder, and that only for a
    ``local`` master: executors on other machines cannot see it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_lake(spark: SparkSession, name: str) -> str:
    """A fresh, empty lake root under the shared checkpoint folder.

    Query entry points that must write tables (merges, daily runs) start from
    such a root, so that two runs never see each other's state.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/lake-{name}-{uuid.uuid4().hex[:12]}"
