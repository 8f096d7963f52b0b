"""Spark session configuration for the jobs, and a helper for running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs materialize intermediate results as tables, so a completed step's shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Row sizes vary widely, so limit Arrow batches by size in bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Streams never drop late data, so their state outgrows the heap. RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # RocksDB would otherwise preallocate megabytes of disk per partition, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# These can be set only before a session starts.
STARTUP_SETTINGS = {
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended and do not need the Spark UI.
    "spark.ui.enabled": "false",
}

TASK_ROWS_SETTING = "spark.tillworks.taskRows"
DEFAULT_TASK_ROWS = 100_000

MAX_CONCURRENT_ACTIONS = 6


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillworks").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return apply_job_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` without overriding values already set on the session."""
    settings = dict(JOB_SETTINGS)
    if is_local(spark):
        # Streaming keeps one state store per partition, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count up to which work is not worth splitting across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join with ``df``, so that neither side is broadcast via the driver.

    Spark decides whether to broadcast for each join separately, based on compressed sizes. A step that runs
    for every batch would otherwise repeatedly collect narrow projections of large tables on the driver.
    """
    return df.hint("merge")


def run_concurrently[K, V](
    spark: SparkSession, action: Callable[[K], V], keys: Iterable[K]
) -> dict[K, V]:
    """Run ``action(key)`` for each key in a thread pool, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
