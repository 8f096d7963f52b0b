"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from tillworks.session import is_local
from tillworks.sources.files import FileSystem

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that every executor can access."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tillworks-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillworks-{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, using its own session by default.

    This computes the rows once and truncates lineage in a way that survives executor loss. It also gives
    Spark accurate size statistics, so the result is broadcast only if it is small. Finally, it enables skew
    join optimization, which Spark cannot apply while one side is still an aggregation on the join key.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    _materialized_paths.get([]).append(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the number of rows matching ``condition``, counted during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], ddl).limit(0)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created inside the block.

    DataFrames from inside the block may be unreadable afterwards. Tables in a store are not affected.
    """
    paths: list[str] = []
    token = _materialized_paths.set(paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in paths:
            FileSystem(spark, path).remove(path)
