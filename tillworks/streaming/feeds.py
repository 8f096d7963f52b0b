"""Read Parquet directories as streams and commit their micro-batches to a store."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.sources import upkeep
from tillworks.sources.schema import DECLARED_TABLES
from tillworks.sources.scratch import discarding_intermediates, materialize
from tillworks.sources.store import Change, Store

log = logging.getLogger(__name__)

BATCHES_PER_COMPACTION = 50


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(DECLARED_TABLES[table].ddl).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def publish_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    build_change: Callable[[Store, DataFrame], Change],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits one change to the store per micro-batch, with exactly-once semantics.

    Each commit records its batch id, so batches replayed after a restart are skipped. ``every`` is the
    trigger interval, such as "1 minute"; without it, the query stops after processing all available data.
    Queries that share a ``store`` instance serialize their commits, so they may update the same table.

    Each batch writes only its own rows and patches. Compaction runs every ``BATCHES_PER_COMPACTION`` batches.
    """
    checkpoint = f"{store.root}/_streams/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(store.spark):
            # Consume even replayed batches in full, as Spark saves operator state only then. Read the batch
            # back in the store's session, because adaptive execution is disabled in a stateful query's session.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.marks.get(checkpoint, -1):
                store.update(
                    build_change,
                    materialized_df,
                    marks={checkpoint: batch_id},
                    deferred=True,
                )
            else:
                log.info("Batch %d of %s is already published", batch_id, name)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            upkeep.compact(store)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def process_available_files(
    start: Callable[..., StreamingQuery],
    store: Store,
    tables: Sequence[str],
    feed_dir: str,
) -> None:
    """Run a streaming job over the new files in ``feed_dir/<table>`` for each input table, and wait for it."""
    start(
        store,
        *(read_feed(store.spark, table, f"{feed_dir}/{table}") for table in tables),
    ).awaitTermination()
