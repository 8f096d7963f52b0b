"""Streaming jobs for checkout requests."""

from functools import partial
from math import ceil, gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.checkout import OUTCOMES_DDL
from tillworks.operators.rows import prune_to_batch_id_ranges
from tillworks.operators.windows import top_per_group
from tillworks.plans.ordering import order_placement
from tillworks.session import get_rows_per_task
from tillworks.sources.store import Change, Store, open_store
from tillworks.streaming.feeds import process_available_files, publish_batches

TRENDING_DDL = (
    "window_start timestamp, position int, product_id bigint, request_count bigint"
)

# Per-batch request counts by product and time slot. ``slot`` is the start time in Unix microseconds.
SLOT_COUNTS_DDL = "slot bigint, product_id bigint, request_count bigint"


def start_placing_orders(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Process each batch of requests against the stock and promo counters left by the previous batch.

    New ids must increase across batches. Requests that have already been processed are always ignored.
    """
    return publish_batches(
        requests, store, "place_orders", order_placement, every=every
    )


def stream_place_orders(
    spark: SparkSession,
    data_dir: str | Store,
    feed_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Place orders for the available requests and return the outcome of every request so far."""
    store = open_store(spark, data_dir).branch(output_dir)
    process_available_files(start_placing_orders, store, ["order_requests"], feed_dir)
    return store.get("request_outcomes", OUTCOMES_DDL)


def start_trending_products(
    store: Store,
    requests: DataFrame,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
    limit: int = 10,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain ``trending_products``: the most requested products in each sliding window.

    Requests are deduplicated and counted in time slots shared by overlapping windows, and the counts are
    appended to ``trending_slot_counts``. Late requests are always accepted unless ``lateness`` sets a
    watermark, which lets Spark evict older ids from the deduplication state.
    """
    requests = requests.select("request_id", "requested_at", "product_ids")
    if lateness:
        requests = requests.withWatermark("requested_at", lateness)
    unique_requests = requests.dropDuplicates(["request_id", "requested_at"]).drop(
        "request_id"
    )
    span = _parse_window_micros(store.spark, length, slide)
    step = _parse_window_micros(store.spark, slide)
    update_counts = partial(_update_request_counts, span=span, step=step, limit=limit)
    return publish_batches(
        unique_requests, store, "trending_products", update_counts, every=every
    )


def _parse_window_micros(
    spark: SparkSession, length: str, slide: str | None = None
) -> int:
    """Return the window length in microseconds, using Spark to parse and validate the durations."""
    window = spark.sql("VALUES (0) AS origin(epoch)").select(
        F.window(timestamp_micros("epoch"), length, slide)
    )
    return window.selectExpr(
        "unix_micros(window.end) - unix_micros(window.start)"
    ).first()[0]


def _update_request_counts(
    store: Store, arrivals: DataFrame, span: int, step: int, limit: int
) -> Change:
    """Build a change that adds new requests to the slot counts and reranks the affected windows.

    Windows last ``span`` microseconds and slide by ``step``. Slots divide both evenly, so windows hold whole slots.
    """
    slot_width = gcd(span, step)
    event_micros = unix_micros("requested_at")
    product_requests = arrivals.select(
        (event_micros - pmod(event_micros, lit(slot_width))).alias("slot"),
        explode(array_distinct("product_ids")).alias("product_id"),
    )
    staged = store.stage(
        "trending_slot_counts",
        product_requests.dropna()
        .groupBy("slot", "product_id")
        .agg(count("*").alias("request_count")),
    )
    new_counts = staged.read(store.spark)

    nearby_slots_expr = f"explode(sequence(slot - {span - slot_width}L, slot + {span - slot_width}L, {slot_width}L)) AS slot"
    nearby_slots = new_counts.select("slot").distinct().selectExpr(nearby_slots_expr)
    prior_counts = prune_to_batch_id_ranges(
        store.get("trending_slot_counts", SLOT_COUNTS_DDL), nearby_slots, "slot"
    )
    rankings = _rerank_windows(
        store,
        _compute_updated_window_counts(prior_counts, new_counts, span, step),
        limit,
    )
    return Change(
        replace={"trending_products": rankings}, append={"trending_slot_counts": staged}
    )


def _compute_updated_window_counts(
    prior_counts: DataFrame, new_counts: DataFrame, span: int, step: int
) -> DataFrame:
    """Return the total ``request_count`` for each window and product affected by ``new_counts``.

    Slots are shuffled before being exploded into windows, whereas ``F.window`` would shuffle the exploded rows.
    Partitions are therefore sized by the exploded row count. Skew is limited because even a hot product has only
    one row per slot and batch.
    """
    slots = prior_counts.withColumn("is_new", lit(False)).unionByName(
        new_counts.withColumn("is_new", lit(True))
    )
    num_partitions = max(
        1, ceil(slots.count() * span / step / get_rows_per_task(slots.sparkSession))
    )
    window_starts = expr(
        f"sequence(slot - pmod(slot, {step}L), slot - {span - 1}L, -{step}L)"
    )
    return (
        slots.repartition(num_partitions, "product_id")
        .withColumn("start", explode(window_starts))
        .groupBy("start", "product_id")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.max("is_new").alias("has_risen"),
        )
        .filter("has_risen")
        .select(
            timestamp_micros("start").alias("window_start"),
            "product_id",
            "request_count",
        )
    )


def _rerank_windows(store: Store, updated_counts: DataFrame, limit: int) -> DataFrame:
    """Rerank each window. Counts only increase, so only its previous top N and the top N updated products qualify."""
    get_top_n = partial(
        top_per_group,
        by=["window_start"],
        order=[desc("request_count"), "product_id"],
        limit=limit,
    )
    previous_top_n = store.get("trending_products", TRENDING_DDL)
    candidates = (
        previous_top_n.unionByName(get_top_n(updated_counts))
        .groupBy("window_start", "product_id")
        .agg(F.max("request_count").alias("request_count"))
    )
    return get_top_n(candidates).select(*previous_top_n.columns)


def stream_trending_products(
    spark: SparkSession,
    data_dir: str | Store,
    feed_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the ten most requested products in each 24-hour window, sliding every six hours."""
    store = open_store(spark, data_dir).branch(output_dir)
    process_available_files(
        start_trending_products, store, ["order_requests"], feed_dir
    )
    return store.get("trending_products", TRENDING_DDL)
