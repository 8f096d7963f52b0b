"""Streaming revenue aggregations over orders and order items. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.dates import utc_month
from tillworks.functions.money import line_revenue, total
from tillworks.operators import sales
from tillworks.operators.rows import prune_to_batch_id_ranges
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Change, Store, TableFiles, open_store
from tillworks.streaming.feeds import process_available_files, publish_batches

DAILY_DDL = (
    "day date, orders_count bigint, revenue decimal(38,2), moving_avg_7d decimal(38,2)"
)
MONTHLY_DDL = "month date, product_id bigint, total_qty bigint, revenue decimal(38,2)"
HEADERS_DDL = "order_id bigint, status string, created_at timestamp"
LINES_DDL = "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)"


def start_daily_revenue(
    store: Store, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the ``daily_revenue`` query. Spark keeps one state row per day, which late orders update."""

    def build_change(_: Store, daily_df: DataFrame) -> Change:
        return Change(replace={"daily_revenue": sales.with_moving_average(daily_df)})

    return publish_batches(
        sales.daily_revenue(orders),
        store,
        "daily_revenue",
        build_change,
        "complete",
        every,
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str | Store,
    feed_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Process the available order files and return daily revenue with its moving average."""
    store = open_store(spark, data_dir).branch(output_dir)
    process_available_files(start_daily_revenue, store, ["shop_orders"], feed_dir)
    return store.get("daily_revenue", DAILY_DDL)


def start_product_revenue(
    store: Store, orders: DataFrame, order_items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the ``monthly_product_revenue`` query over independent order header and line item streams.

    Without a watermark, a stream-stream join would keep every line in state indefinitely, with all of
    an order's lines in one task. Instead, only headers are retained, and each line is buffered until
    its header arrives.
    """
    headers_df = orders.selectExpr(
        "order_id", "status", "created_at", "true AS is_header"
    )
    lines_df = order_items.selectExpr(
        "order_id", "product_id", "quantity", "unit_price", "false AS is_header"
    )
    events_df = headers_df.unionByName(lines_df, allowMissingColumns=True)
    return publish_batches(
        events_df, store, "product_revenue", _join_lines_to_orders, every=every
    )


def _join_lines_to_orders(store: Store, arrivals: DataFrame) -> Change:
    seen_orders_df = store.get("seen_orders", HEADERS_DDL)
    pending_lines_df = store.get("waiting_lines", LINES_DDL)
    headers_df = arrivals.filter("is_header").select(*seen_orders_df.columns)
    lines_df = arrivals.filter("NOT is_header").select(*pending_lines_df.columns)
    order_lookup_df = prune_to_batch_id_ranges(
        seen_orders_df, lines_df, "order_id"
    ).unionByName(headers_df)
    joined_df = materialize(
        pending_lines_df.unionByName(lines_df).join(order_lookup_df, "order_id", "left")
    )
    return Change(
        replace={
            "monthly_product_revenue": _merge_monthly_sales(
                store, sales.filter_sales_orders(joined_df)
            ),
            "waiting_lines": joined_df.filter("status IS NULL").select(
                *pending_lines_df.columns
            ),
        },
        append={"seen_orders": headers_df.sortWithinPartitions("order_id")},
    )


def _merge_monthly_sales(store: Store, sales_df: DataFrame) -> TableFiles:
    """Add new sales to the stored monthly totals, rewriting only the affected month partitions."""
    increments_df = sales_df.select(
        utc_month("created_at").alias("month"),
        "product_id",
        col("quantity").alias("total_qty"),
        line_revenue().alias("revenue"),
    )
    affected_months = increments_df.agg(collect_set("month")).first()[0]
    totals_df = (
        store.get("monthly_product_revenue", MONTHLY_DDL)
        .filter(col("month").isin(affected_months))
        .unionByName(increments_df)
        .groupBy("month", "product_id")
        .agg(F.sum("total_qty").alias("total_qty"), total("revenue").alias("revenue"))
    )
    return store.stage_partitions(
        "monthly_product_revenue", totals_df, "month", affected_months
    )


def stream_product_revenue(
    spark: SparkSession,
    data_dir: str | Store,
    feed_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Process the available order and order item files and return monthly units and revenue per product."""
    store = open_store(spark, data_dir).branch(output_dir)
    process_available_files(
        start_product_revenue, store, ["shop_orders", "order_items"], feed_dir
    )
    return store.get("monthly_product_revenue", MONTHLY_DDL)
