"""Approximate aggregations using mergeable sketches. Only the sketches are shuffled, never the order rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from tillworks.functions.dates import utc_date, utc_month
from tillworks.operators.sales import filter_sales_orders

# 2^14 HyperLogLog registers have a standard error of 0.8%, so a 5% error is a six-sigma event.
REGISTER_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg(column, REGISTER_BITS)


def estimate_rolling_buyers(
    orders: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """For each day with sales, estimate distinct buyers over trailing calendar-day windows and to date."""
    daily = (
        filter_sales_orders(orders)
        .groupBy(utc_date("created_at").alias("day"))
        .agg(
            count("*").alias("orders_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )
    # An unpartitioned window is safe here: there is only one sketch per day.
    day_window = Window.orderBy(unix_date("day"))
    frame_starts = {f"buyers_{days}d": 1 - days for days in window_days} | {
        "buyers_to_date": Window.unboundedPreceding
    }
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("buyers").over(day_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return daily.select("day", "orders_count", *estimates)


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate quantiles of order totals per month and overall (period ``all``).

    Each estimate is an observed order total with a relative rank error of at most ``1 / accuracy``.
    """
    return (
        filter_sales_orders(orders)
        .select(utc_month("created_at").alias("month"), "total_amount")
        .rollup("month")
        .agg(
            count("*").alias("orders_count"),
            percentile_approx("total_amount", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            expr("coalesce(date_format(month, 'yyyy-MM'), 'all') AS period"),
            "orders_count",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
