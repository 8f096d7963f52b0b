"""Order fulfilment metrics: the daily backlog of unshipped and in-transit orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    greatest,
    unix_date,
)

from tillworks.functions.dates import utc_date
from tillworks.functions.money import AMOUNT_TYPE, or_zero
from tillworks.operators.cancellations import UNSHIPPED_STATUSES
from tillworks.sources.scratch import materialize

# Unshipped, shipped or delivered orders that have the timestamps required by their status.
TRACKED_ORDER_CONDITION = f"""status IN {UNSHIPPED_STATUSES}
    OR status = 'shipped' AND shipped_at IS NOT NULL
    OR status = 'delivered' AND shipped_at IS NOT NULL AND delivered_at IS NOT NULL"""


def order_backlog(orders: DataFrame) -> DataFrame:
    """Return unshipped and in-transit order metrics for each day from the first order date to the last.

    Instead of being exploded into a row per open day, an order emits a positive delta when a stage starts
    and a negative delta when it ends. The running sums cover one row per day, so the date range bounds their size.
    """
    stage_timestamps = {
        "created": "created_at",
        "shipped": "shipped_at",
        "delivered": "delivered_at",
    }
    stage_days = (
        unix_date(utc_date(column)).alias(stage)
        for stage, column in stage_timestamps.items()
    )
    aggregations = count("*").alias("orders"), F.sum("total_amount").alias("amount")
    order_totals = materialize(
        orders.filter(TRACKED_ORDER_CONDITION).groupBy(*stage_days).agg(*aggregations)
    )
    start_day, end_day = order_totals.selectExpr(
        "coalesce(min(created), 0)", "coalesce(max(created) + 1, 0)"
    ).first()

    pending = order_totals.selectExpr(
        "*", "created AS since", f"least(shipped, delivered, {end_day}) AS until"
    )
    pending = pending.filter("since < until")
    in_transit = order_totals.selectExpr(
        "*",
        "greatest(created, shipped) AS since",
        f"least(delivered, {end_day}) AS until",
    )
    in_transit = in_transit.filter("shipped IS NOT NULL AND since < until")
    deltas = (
        pending.selectExpr(
            "stack(2, since, orders, amount, 0L, until, -orders, -amount, 0L)"
        )
        .union(
            in_transit.selectExpr(
                "stack(2, since, 0L, 0L, orders, until, 0L, 0L, -orders)"
            )
        )
        .toDF("day", "waiting", "amount", "in_transit")
    )
    daily_deltas = deltas.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )
    running_totals = {
        name: F.sum(or_zero(name)).over(Window.orderBy("day"))
        for name in deltas.columns[1:]
    }
    calendar = orders.sparkSession.range(start_day, end_day).selectExpr(
        "int(id) AS day"
    )
    return (
        calendar.join(daily_deltas, "day", "left")
        .join(_get_oldest_pending_by_day(pending), "day", "left")
        .withColumns(running_totals)
        .select(
            date_from_unix_date("day").alias("day"),
            col("waiting").alias("waiting_orders"),
            col("amount").cast(AMOUNT_TYPE).alias("waiting_amount"),
            expr("day - since AS oldest_waiting_days"),
            col("in_transit").alias("in_transit_orders"),
        )
    )


def _get_oldest_pending_by_day(pending_intervals: DataFrame) -> DataFrame:
    """Return each ``day`` that has pending orders, with the oldest one's creation day as ``since``.

    Orders created on a given day are the oldest from when all earlier orders have shipped until they all have too.
    """
    preceding_window = Window.orderBy("since").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        pending_intervals.groupBy("since")
        .agg(F.max("until").alias("until"))
        .withColumn(
            "oldest_from", greatest("since", F.max("until").over(preceding_window))
        )
        .filter("oldest_from < until")
        .selectExpr("explode(sequence(oldest_from, until - 1)) AS day", "since")
    )
