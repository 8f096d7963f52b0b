"""RFM (recency, frequency, monetary) customer scoring and segmentation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    isnull,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from tillworks.functions.dates import before, utc_date
from tillworks.functions.text import first_matching_label, full_name
from tillworks.operators import windows
from tillworks.operators.customers import compute_order_totals
from tillworks.operators.sales import filter_sales_orders
from tillworks.sources.scratch import materialize

NUM_SCORE_BUCKETS = 5

# Segment conditions on the recency and frequency scores. Unmatched customers default to "Average".
SEGMENT_RULES = {
    "VIP": "{r} >= 4 AND {f} >= 4",
    "Promising newcomer": "{r} >= 4 AND {f} <= 2",
    "Lapsing loyal": "{r} <= 2 AND {f} >= 4",
    "Lost": "{r} <= 2 AND {f} <= 2",
}


def compute_rfm_values(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate sales orders per customer into days since the last order, order count and total spend."""
    return compute_order_totals(filter_sales_orders(orders)).select(
        "customer_id",
        datediff(lit(as_of), utc_date("last_order_at")).alias("recency_days"),
        col("orders_count").alias("frequency"),
        col("total_spent").alias("monetary"),
    )


def _assign_segment(recency: str, frequency: str) -> Column:
    conditions = {
        name: F.expr(rule.format(r=recency, f=frequency))
        for name, rule in SEGMENT_RULES.items()
    }
    return first_matching_label(conditions, "Average")


def _score_quintiles(buyers: DataFrame, **metrics: Column) -> DataFrame:
    """Assign a quintile score from 1 to 5 per metric, breaking ties by customer ID. Nulls are not scored."""
    wide_df = buyers.select(
        "customer_id", *(metric.alias(name) for name, metric in metrics.items())
    )
    long_df = (
        materialize(wide_df)
        .unpivot("customer_id", list(metrics), "merit", "value")
        .filter("value IS NOT NULL")
    )
    ranked = windows.over(
        long_df,
        by=["merit"],
        order=["value"],
        tiebreak="customer_id",
        position=windows.row_number(),
        size=windows.group_size(),
    )
    return (
        ranked.withColumn(
            "score", windows.tile(col("position"), col("size"), NUM_SCORE_BUCKETS)
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.expr(f"max(score) FILTER (WHERE merit = '{name}') AS {name}")
                for name in metrics
            )
        )
    )


def rfm_segments(orders: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's RFM scores (5 is best), total score and segment."""
    scores = _score_quintiles(
        compute_rfm_values(orders, as_of),
        r=-col("recency_days"),
        f=col("frequency"),
        m=col("monetary"),
    )
    return (
        scores.join(customers, "customer_id")
        .select(
            "customer_id",
            full_name().alias("customer"),
            "r",
            "f",
            "m",
            F.expr("r + f + m AS total"),
            _assign_segment("r", "f").alias("segment"),
        )
        .orderBy(desc("total"), "customer_id")
    )


def rfm_migration(
    orders: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers per segment transition between two dates. New buyers start in segment ``"None"``."""
    aggregations = {}
    for suffix, cutoff in (("then", start_date), ("now", end_date)):
        is_before_cutoff = before("created_at", cutoff)
        aggregations[f"r_{suffix}"] = F.max(
            when(is_before_cutoff, unix_date(utc_date("created_at")))
        )
        aggregations[f"f_{suffix}"] = F.sum(when(is_before_cutoff, 1))
    buyers = (
        filter_sales_orders(orders)
        .filter(before("created_at", end_date))
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    segment_from = when(isnull("r_then"), "None").otherwise(
        _assign_segment("r_then", "f_then")
    )
    return (
        _score_quintiles(buyers, **{name: col(name) for name in aggregations})
        .join(customers, "customer_id", "left_semi")
        .groupBy(
            segment_from.alias("segment_from"),
            _assign_segment("r_now", "f_now").alias("segment_to"),
        )
        .agg(count("*").alias("customer_count"))
    )


def estimate_rfm_scores(
    orders: DataFrame, as_of: date, accuracy: int = 2_000
) -> DataFrame:
    """Score customers using approximate quintile boundaries, which avoids a sort and gives ties the same score.

    Each boundary has a relative rank error of at most ``1 / accuracy``.
    """
    rfm_values = materialize(compute_rfm_values(orders, as_of))
    metrics = {"r": -col("recency_days"), "f": col("frequency"), "m": col("monetary")}
    quantiles = [bucket / NUM_SCORE_BUCKETS for bucket in range(1, NUM_SCORE_BUCKETS)]
    boundaries = rfm_values.agg(
        *(percentile_approx(metric, quantiles, accuracy) for metric in metrics.values())
    ).first()
    return rfm_values.withColumns(
        {
            name: sum(
                (
                    (metric > boundary).cast("int")
                    for boundary in metric_boundaries or ()
                ),
                lit(1),
            )
            for (name, metric), metric_boundaries in zip(metrics.items(), boundaries)
        }
    )
