"""Promo code usage counters and performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
)

from tillworks.functions.dates import utc_date
from tillworks.functions.money import line_revenue, or_zero, total
from tillworks.operators.sales import filter_sales_orders, sold_lines


def compute_promo_usage(promo_codes: DataFrame, orders: DataFrame) -> DataFrame:
    """Increment each code's ``times_used`` by its order count, and add ``new_uses`` and ``over_limit``."""
    usage_counts = orders.groupBy("promo_id").agg(count("*").alias("new_uses"))
    return (
        promo_codes.join(usage_counts, "promo_id", "left")
        .withColumn("new_uses", or_zero("new_uses"))
        .withColumn("times_used", expr("times_used + new_uses"))
        .withColumn("over_limit", expr("(times_used > max_uses) IS TRUE"))
    )


def promo_performance(
    promo_codes: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Report each code's sales orders, buyers, first-time buyers, revenue and uses outside its validity period."""
    promo_orders = filter_sales_orders(orders).filter("promo_id IS NOT NULL")
    in_validity_period = utc_date("created_at").between(
        col("valid_from"), col("valid_until")
    )
    usage_metrics = (
        promo_orders.join(promo_codes, "promo_id")
        .groupBy("promo_id")
        .agg(
            count("*").alias("orders_count"),
            count_distinct("customer_id").alias("buyers"),
            total("total_amount").alias("net_revenue"),
            count_if(~in_validity_period).alias("outside_dates"),
        )
    )
    first_order_counts = (
        filter_sales_orders(orders)
        .groupBy("customer_id")
        .agg(min_by("promo_id", struct("created_at", "order_id")).alias("promo_id"))
        .groupBy("promo_id")
        .agg(count("*").alias("first_orders"))
    )
    gross_revenue = (
        sold_lines(order_items, promo_orders, "promo_id")
        .groupBy("promo_id")
        .agg(total(line_revenue()).alias("gross_revenue"))
    )
    report = promo_codes
    for metrics in (usage_metrics, first_order_counts, gross_revenue):
        report = report.join(metrics, "promo_id", "left")
    metric_columns = (
        "orders_count",
        "buyers",
        "first_orders",
        "gross_revenue",
        "net_revenue",
        "outside_dates",
    )
    return report.select("promo_id", "code", *map(or_zero, metric_columns))
