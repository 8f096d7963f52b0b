"""Monthly cohort analysis of customers, grouped by registration month.

Window functions here run over one row per cohort and month, so the number of months bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)
from pyspark.sql.group import GroupedData

from tillworks.functions.dates import calendar_months_between, utc_month
from tillworks.functions.money import percent, ratio, total
from tillworks.operators.sales import filter_sales_orders
from tillworks.operators.sketches import distinct_sketch


def _assign_cohorts(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", utc_month("registered_at").alias("cohort_month")
    )


def _group_by_cohort_age(activity: DataFrame, customers: DataFrame) -> GroupedData:
    """Group rows with a ``customer_id`` and a ``month`` by cohort and months since registration."""
    return activity.join(_assign_cohorts(customers), "customer_id").groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    )


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the percentage of each cohort that ordered in each month, regardless of order status.

    A cohort includes only customers who have ordered at some point. Their first order may come after
    the registration month, so month 0 can be below 100%.
    """
    active_months = (
        orders.groupBy("customer_id")
        .agg(collect_set(utc_month("created_at")).alias("months"))
        .select(
            "customer_id",
            array_min("months").alias("first_month"),
            explode("months").alias("month"),
        )
    )
    return (
        _group_by_cohort_age(active_months, customers)
        .agg(
            count("*").alias("active"),
            expr("count_if(month = first_month) AS first_time"),
        )
        .withColumn(
            "cohort_size", F.sum("first_time").over(Window.partitionBy("cohort_month"))
        )
        .select(
            "cohort_month",
            "cohort_size",
            "months_since",
            "active",
            percent(col("active"), col("cohort_size"), 1, digits=4).alias(
                "retention_pct"
            ),
        )
        .orderBy("cohort_month", "months_since")
    )


def estimate_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Approximate ``compute_cohort_retention`` with one HyperLogLog sketch per cohort and month.

    Cohort size is estimated from the union of the cohort's monthly sketches.
    """
    cohort_sketch = hll_union_agg("buyers").over(Window.partitionBy("cohort_month"))
    retention = percent(least("active", "cohort_size"), col("cohort_size"), 1, digits=4)
    return (
        _group_by_cohort_age(
            orders.select("customer_id", utc_month("created_at").alias("month")),
            customers,
        )
        .agg(distinct_sketch("customer_id").alias("buyers"))
        .select(
            "cohort_month",
            "months_since",
            hll_sketch_estimate(cohort_sketch).alias("cohort_size"),
            hll_sketch_estimate("buyers").alias("active"),
        )
        .withColumn("retention_pct", retention)
    )


def cohort_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue, cumulative revenue and cumulative revenue per registered customer."""
    monthly_spend = (
        filter_sales_orders(orders)
        .groupBy("customer_id", utc_month("created_at").alias("month"))
        .agg(total("total_amount").alias("revenue"))
    )
    cohort_sizes = (
        _assign_cohorts(customers)
        .groupBy("cohort_month")
        .agg(count("*").alias("registered"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        _group_by_cohort_age(monthly_spend, customers)
        .agg(total("revenue").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "registered",
            "revenue",
            cumulative_revenue.alias("cumulative_revenue"),
        )
        .withColumn(
            "revenue_per_customer",
            ratio(col("cumulative_revenue"), col("registered"), 2),
        )
    )
