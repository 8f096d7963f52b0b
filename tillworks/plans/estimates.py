"""Cheaper, approximate reports for frequent refreshes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import cohorts, rfm, sketches
from tillworks.plans import AS_OF
from tillworks.sources.store import Store, open_store


def approx_cohort_retention(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Estimate cohort retention using approximate distinct buyer counts."""
    store = open_store(spark, data_dir)
    return cohorts.estimate_cohort_retention(store["customers"], store["shop_orders"])


def approx_rfm_scores(
    spark: SparkSession, data_dir: str | Store, as_of: date = AS_OF
) -> DataFrame:
    """Estimate recency, frequency and monetary (RFM) scores using approximate quintile boundaries."""
    return rfm.estimate_rfm_scores(open_store(spark, data_dir)["shop_orders"], as_of)


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str | Store
) -> DataFrame:
    """Estimate order value quantiles per month and overall."""
    return sketches.estimate_order_value_quantiles(
        open_store(spark, data_dir)["shop_orders"]
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Estimate rolling weekly, monthly and all-time distinct buyer counts for each trading day."""
    return sketches.estimate_rolling_buyers(open_store(spark, data_dir)["shop_orders"])
