"""Market basket analyses."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets
from tillworks.sources.store import Store, open_store


def product_companions(
    spark: SparkSession, data_dir: str | Store, min_orders: int = 2, limit: int = 5
) -> DataFrame:
    """Return "frequently bought together" recommendations for each product."""
    return baskets.find_copurchased_products(
        open_store(spark, data_dir)["order_items"], min_orders, limit
    )


def copurchase_groups(
    spark: SparkSession,
    data_dir: str | Store,
    min_orders: int = 2,
    threshold_denominator: int = 10,
) -> DataFrame:
    """Group products into connected components of strong co-purchase links."""
    return baskets.copurchase_groups(
        open_store(spark, data_dir)["order_items"], min_orders, threshold_denominator
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str | Store, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return baskets.find_frequent_itemsets(
        open_store(spark, data_dir)["order_items"], min_orders, max_size
    )


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str | Store, threshold_denominator: int = 20_000
) -> DataFrame:
    """Find heavy-hitter product pairs without counting the long tail."""
    return baskets.find_heavy_hitter_pairs(
        open_store(spark, data_dir)["order_items"], threshold_denominator
    )


def similar_products(
    spark: SparkSession,
    data_dir: str | Store,
    min_buyers: int = 5,
    threshold_denominator: int = 5,
) -> DataFrame:
    """Find product pairs with similar sets of buyers."""
    store = open_store(spark, data_dir)
    return baskets.similar_products(
        store["order_items"], store["shop_orders"], min_buyers, threshold_denominator
    )
