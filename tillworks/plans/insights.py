"""Additional analyses of sales, customers, reviews and wishlists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import (
    cohorts,
    customers,
    fulfilment,
    hierarchy,
    promos,
    reviews,
    rfm,
    sales,
    stock,
    wishlists,
)
from tillworks.plans import AS_OF
from tillworks.sources.store import Store, open_store


def category_revenue_rollup(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Roll up revenue and order counts for each category, including its descendants."""
    store = open_store(spark, data_dir)
    ancestors = hierarchy.resolve_ancestors(store["categories"])
    return hierarchy.category_revenue_rollup(
        ancestors, store["products"], store["order_items"], store["shop_orders"]
    )


def monthly_category_leaders(
    spark: SparkSession, data_dir: str | Store, top_n: int = 3
) -> DataFrame:
    """Return the top-selling products per category and month, with their previous month's rank."""
    store = open_store(spark, data_dir)
    return sales.monthly_category_leaders(
        store["order_items"], store["shop_orders"], store["products"], top_n
    )


def product_abc_classes(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue: the first 80%, the next 15% and the rest."""
    store = open_store(spark, data_dir)
    return sales.product_abc_classes(
        store["order_items"], store["shop_orders"], store["products"]
    )


def promo_performance(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report revenue, discount cost and invalid redemptions for each promo code."""
    store = open_store(spark, data_dir)
    return promos.promo_performance(
        store["promo_codes"], store["shop_orders"], store["order_items"]
    )


def stock_cover(
    spark: SparkSession, data_dir: str | Store, as_of: date = AS_OF, days: int = 28
) -> DataFrame:
    """Report each product's stock cover and whether pending order requests exceed its stock."""
    store = open_store(spark, data_dir)
    return stock.stock_cover(
        store["products"],
        store["order_items"],
        store["shop_orders"],
        store["order_requests"],
        as_of,
        days,
    )


def delivery_times(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report typical and tail delivery times by city and month."""
    store = open_store(spark, data_dir)
    return customers.delivery_times(store["shop_orders"], store["addresses"])


def order_backlog(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report the daily count, value and maximum age of unshipped orders, along with orders in transit."""
    return fulfilment.order_backlog(open_store(spark, data_dir)["shop_orders"])


def allocate_order_totals(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Allocate each order's total to its line items to the cent, so product revenue sums to total revenue."""
    store = open_store(spark, data_dir)
    return sales.allocate_totals(store["order_items"], store["shop_orders"])


def customer_delivery_address(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Select the delivery address for each customer who has one."""
    store = open_store(spark, data_dir)
    return customers.select_delivery_addresses(store["customers"], store["addresses"])


def customer_profile(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Build behavioural profiles, one row per open account."""
    store = open_store(spark, data_dir)
    return customers.build_customer_profile(
        store["customers"],
        store["shop_orders"],
        store["order_items"],
        store["products"],
        store["reviews"],
        store["wishlists"],
    )


def linked_accounts(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Find accounts that belong to the same person by matching emails and phone numbers."""
    return customers.linked_accounts(open_store(spark, data_dir)["customers"])


def rfm_migration(
    spark: SparkSession,
    data_dir: str | Store,
    since: date = date(2025, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Report customer transitions between RFM segments from ``since`` to ``as_of``."""
    store = open_store(spark, data_dir)
    return rfm.rfm_migration(store["shop_orders"], store["customers"], since, as_of)


def cohort_revenue(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Compute cumulative revenue per registered customer by cohort and month."""
    store = open_store(spark, data_dir)
    return cohorts.cohort_revenue(store["customers"], store["shop_orders"])


def verified_ratings(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Compare product ratings from verified buyers with those from other reviewers."""
    store = open_store(spark, data_dir)
    return reviews.verified_ratings(
        store["reviews"], store["order_items"], store["shop_orders"]
    )


def wishlist_conversion(
    spark: SparkSession, data_dir: str | Store, days: int = 30
) -> DataFrame:
    """Compute each product's wishlist-to-purchase conversion rate within ``days``."""
    store = open_store(spark, data_dir)
    return wishlists.wishlist_conversion(
        store["wishlists"], store["order_items"], store["shop_orders"], days
    )


def wishlist_price_drops(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Find customers to notify about price drops on their wishlisted products."""
    store = open_store(spark, data_dir)
    return wishlists.wishlist_price_drops(
        store["wishlists"],
        store["customers"],
        store["products"],
        store["product_updates"],
        store["order_items"],
        store["shop_orders"],
    )
