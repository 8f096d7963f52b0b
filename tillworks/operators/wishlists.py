"""Wishlist validation, conversion rates and price drop detection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    unix_micros,
)

from tillworks.functions.dates import SECONDS_PER_DAY
from tillworks.functions.money import percent
from tillworks.operators.customers import filter_open_accounts
from tillworks.operators.prices import filter_price_updates
from tillworks.operators.reviews import with_rejection_reason
from tillworks.operators.sales import sold_lines
from tillworks.sources.schema import WISHLISTS
from tillworks.sources.scratch import materialize

WISHLIST_KEY = list(WISHLISTS.key)


def fill_missing_added_at(wishlist_items: DataFrame, load_time: datetime) -> DataFrame:
    """Default ``added_at`` to ``load_time``, since upstream sources may omit it."""
    return wishlist_items.withColumn("added_at", coalesce("added_at", lit(load_time)))


def validate_wishlist_items(
    wishlist_items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Fill missing timestamps, deduplicate, and add a rejection ``reason`` (null for valid rows)."""
    return with_rejection_reason(
        fill_missing_added_at(wishlist_items, load_time).distinct(), products, customers
    )


def wishlist_conversion(
    wishlists: DataFrame, order_items: DataFrame, orders: DataFrame, days: int = 30
) -> DataFrame:
    """Count the customers who wishlisted each product and those who then bought it within ``days``."""
    window_micros = days * SECONDS_PER_DAY * 1_000_000
    first_added_df = (
        wishlists.filter("added_at IS NOT NULL")
        .groupBy(*WISHLIST_KEY)
        .agg(expr("unix_micros(min(added_at)) AS saved"))
    )
    # A conversion window covers the end of one tumbling window of the same length and the start of the next,
    # so only the first and last purchase per tumbling window matter, however many purchases a key has.
    purchases_df = (
        sold_lines(
            order_items,
            orders,
            "customer_id",
            unix_micros("created_at").alias("bought"),
        )
        .groupBy(
            *WISHLIST_KEY, expr(f"bought - pmod(bought, {window_micros}) AS period")
        )
        .agg(F.min("bought").alias("earliest"), F.max("bought").alias("latest"))
    )
    is_in_window = expr(
        f"earliest - saved BETWEEN 0 AND {window_micros - 1} OR latest - saved BETWEEN 0 AND {window_micros - 1}"
    )
    return (
        first_added_df.join(purchases_df, WISHLIST_KEY, "left")
        .groupBy(*WISHLIST_KEY)
        .agg(bool_or(is_in_window).alias("in_time"))
        .groupBy("product_id")
        .agg(count("*").alias("wishes"), count_if("in_time").alias("converted"))
        .withColumn(
            "conversion_pct", percent(col("converted"), col("wishes"), 1, digits=4)
        )
    )


def wishlist_price_drops(
    wishlists: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    updates: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Find price drops on active products that open accounts have wishlisted but never purchased."""
    price_drops_df = (
        filter_price_updates(updates)
        .groupBy("product_id")
        .agg(max_by("new_price", "update_id").alias("new_price"))
        .join(
            products.filter("is_active").selectExpr("product_id", "price AS old_price"),
            "product_id",
        )
        .filter("new_price < old_price")
    )
    purchased_df = (
        sold_lines(order_items, orders, "customer_id").select(*WISHLIST_KEY).distinct()
    )
    drop_pct = percent(expr("old_price - new_price"), col("old_price"), 1, digits=4)
    return (
        wishlists.select(*WISHLIST_KEY)
        .distinct()
        .join(purchased_df, WISHLIST_KEY, "left_anti")
        .join(materialize(price_drops_df), "product_id")
        .join(filter_open_accounts(customers), "customer_id")
        .select(
            *WISHLIST_KEY, "email", "old_price", "new_price", drop_pct.alias("drop_pct")
        )
    )
