"""Customer metrics: lifetime totals, order histories, profiles and delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    length,
    lit,
    regexp_replace,
    when,
)

from tillworks.functions.dates import utc_date, utc_month
from tillworks.functions.money import AMOUNT_TYPE, line_revenue, or_zero, total
from tillworks.functions.text import normalize_text, full_name
from tillworks.operators import windows
from tillworks.operators.components import find_connected_components
from tillworks.operators.sales import filter_sales_orders, sold_lines
from tillworks.sources.schema import REVIEWS
from tillworks.sources.scratch import materialize

# Shorter numbers are extensions or placeholders, which unrelated customers can share.
MIN_PHONE_DIGITS = 7


def filter_open_accounts(customers: DataFrame) -> DataFrame:
    """Return customers who have not closed their account."""
    return customers.filter("NOT is_deleted")


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Compute the order count, total spend and latest order time for each customer in ``orders``."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("orders_count"),
        total("total_amount").alias("total_spent"),
        F.max("created_at").alias("last_order_at"),
    )


def merge_order_totals(existing_totals: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Incrementally update the stored output of ``compute_order_totals`` with new orders."""
    return (
        existing_totals.unionByName(compute_order_totals(new_orders))
        .groupBy("customer_id")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            total("total_spent").alias("total_spent"),
            F.max("last_order_at").alias("last_order_at"),
        )
    )


def with_order_totals(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Join the output of ``compute_order_totals`` to accounts, with zeros for those that have no orders."""
    return accounts.join(totals, "customer_id", "left").select(
        *accounts.columns,
        or_zero("orders_count"),
        or_zero("total_spent"),
        "last_order_at"
    )


def compute_customer_stats(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute lifetime metrics for every open account, regardless of order status."""
    accounts = filter_open_accounts(customers).select(
        "customer_id", full_name().alias("full_name"), "email"
    )
    return with_order_totals(accounts, compute_order_totals(orders))


def compute_customer_running_totals(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each sales order's sequence number, running total and change from the previous order, per customer.

    Orders with the same timestamp share one running total, which includes all of them.
    """
    history = windows.over(
        filter_sales_orders(orders).select(
            "order_id", "customer_id", "total_amount", "created_at"
        ),
        by=["customer_id"],
        order=["created_at"],
        tiebreak="order_id",
        order_num=windows.row_number(),
        running_total=windows.running_sum_with_ties("total_amount"),
        previous_amount=windows.previous("total_amount"),
    )
    return (
        history.join(
            customers.select("customer_id", "first_name", "last_name"), "customer_id"
        )
        .orderBy("last_name", "order_num", "order_id")
        .select(
            "order_id",
            "customer_id",
            full_name().alias("customer"),
            "order_num",
            "total_amount",
            col("running_total").cast(AMOUNT_TYPE),
            expr("total_amount - previous_amount AS diff_vs_prev"),
        )
    )


def build_customer_profile(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    wishlists: DataFrame,
) -> DataFrame:
    """Build one row per open account: spend, longest gap between orders, top category, review and wishlist counts."""
    # Pre-aggregate to one row per customer and day or category, which bounds the partition size of both windows.
    daily_totals = (
        filter_sales_orders(orders)
        .groupBy("customer_id", utc_date("created_at").alias("day"))
        .agg(count("*").alias("orders"), total("total_amount").alias("spent"))
    )
    spend_by_category = (
        sold_lines(
            order_items.join(
                products.select("product_id", "category_id"), "product_id"
            ),
            orders,
            "customer_id",
        )
        .groupBy("customer_id", "category_id")
        .agg(total(line_revenue()).alias("spent"))
    )
    order_stats = (
        daily_totals.withColumn(
            "gap",
            datediff(
                "day", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("orders_count"),
            total("spent").alias("total_spent"),
            expr(
                "if(sum(orders) > 1, coalesce(max(gap), 0), NULL) AS longest_gap_days"
            ),
        )
    )
    top_category = windows.top_per_group(
        spend_by_category, ["customer_id"], [desc("spent"), "category_id"], 1
    )
    valid_reviews = reviews.filter(REVIEWS.checks["rating"])
    review_counts = valid_reviews.groupBy("customer_id").agg(
        count_distinct("product_id").alias("products_reviewed")
    )
    wishlist_counts = wishlists.groupBy("customer_id").agg(
        count_distinct("product_id").alias("products_wished")
    )

    profile = filter_open_accounts(customers)
    for metrics in (order_stats, top_category, review_counts, wishlist_counts):
        profile = profile.join(metrics, "customer_id", "left")
    return profile.select(
        "customer_id",
        or_zero("orders_count"),
        or_zero("total_spent"),
        "longest_gap_days",
        col("category_id").alias("top_category_id"),
        or_zero("products_reviewed"),
        or_zero("products_wished"),
    )


def select_delivery_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Select one address per customer who has any: the oldest default, falling back to the oldest overall."""
    return (
        addresses.groupBy("customer_id")
        .agg(
            expr(
                "min(struct(NOT is_default AS is_spare, address_id, city, postal_code)) AS chosen"
            ),
            count("*").alias("address_count"),
            count_if("is_default").alias("default_count"),
        )
        .join(customers, "customer_id", "left_semi")
        .select("customer_id", "chosen.*", "address_count", "default_count")
        .drop("is_spare")
    )


def delivery_times(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of seconds from order to delivery, per city and month.

    Both use the nearest-rank method, without interpolation. They are selected by row number because
    Spark's exact percentile would hold all of a city's durations in memory.
    """
    durations = (
        orders.filter("status = 'delivered' AND delivered_at >= created_at")
        .join(
            addresses.select("address_id", normalize_text("city").alias("city")),
            "address_id",
        )
        .select(
            "order_id",
            "city",
            utc_month("created_at").alias("month"),
            expr(
                "(unix_micros(delivered_at) - unix_micros(created_at)) DIV 1000000 AS seconds"
            ),
        )
    )
    ranked = windows.over(
        materialize(durations),
        by=["city", "month"],
        order=["seconds"],
        tiebreak="order_id",
        position=windows.row_number(),
        size=windows.group_size(),
    )
    return ranked.groupBy("city", "month").agg(
        count("*").alias("orders_count"),
        expr("min(seconds) FILTER (WHERE 2 * position >= size) AS median_seconds"),
        expr("min(seconds) FILTER (WHERE 10 * position >= 9 * size) AS p90_seconds"),
    )


def linked_accounts(customers: DataFrame) -> DataFrame:
    """Resolve identities by grouping accounts transitively linked by a shared email or phone number.

    ``person_id`` is the lowest customer id in the group and ``accounts`` is its size. Matching ignores
    email case and phone number punctuation.
    """
    email = normalize_text("email")
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    contact_keys = array(
        when(email != "", concat(lit("mailto:"), email)),
        when(
            length(phone_digits) >= MIN_PHONE_DIGITS, concat(lit("tel:"), phone_digits)
        ),
    )
    contacts = customers.select(
        "customer_id", explode(contact_keys).alias("contact")
    ).filter("contact IS NOT NULL")
    shared_contacts = materialize(
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Link accounts sharing a contact to the lowest id among them, which connects them all with one edge each.
    edges = contacts.join(shared_contacts, "contact").select(
        "customer_id", "first_holder"
    )
    components = find_connected_components(edges).withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(components, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS person_id",
        "coalesce(size, 1) AS accounts",
    )
