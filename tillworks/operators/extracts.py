"""Data extracts for downstream use: a denormalized sales table and a customer sample with related rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillworks.functions.dates import utc_month
from tillworks.functions.draws import DeterministicSampler
from tillworks.functions.money import AMOUNT_TYPE, line_revenue, or_zero
from tillworks.operators.hierarchy import resolve_ancestors, build_category_tree
from tillworks.operators.rows import Tables
from tillworks.operators.sales import filter_sales_orders
from tillworks.sources.scratch import materialize


def denormalize_sales_lines(tables: Tables, orders: DataFrame) -> DataFrame:
    """Join the lines of ``orders`` that count as sales to their dimensions. Unmatched lookups yield nulls."""
    order_headers = (
        filter_sales_orders(orders)
        .join(
            tables["promo_codes"].selectExpr("promo_id", "code AS promo_code"),
            "promo_id",
            "left",
        )
        .join(tables["addresses"].select("address_id", "city"), "address_id", "left")
        .select(
            "order_id",
            utc_month("created_at").alias("order_month"),
            "customer_id",
            "city",
            "promo_code",
        )
    )
    products = tables["products"].selectExpr(
        "product_id", "name AS product_name", "brand_id", "category_id"
    )
    paths = build_category_tree(resolve_ancestors(tables["categories"])).selectExpr(
        "category_id", "full_path AS category_path"
    )
    # Join brands and category paths last so that earlier shuffles carry ids instead of strings.
    return (
        tables["order_items"]
        .join(order_headers, "order_id")
        .join(products, "product_id", "left")
        .join(
            tables["brands"].selectExpr("brand_id", "name AS brand"), "brand_id", "left"
        )
        .join(paths, "category_id", "left")
        .select(
            "item_id",
            "order_id",
            "order_month",
            "customer_id",
            "product_id",
            "product_name",
            "brand",
            "category_path",
            "city",
            "promo_code",
            "quantity",
            line_revenue().cast(AMOUNT_TYPE).alias("line_revenue"),
        )
    )


def sample_customers(
    tables: Tables, fraction: float, seed: int
) -> dict[str, DataFrame]:
    """Return a deterministic sample of customers with all their addresses, orders and order lines."""
    is_sampled = DeterministicSampler(seed, "customer_id").chance("sample", fraction)
    customers = tables["customers"].filter(is_sampled)

    def filter_to_sample(name: str) -> DataFrame:
        # The sampling predicate filters rows during the scan. The semi join only drops rows of unknown customers.
        return (
            tables[name]
            .filter(is_sampled)
            .join(customers, "customer_id", "left_semi")
            .select(*tables[name].columns)
        )

    orders = materialize(filter_to_sample("shop_orders"))
    lines = (
        tables["order_items"]
        .join(orders, "order_id", "left_semi")
        .select(*tables["order_items"].columns)
    )
    return {
        "customers": customers,
        "addresses": filter_to_sample("addresses"),
        "shop_orders": orders,
        "order_items": lines,
    }


def count_rows_per_customer(tables: Tables) -> DataFrame:
    """Count the addresses, orders and order lines per customer."""
    address_counts = (
        tables["addresses"]
        .groupBy("customer_id")
        .agg(count("*").alias("address_count"))
    )
    order_counts = (
        tables["shop_orders"]
        .join(tables["order_items"].groupBy("order_id").count(), "order_id", "left")
        .groupBy("customer_id")
        .agg(count("*").alias("orders_count"), F.sum("count").alias("line_count"))
    )
    return (
        tables["customers"]
        .join(address_counts, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .select(
            "customer_id",
            *map(or_zero, ("address_count", "orders_count", "line_count"))
        )
    )
