"""Stock levels."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tillworks.functions.dates import in_date_range
from tillworks.functions.money import or_zero, ratio
from tillworks.operators.requests import deduplicate_requests, explode_request_lines
from tillworks.operators.sales import sold_lines


def sum_units_per_product(lines: DataFrame, output_column: str) -> DataFrame:
    """Sum positive quantities per product. Returns and zero-quantity lines do not affect stock."""
    return (
        lines.filter("quantity > 0")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias(output_column))
    )


def compute_stock_movements(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's stock before and after deducting the ordered quantities.

    Products with insufficient stock are flagged ``is_short`` and their stock is left unchanged.
    """
    remaining_qty = expr("if(is_short, stock_qty, stock_qty - ordered_qty)").cast(
        products.schema["stock_qty"].dataType
    )
    return (
        products.join(sum_units_per_product(lines, "ordered_qty"), "product_id", "left")
        .withColumn("ordered_qty", or_zero("ordered_qty"))
        .withColumn("is_short", expr("ordered_qty > greatest(stock_qty, 0)"))
        .withColumn("stock_after", remaining_qty)
        .selectExpr(
            "product_id",
            "stock_qty AS stock_before",
            "ordered_qty",
            "stock_after",
            "is_short",
        )
    )


def stock_after(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the new ``stock_qty`` for products whose stock changes in ``compute_stock_movements``."""
    changed = compute_stock_movements(products, lines).filter(
        "stock_after != stock_before"
    )
    return changed.selectExpr("product_id", "stock_after AS stock_qty")


def stock_cover(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    requests: DataFrame,
    as_of: date,
    days: int = 28,
) -> DataFrame:
    """Compute days of cover for each active product from its sales rate over the ``days`` days before ``as_of``.

    ``shortfall`` is the number of units by which pending requests exceed the stock on hand.
    """
    units_column = f"units_{days}d"
    recent_orders = orders.filter(
        in_date_range("created_at", as_of - timedelta(days), as_of - timedelta(1))
    )
    well_formed_requests = requests.filter(
        "array_size(product_ids) = array_size(quantities)"
    )
    pending_lines = explode_request_lines(
        deduplicate_requests(well_formed_requests, "product_ids", "quantities")
    )
    on_hand = expr("greatest(stock_qty, 0L)")
    return (
        products.filter("is_active")
        .join(
            sum_units_per_product(sold_lines(order_items, recent_orders), units_column),
            "product_id",
            "left",
        )
        .join(
            sum_units_per_product(pending_lines, "requested_qty"), "product_id", "left"
        )
        .select(
            "product_id",
            "stock_qty",
            or_zero(units_column),
            ratio(on_hand * days, col(units_column), 1).alias("days_of_cover"),
            or_zero("requested_qty"),
            greatest(col("requested_qty") - on_hand, lit(0)).alias("shortfall"),
        )
    )
