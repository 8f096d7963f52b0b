"""Cancel orders in bulk, with the same result as processing the requests sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from tillworks.functions.text import first_matching_label
from tillworks.operators.stock import sum_units_per_product
from tillworks.sources.scratch import materialize

# The statuses of an order that has not left the warehouse.
UNSHIPPED_STATUSES = ("new", "confirmed", "processing")

OUTCOMES_DDL = "cancellation_id bigint, order_id bigint, outcome string"


def get_referenced_orders(cancellations: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each referenced order's status and promo id, with its lowest cancellation id as ``first_id``."""
    first_cancellations = cancellations.groupBy("order_id").agg(
        F.min("cancellation_id").alias("first_id")
    )
    return materialize(
        orders.select("order_id", "status", "promo_id").join(
            first_cancellations, "order_id"
        )
    )


def evaluate_cancellations(
    cancellations: DataFrame, referenced_orders: DataFrame
) -> DataFrame:
    """Deduplicate cancellations and assign each an ``outcome``, using the output of ``get_referenced_orders``.

    If several cancellations target the same unshipped order, the one with the lowest id succeeds.
    """
    deduplicated = cancellations.distinct()
    outcome_conditions = {
        "unknown_order": isnull("first_id"),
        "not_cancellable": ~col("status").isin("cancelled", *UNSHIPPED_STATUSES),
        "already_cancelled": expr("status = 'cancelled' OR cancellation_id > first_id"),
    }
    outcome = first_matching_label(outcome_conditions, "cancelled").alias("outcome")
    return deduplicated.join(referenced_orders, "order_id", "left").select(
        *deduplicated.columns, outcome
    )


def compute_restored_stock(
    cancelled_orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each affected product's stock level before and after restoring the cancelled units."""
    restored_units = sum_units_per_product(
        order_items.join(cancelled_orders, "order_id", "left_semi"), "units"
    )
    return products.join(restored_units, "product_id").selectExpr(
        "'products' AS table_name",
        "product_id AS row_id",
        "bigint(stock_qty) AS old_value",
        "stock_qty + units AS new_value",
    )


def compute_restored_promo_uses(
    cancelled_orders: DataFrame, promo_codes: DataFrame
) -> DataFrame:
    """Return the old and new usage count of each promo code used by the cancelled orders.

    Codes without a discount are skipped because their uses were never counted.
    """
    used_promos = promo_codes.filter("discount_pct > 0").join(
        cancelled_orders.groupBy("promo_id").count(), "promo_id"
    )
    return used_promos.selectExpr(
        "'promo_codes' AS table_name",
        "promo_id AS row_id",
        "bigint(times_used) AS old_value",
        "greatest(times_used - count, 0) AS new_value",
    )
