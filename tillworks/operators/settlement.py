"""Order settlement: totals from order lines and promo codes, payments and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, make_dt_interval, when

from tillworks.functions.draws import DeterministicSampler
from tillworks.functions.money import apply_discount, line_revenue, total
from tillworks.functions.text import first_matching_label
from tillworks.sources.schema import PAYMENT_METHODS

# Statuses of paid orders, and the range of delays between order creation and payment.
PAID_STATUSES = ("confirmed", "processing", "shipped", "delivered")
PAYMENT_DELAY_MINUTES = (5, 124)


def _sum_lines_per_order(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy("order_id").agg(
        total(line_revenue()).alias("gross_amount")
    )


def with_gross_amounts(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add ``gross_amount``: the sum of an order's lines, or its stored total if it has none."""
    with_gross = orders.join(_sum_lines_per_order(order_items), "order_id", "left")
    return with_gross.withColumn(
        "gross_amount", coalesce("gross_amount", "total_amount")
    )


def apply_discounts(orders: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Set ``total_amount`` to ``gross_amount`` minus the promo discount, ignoring validity dates and usage limits."""
    return (
        orders.join(promo_codes.select("promo_id", "discount_pct"), "promo_id", "left")
        .withColumn(
            "total_amount", apply_discount(col("gross_amount"), col("discount_pct"))
        )
        .select(*orders.columns)
    )


def compute_settlement_amounts(
    orders: DataFrame, order_items: DataFrame, promo_codes: DataFrame
) -> DataFrame:
    """The orders with ``gross_amount`` and the discounted ``total_amount``, both as ``decimal(38,2)``."""
    return apply_discounts(with_gross_amounts(orders, order_items), promo_codes)


def with_payments(orders: DataFrame, seed: int) -> DataFrame:
    """Add one payment per order, reusing the order ID. Method and delay are sampled deterministically from ``seed``."""
    sampler = DeterministicSampler(seed, "order_id")
    is_paid = col("status").isin(*PAID_STATUSES)
    delay = make_dt_interval(
        mins=sampler.integer("payment delay", *PAYMENT_DELAY_MINUTES).cast("int")
    )
    return orders.withColumns(
        {
            "payment_id": col("order_id"),
            "payment_status": first_matching_label({"completed": is_paid}, "pending"),
            "method": sampler.choice("payment method", PAYMENT_METHODS),
            "paid_at": when(is_paid, col("created_at") + delay),
        }
    )


def extract_payments(orders_with_payments: DataFrame) -> DataFrame:
    """Select the payments table's columns from the output of ``with_payments``."""
    return orders_with_payments.selectExpr(
        "payment_id",
        "order_id",
        "method",
        "payment_status AS status",
        "paid_at",
        "total_amount AS amount",
    )


def reconcile_order_totals(
    orders: DataFrame, order_items: DataFrame, promo_codes: DataFrame
) -> DataFrame:
    """Return orders whose stored total differs from ``compute_settlement_amounts``, with the likely cause.

    Orders without lines are excluded.
    """
    with_gross = orders.withColumn("stored_total", col("total_amount")).join(
        _sum_lines_per_order(order_items), "order_id"
    )
    mismatch_conditions = {
        "never_totalled": expr("stored_total = 0"),
        "discount_missed": expr("stored_total = gross_amount"),
        "above": expr("stored_total > total_amount"),
    }
    return (
        apply_discounts(with_gross, promo_codes)
        .filter("stored_total != total_amount")
        .select(
            "order_id",
            "stored_total",
            col("total_amount").alias("expected_total"),
            expr("stored_total - total_amount AS difference"),
            first_matching_label(mismatch_conditions, "below").alias("kind"),
        )
    )
