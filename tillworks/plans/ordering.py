"""Order processing jobs, from checkout request validation to settlement.

Each job that modifies tables records its processed rows in a tracking table, committed together
with its other changes. This makes reruns and overlapping input batches idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, min_by

from tillworks.operators import (
    cancellations,
    checkout,
    prices,
    promos,
    requests,
    settlement,
    stock,
)
from tillworks.operators.rows import exclude_existing_keys, unseen, get_unseen_or_none
from tillworks.plans import SEED
from tillworks.plans.products import get_pending_edits
from tillworks.sources.schema import DECLARED_TABLES
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Change, Store, open_store


def validate_requests(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Validate each checkout request independently and report its errors."""
    store = open_store(spark, data_dir)
    return requests.validate_requests(
        store["order_requests"],
        store["customers"],
        store["addresses"],
        store["products"],
    )


def resolve_promos(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Check whether each request's promo code is valid on the request date."""
    store = open_store(spark, data_dir)
    return requests.resolve_promos(store["order_requests"], store["promo_codes"])


def price_requests(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Price the line items of each valid request without reserving anything."""
    store = open_store(spark, data_dir)
    return requests.quote_requests(
        store["order_requests"], store["products"], store["promo_codes"]
    )


def assign_line_ids(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Assign sequential IDs to all requested line items, starting after the highest existing item ID."""
    store = open_store(spark, data_dir)
    return requests.number_lines(
        store["order_requests"], after=store.highest_id("order_items")
    )


def lost_sales(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Compute each product's sales lost to stock shortages if orders were placed now, to prioritize restocking."""
    store = open_store(spark, data_dir)
    context = checkout.CheckoutContext(
        store["customers"], store["addresses"], store["products"], store["promo_codes"]
    )
    return checkout.compute_lost_sales(
        checkout.evaluate_requests(
            _get_unprocessed_requests(store, store["order_requests"]), context
        )
    )


def _get_unprocessed_requests(store: Store, incoming: DataFrame) -> DataFrame:
    return unseen(incoming, _read_request_outcomes(store), "request_id")


def _read_request_outcomes(store: Store) -> DataFrame:
    return store.get("request_outcomes", checkout.OUTCOMES_DDL)


def _read_feed_table(store: Store, name: str, path: str | None) -> DataFrame:
    """Read the named table from the Parquet ``path`` if given, otherwise from the store."""
    return (
        store.spark.read.schema(DECLARED_TABLES[name].ddl).parquet(path)
        if path
        else store[name]
    )


def order_placement(
    store: Store, incoming: DataFrame, updates: DataFrame | None = None
) -> Change:
    """Build the change that places orders for the unprocessed requests in ``incoming``.

    If ``updates`` is given, unapplied updates are interleaved with the requests by timestamp, and their
    price changes are logged.
    """
    pending = get_unseen_or_none(incoming, _read_request_outcomes(store), "request_id")
    if pending is None:
        if updates is None:
            return Change()
        pending = incoming.limit(0)
    context = checkout.CheckoutContext(
        store["customers"],
        store["addresses"],
        store["products"],
        store["promo_codes"],
        store.highest_id("shop_orders"),
        store.highest_id("order_items"),
    )
    log_tables, patches = {}, {}
    if updates is None:
        placement = checkout.place_orders(pending, context)
    else:
        pending_updates, patches["product_versions"] = get_pending_edits(store, updates)
        placement = checkout.place_orders_with_updates(
            pending, pending_updates, context
        )
        log_tables["price_history"] = prices.price_changes(
            pending_updates, context.products, order=["changed_at"]
        )

    discounted_orders = placement.orders.join(
        context.promo_codes.filter("discount_pct > 0"), "promo_id", "left_semi"
    )
    usage = promos.compute_promo_usage(context.promo_codes, discounted_orders).filter(
        "new_uses > 0"
    )
    return Change(
        patch={
            "products": placement.product_patch,
            "promo_codes": usage.select("promo_id", "times_used"),
            **patches,
        },
        append={
            "shop_orders": placement.orders,
            "order_items": placement.order_items,
            "request_outcomes": placement.outcomes,
            "rejected_requests": pending.join(
                placement.rejections, "request_id"
            ).distinct(),
            **log_tables,
        },
    )


def place_orders(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Convert checkout requests into orders in FIFO order and return each request's outcome.

    Requests are read from the Parquet table at ``requests_path``, or from the store by default.
    """
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(
        order_placement, _read_feed_table(store, "order_requests", requests_path)
    )
    return store["request_outcomes"]


def place_orders_with_restocks(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Place orders using point-in-time prices, stock and availability from the product updates."""
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(order_placement, store["order_requests"], store["product_updates"])
    return store["request_outcomes"].drop("order_id")


def order_cancellation(store: Store, incoming: DataFrame) -> Change:
    """Build the change that handles the unprocessed cancellations in ``incoming``."""
    existing_outcomes = store.get("cancellation_outcomes", cancellations.OUTCOMES_DDL)
    pending = get_unseen_or_none(incoming, existing_outcomes, "cancellation_id")
    if pending is None:
        return Change()
    referenced_orders = cancellations.get_referenced_orders(
        pending, store["shop_orders"]
    )
    evaluated = materialize(
        cancellations.evaluate_cancellations(pending, referenced_orders)
    )
    accepted = evaluated.filter("outcome = 'cancelled'")
    cancelled = materialize(
        referenced_orders.select("order_id", "promo_id").join(
            accepted, "order_id", "left_semi"
        )
    )
    restocks = materialize(
        cancellations.compute_restored_stock(
            cancelled, store["order_items"], store["products"]
        )
    )
    restored_uses = materialize(
        cancellations.compute_restored_promo_uses(cancelled, store["promo_codes"])
    )
    batch_id = store.marks.get("cancellation_batches", 0) + 1
    return Change(
        patch={
            "shop_orders": cancelled.selectExpr("order_id", "'cancelled' AS status"),
            "products": restocks.selectExpr(
                "row_id AS product_id", "new_value AS stock_qty"
            ),
            "promo_codes": restored_uses.selectExpr(
                "row_id AS promo_id", "new_value AS times_used"
            ),
        },
        append={
            "cancellation_outcomes": evaluated.select(*existing_outcomes.columns),
            "refused_cancellations": evaluated.filter("outcome != 'cancelled'"),
            "restorations": restocks.unionByName(restored_uses).withColumn(
                "batch", lit(batch_id)
            ),
        },
        marks={"cancellation_batches": batch_id},
    )


def cancel_orders(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    cancellations_path: str | None = None,
) -> DataFrame:
    """Cancel unshipped orders and return each request's outcome along with the restored stock and promo uses.

    Requests are read from the Parquet table at ``cancellations_path``, or from the store by default. Across
    multiple batches, each counter reports its value before the first restoration and after the last.
    """
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(
        order_cancellation,
        _read_feed_table(store, "order_cancellations", cancellations_path),
    )
    aggs = min_by("old_value", "batch").alias("old_value"), max_by(
        "new_value", "batch"
    ).alias("new_value")
    restored = (
        store["restorations"]
        .groupBy("table_name", "row_id")
        .agg(lit("restored").alias("outcome"), *aggs)
    )
    outcomes = store["cancellation_outcomes"].selectExpr(
        "'order_cancellations' AS table_name", "cancellation_id AS row_id", "outcome"
    )
    return restored.unionByName(outcomes, allowMissingColumns=True)


def order_settlement(store: Store, seed: int) -> Change:
    """Build the change that adds totals, discounts and payments for orders with no payment record.

    Line item sums can overflow the source total column, so totals and payments are stored as decimal(38,2).
    """
    orders = store["shop_orders"]
    payments = store.get("payments")
    unbilled = exclude_existing_keys(orders, payments, ["order_id"])
    settled = materialize(
        settlement.compute_settlement_amounts(
            unbilled, store["order_items"], store["promo_codes"]
        )
    )
    billed = settlement.with_payments(settled, seed)
    already_billed = orders.join(payments, "order_id", "left_semi")
    return Change(
        replace={
            "shop_orders": already_billed.unionByName(billed.select(*orders.columns))
        },
        append={
            "payments": settlement.extract_payments(billed),
            "settled_orders": billed.select(
                "order_id",
                "gross_amount",
                "total_amount",
                "payment_id",
                "payment_status",
                "method",
                "paid_at",
            ),
        },
    )


def settle_orders(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add totals, discounts and payments for orders with no payment record, and return all orders settled so far."""
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(order_settlement, seed)
    return store["settled_orders"]


def _get_external_orders(store: Store) -> DataFrame:
    """Return orders not created by ``order_placement``, which already records stock and promo usage for its own."""
    return exclude_existing_keys(
        store["shop_orders"], _read_request_outcomes(store), ["order_id"]
    )


def deduct_stock(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Deduct the line items of new orders from stock and return the stock movement per product.

    Products with insufficient stock are written to ``short_products``. Their line items stay pending
    until a later run has enough stock.
    """
    store = open_store(spark, data_dir).branch(output_dir)
    products = store["products"]
    lines = store["order_items"].join(
        _get_external_orders(store).filter("status = 'new'"), "order_id", "left_semi"
    )
    pending = materialize(
        exclude_existing_keys(
            lines, store.get("deducted_lines", "item_id bigint"), ["item_id"]
        )
    )
    movements = materialize(stock.compute_stock_movements(products, pending))
    deducted = pending.join(movements.filter("NOT is_short"), "product_id", "left_semi")
    change = Change(
        replace={"short_products": movements.filter("is_short")},
        append={"deducted_lines": deducted.select("item_id")},
        patch={
            "products": movements.selectExpr("product_id", "stock_after AS stock_qty")
        },
    )
    store.commit(change)
    return movements


def record_promo_use(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Increment promo usage counters for orders not yet counted, and flag codes over their limit."""
    store = open_store(spark, data_dir).branch(output_dir)
    promo_orders = _get_external_orders(store).join(
        store["promo_codes"], "promo_id", "left_semi"
    )
    pending = exclude_existing_keys(
        promo_orders, store.get("counted_promo_orders", "order_id bigint"), ["order_id"]
    )
    usage = materialize(promos.compute_promo_usage(store["promo_codes"], pending))
    appends = {"counted_promo_orders": pending.select("order_id")}
    store.commit(
        Change(
            replace={"promo_codes": usage.select(*store["promo_codes"].columns)},
            append=appends,
        )
    )
    return usage.select("promo_id", "code", "new_uses", "times_used", "over_limit")
