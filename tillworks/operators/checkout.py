"""Convert a batch of checkout requests into orders, with the same result as processing them sequentially."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tillworks.functions.money import apply_discount, line_revenue, total
from tillworks.operators import windows
from tillworks.operators.allocation import find_shortages
from tillworks.operators.asof import join_as_of
from tillworks.operators.edits import (
    UPDATE_COLUMN_MAP,
    get_latest_edits,
    filter_valid_updates,
)
from tillworks.operators.requests import (
    ORDER_TOTAL_LIMIT,
    with_current_price_and_stock,
    deduplicate_requests,
    failure,
    get_failure_line_no,
    get_failure_reason,
    build_validated_lines,
    request_window,
    with_line_failures,
    with_promos,
)
from tillworks.operators.rows import conform_to_schema
from tillworks.operators.stock import stock_after
from tillworks.sources.schema import ORDER_ITEMS, SHOP_ORDERS
from tillworks.sources.scratch import materialize, materialize_with_count

OUTCOMES_DDL = (
    "request_id bigint, outcome string, order_id bigint, total_amount decimal(12,2)"
)


@dataclass(frozen=True)
class CheckoutContext:
    """Reference tables for processing requests. New order and item ids continue from the last ids."""

    customers: DataFrame
    addresses: DataFrame
    products: DataFrame
    promo_codes: DataFrame
    last_order_id: int = 0
    last_item_id: int = 0


@dataclass(frozen=True)
class RequestDecisions:
    """Evaluated requests, each with its ``outcome`` and failing ``line_no``, and all their priced lines.

    ``short_lines`` has the ``request_id`` and ``line_no`` of every line with insufficient stock when processed.
    """

    requests: DataFrame
    lines: DataFrame
    short_lines: DataFrame
    accepted_count: int

    @property
    def rejections(self) -> DataFrame:
        return self.requests.filter("outcome != 'accepted'").selectExpr(
            "request_id", "outcome AS reason", "line_no"
        )


@dataclass(frozen=True)
class PlacementResult:
    """Output of order placement: request outcomes, rejections, new orders and items, and a products table patch."""

    outcomes: DataFrame
    rejections: DataFrame
    orders: DataFrame
    order_items: DataFrame
    product_patch: DataFrame


def evaluate_requests(
    requests: DataFrame, context: CheckoutContext
) -> RequestDecisions:
    """Deduplicate requests and accept or reject them in id order.

    An accepted request consumes stock, and one use of its promo code if that gives a discount. A rejected
    request consumes nothing, and its outcome is the first of ``requests.REJECTION_REASONS`` that applied
    when it was processed.
    """
    lines = with_current_price_and_stock(
        _validate_requests(requests, context), context.products
    )
    return _evaluate_priced_lines(
        lines.selectExpr("*", "0 AS turn", "bigint(NULL) AS restock_id")
    )


def place_orders(requests: DataFrame, context: CheckoutContext) -> PlacementResult:
    """Create orders from the requests that ``evaluate_requests`` accepts."""
    return _place(
        evaluate_requests(requests, context),
        context,
        lambda sold_items: stock_after(context.products, sold_items),
    )


def place_orders_with_updates(
    requests: DataFrame, updates: DataFrame, context: CheckoutContext
) -> PlacementResult:
    """Process requests in timestamp order, interleaved with updates to product price, stock and active status.

    Updates apply first when timestamps tie. A restock overwrites the stock level, so each one starts a
    separate allocation pool, and requests draw only from that pool until the next restock.
    """
    valid_updates = filter_valid_updates(updates).select(
        "update_id", "product_id", "changed_at", *UPDATE_COLUMN_MAP.values()
    )
    as_of_lines = join_as_of(
        _validate_requests(requests, context).join(
            context.products.select("product_id", *UPDATE_COLUMN_MAP),
            "product_id",
            "left",
        ),
        valid_updates.distinct().withColumn(
            "restock_id", expr("if(new_stock IS NULL, NULL, update_id)")
        ),
        key="product_id",
        row_order=("requested_at", "request_id"),
        event_order=("changed_at", "update_id"),
        values=[*UPDATE_COLUMN_MAP.values(), "restock_id"],
    )
    is_purchasable = expr("price IS NOT NULL AND coalesce(new_active, is_active)")
    derived_columns = {
        "turn": unix_micros("requested_at"),
        "unit_price": when(is_purchasable, coalesce("new_price", "price")),
        "stock_qty": when(is_purchasable, coalesce("new_stock", "stock_qty")),
    }

    def build_product_patch(sold_items: DataFrame) -> DataFrame:
        latest_updates = materialize(
            get_latest_edits(valid_updates, order=struct("changed_at", "update_id"))
        )
        restocked_products = context.products.join(
            latest_updates, "product_id", "left"
        ).withColumn("stock_qty", coalesce("new_stock", "stock_qty"))
        sold_since_restock = sold_items.join(
            latest_updates, "product_id", "left"
        ).filter("restock_id <=> new_stock_id")
        return latest_updates.join(
            stock_after(restocked_products, sold_since_restock), "product_id", "full"
        ).selectExpr(
            "product_id",
            "new_price AS price",
            "coalesce(stock_qty, new_stock) AS stock_qty",
            "new_active AS is_active",
        )

    return _place(
        _evaluate_priced_lines(as_of_lines.withColumns(derived_columns)),
        context,
        build_product_patch,
    )


def compute_lost_sales(decisions: RequestDecisions) -> DataFrame:
    """Aggregate, per product, the otherwise valid requests that were rejected for insufficient stock.

    A request counts towards each of its products that had a shortage. ``lost_units`` and ``lost_revenue``
    include only the lines that could not be fulfilled.
    """
    stockout_requests = decisions.requests.filter("outcome = 'insufficient_stock'")
    return (
        decisions.lines.filter("failure IS NULL")
        .join(decisions.short_lines, ["request_id", "line_no"], "left_semi")
        .join(stockout_requests.select("request_id", "requested_at"), "request_id")
        .groupBy("product_id")
        .agg(
            count_distinct("request_id").alias("lost_requests"),
            F.sum("quantity").alias("lost_units"),
            total(line_revenue()).alias("lost_revenue"),
            F.min("requested_at").alias("first_lost_at"),
        )
    )


def _validate_requests(requests: DataFrame, context: CheckoutContext) -> DataFrame:
    requests_with_promos = with_promos(
        deduplicate_requests(requests), context.promo_codes
    )
    return build_validated_lines(
        requests_with_promos,
        context.customers,
        context.addresses,
        invalid_promo="discount_pct IS NULL",
    )


def _evaluate_priced_lines(priced_lines: DataFrame) -> RequestDecisions:
    """Evaluate requests from lines that include their processing order (``turn``) and effective price and stock."""
    lines = materialize(_with_request_aggregates(priced_lines))
    shortages = find_shortages(_build_resource_claims(lines))
    first_shortages = shortages.groupBy("request_id").agg(
        F.min("shortage").alias("shortage")
    )
    first_failure = least("failure", "shortage")
    requests = (
        lines.filter("line_no = 1")
        .join(first_shortages, "request_id", "left")
        .select(
            "request_id",
            "turn",
            "header.*",
            "total_amount",
            coalesce(get_failure_reason(first_failure), lit("accepted")).alias(
                "outcome"
            ),
            get_failure_line_no(first_failure).alias("line_no"),
        )
    )
    requests, accepted_count = materialize_with_count(requests, "outcome = 'accepted'")
    return RequestDecisions(
        requests,
        lines,
        shortages.select("request_id", "shortage.line_no"),
        accepted_count,
    )


def _place(
    decisions: RequestDecisions,
    context: CheckoutContext,
    build_product_patch: Callable[[DataFrame], DataFrame],
) -> PlacementResult:
    accepted = materialize(
        _assign_order_ids(
            decisions.requests.filter("outcome = 'accepted'"),
            decisions.accepted_count,
            context,
        )
    )
    sold_items = materialize(
        decisions.lines.join(
            accepted.select("request_id", "order_id", "last_item_before"), "request_id"
        ).selectExpr(
            "last_item_before + line_no AS item_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "restock_id",
        )
    )
    outcomes = accepted.select(
        "request_id", "outcome", "order_id", "total_amount"
    ).unionByName(
        decisions.rejections.selectExpr("request_id", "reason AS outcome"),
        allowMissingColumns=True,
    )
    return PlacementResult(
        outcomes=outcomes,
        rejections=decisions.rejections,
        orders=conform_to_schema(
            accepted.withColumnRenamed("requested_at", "created_at"), SHOP_ORDERS
        ),
        order_items=conform_to_schema(sold_items, ORDER_ITEMS),
        product_patch=build_product_patch(sold_items),
    )


def _with_request_aggregates(priced_lines: DataFrame) -> DataFrame:
    """Add the request's total and first pre-allocation failure to each line. Only line 1 has the ``header``.

    A promo code of 0 percent or less gives no discount, so it does not consume a use.
    """
    request_product_window = Window.partitionBy("request_id", "product_id").orderBy(
        "line_no"
    )
    uses_left = expr("if(discount_pct > 0, uses_left, NULL) AS uses_left")
    header = struct(
        "customer_id", "address_id", "promo_id", uses_left, "requested_at", "line_count"
    )
    # The discounted total is checked after the last line.
    exceeds_total_limit = expr(
        f"line_no = line_count AND abs(total_amount) >= {ORDER_TOTAL_LIMIT}"
    )
    line_failure = coalesce(
        "failure", when(exceeds_total_limit, failure("total_overflow"))
    )
    gross_total = F.sum(line_revenue()).over(request_window())
    return (
        with_line_failures(priced_lines)
        .withColumn(
            "total_amount",
            apply_discount(
                gross_total, expr("if(discount_pct > 0, discount_pct, NULL)")
            ),
        )
        .withColumn("failure", F.min(line_failure).over(request_window()))
        .select(
            "request_id",
            "turn",
            "line_no",
            "product_id",
            "restock_id",
            "quantity",
            "unit_price",
            "stock_qty",
            "failure",
            "total_amount",
            F.sum("quantity").over(request_product_window).alias("wanted"),
            when(col("line_no") == 1, header).alias("header"),
        )
    )


def _build_resource_claims(lines: DataFrame) -> DataFrame:
    """Build claims on stock and limited-use promo codes, each with the failure to report on a shortage."""
    shortage_failure = when(col("on_code"), failure("invalid_promo")).otherwise(
        failure("insufficient_stock")
    )
    return (
        lines.select("*", "header.promo_id", "header.uses_left")
        .withColumn("on_code", explode(lit([False, True])))
        .filter(
            "if(on_code, uses_left > 0, stock_qty IS NOT NULL AND quantity IS NOT NULL)"
        )
        .withColumn("shortage", shortage_failure)
        .selectExpr(
            "request_id",
            "turn",
            "failure IS NULL AS eligible",
            "shortage",
            "if(on_code, concat('promo ', promo_id), concat_ws('/', product_id, restock_id)) AS pool",
            "if(on_code, uses_left, stock_qty) AS capacity",
            "if(on_code, 1, quantity) AS amount",
            "if(on_code, 1, wanted) AS wanted",
        )
    )


def _assign_order_ids(
    accepted: DataFrame, accepted_count: int, context: CheckoutContext
) -> DataFrame:
    """Add each accepted request's order id, total and item id offset (``last_item_before``)."""
    numbered_requests = windows.over(
        accepted,
        order=["turn"],
        tiebreak="request_id",
        row_count=accepted_count,
        orders_so_far=windows.row_number(),
        lines_so_far=windows.running_sum("line_count"),
    )
    return numbered_requests.withColumns(
        {
            "order_id": col("orders_so_far") + context.last_order_id,
            "last_item_before": expr("lines_so_far - line_count")
            + context.last_item_id,
            "total_amount": col("total_amount").cast("decimal(12,2)"),
        }
    )
