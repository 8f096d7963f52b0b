"""Price history derived from the product update feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tillworks.operators import windows
from tillworks.operators.asof import join_as_of
from tillworks.operators.edits import filter_valid_updates
from tillworks.operators.requests import deduplicate_requests, explode_request_lines
from tillworks.session import hint_shuffle_join
from tillworks.sources.scratch import materialize


def filter_price_updates(updates: DataFrame) -> DataFrame:
    """Return valid updates that set a price, without deduplicating them."""
    price_updates = filter_valid_updates(updates).filter("new_price IS NOT NULL")
    return price_updates.select("update_id", "product_id", "new_price", "changed_at")


def price_changes(
    updates: DataFrame, products: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Return a price history row for each update that changes a price, using ``update_id`` as its ``id``.

    Each product starts at its stored price. Updates are applied sorted by ``order``, then by ``update_id``.
    """
    stored_prices = hint_shuffle_join(products.select("product_id", "price"))
    with_previous_price = windows.over(
        materialize(
            filter_price_updates(updates).distinct().join(stored_prices, "product_id")
        ),
        by=["product_id"],
        order=order,
        tiebreak="update_id",
        last_price=windows.previous("new_price"),
    )
    return with_previous_price.selectExpr(
        "update_id AS id",
        "product_id",
        "coalesce(last_price, price) AS old_price",
        "new_price",
        "changed_at",
    ).filter("old_price != new_price")


def price_periods(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping price validity periods for each product (SCD Type 2).

    ``valid_from`` is null for the first period. ``valid_to`` is exclusive, and null for the last period.
    If several updates share a timestamp, the one with the highest ID takes precedence.
    """
    initial_prices = products.select("product_id", "price")
    price_events = (
        filter_price_updates(updates)
        .groupBy("product_id", col("changed_at").alias("valid_from"))
        .agg(
            max_by("new_price", "update_id").alias("price"),
            F.max("update_id").alias("update_id"),
        )
        .join(products, "product_id", "left_semi")
        .unionByName(initial_prices, allowMissingColumns=True)
    )
    apply_product_window = partial(
        windows.over, by=["product_id"], order=["valid_from"], tiebreak="update_id"
    )
    with_previous_price = apply_product_window(
        materialize(price_events), last_price=windows.previous("price")
    )
    starts = materialize(
        with_previous_price.filter("last_price IS DISTINCT FROM price")
    )
    periods = apply_product_window(
        starts, period_no=windows.row_number(), valid_to=windows.following("valid_from")
    )
    return periods.select(
        "product_id", col("period_no").cast("int"), "price", "valid_from", "valid_to"
    )


def get_prices_at_request_time(
    requests: DataFrame, updates: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each requested product's stored price and its effective price as of the request time."""
    lines = explode_request_lines(
        deduplicate_requests(requests, "product_ids", "requested_at")
    )
    priced_lines = join_as_of(
        lines.join(
            products.selectExpr("product_id", "price AS list_price"), "product_id"
        ),
        filter_price_updates(updates).distinct(),
        key="product_id",
        row_order=("requested_at", "request_id"),
        event_order=("changed_at", "update_id"),
        values=["new_price", "update_id"],
    )
    return priced_lines.selectExpr(
        "request_id",
        "line_no",
        "product_id",
        "list_price",
        "coalesce(new_price, list_price) AS price_in_force",
        "update_id",
    )
