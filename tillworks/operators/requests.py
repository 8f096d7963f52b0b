"""Validation and pricing of individual checkout requests. ``checkout`` handles contention between requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from tillworks.functions.dates import utc_date
from tillworks.functions.money import AMOUNT_TYPE, apply_discount, line_revenue
from tillworks.functions.text import first_matching_label
from tillworks.operators import windows
from tillworks.operators.rows import deduplicate_by_key, flag_known_ids
from tillworks.sources.scratch import materialize

# Rejection reasons in evaluation order: request-level checks first, then line-level checks.
REJECTION_REASONS = (
    "length_mismatch",
    "invalid_promo",
    "unknown_customer",
    "unknown_address",
    "empty_order",
    "unknown_product",
    "insufficient_stock",
    "invalid_quantity",
    "total_overflow",
)
FIRST_LINE_REASON_INDEX = REJECTION_REASONS.index("unknown_product")

# The smallest amount that overflows an order's decimal(12,2) total.
ORDER_TOTAL_LIMIT = 10**10


def failure(reason: str) -> Column:
    """Build a failure struct for the current line, or line 0 if request-level. Structs sort in evaluation order."""
    index = REJECTION_REASONS.index(reason)
    return expr(
        f"struct({'line_no' if index >= FIRST_LINE_REASON_INDEX else 0} AS line_no, {index} AS check)"
    )


def get_failure_reason(first_failure: Column) -> Column:
    """Return the rejection reason of a ``failure`` struct, or null if the struct is null."""
    return get(lit(list(REJECTION_REASONS)), first_failure["check"])


def get_failure_line_no(first_failure: Column) -> Column:
    """Return the line number of a ``failure`` struct, or null for a request-level failure."""
    return nullif(first_failure["line_no"], lit(0))


def request_window() -> WindowSpec:
    """Return a window partitioned by request. Its lines come from one row's arrays, which bounds partition size."""
    return Window.partitionBy("request_id")


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct requests with ``request_id`` and the given columns (all columns by default)."""
    return (requests.select("request_id", *columns) if columns else requests).distinct()


def explode_request_lines(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``product_ids`` into rows with a 1-based ``line_no``, ``product_id`` and, if available, ``quantity``.

    With ``keep_empty``, a request without products yields one line with a null product and quantity.
    """
    explode = posexplode_outer if keep_empty else posexplode
    lines = requests.select("*", explode("product_ids").alias("index", "product_id"))
    if "quantities" in requests.columns:
        lines = lines.withColumn("quantity", get("quantities", "index"))
    return lines.withColumn("line_no", expr("coalesce(index, 0) + 1")).drop(
        "index", "product_ids", "quantities"
    )


def with_promos(requests: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Add ``promo_state`` as of the request date, ``promo_id``, ``discount_pct`` and ``uses_left``.

    The code must match exactly. The discount is 0 without a code and null if the code is not valid.
    """
    unique_codes = deduplicate_by_key(
        promo_codes, ["code"], "promo_id"
    ).withColumnRenamed("code", "promo_code")
    request_date = utc_date("requested_at")
    state_conditions = {
        "none": isnull("promo_code"),
        "unknown": isnull("promo_id"),
        "not_started": request_date < col("valid_from"),
        "expired": request_date > col("valid_until"),
        "used_up": expr("times_used >= max_uses"),
    }
    return (
        requests.join(unique_codes, "promo_code", "left")
        .withColumn("promo_state", first_matching_label(state_conditions, "valid"))
        .selectExpr(
            *requests.columns,
            "promo_state",
            "promo_id",
            "CASE promo_state WHEN 'valid' THEN discount_pct WHEN 'none' THEN 0.00 END AS discount_pct",
            "CAST(max_uses AS bigint) - times_used AS uses_left",
        )
    )


def resolve_promos(requests: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Validate each request's promo code, checking usage limits against the stored counters only."""
    resolved = with_promos(
        deduplicate_requests(requests, "promo_code", "requested_at"), promo_codes
    )
    return resolved.select("request_id", "promo_state", "promo_id", "discount_pct")


def _first_failure(conditions: Mapping[str, str]) -> Column:
    return coalesce(
        *(
            when(expr(conditions[reason]), failure(reason))
            for reason in REJECTION_REASONS
            if reason in conditions
        )
    )


def build_validated_lines(
    requests: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    **failure_conditions: str,
) -> DataFrame:
    """Explode already deduplicated requests into lines with ``line_count`` and any request-level ``failure``.

    ``failure_conditions`` maps additional rejection reasons to SQL conditions. Closed accounts and
    addresses that belong to another customer pass validation.
    """
    flagged = flag_known_ids(
        requests, "customer_id", customers.select("customer_id"), "has_customer"
    )
    flagged = flag_known_ids(
        flagged, "address_id", addresses.select("address_id"), "has_address"
    )
    failure_conditions |= {
        "length_mismatch": "line_count > 0 AND array_size(quantities) NOT IN (0, line_count)",
        "unknown_customer": "NOT has_customer",
        "unknown_address": "address_id IS NOT NULL AND NOT has_address",
        "empty_order": "line_count = 0",
    }
    with_counts = flagged.withColumn(
        "line_count", expr("coalesce(array_size(product_ids), 0)")
    )
    validated = with_counts.select(
        *requests.columns,
        "line_count",
        _first_failure(failure_conditions).alias("failure"),
    )
    return explode_request_lines(validated, keep_empty=True)


def with_current_price_and_stock(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each line's ``unit_price`` and ``stock_qty``, both null if the product is unknown or inactive."""
    active_products = products.filter("is_active").selectExpr(
        "product_id", "price AS unit_price", "stock_qty"
    )
    return lines.join(active_products, "product_id", "left")


def with_line_failures(lines: DataFrame) -> DataFrame:
    """Add line-level failures to priced ``build_validated_lines`` output, keeping any request-level ``failure``."""
    failure_conditions = {
        "unknown_product": "unit_price IS NULL",
        "invalid_quantity": "quantity IS NULL OR quantity < 1",
        "total_overflow": f"abs(subtotal) >= {ORDER_TOTAL_LIMIT}",
    }
    with_subtotal = lines.withColumn(
        "subtotal", F.sum(line_revenue()).over(request_window().orderBy("line_no"))
    )
    return with_subtotal.withColumn(
        "failure", coalesce("failure", _first_failure(failure_conditions))
    ).drop("subtotal")


def validate_requests(
    requests: DataFrame, customers: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the reason and line number of each request's first failure, skipping stock and promo checks."""
    deduplicated = deduplicate_requests(
        requests, "customer_id", "address_id", "product_ids", "quantities"
    )
    lines = with_line_failures(
        with_current_price_and_stock(
            build_validated_lines(deduplicated, customers, addresses), products
        )
    )
    first_failure = F.min("failure")
    return lines.groupBy("request_id").agg(
        get_failure_reason(first_failure).alias("reason"),
        get_failure_line_no(first_failure).alias("line_no"),
    )


def quote_requests(
    requests: DataFrame, products: DataFrame, promo_codes: DataFrame
) -> DataFrame:
    """Return the priced lines and discounted total of each request with no invalid lines or promo code."""
    deduplicated = deduplicate_requests(
        requests, "product_ids", "quantities", "promo_code", "requested_at"
    )
    well_formed_requests = deduplicated.filter(
        "array_size(product_ids) = array_size(quantities)"
    )
    lines = explode_request_lines(
        with_promos(well_formed_requests, promo_codes).filter(
            "discount_pct IS NOT NULL"
        )
    )
    is_valid = expr("unit_price IS NOT NULL AND (quantity >= 1) IS TRUE")
    return (
        with_current_price_and_stock(lines, products)
        .withColumns(
            {
                "sound": F.min(is_valid).over(request_window()),
                "gross": F.sum(line_revenue()).over(request_window()),
            }
        )
        .filter("sound")
        .select(
            "request_id",
            "line_no",
            "product_id",
            "quantity",
            "unit_price",
            line_revenue().cast(AMOUNT_TYPE).alias("line_amount"),
            apply_discount(col("gross"), col("discount_pct")).alias("request_total"),
        )
    )


def number_lines(requests: DataFrame, after: int) -> DataFrame:
    """Assign each line a consecutive ``item_id`` starting at ``after + 1``, ordered by request and line number."""
    non_empty = deduplicate_requests(
        requests.filter("array_size(product_ids) > 0"), "product_ids"
    )
    offsets = windows.over(
        materialize(non_empty),
        tiebreak="request_id",
        end=windows.running_sum(size("product_ids")),
    )
    return explode_request_lines(
        offsets.withColumn("start", col("end") - size("product_ids") + after)
    ).selectExpr("request_id", "line_no", "product_id", "start + line_no AS item_id")
