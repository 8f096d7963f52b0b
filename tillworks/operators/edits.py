"""Partial product updates: each update sets any of price, stock and the active flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    max_by,
    when,
)

from tillworks.functions.text import first_matching_label
from tillworks.operators.rows import flag_known_ids
from tillworks.session import hint_shuffle_join

# Maps each product column to its source column in an update. A null leaves the value unchanged.
UPDATE_COLUMN_MAP = {
    "price": "new_price",
    "stock_qty": "new_stock",
    "is_active": "new_active",
}

# If any of these conditions holds, the entire update is rejected.
REJECTION_RULES = {"invalid_price": "new_price <= 0", "invalid_stock": "new_stock < 0"}

# A product column's version is the id of the update that last set it.
VERSIONS_DDL = "product_id bigint, " + ", ".join(
    f"{column}_version bigint" for column in UPDATE_COLUMN_MAP
)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that pass validation. Does not check that the product exists."""
    return updates.filter(
        f"product_id IS NOT NULL AND ({' OR '.join(REJECTION_RULES.values())}) IS NOT TRUE"
    )


def refused_updates(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct rejected updates, each with its rejection ``reason``."""
    rules = {"unknown_product": ~col("known")} | {
        reason: expr(rule) for reason, rule in REJECTION_RULES.items()
    }
    return (
        flag_known_ids(
            updates,
            "product_id",
            hint_shuffle_join(products.select("product_id")),
            "known",
        )
        .select(*updates.columns, first_matching_label(rules).alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_latest_edits(updates: DataFrame, order: Column | None = None) -> DataFrame:
    """Return each product's latest non-null value per ``new_`` column, with its update id in ``new_..._id``.

    Updates are ordered by id unless ``order`` is given. Duplicate updates do not affect the result.
    """
    aggregations = []
    for source in UPDATE_COLUMN_MAP.values():
        sort_key = when(isnotnull(source), col("update_id") if order is None else order)
        aggregations += [
            max_by(source, sort_key).alias(source),
            max_by("update_id", sort_key).alias(f"{source}_id"),
        ]
    return filter_valid_updates(updates).groupBy("product_id").agg(*aggregations)


def get_unapplied_updates(
    updates: DataFrame,
    versions: DataFrame,
    columns: Sequence[str] = tuple(UPDATE_COLUMN_MAP),
) -> DataFrame:
    """Return the valid updates with pending values for ``columns``, setting their other values to null.

    A value is pending only if its update id is higher than the column's current version, which makes
    late, duplicate and out-of-order updates safe.
    """
    pending = {
        source: when(
            expr(f"(update_id <= {column}_version) IS NOT TRUE") & (column in columns),
            col(source),
        )
        for column, source in UPDATE_COLUMN_MAP.items()
    }
    masked = (
        filter_valid_updates(updates)
        .join(hint_shuffle_join(versions), "product_id", "left")
        .withColumns(pending)
    )
    return masked.select("update_id", "product_id", "changed_at", *pending).dropna(
        "all", subset=list(pending)
    )


def product_patch(updates: DataFrame) -> DataFrame:
    """Return the final values for each updated product, with null in columns that no update sets."""
    values = (col(source).alias(column) for column, source in UPDATE_COLUMN_MAP.items())
    return get_latest_edits(updates).select("product_id", *values)


def advance_versions(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each updated product's column versions after applying the updates."""
    update_id_cols = {
        f"{column}_version": f"{source}_id"
        for column, source in UPDATE_COLUMN_MAP.items()
    }
    new_versions = (
        greatest(version_col, id_col).alias(version_col)
        for version_col, id_col in update_id_cols.items()
    )
    return (
        get_latest_edits(updates)
        .join(hint_shuffle_join(versions), "product_id", "left")
        .select("product_id", *new_versions)
    )


def count_updates_per_product(updates: DataFrame) -> DataFrame:
    """Count the distinct valid updates per product as ``updates_applied``."""
    return (
        filter_valid_updates(updates)
        .groupBy("product_id")
        .agg(count_distinct("update_id").alias("updates_applied"))
    )
