"""Data retention jobs that delete obsolete rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillworks.functions.dates import before
from tillworks.operators import deletes
from tillworks.operators.rows import exclude_existing_keys
from tillworks.sources.store import Change, Store, open_store

# Cancelled orders and expired promo codes from before this date are eligible for deletion.
RETENTION_CUTOFF = date(2025, 1, 1)


def delete(store: Store, **rows_to_delete: DataFrame) -> DataFrame:
    """Delete the given rows per table and apply referential actions in one commit. Return ``DeleteResult.log``."""
    result = deletes.delete_rows(store.shop_tables(), rows_to_delete)
    store.commit(Change(replace=result.tables))
    return result.log


def delete_blockers(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report which closed accounts, inactive products and leaf categories cannot be deleted, and why."""
    store = open_store(spark, data_dir)
    parent_ids_df = (
        store["categories"].selectExpr("parent_id AS category_id").distinct()
    )
    rows_to_delete = {
        "customers": store["customers"].filter("is_deleted"),
        "products": store["products"].filter("NOT is_active"),
        "categories": exclude_existing_keys(
            store["categories"], parent_ids_df, ["category_id"]
        ),
    }
    return deletes.delete_blockers(store.shop_tables(), rows_to_delete)


def delete_cancelled_orders(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    keep_from: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Delete old cancelled orders with their line items and payments, and list the deleted rows."""
    store = open_store(spark, data_dir).branch(output_dir)
    old_orders_df = (
        store["shop_orders"]
        .filter("status = 'cancelled'")
        .filter(before("created_at", keep_from))
    )
    return delete(store, shop_orders=old_orders_df).selectExpr(
        "table_name",
        "bigint(row_key) AS row_id",
        "coalesce(parent_id, bigint(row_key)) AS order_id",
    )


def delete_closed_customers(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Delete closed accounts with no orders, cascade to dependent rows, and list the affected rows."""
    store = open_store(spark, data_dir).branch(output_dir)
    closed_df = deletes.filter_deletable_rows(
        store.shop_tables(), "customers", store["customers"].filter("is_deleted")
    )
    log_df = delete(store, customers=closed_df)
    return log_df.groupBy("table_name", "row_key", "action").agg(
        count("*").alias("row_count")
    )


def delete_inactive_products(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Delete inactive products that were never ordered, cascade to dependent rows, and list the deleted rows."""
    store = open_store(spark, data_dir).branch(output_dir)
    inactive_df = deletes.filter_deletable_rows(
        store.shop_tables(), "products", store["products"].filter("NOT is_active")
    )
    log_df = delete(store, products=inactive_df)
    return log_df.groupBy("table_name", "row_key").agg(count("*").alias("row_count"))


def delete_lookup_rows(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    keep_from: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Delete brands without a country, long-expired promo codes and empty categories, setting references to null."""
    store = open_store(spark, data_dir).branch(output_dir)
    log_df = delete(
        store,
        brands=store["brands"].filter("country IS NULL"),
        promo_codes=store["promo_codes"].filter(col("valid_until") < keep_from),
        categories=deletes.filter_deletable_rows(
            store.shop_tables(), "categories", store["categories"]
        ),
    )
    return log_df.selectExpr(
        "table_name",
        "bigint(row_key) AS row_id",
        "action",
        "parent_id AS old_reference",
    )
