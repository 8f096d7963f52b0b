"""Read-only data quality checks of a store against its declared constraints."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import audits, hierarchy, settlement
from tillworks.sources.schema import PRODUCTS
from tillworks.sources.store import Store, open_store


def audit_required_columns(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report nulls in required columns."""
    return audits.required_columns(open_store(spark, data_dir).shop_tables())


def audit_unique_keys(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report duplicate values in unique keys."""
    return audits.unique_keys(open_store(spark, data_dir).shop_tables())


def audit_value_rules(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report values outside their allowed range or list."""
    return audits.value_rules(open_store(spark, data_dir).shop_tables())


def audit_references(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report foreign keys with no matching parent row."""
    return audits.foreign_keys(open_store(spark, data_dir).shop_tables())


def audit_text_lengths(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report strings that exceed their column's maximum length."""
    return audits.text_lengths(open_store(spark, data_dir).shop_tables())


def audit_column_types(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report strings in the staged products export that cannot be cast to their declared column types."""
    return audits.column_types(open_store(spark, data_dir)["staged_products"], PRODUCTS)


def audit_category_roots(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report whether each category reaches a root and, if not, which cycle or missing parent prevents it."""
    return hierarchy.find_category_roots(
        hierarchy.resolve_ancestors(open_store(spark, data_dir)["categories"])
    )


def audit_order_consistency(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report order inconsistencies that no constraint covers, such as delivery before the order was placed."""
    return audits.order_consistency(open_store(spark, data_dir).shop_tables())


def reconcile_order_totals(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Report orders whose stored total differs from the total recomputed from their line items and promo code."""
    store = open_store(spark, data_dir)
    return settlement.reconcile_order_totals(
        store["shop_orders"], store["order_items"], store["promo_codes"]
    )
