"""Data quality checks that find rows violating declared constraints. Each audit takes tables keyed by name."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from tillworks.functions.dates import utc_date
from tillworks.functions.parsing import is_parseable, try_parse
from tillworks.functions.text import first_matching_label, concat_key
from tillworks.operators.rows import Tables, flag_known_ids, union_all
from tillworks.sources.schema import SHOP_ORDERS, TABLES, Field, Table

# Maps a column or rule name to a SQL predicate that is true for violating rows.
ViolationRules = dict[str, str]

ORDER_CONSISTENCY_RULES = {
    "no_lines": "NOT has_lines",
    "before_registration": "created_at < registered_at",
    "foreign_address": "owner_id != customer_id",
    "promo_outside_dates": "day NOT BETWEEN valid_from AND valid_until",
    "shipped_too_early": "shipped_at < created_at",
    "delivered_too_early": "delivered_at < greatest(created_at, shipped_at)",
}


def not_null_rules(table: Table) -> ViolationRules:
    """Build predicates that match nulls in required columns."""
    return {
        column.name: f"{column.name} IS NULL"
        for column in table.fields
        if column.required
    }


def max_length_rules(table: Table) -> ViolationRules:
    """Build predicates that match strings exceeding their column's maximum length in code points."""
    bounded_columns = [column for column in table.fields if column.max_length]
    return {
        column.name: f"char_length({column.name}) > {column.max_length}"
        for column in bounded_columns
    }


def check_constraint_rules(table: Table) -> ViolationRules:
    """Build predicates that match rows where a check constraint evaluates to false."""
    return {rule: f"NOT ({condition})" for rule, condition in table.checks.items()}


def has_violation(rules: ViolationRules) -> Column:
    """Return a boolean column that is true when a row violates at least one rule."""
    return expr(
        " OR ".join(f"({predicate})" for predicate in rules.values()) or "false"
    )


def _iter_tables_with_schemas(tables: Tables) -> Iterator[tuple[Table, DataFrame]]:
    return ((TABLES[name], df) for name, df in tables.items())


def _find_violations(
    table: Table, df: DataFrame, rules: ViolationRules, label_col: str
) -> DataFrame:
    """Return each invalid row once per violated rule, in a single scan that filters before exploding."""
    labels_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in rules.items()
    )
    violated_rule = explode(
        array_compact(expr(f"array({labels_sql})").cast("array<string>"))
    )
    return df.filter(has_violation(rules)).select(
        "*", lit(table.name).alias("table_name"), violated_rule.alias(label_col)
    )


def required_columns(tables: Tables) -> DataFrame:
    """Count nulls in required columns by table, column and row key."""
    null_violations = (
        _find_violations(table, df, not_null_rules(table), "column_name").select(
            "table_name", "column_name", concat_key(table.key).alias("row_key")
        )
        for table, df in _iter_tables_with_schemas(tables)
    )
    return (
        union_all(null_violations)
        .groupBy("table_name", "column_name", "row_key")
        .agg(count("*").alias("row_count"))
    )


def value_rules(tables: Tables) -> DataFrame:
    """Find rows that violate a range or enum constraint. Nulls pass the check."""
    return union_all(
        _find_violations(table, df, check_constraint_rules(table), "rule").selectExpr(
            "table_name", "rule", f"{table.id} AS row_id"
        )
        for table, df in _iter_tables_with_schemas(tables)
    ).distinct()


def text_lengths(tables: Tables) -> DataFrame:
    """Find strings that exceed their column's maximum length in code points."""

    def find_length_violations(table: Table, df: DataFrame) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN '{column.name}' THEN array(char_length({column.name}), {column.max_length})"
            for column in table.fields
            if column.max_length
        )
        lengths_sql = (
            f"CASE column_name {when_clauses} END" if when_clauses else "array(0, 0)"
        )
        return _find_violations(
            table, df, max_length_rules(table), "column_name"
        ).selectExpr(
            "table_name",
            "column_name",
            f"{table.id} AS row_id",
            f"({lengths_sql})[0] AS actual_length",
            f"({lengths_sql})[1] AS max_length",
        )

    return union_all(
        find_length_violations(table, df)
        for table, df in _iter_tables_with_schemas(tables)
    )


def column_types(staging_df: DataFrame, table: Table) -> DataFrame:
    """Find values in a text export that fail to parse (``unreadable``) or do not fit their type (``overflow``).

    ``staging_df`` has a ``row_id`` and the table's columns as strings. Nulls pass the check.
    Runs in a single scan with no shuffle.
    """

    def check_column_type(column: Field) -> Column:
        raw_value = col(column.name)
        error_conditions = {
            "unreadable": ~is_parseable(raw_value, column.type),
            "overflow": try_parse(raw_value, column.type).isNull(),
        }
        return struct(
            lit(column.name).alias("column_name"),
            first_matching_label(error_conditions).alias("problem"),
            raw_value.alias("raw_value"),
        )

    check_results = array(
        *(
            check_column_type(column)
            for column in table.fields
            if column.type != "string"
        )
    )
    return staging_df.select("row_id", inline(check_results)).filter(
        "problem IS NOT NULL AND raw_value IS NOT NULL"
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate key values with their ``row_count``. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("row_count"), *extra_aggs)
    )
    return key_counts.filter("row_count > 1")


def unique_keys(tables: Tables) -> DataFrame:
    """Find duplicate primary and unique key values. Strings are compared exactly."""
    return union_all(
        find_duplicate_keys(df, key_cols).select(
            lit(table.name).alias("table_name"),
            lit(",".join(key_cols)).alias("key_columns"),
            concat_key(key_cols).alias("key_value"),
            "row_count",
        )
        for table, df in _iter_tables_with_schemas(tables)
        for key_cols in (table.key, *table.unique)
    )


def foreign_keys(tables: Tables) -> DataFrame:
    """Find non-null foreign keys with no matching row in the parent table."""
    return union_all(
        df.filter(isnotnull(fk.column))
        .join(
            tables[fk.parent].selectExpr(f"{TABLES[fk.parent].id} AS {fk.column}"),
            fk.column,
            "left_anti",
        )
        .select(
            lit(table.name).alias("table_name"),
            lit(fk.column).alias("column_name"),
            concat_key(table.key).alias("row_key"),
            col(fk.column).alias("missing_id"),
        )
        for table, df in _iter_tables_with_schemas(tables)
        for fk in table.foreign_keys
    ).distinct()


def order_consistency(tables: Tables) -> DataFrame:
    """Find orders with internal or cross-table inconsistencies that no declared constraint covers."""
    orders = (
        tables["shop_orders"]
        .join(
            tables["promo_codes"].select("promo_id", "valid_from", "valid_until"),
            "promo_id",
            "left",
        )
        .join(
            tables["customers"].select("customer_id", "registered_at"),
            "customer_id",
            "left",
        )
        .join(
            tables["addresses"].selectExpr("address_id", "customer_id AS owner_id"),
            "address_id",
            "left",
        )
        .withColumn("day", utc_date("created_at"))
    )
    enriched_orders = flag_known_ids(
        orders,
        "order_id",
        tables["order_items"].select("order_id").distinct(),
        "has_lines",
    )
    return _find_violations(
        SHOP_ORDERS, enriched_orders, ORDER_CONSISTENCY_RULES, "finding"
    ).select("order_id", "finding")
