"""Validate the rows of a raw table against its declared constraints and classify them as loaded or rejected."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.text import first_matching_label
from tillworks.operators.audits import (
    has_violation,
    check_constraint_rules,
    not_null_rules,
    max_length_rules,
    find_duplicate_keys,
)
from tillworks.operators.hierarchy import resolve_ancestors
from tillworks.operators.rows import Tables, flag_known_ids, union_all
from tillworks.operators.wishlists import fill_missing_added_at
from tillworks.session import get_shuffle_partitions, get_rows_per_task
from tillworks.sources.schema import CATEGORIES, TABLES, WISHLISTS, Table
from tillworks.sources.scratch import materialize, materialize_with_count

LOADED = "loaded"

Key = tuple[str, ...]


def classify_rows(
    df: DataFrame,
    table: Table,
    parents: Tables,
    load_time: datetime,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return every input row with the first ``outcome`` that applies:

    * ``repeated``: an extra copy of an identical row.
    * ``not_null``, ``too_long``, ``check``: violates a row-level constraint.
    * ``orphan``: references a row that is missing from the loaded ``parents``.
    * ``duplicate``: shares a unique key with a ``stored`` row, or with a higher-precedence row not yet rejected.
    * ``loaded``.

    Wishlist rows without ``added_at`` default to ``load_time``.
    """

    def validate(distinct_rows: DataFrame) -> DataFrame:
        return _validate_rows(
            (
                fill_missing_added_at(distinct_rows, load_time)
                if table is WISHLISTS
                else distinct_rows
            ),
            table,
            parents,
        )

    duplicate_free_keys, existing_values = _inspect_keys(df, table, stored)
    # Full-row deduplication is the most expensive step, so skip it when the primary key is already unique.
    if table.key in duplicate_free_keys:
        validated, exact_duplicates = validate(df), []
        keys_to_check = [key for key in table.unique if key not in duplicate_free_keys]
        precedence = col(table.senior_by)
    else:
        row_counts = df.groupBy(*table.columns).agg(count("*").alias("copies"))
        fingerprint = xxhash64(struct(*table.columns).cast("string"))
        validated = materialize(
            validate(row_counts.withColumn("fingerprint", fingerprint))
        )
        exact_duplicates = [_expand_duplicate_rows(validated, table)]
        keys_to_check = (table.key, *table.unique)
        precedence = struct(table.senior_by, "fingerprint")

    for key, values in existing_values.items():
        validated = _mark_failed(
            validated.join(values, list(key), "left"), col("is_taken"), "duplicate"
        ).drop("is_taken")
    for key in keys_to_check:
        validated = _mark_duplicates(validated, table, key, precedence)
    return union_all(
        [
            validated.select(
                *table.columns, coalesce("outcome", lit(LOADED)).alias("outcome")
            ),
            *exact_duplicates,
        ]
    )


def _inspect_keys(
    df: DataFrame, table: Table, stored: DataFrame | None
) -> tuple[set[Key], dict[Key, DataFrame]]:
    """Return the keys known to be unique in ``df`` and, per key, its values that already exist in ``stored``.

    Only key columns are compared, which avoids a full-row shuffle for keys without conflicts.
    """
    if stored is None:
        return (
            {table.key}
            if df.groupBy(*table.key).count().filter("count > 1").isEmpty()
            else set()
        ), {}
    duplicate_free_keys, existing_values = set(), {}
    for key in (table.key, *table.unique):
        key_values = df.selectExpr(*key, "false AS is_stored").union(
            stored.selectExpr(*key, "true").dropna()
        )
        key_counts = key_values.groupBy(*key).agg(
            expr("count_if(NOT is_stored) AS offers"),
            expr("max(is_stored) AS is_taken"),
        )
        conflicts, conflict_count = materialize_with_count(
            key_counts.filter("offers > 1 OR offers = 1 AND is_taken")
        )
        if not conflict_count or conflicts.filter("offers > 1").isEmpty():
            duplicate_free_keys.add(key)
        if conflict_count and not conflicts.filter("is_taken").isEmpty():
            existing_values[key] = conflicts.filter("is_taken").drop("offers")
    return duplicate_free_keys, existing_values


def _mark_failed(validated: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return validated.withColumn(
        "outcome", coalesce("outcome", when(condition, outcome))
    )


def _validate_rows(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Add an ``outcome`` for row-level and foreign key violations, null for valid rows."""
    rules_by_outcome = {
        "not_null": not_null_rules(table),
        "too_long": max_length_rules(table),
        "check": check_constraint_rules(table),
    }
    validated = df.withColumn(
        "outcome",
        first_matching_label(
            {
                outcome: has_violation(rules)
                for outcome, rules in rules_by_outcome.items()
            }
        ),
    )
    if table is CATEGORIES:
        return _mark_orphaned_descendants(validated)
    for fk in table.foreign_keys:
        flagged = flag_known_ids(
            validated,
            fk.column,
            parents[fk.parent].select(TABLES[fk.parent].id),
            "has_parent",
        )
        validated = _mark_failed(
            flagged, expr(f"{fk.column} IS NOT NULL AND NOT has_parent"), "orphan"
        ).drop("has_parent")
    return validated


def _mark_orphaned_descendants(categories: DataFrame) -> DataFrame:
    """Mark all descendants of a missing or rejected category as orphans."""
    orphans = resolve_ancestors(categories.filter("outcome IS NULL")).filter(
        "state = 'lost_parent'"
    )
    flagged = flag_known_ids(
        categories, "category_id", orphans.select("category_id").distinct(), "is_lost"
    )
    return _mark_failed(flagged, col("is_lost"), "orphan").drop("is_lost")


def _mark_duplicates(
    validated: DataFrame, table: Table, key: Key, precedence: Column
) -> DataFrame:
    duplicate_keys = materialize(
        find_duplicate_keys(
            validated.filter("outcome IS NULL"), key, F.min(precedence).alias("senior")
        )
    )
    if duplicate_keys.isEmpty():
        return validated
    marked = _mark_failed(
        validated.join(duplicate_keys, list(key), "left"),
        precedence != col("senior"),
        "duplicate",
    )
    marked = marked.select(*validated.columns)
    return _mark_orphaned_descendants(marked) if table is CATEGORIES else marked


def _expand_duplicate_rows(row_counts: DataFrame, table: Table) -> DataFrame:
    """Emit ``copies - 1`` duplicates of each row. Heavily duplicated rows are split across tasks to avoid skew."""
    rows_per_task = get_rows_per_task(row_counts.sparkSession)
    return (
        row_counts.filter("copies > 1")
        .withColumn(
            "first_copy", expr(f"explode(sequence(2L, copies, {rows_per_task}L))")
        )
        .repartition(
            get_shuffle_partitions(row_counts.sparkSession), "fingerprint", "first_copy"
        )
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(first_copy, least(first_copy + {rows_per_task - 1}, copies)))"
            ),
        )
        .select(*table.columns, lit("repeated").alias("outcome"))
    )
