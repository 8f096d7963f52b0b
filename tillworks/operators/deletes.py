"""Bulk deletes that apply each foreign key's ON DELETE action: cascade, set null or restrict."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from tillworks.functions.text import concat_key
from tillworks.operators.rows import Tables, flag_known_ids, union_all
from tillworks.sources.schema import TABLES, ForeignKey, OnDelete, Table
from tillworks.sources.scratch import materialize, create_empty_df

BLOCKERS_DDL = "table_name string, row_id bigint, child_table string, child_rows bigint"


class DeleteRestricted(ValueError):
    """Raised when a delete would violate an ON DELETE RESTRICT foreign key."""


@dataclass(frozen=True)
class DeleteResult:
    """The affected tables after a delete, and a log of the changes.

    The log has a row for each affected row and action: ``table_name``, ``row_key``, ``action``
    (``deleted`` or ``set_null``), and ``parent_id``, the deleted parent that triggered the action, if any.
    """

    tables: dict[str, DataFrame]
    log: DataFrame


def _get_foreign_keys_to(
    parents: Tables, table: Table, on_delete: OnDelete
) -> list[ForeignKey]:
    return [
        fk
        for fk in table.foreign_keys
        if fk.on_delete is on_delete and fk.parent in parents
    ]


def _find_blocking_references(
    tables: Tables, rows_to_delete: Tables
) -> list[DataFrame]:
    return [
        child_df.groupBy(col(fk.column).alias("row_id"))
        .count()
        .join(
            rows_to_delete[fk.parent].selectExpr(f"{TABLES[fk.parent].id} AS row_id"),
            "row_id",
            "left_semi",
        )
        .selectExpr(
            f"'{fk.parent}' AS table_name",
            "row_id",
            f"'{child}' AS child_table",
            "count AS child_rows",
        )
        for child, child_df in tables.items()
        for fk in _get_foreign_keys_to(rows_to_delete, TABLES[child], OnDelete.RESTRICT)
    ]


def delete_blockers(tables: Tables, rows_to_delete: Tables) -> DataFrame:
    """Return the rows blocked by a RESTRICT foreign key, with the child table and its referencing row count."""
    spark = next(iter(tables.values())).sparkSession
    return union_all(
        _find_blocking_references(tables, rows_to_delete)
        or [create_empty_df(spark, BLOCKERS_DDL)]
    )


def filter_deletable_rows(tables: Tables, table_name: str, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are not referenced through a RESTRICT foreign key."""
    blocked_ids = delete_blockers(tables, {table_name: df}).selectExpr(
        f"row_id AS {TABLES[table_name].id}"
    )
    return df.join(blocked_ids, TABLES[table_name].id, "left_anti")


def delete_rows(tables: Tables, rows_to_delete: Tables) -> DeleteResult:
    """Delete each table's ``rows_to_delete`` by primary key and propagate to dependent rows.

    Raises ``DeleteRestricted`` if a RESTRICT foreign key blocks any of the deletes. Existing
    foreign key violations are left unchanged.
    """
    target_keys = {
        name: materialize(df.select(*TABLES[name].key).distinct())
        for name, df in rows_to_delete.items()
    }
    tables_in_dependency_order = [
        table for table in TABLES.values() if table.name in tables
    ]
    referenced_tables = {
        parent for table in tables_in_dependency_order for parent in table.parents
    }
    deleted_ids, updated_tables, logs = {}, {}, []
    for table in tables_in_dependency_order:
        df = tables[table.name]
        marked = _mark_deleted(df, table, target_keys.get(table.name), deleted_ids)
        if marked is not None:
            deleted = marked.filter("is_doomed")
            if table.name in referenced_tables:
                deleted = materialize(deleted.select(table.id, "followed"))
                deleted_ids[table.name] = deleted.select(table.id)
            logs.append(_build_delete_log(deleted, table, "deleted", col("followed")))
            df = updated_tables[table.name] = marked.filter("NOT is_doomed").select(
                *df.columns
            )

        for fk in _get_foreign_keys_to(deleted_ids, table, OnDelete.SET_NULL):
            flagged = flag_known_ids(
                df, fk.column, deleted_ids[fk.parent], "is_cleared"
            )
            logs.append(
                _build_delete_log(
                    flagged.filter("is_cleared"), table, "set_null", col(fk.column)
                )
            )
            nullified = flagged.withColumn(
                fk.column, expr(f"if(is_cleared, NULL, {fk.column})")
            )
            df = updated_tables[table.name] = nullified.drop("is_cleared")

    if blocker := delete_blockers(tables, deleted_ids).first():
        parent, row_id, child, count = blocker
        raise DeleteRestricted(
            f"Row {row_id} of {parent} still has {count} rows in {child}"
        )
    return DeleteResult(updated_tables, union_all(logs))


def _mark_deleted(
    df: DataFrame, table: Table, target_keys: DataFrame | None, deleted_ids: Tables
) -> DataFrame | None:
    """Add the delete flag ``is_doomed`` and, for cascades, the deleted parent's id as ``followed``.

    Returns None if no direct or cascading delete applies to the table.
    """
    cascade_fks = _get_foreign_keys_to(deleted_ids, table, OnDelete.CASCADE)
    if target_keys is None and not cascade_fks:
        return None
    marked = df.withColumn("followed", lit(None).cast("bigint"))
    for fk in cascade_fks:
        flagged = flag_known_ids(marked, fk.column, deleted_ids[fk.parent], "follows")
        marked = flagged.withColumn(
            "followed", expr(f"if(follows, {fk.column}, followed)")
        ).drop("follows")
    should_delete = isnotnull("followed")
    if target_keys is not None:
        marked = marked.join(
            target_keys.withColumn("is_named", lit(True)), list(table.key), "left"
        )
        should_delete |= isnotnull("is_named")
    return marked.withColumn("is_doomed", should_delete)


def _build_delete_log(
    df: DataFrame, table: Table, action: str, parent_id: Column
) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        concat_key(table.key).alias("row_key"),
        lit(action).alias("action"),
        parent_id.alias("parent_id"),
    )
