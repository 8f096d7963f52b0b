"""Helpers for building small shop datasets and comparing test results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.operators.pairs import SMALL_GROUP_SETTING
from tillworks.session import TASK_ROWS_SETTING
from tillworks.sources.schema import DECLARED_TABLES, DERIVED_TABLE_NAMES, LOAD_TIME

# Lower the thresholds so a few hundred rows exercise the code paths for large or skewed tables.
SMALL_TASK_CONF = {TASK_ROWS_SETTING: "8", SMALL_GROUP_SETTING: "4"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(7,3)": pa.decimal128(7, 3),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
}


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _default_value(table, column, row_number):
    """Return a valid default for an omitted column. IDs use the row number and foreign keys default to 1."""
    if not column.required:
        return None
    if column.name == table.id:
        return row_number
    if column.default not in (None, LOAD_TIME):
        return column.default
    defaults_by_name = {
        "valid_from": "2000-01-01",
        "valid_until": "2099-12-31",
        "method": "card",
    }
    defaults_by_type = {
        "string": f"{column.name[:4]}{row_number}",
        "timestamp": "2025-01-01",
    }
    return defaults_by_name.get(column.name, defaults_by_type.get(column.type, 1))


def _coerce_value(column, value):
    if value is not None and column.type.startswith("decimal"):
        return Decimal(str(value))
    parsers = {"timestamp": at, "date": date.fromisoformat}
    return (
        parsers[column.type](value)
        if isinstance(value, str) and column.type in parsers
        else value
    )


def build_arrow_table(table_name, records):
    table = DECLARED_TABLES[table_name]
    assert all(set(row) <= set(table.columns) for row in records)
    filled_records = [
        {
            column.name: _coerce_value(
                column, row.get(column.name, _default_value(table, column, row_number))
            )
            for column in table.fields
        }
        for row_number, row in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(
        filled_records,
        pa.schema({column.name: ARROW_TYPES[column.type] for column in table.fields}),
    )


def write_shop(data_dir, **tables):
    for name in DECLARED_TABLES:
        if name in tables or name not in DERIVED_TABLE_NAMES:
            pq.write_table(
                build_arrow_table(name, tables.get(name, [])),
                data_dir / f"{name}.parquet",
            )
    return str(data_dir)


def read_shop(data_dir, *table_names):
    """Read the given tables (all by default) from a directory of Parquet extracts, each as a list of dicts."""
    paths = {
        name: Path(data_dir, f"{name}.parquet")
        for name in table_names or DECLARED_TABLES
    }
    return {
        name: pq.read_table(path).to_pylist()
        for name, path in paths.items()
        if path.exists()
    }


def read_valid_orders(data_dir):
    """Return orders that are neither cancelled nor refunded, keyed by order ID."""
    orders = read_shop(data_dir, "shop_orders")["shop_orders"]
    return {
        order["order_id"]: order
        for order in orders
        if order["status"] not in ("cancelled", "refunded")
    }


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over a directory of Parquet extracts and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in DECLARED_TABLES.keys() - DERIVED_TABLE_NAMES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def collect_records(df):
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]


def _normalize_value(value):
    return (
        round(value, 9)
        if isinstance(value, float)
        else tuple(value) if isinstance(value, list) else value
    )


def to_multiset(records):
    """Convert records to a multiset for order-insensitive comparison."""
    return Counter(
        tuple((name, _normalize_value(row[name])) for name in sorted(row))
        for row in records
    )


def snapshot_store(store):
    return {name: to_multiset(collect_records(store[name])) for name in store.files}


def assert_store_matches_reference(store, shop, reference):
    """Assert that the store matches the sequential reference model's state after processing the shop's requests."""
    expected = {
        "request_outcomes": reference.outcomes,
        "rejected_requests": reference.rejected,
        "shop_orders": shop["shop_orders"] + reference.orders,
        "order_items": shop["order_items"] + reference.lines,
        "products": reference.products.values(),
        "promo_codes": reference.codes.values(),
    }
    for name, expected_rows in expected.items():
        assert to_multiset(collect_records(store[name])) == to_multiset(
            expected_rows
        ), name
    assert to_multiset(collect_records(store.get("price_history"))) == to_multiset(
        reference.price_history
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
