"""The shop's standard views and lookup functions, exposed as jobs and registered in Spark SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import SECONDS_PER_DAY
from tillworks.operators import catalog, customers, hierarchy, sales
from tillworks.operators.rows import count_table_rows
from tillworks.sources.store import Store, open_store

# Default reporting period for the top products.
QUARTER = (date(2025, 7, 1), date(2025, 9, 30))

CATEGORY_PATH_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_category_path(id BIGINT)
RETURNS STRING
RETURN (SELECT max(path) FROM {prefix}category_paths WHERE category_id = id)
"""

# LIMIT cannot reference a function parameter. Spark still optimizes the row_number filter into a top-k.
TOP_PRODUCTS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_top_products_by_revenue(first_day DATE, last_day DATE, top INT DEFAULT 10)
RETURNS TABLE (product_id BIGINT, product_name STRING, total_qty BIGINT, revenue DECIMAL(38, 2))
RETURN
  SELECT product_id, name, total_qty, revenue
  FROM (
    SELECT product_id, name, total_qty, revenue, row_number() OVER (ORDER BY revenue DESC, product_id) AS place
    FROM (
      SELECT product_id, sum(quantity) AS total_qty, sum(quantity * unit_price) AS revenue
      FROM {prefix}sold_lines
      WHERE created_at >= timestamp_seconds(unix_date(first_day) * {day}L)
        AND created_at < timestamp_seconds((unix_date(last_day) + 1) * {day}L)
      GROUP BY product_id
    )
    JOIN {prefix}products USING (product_id)
  )
  WHERE place <= top
"""


def product_catalog(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Return active products with their category, brand and rating."""
    store = open_store(spark, data_dir)
    return catalog.build_product_catalog(
        store["products"], store["categories"], store["brands"], store["reviews"]
    )


def customer_stats(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Return the order count, spend and latest order for each active customer account."""
    store = open_store(spark, data_dir)
    return customers.compute_customer_stats(store["customers"], store["shop_orders"])


def category_tree(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Return the categories reachable from a root, with their path and depth."""
    return hierarchy.build_category_tree(
        hierarchy.resolve_ancestors(open_store(spark, data_dir)["categories"])
    )


def category_paths(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Return the breadcrumb path for every category ID in the categories or products table."""
    store = open_store(spark, data_dir)
    category_ids = (
        store["categories"]
        .select("category_id")
        .union(store["products"].select("category_id"))
    )
    return hierarchy.category_paths(
        hierarchy.resolve_ancestors(store["categories"]), category_ids
    )


def top_products_by_revenue(
    spark: SparkSession,
    data_dir: str | Store,
    first_day: date = QUARTER[0],
    last_day: date = QUARTER[1],
    limit: int = 10,
) -> DataFrame:
    """Return the products with the highest revenue in a date range."""
    store = open_store(spark, data_dir)
    return sales.top_products_by_revenue(
        store["order_items"],
        store["shop_orders"],
        store["products"],
        first_day,
        last_day,
        limit,
    )


def register_views(store: Store, prefix: str = "store_") -> None:
    """Create or replace the store's temporary views and SQL functions in its Spark session.

    Registers every table under its prefixed name; ``v_product_catalog``, ``v_customer_stats`` and
    ``v_category_tree``; ``fn_category_path(id)``; and
    ``fn_top_products_by_revenue(first_day, last_day, top => 10)``. They refresh on every commit that
    this process makes to the store's directory, until another store is registered.
    """
    category_files = ancestors = None

    def refresh_views(snapshot: Store) -> None:
        nonlocal category_files, ancestors
        if snapshot.files["categories"] != category_files:
            category_files, ancestors = snapshot.files[
                "categories"
            ], hierarchy.resolve_ancestors(snapshot["categories"])
        _define_views(snapshot, ancestors, prefix)

    refresh_views(store)
    store.follow((store.spark, "views"), refresh_views)
    for ddl_template in (CATEGORY_PATH_FUNCTION, TOP_PRODUCTS_FUNCTION):
        store.spark.sql(ddl_template.format(prefix=prefix, day=SECONDS_PER_DAY))


def _define_views(store: Store, ancestors: DataFrame, prefix: str) -> None:
    tables = {name: store[name] for name in store.files} | {
        "category_paths": hierarchy.category_paths(ancestors, ancestors),
        "sold_lines": sales.sold_lines(
            store["order_items"], store["shop_orders"], "created_at"
        ),
    }
    views = {prefix + name: df for name, df in tables.items()} | {
        "v_product_catalog": product_catalog(store.spark, store),
        "v_customer_stats": customer_stats(store.spark, store),
        "v_category_tree": hierarchy.build_category_tree(ancestors),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish_views(
    spark: SparkSession, data_dir: str | Store, prefix: str = "store_"
) -> DataFrame:
    """Register the store in Spark SQL and return the row count of each standard view and function."""
    register_views(open_store(spark, data_dir), prefix)
    first_day, last_day = QUARTER
    from_clauses = {
        name: name
        for name in ("v_product_catalog", "v_customer_stats", "v_category_tree")
    } | {
        "fn_category_path": f"{prefix}categories WHERE fn_category_path(category_id) IS NOT NULL",
        "fn_top_products_by_revenue": f"fn_top_products_by_revenue(DATE '{first_day}', DATE '{last_day}')",
    }
    return count_table_rows(
        {
            name: spark.sql(f"SELECT * FROM {clause}")
            for name, clause in from_clauses.items()
        },
        "object_name",
    )
