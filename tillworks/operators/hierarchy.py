"""Operations on the category hierarchy, which may have any depth, multiple roots, cycles and missing parents.

``resolve_ancestors`` traverses it once. The other functions take its result as ``ancestors``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    repeat,
    reverse,
    size,
)

from tillworks.functions.money import line_revenue, or_zero, total
from tillworks.functions.text import first_matching_label
from tillworks.operators.sales import sold_lines
from tillworks.sources.scratch import materialize, materialize_with_count

# The separator between names in a path, and the indentation per tree level.
PATH_SEPARATOR = " → "
INDENT = "    "

JUMPS_PER_PASS = 3


def resolve_ancestors(categories: DataFrame) -> DataFrame:
    """Return each category with its full ancestor path.

    ``ids`` and ``names`` list the category and then its ancestors, each once. ``next_id`` is the
    parent of the last one. ``state`` records why traversal stopped: ``rooted``, ``lost_parent``,
    ``on_loop`` or ``below_loop``.

    Uses pointer jumping: each pass appends the paths already resolved for a category's ancestors,
    quadrupling the path length. The number of passes is therefore logarithmic in the depth.
    """
    ancestors = categories.selectExpr(
        "*",
        "array(category_id) AS ids",
        "array(name) AS names",
        "parent_id AS next_id",
        "parent_id IS NOT NULL AS unfinished",
    )
    unfinished = True
    while unfinished:
        ancestors, unfinished = materialize_with_count(
            _truncate_cycles(_extended(ancestors)), "unfinished"
        )
    states = {
        "rooted": isnull("next_id"),
        "on_loop": expr("next_id = category_id"),
        "below_loop": expr("array_contains(ids, next_id)"),
    }
    return ancestors.drop("unfinished").withColumn(
        "state", first_matching_label(states, "lost_parent")
    )


def _extended(ancestors: DataFrame) -> DataFrame:
    parent_paths = ancestors.selectExpr(
        "category_id AS next_id", "struct(ids, names, next_id, unfinished) AS above"
    )
    extended_cols = {
        "ids": expr("if(above IS NULL, ids, concat(ids, above.ids))"),
        "names": expr("if(above IS NULL, names, concat(names, above.names))"),
        "next_id": expr("if(above IS NULL, next_id, above.next_id)"),
        "unfinished": expr("above.unfinished IS TRUE"),
    }
    for _ in range(JUMPS_PER_PASS):
        ancestors = (
            ancestors.join(parent_paths, "next_id", "left")
            .withColumns(extended_cols)
            .drop("above")
        )
    return ancestors


def _truncate_cycles(ancestors: DataFrame) -> DataFrame:
    """Truncate each ancestor path before its first repeated category."""
    truncated_cols = {
        "ids": expr("slice(ids, 1, kept)"),
        "names": expr("slice(names, 1, kept)"),
        "next_id": expr("coalesce(get(ids, kept), next_id)"),
        "unfinished": expr("unfinished AND NOT array_contains(ids, next_id)"),
    }
    return (
        ancestors.withColumn("kept", size(array_distinct("ids")))
        .withColumns(truncated_cols)
        .drop("kept")
    )


def _format_path_from_root() -> Column:
    return array_join(reverse("names"), PATH_SEPARATOR)


def build_category_tree(ancestors: DataFrame) -> DataFrame:
    """Return every category reachable from a root, with its full path and depth (1 for a root)."""
    path_cols = (
        _format_path_from_root().alias("full_path"),
        size("ids").alias("depth"),
    )
    rooted = ancestors.filter("state = 'rooted'").select(
        "category_id", "name", "slug", "parent_id", *path_cols
    )
    return rooted.orderBy("full_path", "category_id")


def category_paths(ancestors: DataFrame, ids: DataFrame) -> DataFrame:
    """Return breadcrumbs for each distinct ``category_id`` in ``ids``, null if it is unknown or leads to a cycle.

    ``path`` orders the names by id, and ``path_by_depth`` from the top down. They
    differ when a parent was created after its child.
    """
    path_by_id = array_join(
        array_sort(arrays_zip("ids", "names")).getField("names"), PATH_SEPARATOR
    )
    acyclic = ancestors.filter("state IN ('rooted', 'lost_parent')")
    paths = acyclic.select(
        "category_id",
        path_by_id.alias("path"),
        _format_path_from_root().alias("path_by_depth"),
    )
    return ids.select("category_id").distinct().join(paths, "category_id", "left")


def build_category_subtree(
    ancestors: DataFrame, products: DataFrame, slug: str
) -> DataFrame:
    """Return a category and its descendants, indented by level, with the count of products directly in each."""
    root_id = lit(
        ancestors.filter(col("slug") == slug).agg(F.min("category_id")).first()[0]
    ).cast("bigint")
    product_counts = products.groupBy("category_id").agg(
        count("*").alias("products_count")
    )
    indented_name = concat(repeat(lit(INDENT), col("level")), "name")
    return (
        ancestors.withColumn("level", array_position("ids", root_id).cast("int") - 1)
        .filter("level >= 0")
        .join(product_counts, "category_id", "left")
        .select("category_id", indented_name.alias("tree"), or_zero("products_count"))
        .orderBy("category_id")
    )


def find_category_roots(ancestors: DataFrame) -> DataFrame:
    """Return where each category's ancestor path ends and the number of hops to get there.

    ``anchor_id`` is the last category on the path or, for a cycle, the lowest id in the cycle.
    """
    end_position = expr(
        "CAST(if(array_contains(ids, next_id), array_position(ids, next_id), size(ids)) AS int)"
    )
    return ancestors.withColumn("stop", end_position).selectExpr(
        "category_id",
        "state",
        "array_min(slice(ids, stop, size(ids))) AS anchor_id",
        "stop - 1 AS hops",
    )


def category_revenue_rollup(
    ancestors: DataFrame, products: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each category's own revenue, plus the revenue and distinct order count of its subtree."""
    closure = ancestors.selectExpr(
        "category_id AS own_id", "explode(ids) AS category_id"
    )
    # Pre-aggregate to one row per order and category so that even the largest order fits in a single task.
    order_revenue = materialize(
        sold_lines(
            order_items.join(
                products.selectExpr("product_id", "category_id AS own_id"), "product_id"
            ),
            orders,
        )
        .groupBy("order_id", "own_id")
        .agg(total(line_revenue()).alias("revenue"))
    )
    order_counts = (
        order_revenue.repartition("order_id")
        .join(closure, "own_id")
        .groupBy("category_id")
        .agg(count_distinct("order_id").alias("subtree_orders"))
    )
    category_revenue = (
        closure.join(
            order_revenue.groupBy("own_id").agg(total("revenue").alias("revenue")),
            "own_id",
            "left",
        )
        .groupBy("category_id")
        .agg(
            count("*").alias("subtree_size"),
            total(expr("if(own_id = category_id, revenue, NULL)")).alias("own_revenue"),
            total("revenue").alias("subtree_revenue"),
        )
    )
    metric_cols = map(or_zero, ("own_revenue", "subtree_revenue", "subtree_orders"))
    rollup = ancestors.join(category_revenue, "category_id").join(
        order_counts, "category_id", "left"
    )
    return rollup.select("category_id", "name", "subtree_size", *metric_cols)
