"""Market basket analysis: find products that are bought together.

A basket is the set of distinct products in an order, regardless of order status or line
quantities. Large baskets are never skipped or truncated; see ``pairs`` for how they are handled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_distinct, desc, expr, greatest, lit

from tillworks.operators.components import find_connected_components
from tillworks.operators.pairs import Groups, symmetrize_pairs, get_small_group_size
from tillworks.operators.rows import union_all
from tillworks.operators.sales import sold_lines
from tillworks.operators.windows import top_per_group
from tillworks.sources.scratch import materialize


def _build_baskets(order_items: DataFrame) -> Groups:
    return Groups.of(order_items.select("order_id", "product_id"))


def _filter_items_by_product(order_items: DataFrame, products: DataFrame) -> DataFrame:
    return order_items.join(products, "product_id", "left_semi").select(
        "order_id", "product_id"
    )


def _count_items_by_product(order_items: DataFrame) -> DataFrame:
    """Count order lines per product, an upper bound on the support of the product and of any pair containing it."""
    return order_items.groupBy("product_id").agg(F.count("*").alias("lines"))


def find_top_product_pairs(
    order_items: DataFrame, products: DataFrame, min_orders: int = 2, limit: int = 15
) -> DataFrame:
    """Return the product pairs that co-occur in the most orders, breaking ties by lowest ids.

    The first pass pairs only the best sellers, few enough to keep every basket small. The lowest
    support among their top pairs becomes the pruning threshold. If any other product has enough
    lines to reach it, a second pass counts pairs over all such candidates.
    """
    line_counts = materialize(
        _count_items_by_product(order_items).join(products, "product_id", "left_semi")
    )
    small_group_size = get_small_group_size(order_items.sparkSession)

    def get_top_pairs(baskets: Groups, min_support: int) -> DataFrame:
        pairs = baskets.frequent_pairs(min_support, best=limit)
        return materialize(pairs.orderBy(desc("together"), "a", "b").limit(limit))

    best_sellers = line_counts.orderBy(desc("lines"), "product_id").limit(
        small_group_size
    )
    top_pairs = get_top_pairs(
        Groups.all_small(_filter_items_by_product(order_items, best_sellers)),
        min_orders,
    )
    pair_count, lowest_support = top_pairs.agg(F.count("*"), F.min("together")).first()
    threshold = lowest_support if pair_count == limit else min_orders
    candidates = line_counts.filter(col("lines") >= threshold)
    if candidates.count() > small_group_size:
        top_pairs = get_top_pairs(
            Groups.of(materialize(_filter_items_by_product(order_items, candidates))),
            threshold,
        )
    return (
        top_pairs.join(products.selectExpr("product_id AS a", "name AS product_a"), "a")
        .join(products.selectExpr("product_id AS b", "name AS product_b"), "b")
        .selectExpr(
            "a AS product_a_id",
            "b AS product_b_id",
            "product_a",
            "product_b",
            "together",
        )
        .orderBy(desc("together"), "product_a_id", "product_b_id")
        .limit(limit)
    )


def find_copurchased_products(
    order_items: DataFrame, min_orders: int = 2, limit: int = 5
) -> DataFrame:
    """Return the products most often bought together with each product.

    ``confidence`` is the fraction of the product's baskets that contain the co-purchased product.
    ``lift`` divides that by the fraction of all baskets that contain the co-purchased product.
    """
    baskets = _build_baskets(order_items)
    pairs = symmetrize_pairs(baskets.frequent_pairs(min_orders, best=limit), "together")
    top_pairs = top_per_group(pairs, ["a"], [desc("together"), "b"], limit)
    return baskets.with_supports(top_pairs).selectExpr(
        "a AS product_id",
        "position",
        "b AS companion_id",
        "together",
        "together / support_a AS confidence",
        f"together / support_a / (support_b / {baskets.count()}) AS lift",
    )


def _min_count_threshold(count: Column, denominator: int) -> Column:
    return ceil(count / denominator)


def copurchase_groups(
    order_items: DataFrame, min_orders: int = 2, threshold_denominator: int = 10
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, each labelled by its lowest id.

    Two products have an edge if they share at least ``min_orders`` baskets and at least
    ``1 / threshold_denominator`` of each product's baskets.
    """
    edges = _build_baskets(order_items).links(
        lambda a, b: greatest(
            lit(min_orders), _min_count_threshold(greatest(a, b), threshold_denominator)
        )
    )
    return (
        find_connected_components(edges.skeleton())
        .join(edges.degrees().toDF("node", "links"), "node")
        .selectExpr(
            "node AS product_id", "component AS group_id", "size AS group_size", "links"
        )
    )


def find_frequent_itemsets(
    order_items: DataFrame, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` products that appear in at least ``min_orders`` baskets.

    As in Apriori, itemsets grow by one product per level. Two frequent itemsets that differ only in their
    last product form a candidate, so each level reduces to counting pairs within a basket and common prefix.
    """
    candidate_products = materialize(
        _count_items_by_product(order_items).filter(col("lines") >= min_orders)
    )
    members = _filter_items_by_product(order_items, candidate_products).selectExpr(
        "array(order_id)", "array(product_id)"
    )
    merged_itemset_sql = "array_append(a, element_at(b, -1))"
    levels = []
    for size in range(2, max_size + 1):
        groups = Groups.of(members)
        frequent_pairs = materialize(groups.frequent_pairs(min_orders))
        levels.append(
            frequent_pairs.selectExpr(f"{merged_itemset_sql} AS ids", "together")
        )
        if size == max_size or frequent_pairs.isEmpty():
            break
        members = materialize(
            groups.occurrences(frequent_pairs).selectExpr(
                "array_prepend(a, group[0]) AS group", f"{merged_itemset_sql} AS item"
            )
        )
    return union_all(levels).selectExpr(
        "array_join(CAST(ids AS array<string>), ',') AS product_ids",
        "size(ids) AS set_size",
        "together",
    )


def find_heavy_hitter_pairs(
    order_items: DataFrame, threshold_denominator: int = 20_000
) -> DataFrame:
    """Find pairs that account for more than ``1 / threshold_denominator`` of all pair occurrences.

    The total pair count is derived from basket sizes, and products below the support threshold are
    pruned before pairing. The long tail is never counted, and the returned counts are exact.
    """
    basket_sizes = order_items.groupBy("order_id").agg(
        count_distinct("product_id").cast("decimal(19)").alias("size")
    )
    total_pairs = (
        int(basket_sizes.agg(expr("coalesce(sum(size * (size - 1)), 0)")).first()[0])
        // 2
    )
    min_support = total_pairs // threshold_denominator + 1
    candidate_products = materialize(
        _count_items_by_product(order_items).filter(col("lines") >= min_support)
    )
    pairs = Groups.of(
        _filter_items_by_product(order_items, candidate_products)
    ).frequent_pairs(min_support)
    return pairs.selectExpr("a AS product_a_id", "b AS product_b_id", "together")


def similar_products(
    order_items: DataFrame,
    orders: DataFrame,
    min_buyers: int = 5,
    threshold_denominator: int = 5,
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of at least ``1 / threshold_denominator``.

    The search is exact: there are no false negatives among products with at least ``min_buyers`` buyers.
    """
    lines = sold_lines(order_items, orders, "customer_id")
    purchases = materialize(lines.select("customer_id", "product_id").distinct())
    candidate_products = materialize(
        purchases.groupBy("product_id").count().filter(col("count") >= min_buyers)
    )
    candidate_purchases = purchases.join(
        candidate_products, "product_id", "left_semi"
    ).select(*purchases.columns)

    def compute_min_overlap(a: Column, b: Column) -> Column:
        """Return the overlap needed for ``overlap / (a + b - overlap) >= 1 / threshold_denominator``.

        Also applies the bounds this implies when one set size is only a lower bound.
        """
        size_sum = greatest(a, lit(min_buyers)) + greatest(b, lit(min_buyers))
        return greatest(
            _min_count_threshold(size_sum, threshold_denominator + 1),
            _min_count_threshold(greatest(a, b), threshold_denominator),
        )

    pairs = (
        Groups.of(materialize(candidate_purchases)).links(compute_min_overlap).pairs()
    )
    return pairs.selectExpr(
        "a AS product_a_id",
        "b AS product_b_id",
        "together AS shared_buyers",
        "together / (both - together) similarity",
    )
