"""Product recommendations from association rules: "customers who bought this also bought that"."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr

from tillworks.operators import windows
from tillworks.operators.pairs import Groups, symmetrize_pairs
from tillworks.operators.sales import sold_lines
from tillworks.sources.scratch import materialize

# Minimum fraction of the trigger product's baskets in which an association rule must hold.
MIN_CONFIDENCE = 0.05

# Scores are summed as integer millionths, so they do not depend on summation order.
SCALE = 1_000_000

PURCHASE = ["customer_id", "product_id"]


def recommend_products(
    order_items: DataFrame,
    order_history: DataFrame,
    products: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top-scoring active products that each buyer in ``order_history`` has not yet purchased.

    A product's score is its share of all buyers plus the confidence of every association rule that
    recommends it based on one of the buyer's purchases.
    """
    order_lines = materialize(
        sold_lines(order_items, order_history, "customer_id").select(
            "order_id", *PURCHASE
        )
    )
    distinct_purchases = materialize(order_lines.select(*PURCHASE).distinct())
    purchases = materialize(
        windows.over(
            distinct_purchases,
            by=["customer_id"],
            tiebreak="product_id",
            nth=windows.row_number(),
        )
    )
    ranked_products = materialize(_rank_by_popularity(purchases, products))
    rules = _mine_association_rules(order_lines, ranked_products)
    rule_candidates = purchases.selectExpr("customer_id", "product_id AS trigger").join(
        rules, "trigger"
    )
    # For a buyer of n products, the n + limit most popular ones include at least `limit` not yet purchased.
    popular_candidates = purchases.selectExpr(
        "customer_id",
        f"explode(sequence(if(nth = 1, 1, nth + {limit}), nth + {limit})) AS popularity_rank",
    ).join(ranked_products, "popularity_rank")
    scores = (
        rule_candidates.select(*PURCHASE, "popularity", "confidence")
        .unionByName(
            popular_candidates.selectExpr(*PURCHASE, "popularity", "0 AS confidence")
        )
        .unionByName(purchases.select(*PURCHASE, "nth"), allowMissingColumns=True)
        .groupBy(*PURCHASE)
        .agg(
            expr(f"(max(popularity) + sum(confidence)) / {SCALE} AS score"),
            count("nth").alias("times_bought"),
        )
        .filter("times_bought = 0")
    )
    recommendations = windows.top_per_group(
        scores, ["customer_id"], [desc("score"), "product_id"], limit
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank active products by popularity, the share of all buyers who purchased them."""
    buyer_count = max(purchases.filter("nth = 1").count(), 1)
    product_popularity = (
        products.filter("is_active")
        .join(purchases.groupBy("product_id").count(), "product_id", "left")
        .selectExpr(
            "product_id", f"coalesce(count, 0) * {SCALE} / {buyer_count} AS popularity"
        )
    )
    return windows.over(
        materialize(product_popularity),
        order=[-col("popularity")],
        tiebreak="product_id",
        popularity_rank=windows.row_number(),
    )


def _mine_association_rules(
    order_lines: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Return rules from a ``trigger`` product to a co-purchased active product that meet ``MIN_CONFIDENCE``.

    Every basket is counted in full. Each pair's count is reduced by one to discount chance co-occurrence.
    """
    baskets = Groups.of(order_lines.select("order_id", "product_id"))
    return materialize(
        symmetrize_pairs(baskets.frequent_pairs(at_least=2), "together")
        .join(baskets.supports.toDF("a", "support"), "a")
        .selectExpr(
            "a AS trigger",
            "b AS product_id",
            f"(together - 1) * {SCALE} DIV support AS confidence",
        )
        .filter(col("confidence") >= MIN_CONFIDENCE * SCALE)
        .join(ranked_products.select("product_id", "popularity"), "product_id")
    )
