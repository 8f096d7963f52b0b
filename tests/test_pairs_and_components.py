import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import ceil, col, greatest, lit

from tests.support import rows, settings
from tillworks.operators import baskets
from tillworks.operators.components import preaggregate_edges, find_connected_components
from tillworks.operators.pairs import SMALL_GROUP_SETTING, Groups
from tillworks.sources.scratch import materialize


def create_order_items_df(spark, groups):
    order_items = [
        (order_id, item) for order_id, group in enumerate(groups) for item in group
    ]
    return materialize(
        spark.createDataFrame(order_items, "order_id long, product_id long")
    )


@pytest.mark.parametrize(
    ("at_least", "one_in"), [(1, None), (2, None), (4, None), (2, 3)]
)
def test_pair_counts_are_exact_across_small_and_large_groups(
    spark, tiny_tasks, at_least, one_in
):
    rng = random.Random(at_least)
    groups = [
        rng.choices(range(25), k=rng.choice([1, 2, 3, 4, 4, 7, 15])) for _ in range(60)
    ] + [range(30)]
    groups += [range(26, 40), range(33, 45), range(36, 45), [37, 38], [41]]
    supports = Counter(item for group in groups for item in set(group))
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(set(group)), 2)
    )
    expected = [
        (a, b, pair_count)
        for (a, b), pair_count in sorted(pair_counts.items())
        if pair_count >= at_least
        and (not one_in or pair_count * one_in >= max(supports[a], supports[b]))
    ]
    item_groups = Groups.of(create_order_items_df(spark, groups))
    if one_in:
        edges = item_groups.links(
            lambda a, b: greatest(lit(at_least), ceil(greatest(a, b) / one_in))
        )
        assert dict(rows(edges.degrees())) == Counter(
            item for a, b, _ in expected for item in (a, b)
        )
    pairs_df = edges.pairs() if one_in else item_groups.frequent_pairs(at_least)
    assert expected and sorted(rows(pairs_df, "a", "b", "together")) == expected


def test_large_basket_contributes_to_support_without_pair_explosion(spark):
    large_df = spark.range(100_000).selectExpr("-1L AS order_id", "id AS product_id")
    items_df = create_order_items_df(spark, [[1, 2, 3]] * 4 + [[7, 8]]).union(large_df)
    assert sorted(rows(baskets.find_frequent_itemsets(items_df))) == [
        ("1,2", 2, 5),
        ("1,2,3", 3, 5),
        ("1,3", 2, 5),
        ("2,3", 2, 5),
    ]


def test_copurchase_ties_in_large_baskets_are_broken_by_lowest_id(spark):
    large_df = spark.range(50_000).selectExpr(
        "explode(array(-1L, -2L)) AS order_id", "id AS product_id"
    )
    copurchases_df = baskets.find_copurchased_products(
        create_order_items_df(spark, [[900, 40_000]]).union(large_df), limit=2
    )
    result_df = copurchases_df.filter("product_id IN (0, 900, 49999)").orderBy(
        "product_id", "position"
    )
    assert rows(result_df, "companion_id", "together") == [
        (1, 2),
        (2, 2),
        (40_000, 3),
        (0, 2),
        (0, 2),
        (1, 2),
    ]


def test_top_pair_is_not_limited_to_best_sellers(spark):
    items_df = create_order_items_df(
        spark, [[1], [2]] * 5 + [[1, 2]] * 2 + [[3, 4]] * 3
    )
    products_df = spark.range(5).selectExpr("id AS product_id", "string(id) AS name")
    with settings(spark, {SMALL_GROUP_SETTING: "2"}):
        assert rows(baskets.find_top_product_pairs(items_df, products_df, limit=1)) == [
            (3, 4, "3", "4", 3)
        ]


def test_large_baskets_form_one_component_without_enumerating_edges(spark):
    large_df = spark.range(50_000).selectExpr(
        "explode(array(-1L, -2L)) AS order_id", "id AS product_id"
    )
    groups_df = baskets.copurchase_groups(
        create_order_items_df(spark, [[7, 8, 60_000]] * 2).union(large_df)
    )
    summary_df = groups_df.groupBy("group_id", "group_size", "links").count()
    assert sorted(rows(summary_df)) == [
        (0, 50_001, 2, 1),
        (0, 50_001, 49_999, 49_998),
        (0, 50_001, 50_000, 2),
    ]


@pytest.mark.parametrize("own_buyers", [0, 5])
def test_full_catalog_buyers_do_not_generate_quadratic_candidates(spark, own_buyers):
    buyers_expr = f"explode(concat(array(-1L, -2L), slice(sequence(10 * id + 10, 10 * id + 19), 1, {own_buyers})))"
    items_df = create_order_items_df(spark, [[7, 8]] * 3).union(
        spark.range(50_000).selectExpr(buyers_expr, "id")
    )
    orders_df = items_df.selectExpr(
        "order_id", "order_id AS customer_id", "'new' AS status"
    ).distinct()
    assert rows(baskets.similar_products(items_df, orders_df)) == [
        (7, 8, 5, 5 / (5 + 2 * own_buyers))
    ]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node + 1, node) for node in range(400)]
    star = [(1_000, leaf) for leaf in range(900, 1_000)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (5_000, 5_000)], "a long, b long"
    )
    actual = sorted(rows(find_connected_components(edges_df)))
    components = [range(-3, 0), range(401), range(900, 1_001)]
    assert actual == [
        (node, component[0], len(component))
        for component in components
        for node in component
    ]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_preaggregation_reduces_edges_and_preserves_components(spark, id_type):
    rng = random.Random(0)
    random_edges = [
        rng.choices(range(start, start + 20), k=2)
        for start in range(0, 180, 20)
        for _ in range(45)
    ]
    edges_df = spark.createDataFrame(
        [*random_edges, (None, 1), (999, 999)], "a long, b long"
    )
    edges_df = materialize(
        edges_df.select(col("a").cast(id_type), col("b").cast(id_type))
    )
    reduced_df = materialize(preaggregate_edges(edges_df))
    assert reduced_df.count() < len(random_edges) * 0.7
    assert sorted(rows(find_connected_components(reduced_df))) == sorted(
        rows(find_connected_components(edges_df))
    )
    assert preaggregate_edges(edges_df.filter("a IS NULL")).isEmpty()
