import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, lead, lit, ntile, rank, row_number

from tests.support import at, to_multiset, physical_plan, collect_records, rows
from tillworks.operators import windows
from tillworks.operators.asof import join_as_of
from tillworks.operators.rows import assign_ids
from tillworks.sources.scratch import materialize


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a skewed DataFrame with two hot keys (one null), many ties, null sort keys and extreme ids."""
    rng = random.Random(0)
    ids = [2**63 - 1, -(2**63), *range(598)]
    data = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(40)}"]),
            rng.choice(
                [None, Decimal(5), Decimal(5), Decimal(rng.randrange(900)) / 100]
            ),
            at("2025-01-01") + timedelta(microseconds=rng.randrange(20)),
            rng.randrange(-5, 9),
            rng.choice([None] * 30 + [row_id]),
        )
        for row_id in ids
    ]
    schema = (
        "id long, key string, price decimal(5,2), time timestamp, amount int, rare long"
    )
    return materialize(spark.createDataFrame(data, schema))


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("order", [["price"], ["time", "price"]])
def test_block_windows_match_native_windows(skewed, tiny_tasks, by, order):
    actual = windows.over(
        skewed,
        by=by,
        order=order,
        tiebreak="id",
        number=windows.row_number(),
        rank=windows.rank(),
        so_far=windows.running_sum("amount"),
        rare_so_far=windows.running_sum(col("rare") % 100),
        with_ties=windows.running_sum_with_ties("amount"),
        whole=windows.group_sum("amount"),
        size=windows.group_size(),
        previous=windows.previous("rare"),
        following=windows.following("amount"),
    )
    partition_window = Window.partitionBy(*by)
    rank_window = partition_window.orderBy(*order)
    row_window = partition_window.orderBy(*order, "id")
    expected = skewed.withColumns(
        {
            "number": row_number().over(row_window),
            "rank": rank().over(rank_window),
            "so_far": F.sum("amount").over(row_window),
            "rare_so_far": F.sum(col("rare") % 100).over(row_window),
            "with_ties": F.sum("amount").over(rank_window),
            "whole": F.sum("amount").over(partition_window),
            "size": count("*").over(partition_window),
            "previous": last("rare", True).over(
                row_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": lead("amount").over(row_window),
        }
    )
    assert "_block" in physical_plan(actual)
    assert to_multiset(collect_records(actual)) == to_multiset(
        collect_records(expected)
    )


def test_tied_rows_are_distributed_across_blocks(spark, tiny_tasks):
    block_size = windows.BlockWindowFunction(
        lambda frames: count("*").over(frames.whole), count("*"), lambda *_: lit(0)
    )
    all_tied = spark.range(3_200).selectExpr(
        "id", "sign(id + 1) AS key", "sign(id + 2) AS value"
    )
    with_block_size = windows.over(
        all_tied, by=["key"], order=["value"], tiebreak="id", block_rows=block_size
    )
    assert with_block_size.agg(F.max("block_rows")).first()[0] < 400


def test_groups_that_fit_in_one_task_are_not_split(skewed):
    assert "_block" not in physical_plan(
        windows.over(skewed, by=["key"], tiebreak="id", number=windows.row_number())
    )


def test_tile_matches_ntile_for_small_groups(spark):
    positions = spark.range(1, 24).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS position"
    )
    expected = ntile(5).over(Window.partitionBy("size").orderBy("position"))
    assert set(
        rows(positions, windows.tile(col("position"), col("size"), 5) == expected)
    ) == {(True,)}


def test_assigned_ids_are_consecutive(spark):
    sparse_keys = spark.range(50).selectExpr("1000 - 7 * id AS key")
    with_ids = assign_ids(
        sparse_keys, "new_id", in_order_of="key", after=2**40
    ).orderBy("key")
    assert rows(with_ids, "new_id") == [(2**40 + offset,) for offset in range(1, 51)]


def test_as_of_join_takes_latest_non_null_value_per_column(spark):
    probes = spark.createDataFrame(
        [(1, 1, 4), (2, 1, 5), (3, 1, 9), (4, 2, 9)], "probe long, key int, t int"
    )
    events = spark.createDataFrame(
        [(8, 1, 5, "late", None), (7, 1, 5, "early", "x"), (1, 1, 6, None, "y")],
        "event long, key int, s int, a string, b string",
    )
    joined = join_as_of(
        probes, events, "key", ("t", "probe"), ("s", "event"), ["a", "b"]
    ).orderBy("probe")
    assert rows(joined, "a", "b") == [
        (None, None),
        ("late", "x"),
        ("late", "y"),
        (None, None),
    ]
