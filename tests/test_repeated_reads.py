"""Tests for table scan counts and handling of null or duplicate rows in order placement and cancellation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import build_arrow_table, physical_plan, rows, settings
from tillworks import Store
from tillworks.plans import ordering


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write, ``count`` and ``first`` call during the test."""
    captured_plans = []
    df_class = type(spark.range(0))

    def patch_action(target_class, action):
        original = getattr(target_class, action)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                physical_plan(self._df if target_class is DataFrameWriter else self)
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, wrapper)

    for target_class, action in (
        (DataFrameWriter, "parquet"),
        (df_class, "count"),
        (df_class, "first"),
    ):
        patch_action(target_class, action)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_plans


def count_file_scans(plan, substring):
    return sum("FileScan" in line and substring in line for line in plan.splitlines())


@pytest.mark.parametrize(
    ("files", "highest"),
    [
        ([[1, 2], [3, 3]], 3),
        ([[9, None], [4]], 9),
        ([[-5], [-7]], -5),
        ([[6], [None]], 6),
        ([[6], []], 6),
        ([[None], []], 0),
    ],
)
def test_highest_id_pushes_down_lower_bound_from_last_file(
    spark, tmp_path, plans, files, highest
):
    table_dir = tmp_path / "a shop" / "brands.parquet"
    table_dir.mkdir(parents=True)
    for index, ids in enumerate(files):
        pq.write_table(
            build_arrow_table("brands", [{"brand_id": value} for value in ids]),
            table_dir / f"part-{index}.parquet",
        )
    assert Store(spark, table_dir.parent).highest_id("brands") == highest
    if any(files[-1]):
        assert f"GreaterThan(brand_id,{max(files[-1])})" in plans[-1]


def test_stock_and_promo_allocation_scans_request_lines_once(spark, shop, plans):
    carts = [
        ([1], [2], "ONCE"),
        ([1], [1], "ONCE"),
        ([1, 1], [1, 1], None),
        ([None], [1], None),
        ([1], [None], None),
    ]
    requests = [
        {
            "request_id": request_id,
            "customer_id": 1,
            "product_ids": ids,
            "quantities": quantities,
            "promo_code": code,
        }
        for request_id, (ids, quantities, code) in enumerate(
            [*carts, (None, None, None), ([1], [1], None)], 1
        )
    ]
    input_dir = shop(
        customers=[{}],
        products=[{"stock_qty": 3}],
        promo_codes=[
            {"code": "ONCE", "discount_pct": 10, "max_uses": 1, "times_used": 0}
        ],
        order_requests=requests * 2,
    )
    assert sorted(
        rows(
            ordering.place_orders(spark, input_dir), "request_id", "outcome", "order_id"
        )
    ) == [
        (1, "accepted", 1),
        (2, "invalid_promo", None),
        (3, "insufficient_stock", None),
        (4, "unknown_product", None),
        (5, "invalid_quantity", None),
        (6, "empty_order", None),
        (7, "accepted", 2),
    ]
    assert max(count_file_scans(plan, "failure") for plan in plans) == 1


def test_place_orders_does_not_trigger_count_action(spark, shop, monkeypatch):
    input_dir = shop(customers=[{}], products=[{}], order_requests=[{"customer_id": 1}])
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("a separate counting pass")
    )
    assert rows(ordering.place_orders(spark, input_dir), "outcome", "order_id") == [
        ("empty_order", None)
    ]


def test_cancellation_scans_orders_once_for_lookup_and_once_for_rewrite(
    spark, shop, output_dir, plans
):
    orders = [(1, "new"), (1, "shipped"), (2, "new"), (3, "new"), (None, "new")]
    cancellations = [(1, 1), (1, 1), (2, 2), (None, 2), (3, None)]
    input_dir = shop(
        products=[{"stock_qty": 0}],
        promo_codes=[{"discount_pct": 10, "times_used": 9}],
        shop_orders=[
            {"order_id": order, "status": status, "promo_id": 1}
            for order, status in orders
        ],
        order_items=[{"order_id": order, "quantity": 2} for order in (1, 2, 3, None)],
        order_cancellations=[
            {"cancellation_id": cancel_id, "order_id": order}
            for cancel_id, order in cancellations
        ],
    )
    ordering.cancel_orders(spark, input_dir, output_dir)
    store = Store(spark, output_dir)
    assert rows(store["products"], "stock_qty") == [(4,)] and rows(
        store["promo_codes"], "times_used"
    ) == [(6,)]
    assert set(
        rows(store["shop_orders"].filter("status = 'cancelled'"), "order_id")
    ) == {(1,), (2,)}
    assert sum(count_file_scans(plan, "shop_orders.parquet") for plan in plans) == 2
