import json
from decimal import Decimal
from itertools import permutations

import pytest

from tests import one_by_one
from tests.support import to_multiset, snapshot_store, read_shop, collect_records, rows
from tillworks import Store
from tillworks.plans import ordering, products


def test_price_history_logs_only_actual_changes_and_is_idempotent(
    spark, shop, output_dir
):
    updates = [
        {"product_id": 1, "new_price": price} for price in (10, 12, 12, None, 0, 11)
    ]
    input_dir = shop(products=[{"price": 10}], product_updates=updates)
    for _ in range(2):
        history_df = products.capture_price_changes(spark, input_dir, output_dir)
        assert sorted(rows(history_df, "update_id", "old_price", "new_price")) == [
            (2, 10, 12),
            (6, 12, 11),
        ]
    store = Store(spark, output_dir)
    assert rows(store.checked("products"), "price") == [(11,)]
    assert store.checked("price_history").count() == 2


def test_full_merge_logs_same_history_as_price_change_capture(
    spark, untidy_dir, output_dir
):
    products.apply_product_updates(spark, untidy_dir, output_dir)
    history_df = products.get_logged_price_changes(Store(spark, output_dir))
    assert to_multiset(collect_records(history_df)) == to_multiset(
        collect_records(products.capture_price_changes(spark, untidy_dir))
    )


def test_merge_applies_latest_valid_value_per_column(spark, shop, output_dir):
    updates = [
        {"new_price": 3, "new_stock": 4},
        {"new_stock": 5},
        {"new_price": 9, "new_stock": -1},
        {"new_price": 0},
    ]
    feed = [{"product_id": 1} | update for update in updates] + [{"product_id": None}]
    input_dir = shop(products=[{"description": "kept"}], product_updates=feed)
    for _ in range(2):
        assert rows(products.apply_product_updates(spark, input_dir, output_dir)) == [
            (1, 3, 5, True, 2)
        ]
    store = Store(spark, output_dir)
    assert collect_records(store.checked("products")) == [
        read_shop(input_dir)["products"][0] | {"price": 3, "stock_qty": 5}
    ]
    rejected = sorted(rows(store["refused_updates"], "update_id", "reason"))
    assert rejected == [
        (3, "invalid_stock"),
        (4, "invalid_price"),
        (5, "unknown_product"),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "untidy_dir"])
def test_listing_parsing_and_import_match_reference_implementation(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    shop = read_shop(input_dir)
    assert to_multiset(
        collect_records(products.conform_listings(spark, input_dir))
    ) == to_multiset(one_by_one.conform_listings(shop))
    assert to_multiset(
        collect_records(products.import_listings(spark, input_dir))
    ) == to_multiset(one_by_one.import_listings(shop))


def test_import_appends_products_and_is_idempotent(spark, untidy_dir, output_dir):
    shop = read_shop(untidy_dir)
    conformed = {row["update_id"]: row for row in one_by_one.conform_listings(shop)}
    outcomes = collect_records(products.import_listings(spark, untidy_dir, output_dir))
    store = Store(spark, output_dir)

    inserted = [
        conformed[row["update_id"]] | row
        for row in outcomes
        if row["outcome"] == "inserted"
    ]
    new_rows = [
        {name: row[name] for name in store["products"].columns} for row in inserted
    ]
    assert new_rows and to_multiset(
        collect_records(store.checked("products"))
    ) == to_multiset(shop["products"] + new_rows)
    raw_listings = {row["update_id"]: row["listing"] for row in shop["product_updates"]}
    rejected = [
        (raw_listings[row["update_id"]], row["outcome"])
        for row in outcomes
        if row["outcome"] != "inserted"
    ]
    assert sorted(rows(store["refused_listings"], "listing", "outcome")) == sorted(
        rejected
    )

    products.import_listings(spark, untidy_dir, output_dir)
    assert snapshot_store(Store(spark, output_dir)) == snapshot_store(store)


UPDATING_JOBS = (
    products.apply_product_updates,
    products.capture_price_changes,
    ordering.place_orders_with_restocks,
)


@pytest.mark.parametrize("jobs", list(permutations(UPDATING_JOBS)))
def test_update_jobs_produce_same_result_in_any_order(spark, shop, output_dir, jobs):
    updates = [{"new_price": 12, "new_stock": 5}, {"new_price": 11}]
    input_dir = shop(
        customers=[{}],
        products=[{"price": 10, "stock_qty": 0}],
        product_updates=[update | {"product_id": 1} for update in updates],
        order_requests=[
            {
                "customer_id": 1,
                "product_ids": [1],
                "quantities": [5],
                "requested_at": "2026-01-02",
            }
        ],
    )
    for job in jobs:
        job(spark, input_dir, output_dir)
    store = Store(spark, output_dir)
    assert rows(store["products"], "price", "stock_qty") == [(11, 0)]
    assert sorted(rows(store["price_history"], "id", "old_price", "new_price")) == [
        (1, 10, 12),
        (2, 12, 11),
    ]


def test_json_parsing_preserves_numeric_literals_and_rejects_trailing_content(
    spark, shop
):
    long_text = 'a "1.0", \\' * 20_000
    listings = {
        '{"price":12345678.5}': ("price", Decimal("12345678.50"), []),
        '{"weight_kg": 0.0005 }': ("weight_kg", Decimal("0.001"), []),
        '{"price":1e3}': ("price", None, ["price"]),
        '{"name":"x\\"1,","sku":1.50}': ("sku", "1.50", []),
        json.dumps({"description": long_text, "stock_qty": -4}): (
            "description",
            long_text,
            [],
        ),
        '{"price":"1"}] {}': ("price", None, ["listing"]),
        '{"price":"1"},{}] {}': ("price", None, ["listing"]),
        '{"price":01}': ("price", None, ["listing"]),
        "{1:2}": ("price", None, ["listing"]),
        "12": ("stock_qty", None, ["listing"]),
    }
    conformed_df = products.conform_listings(
        spark, shop(product_updates=[{"listing": text} for text in listings])
    )
    for row, (column, value, bad_fields) in zip(
        collect_records(conformed_df.orderBy("update_id")),
        listings.values(),
        strict=True,
    ):
        assert (row[column], row["bad_fields"]) == (value, bad_fields)
