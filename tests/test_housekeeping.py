from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import build_arrow_table, at, snapshot_store, collect_records, rows
from tillworks import Change, Store
from tillworks.operators import audits
from tillworks.plans import deletes, housekeeping, loading, ordering, views
from tillworks.sources import upkeep
from tillworks.sources.schema import FEEDS


def test_cancellation_restores_stock_and_promo_use_once(spark, shop, output_dir):
    statuses = ["new", "confirmed", "shipped", "cancelled", "Cancelled"]
    input_dir = shop(
        products=[{"stock_qty": 2**31 - 1}],
        promo_codes=[{"discount_pct": 10, "times_used": 1}],
        shop_orders=[{"status": status, "promo_id": 1} for status in statuses],
        order_items=[
            {"quantity": 2},
            {"quantity": -1},
            {"order_id": 2, "product_id": 9},
            {"order_id": 3},
        ],
        order_cancellations=[
            {"order_id": order_id} for order_id in (1, 1, 2, 3, 4, 5, 9, None)
        ],
    )
    result = ordering.cancel_orders(spark, input_dir, output_dir).orderBy(
        "table_name", "row_id"
    )
    outcomes = "cancelled already_cancelled cancelled not_cancellable already_cancelled not_cancellable".split()
    assert rows(result, "outcome")[:8] == [
        (outcome,) for outcome in [*outcomes, "unknown_order", "unknown_order"]
    ]
    assert rows(result)[8:] == [
        ("products", 1, "restored", 2**31 - 1, 2**31 + 1),
        ("promo_codes", 1, "restored", 1, 0),
    ]

    feed_dir = shop(
        order_cancellations=[{"order_id": 1}, {"cancellation_id": 20, "order_id": 1}]
    )
    ordering.cancel_orders(
        spark, input_dir, output_dir, f"{feed_dir}/order_cancellations.parquet"
    )
    store = Store(spark, output_dir)
    assert rows(store["products"], "stock_qty") == [(2**31 + 1,)]
    assert store["shop_orders"].filter("status = 'cancelled'").count() == 3
    assert store["refused_cancellations"].count() == 7


@pytest.fixture
def busy_day(shop):
    listing = '{"name": "Lamp", "sku": "L", "price": "4", "stock_qty": "2", "category": "slug1"}'
    baskets = [([1], [3]), ([1, 2], [2, 2]), ([1], [1])]
    return shop(
        categories=[{}],
        customers=[{}],
        products=[{"price": 10}],
        product_updates=[
            {"product_id": 1, "new_price": 12, "new_stock": 5},
            {"listing": listing},
        ],
        order_requests=[
            {"customer_id": 1, "product_ids": ids, "quantities": units}
            for ids, units in baskets
        ],
        order_cancellations=[{"order_id": 1}],
    )


EXPECTED_END_OF_DAY_STOCK = [(1, 12, 3, 1, 2), (2, 4, 0, 0, 2)]


def test_cycle_processes_feeds_in_order_and_is_idempotent(spark, busy_day, output_dir):
    assert (
        sorted(rows(housekeeping.run_store_cycle(spark, busy_day, output_dir)))
        == EXPECTED_END_OF_DAY_STOCK
    )
    store = Store(spark, output_dir)
    before = snapshot_store(store)
    housekeeping.run_cycle(store, {name: store[name] for name in FEEDS}, "again")
    assert store.version == 8 and snapshot_store(store) == before


def test_replayed_feeds_skip_table_rewrites_but_apply_new_rows(spark, shop, busy_day):
    store = Store(spark, busy_day).branch()
    feeds = {name: store[name] for name in FEEDS}
    housekeeping.run_cycle(store, feeds, "first")
    before = dict(store.files)
    housekeeping.run_cycle(store, feeds, "second")
    assert {name for name, files in store.files.items() if files != before[name]} <= {
        "refused_updates"
    }

    feed_dir = shop(
        product_updates=[{"update_id": 9, "product_id": None, "new_price": 1}] * 2,
        order_requests=[
            {"request_id": 9, "customer_id": 1, "product_ids": [1], "quantities": [1]}
        ]
        * 2,
        order_cancellations=[{"cancellation_id": None, "order_id": None}],
    )
    housekeeping.run_cycle(
        store,
        {name: feeds[name].union(Store(spark, feed_dir)[name]) for name in FEEDS},
        "third",
    )
    assert sorted(rows(store["products"], "product_id", "price", "stock_qty")) == [
        (1, 12, 2),
        (2, 4, 0),
    ]
    # Update 2 is a new listing with no matching product, so the first cycle rejected it as a product edit.
    rejected = sorted(rows(store["refused_updates"], "update_id", "reason"))
    assert rejected == [(2, "unknown_product"), (9, "unknown_product")]
    assert rows(store["refused_cancellations"], "cancellation_id", "outcome") == [
        (None, "unknown_order")
    ]


def test_interrupted_cycle_resumes_only_unfinished_steps(
    spark, busy_day, output_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(housekeeping, "CYCLE", housekeeping.CYCLE[:2])
        housekeeping.run_store_cycle(spark, busy_day, output_dir)
    assert (
        sorted(rows(housekeeping.run_store_cycle(spark, busy_day, output_dir)))
        == EXPECTED_END_OF_DAY_STOCK
    )
    assert Store(spark, output_dir).version == 4


def test_views_reflect_commits_from_other_jobs(spark, shop):
    request = {"customer_id": 1, "product_ids": [1], "quantities": [2]}
    store_dir = shop(
        categories=[{}],
        customers=[{}],
        products=[{"stock_qty": 5}],
        order_requests=[request],
    )
    views.register_views(Store(spark, store_dir))
    ordering.place_orders(spark, store_dir, store_dir)
    Store(spark, store_dir).update(
        lambda _: Change(
            patch={"categories": spark.sql("SELECT 1L category_id, 'New' name")}
        )
    )
    assert rows(
        spark.sql("SELECT stock_qty, fn_category_path(1) FROM v_product_catalog")
    ) == [(3, "New")]


def test_incremental_load_validates_within_batch_and_against_existing_rows(
    spark, shop, output_dir
):
    input_dir = shop(products=[{}])
    first_batch = shop(
        customers=[{"email": "a"}, {"email": "a"}, {"email": "b", "phone": "0" * 21}],
        shop_orders=[{}, {"customer_id": 2}, {"customer_id": 5}],
        order_items=[{}, {"quantity": 0}, {"order_id": 3}],
    )
    second_batch = shop(
        customers=[
            {"email": "c"},
            {"customer_id": 4, "email": "a"},
            {"customer_id": 5, "email": "c"},
        ],
        addresses=[{"city": None}],
        order_items=[{"item_id": 4}],
    )
    for batch_no, batch_dir in [(1, first_batch), (2, second_batch), (1, first_batch)]:
        outcomes = loading.load_increments(
            spark, input_dir, batch_dir, batch_no, output_dir
        )
    actual = {}
    for table, batch_no, outcome in rows(
        outcomes.orderBy("row_id"), "table_name", "batch_no", "outcome"
    ):
        actual.setdefault((batch_no, table), []).append(outcome)
    assert actual == {
        (1, "customers"): ["inserted", "duplicate", "too_long"],
        (1, "shop_orders"): ["inserted", "orphan", "orphan"],
        (1, "order_items"): ["inserted", "check", "orphan"],
        (2, "customers"): ["duplicate", "duplicate", "inserted"],
        (2, "addresses"): ["not_null"],
        (2, "order_items"): ["inserted"],
    }
    store = Store(spark, output_dir)
    assert sorted(rows(store.checked("customers"), "customer_id", "email")) == [
        (1, "a"),
        (5, "c"),
    ]
    assert store["refused_customers"].count() == 4


def test_account_merge_reassigns_rows_to_survivor_and_is_idempotent(
    spark, shop, output_dir
):
    # The email addresses and phone numbers are synthetic.
    accounts = [
        {"email": "A@x.example", "is_deleted": True},
        {"email": "a@x.example", "phone": "555-0100"},
    ]
    review_keys = [(3, 1), (2, 1), (1, None), (2, None), (4, 1), (4, 1)]
    input_dir = shop(
        customers=[*accounts, {"phone": "5550100"}, {}],
        addresses=[{"customer_id": 1}, {"customer_id": 4}],
        shop_orders=[
            {"customer_id": customer, "total_amount": 5, "status": "cancelled"}
            for customer in (1, 3, 4)
        ],
        reviews=[
            {"customer_id": customer, "product_id": product}
            for customer, product in review_keys
        ],
        wishlists=[
            {"customer_id": 2, "added_at": None},
            {"customer_id": 3, "added_at": "2025-05-01"},
        ],
    )
    for _ in range(2):
        assert rows(
            housekeeping.merge_customer_accounts(spark, input_dir, output_dir)
        ) == [(2, 3, 1, 2, 3, 1, 10)]
    store = Store(spark, output_dir)
    assert sorted(rows(store["merged_accounts"])) == [(1, 2), (3, 2)]
    assert sorted(rows(store["reviews"], "review_id", "customer_id")) == [
        (1, 2),
        (3, 2),
        (4, 2),
        (5, 4),
        (6, 4),
    ]
    assert rows(store["wishlists"]) == [(2, 1, at("2025-05-01"))]
    assert (
        rows(store["dropped_reviews"], "review_id"),
        store["dropped_wishlists"].count(),
    ) == ([(2,)], 1)


def test_account_merge_on_dirty_data_preserves_orders_and_referential_integrity(
    spark, untidy_dir, output_dir
):
    merge_stats = collect_records(
        housekeeping.merge_customer_accounts(spark, untidy_dir, output_dir)
    )
    before = Store(spark, untidy_dir)
    after = Store(spark, output_dir)
    assert (
        before["customers"].count() - after["customers"].count()
        == sum(row["accounts"] - 1 for row in merge_stats)
        > 0
    )
    assert all(
        before[name].count() == after[name].count()
        for name in ("addresses", "shop_orders")
    )
    fk_violations = [
        audits.foreign_keys(store.shop_tables()).drop("row_key")
        for store in (after, before)
    ]
    assert fk_violations[0].subtract(fk_violations[1]).isEmpty()


def test_settled_store_loads_with_same_schema_for_small_and_large_totals(
    spark, shop, tmp_path
):
    for units in (1, 2**31 - 1):
        tables = {
            name: [{}]
            for name in ("categories", "customers", "products", "shop_orders")
        }
        input_dir = shop(
            **tables, order_items=[{"quantity": units, "unit_price": 1000}]
        )
        settled_dir = str(tmp_path / str(units))
        ordering.settle_orders(spark, input_dir, settled_dir)
        loading.load_store(spark, settled_dir, f"{settled_dir}-loaded")
        orders = Store(spark, f"{settled_dir}-loaded")["shop_orders"]
        assert dict(orders.dtypes)["total_amount"] == "decimal(38,2)"
        assert rows(orders, "total_amount") == [(Decimal(units * 1000),)]


def append_orders(store, count):
    for order_id in range(1, count + 1):
        order = {
            "order_id": order_id,
            "status": "cancelled" if order_id == 1 else "new",
            "created_at": "2024-01-01",
        }
        order_df = store.spark.createDataFrame(
            build_arrow_table("shop_orders", [order])
        ).coalesce(1)
        store.commit(
            Change(append={"shop_orders": order_df}, marks={"batch": order_id})
        )


def test_compaction_and_snapshot_expiry_purge_deleted_rows(spark):
    store = Store(spark)
    append_orders(store, 3)
    deletes.delete_cancelled_orders(spark, store, store.root)
    before = snapshot_store(store)
    for _ in range(2):
        (report,) = collect_records(housekeeping.compact_store(spark, store))
        assert (report["row_count"], report["rows_on_disk"], report["files_after"]) == (
            2,
            2,
            1,
        )
    reopened = Store(spark, store.root)
    assert (snapshot_store(reopened), reopened.marks, len(reopened.snapshots())) == (
        before,
        {"batch": 3},
        1,
    )


def test_retained_snapshots_stay_readable_and_compaction_skips_large_files(spark):
    store = Store(spark)
    append_orders(store, 2)
    upkeep.compact(store, target_bytes=100)
    pre_compaction_df = store["shop_orders"]
    assert store.version == 2
    upkeep.compact(store)
    assert upkeep.expire_snapshots(store, keep=2) == []
    assert (store.version, len(store.snapshots()), pre_compaction_df.count()) == (
        3,
        2,
        2,
    )


def test_compaction_preserves_source_files_and_files_from_previous_runs(
    spark, shop, output_dir
):
    input_dir = shop(shop_orders=[{"order_id": 9}])
    append_orders(Store(spark, input_dir).branch(output_dir), 2)
    existing_paths = {*Path(input_dir).rglob("*"), *Path(output_dir).rglob("*")}
    (report,) = collect_records(
        housekeeping.compact_store(spark, output_dir).filter(
            "table_name = 'shop_orders'"
        )
    )
    assert (report["row_count"], len(report["unused_folders"])) == (3, 2)
    assert all(path.exists() for path in existing_paths)
