from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import one_by_one
from tests.support import at, to_multiset, read_shop, collect_records, rows
from tillworks import Store
from tillworks.operators import audits, settlement
from tillworks.operators.rows import conform_to_schema, union_all
from tillworks.plans import LOADED_AT, loading
from tillworks.sources.schema import PRODUCTS, SHOP_ORDERS, TABLES
from tillworks.sources.store import SchemaMismatch


def find_constraint_violations(store):
    checks = (
        audits.required_columns,
        audits.unique_keys,
        audits.value_rules,
        audits.foreign_keys,
        audits.text_lengths,
    )
    return rows(
        union_all(check(store.shop_tables()).select("table_name") for check in checks)
    )


def assert_load_matches_reference(spark, input_dir, output_dir):
    counts = rows(loading.load_store(spark, input_dir, output_dir))
    store = Store(spark, output_dir)
    expected = one_by_one.load(read_shop(input_dir), LOADED_AT)
    expected_counts = Counter(
        (name, row["outcome"]) for name, table in expected.items() for row in table
    )
    assert {
        (name, outcome): count for name, outcome, count in counts
    } == expected_counts
    for name, table in expected.items():
        actual = [
            row | {"outcome": "loaded"} for row in collect_records(store[name])
        ] + collect_records(store[f"{name}_quarantine"])
        assert to_multiset(actual) == to_multiset(table), name


def test_sample_extracts_load_without_constraint_violations(
    spark, sample_dir, output_dir
):
    assert_load_matches_reference(spark, sample_dir, output_dir)
    assert not find_constraint_violations(Store(spark, output_dir))
    assert set(rows(loading.load_store(spark, output_dir), "outcome")) == {("loaded",)}


def test_invalid_rows_are_quarantined_intact(spark, untidy_dir, output_dir, tiny_tasks):
    assert_load_matches_reference(spark, untidy_dir, output_dir)


def test_duplicate_ids_and_slugs_leave_no_orphans(spark, shop):
    input_dir = shop(
        brands=[
            {"brand_id": 1},
            {"brand_id": 1},
            {"brand_id": None, "name": "x"},
            {"brand_id": None, "name": "x"},
        ],
        categories=[
            {"slug": "same"},
            {"slug": "same"},
            {"parent_id": 2},
            {"parent_id": 3},
            {"parent_id": 5},
        ],
    )
    assert sorted(rows(loading.load_store(spark, input_dir))) == [
        ("brands", "duplicate", 1),
        ("brands", "loaded", 1),
        ("brands", "not_null", 1),
        ("brands", "repeated", 1),
        ("categories", "duplicate", 1),
        ("categories", "loaded", 2),
        ("categories", "orphan", 2),
    ]


def test_load_fails_on_schema_mismatch(spark, shop, output_dir):
    input_dir = shop()
    pq.write_table(
        pa.table({"brand_id": ["1"], "name": ["Acme"]}), f"{input_dir}/brands.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="brand_id is string, expected bigint; country is missing"
    ):
        loading.load_store(spark, input_dir, output_dir)
    assert not Store(spark, output_dir).files


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    partial_df = spark.sql(
        "SELECT 1 AS order_id, 2 AS customer_id, '3.005' AS total_amount"
    )
    conformed_df = conform_to_schema(partial_df, SHOP_ORDERS, LOADED_AT)
    assert rows(conformed_df) == [
        (1, 2, None, None, "new", Decimal("3.01"), LOADED_AT, None, None)
    ]
    assert rows(
        conform_to_schema(
            partial_df.selectExpr("*", "NULL AS status"), SHOP_ORDERS, LOADED_AT
        ),
        "status",
    ) == [(None,)]
    with pytest.raises(ValueError, match="shop_orders.customer_id"):
        conform_to_schema(partial_df.drop("customer_id"), SHOP_ORDERS, LOADED_AT)


def test_string_input_is_validated_against_declared_types(spark, shop):
    cases_by_column = {
        "price": {
            " 99999999.994 ": None,
            "99999999.995": "overflow",
            "0." + "1" * 50: None,
            "1e3": "unreadable",
        },
        "stock_qty": {
            "-2147483648": None,
            "2147483648": "overflow",
            "1.0": "unreadable",
            "": "unreadable",
        },
        "brand_id": {
            "+" + "0" * 50 + "1": None,
            "9" * 50: "overflow",
            "\t1": "unreadable",
            "1\n": "unreadable",
        },
        "is_active": {"FaLsE": None, "yes": "unreadable", None: None},
        "created_at": {
            "0001-01-01 00:00:00": None,
            "2024-02-29 23:59:59": None,
            "1900-02-29 00:00:00": "unreadable",
            "0000-01-01 00:00:00": "unreadable",
            "2025-01-01 24:00:00": "unreadable",
        },
    }
    cases = [
        (column, error, value)
        for column, errors in cases_by_column.items()
        for value, error in errors.items()
    ]
    staged = Store(
        spark, shop(staged_products=[{column: value} for column, _, value in cases])
    )["staged_products"]
    expected = [(row_id, *case) for row_id, case in enumerate(cases, 1) if case[1]]
    assert sorted(rows(audits.column_types(staged, PRODUCTS))) == expected


def test_existing_review_is_never_overwritten(spark, shop, output_dir):
    reviews = [
        {"created_at": "2025-07-01"},
        {"created_at": "2025-06-30"},
        {"created_at": "2025-06-01"},
        {"rating": 6},
    ]
    input_dir = shop(products=[{}], customers=[{}], reviews=reviews)
    for _ in range(2):
        outcomes = sorted(rows(loading.insert_reviews(spark, input_dir, output_dir)))
        assert outcomes == [
            (1, "skipped", 2),
            (2, "inserted", 2),
            (3, "skipped", 2),
            (4, "rejected", None),
        ]
    store = Store(spark, output_dir)
    assert (
        collect_records(store.checked("reviews"))
        == read_shop(input_dir)["reviews"][1:2]
    )
    assert rows(store["rejected_reviews"], "review_id", "reason") == [
        (4, "invalid_rating")
    ]


def test_wishlist_insert_deduplicates_and_is_idempotent(spark, shop, output_dir):
    wishlist_rows = [{"added_at": None}, {"added_at": "2026-05-01"}, {"product_id": 7}]
    input_dir = shop(
        products=[{}],
        customers=[{}],
        wishlists=[{"customer_id": 1} | row for row in wishlist_rows],
    )
    for _ in range(2):
        assert rows(loading.insert_wishlists(spark, input_dir, output_dir)) == [
            (1, 1, LOADED_AT)
        ]
    assert rows(Store(spark, output_dir)["rejected_wishlists"]) == [
        (1, 7, at("2025-01-01"), "unknown_product")
    ]


def test_generated_store_is_complete_consistent_and_scaled_from_source(
    spark, sample_dir, output_dir
):
    counts = dict(
        rows(loading.generate_store(spark, sample_dir, output_dir, scale=0.5))
    )
    source = Store(spark, sample_dir)
    store = Store(spark, output_dir)
    assert set(counts) == set(TABLES) and all(counts.values())
    assert (
        counts["shop_orders"]
        == counts["payments"]
        == round(source["shop_orders"].count() / 2)
    )
    assert counts["product_images"] == 2 * counts["products"]
    assert counts["order_items"] == pytest.approx(2.5 * counts["shop_orders"], rel=0.05)
    assert counts["addresses"] == pytest.approx(1.4 * counts["customers"], rel=0.05)

    assert not find_constraint_violations(store)
    orders, order_items, promo_codes = (
        store.checked(name) for name in ("shop_orders", "order_items", "promo_codes")
    )
    assert settlement.reconcile_order_totals(orders, order_items, promo_codes).isEmpty()
    assert (
        order_items.join(store["products"], "product_id")
        .filter("unit_price != price")
        .isEmpty()
    )
    assert (
        sum(uses for (uses,) in rows(promo_codes, "times_used"))
        == orders.filter("promo_id IS NOT NULL").count()
    )
