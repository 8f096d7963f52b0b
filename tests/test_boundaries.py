"""Boundary tests that check each job's column types and rows against hand-computed results.

All names, addresses and phone numbers are fictional.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import at, rows
from tillworks.jobs import JOBS

AMOUNT, PRICE = "decimal(38,2)", "decimal(10,2)"
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)
START = at("2025-01-01")


@pytest.fixture
def check(spark, shop):
    """Return a helper that runs a job on the given tables and checks its column types and rows, ignoring row order."""

    def assert_job_output(job_name, expected_types, expected_rows, **tables):
        result_df = JOBS[job_name](spark, shop(**tables))
        assert " ".join(dtype for _, dtype in result_df.dtypes) == expected_types
        actual_rows = rows(result_df)
        assert len(actual_rows) == len(expected_rows) and set(actual_rows) == set(
            expected_rows
        )

    return assert_job_output


def make_order_items(*lines):
    return [
        {"order_id": order, "product_id": product, "unit_price": price}
        for order, product, price in lines
    ]


def test_rollup_counts_distinct_orders_and_traverses_cycles_once(check):
    check(
        "category_revenue_rollup",
        f"bigint string bigint {AMOUNT} {AMOUNT} bigint",
        [
            (1, "name1", 2, 5, 12, 1),
            (2, "name2", 1, 7, 7, 1),
            (3, "name3", 2, 0, 1, 1),
            (4, "name4", 2, 1, 1, 1),
        ],
        categories=[{}, {"parent_id": 1}, {"parent_id": 4}, {"parent_id": 3}],
        products=[{"category_id": category} for category in (1, 2, 4)],
        shop_orders=[{}, {"status": "refunded"}],
        order_items=make_order_items((1, 1, 5), (1, 2, 7), (1, 3, 1), (2, 1, 100)),
    )


def test_category_leaders_keep_ties_and_look_back_one_calendar_month(check):
    january_rows = [(JANUARY, 1, product, 9, 1, None) for product in (1, 2, 3, 4)]
    check(
        "monthly_category_leaders",
        f"date bigint bigint {AMOUNT} int int",
        [*january_rows, (FEBRUARY, 1, 5, 2, 1, 5), (APRIL, 1, 5, 3, 1, None)],
        products=[{}] * 5,
        shop_orders=[
            {"created_at": day}
            for day in ("2025-01-31 23:59", "2025-02-01", "2025-04-01")
        ],
        order_items=make_order_items(
            *((1, product, 9) for product in (1, 2, 3, 4)),
            (1, 5, 1),
            (2, 5, 2),
            (3, 5, 3),
        ),
    )


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(check):
    check(
        "product_abc_classes",
        f"bigint {AMOUNT} bigint decimal(5,2) string",
        [(1, 80, 1, 80, "A"), (2, 15, 2, 95, "B"), (3, 5, 3, 100, "C")],
        products=[{}] * 4,
        shop_orders=[{}],
        order_items=make_order_items(
            (1, 1, 80), (1, 2, 15), (1, 3, 5), (1, 4, -7), (1, 9, 50)
        ),
    )


def test_promo_end_date_is_inclusive_and_first_orders_exclude_cancelled(check):
    check(
        "promo_performance",
        f"bigint string bigint bigint bigint {AMOUNT} {AMOUNT} bigint",
        [(1, "code1", 2, 1, 1, 7, 11, 1), (2, "code2", 0, 0, 0, 0, 0, 0)],
        promo_codes=[{"valid_until": "2025-01-31"}, {}],
        shop_orders=[
            {"status": "cancelled", "promo_id": 2},
            {"promo_id": 1, "created_at": "2025-01-31 23:59:59", "total_amount": 6},
            {"promo_id": 1, "created_at": "2025-02-01", "total_amount": 5},
        ],
        order_items=make_order_items((2, 1, 3), (2, 1, 4)),
    )


def test_stock_cover_uses_28_day_window_and_treats_negative_stock_as_zero(check):
    request = {"request_id": 1, "product_ids": [1, 2, 2], "quantities": [2, 4, -1]}
    check(
        "stock_cover",
        "bigint int bigint decimal(38,1) bigint bigint",
        [(1, 3, 80, Decimal("1.1"), 2, 0), (2, -5, 0, None, 4, 4)],
        products=[{"stock_qty": 3}, {"stock_qty": -5}, {"is_active": False}],
        shop_orders=[
            {"created_at": day}
            for day in ("2025-12-03 23:59", "2025-12-04", "2026-01-01")
        ],
        order_items=[{"order_id": order, "quantity": 80} for order in (1, 2, 3)],
        order_requests=[request, request, {"product_ids": [1], "quantities": [9, 9]}],
    )


def test_delivery_time_percentiles_use_nearest_rank(check):
    delivery_timestamps = [
        START + timedelta(seconds=seconds + 0.9) for seconds in (-2, *range(1, 12))
    ]
    check(
        "delivery_times",
        "string date bigint bigint bigint",
        [("åby", JANUARY, 11, 6, 10)],
        addresses=[{"city": " ÅBY "}],
        shop_orders=[
            {"status": "delivered", "address_id": 1, "delivered_at": ts}
            for ts in delivery_timestamps
        ],
    )


def test_selects_oldest_default_address(check):
    address_rows = [(1, False), (1, True), (1, True), (2, False), (9, True)]
    check(
        "customer_delivery_address",
        "bigint bigint string string bigint bigint",
        [(1, 2, "city2", "post2", 3, 2), (2, 4, "city4", "post4", 1, 0)],
        customers=[{}] * 3,
        addresses=[
            {"customer_id": customer, "is_default": is_default}
            for customer, is_default in address_rows
        ],
    )


def test_linking_accounts_by_phone_requires_seven_digits(check):
    contacts = [
        ("É@x", None),
        (" é@x", "555-0100"),
        ("c", "(555) 0100"),
        (" ", "555010"),
        ("  ", "555010"),
    ]
    check(
        "linked_accounts",
        "bigint bigint bigint",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
        customers=[{"email": email, "phone": phone} for email, phone in contacts],
    )


def test_rfm_migration_scores_unknown_customers_before_dropping_them(check):
    orders = [
        (1, "2024-12-31 23:59"),
        (2, "2025-01-01"),
        (3, "2025-02-01"),
        (4, "2025-03-01"),
        (1, "2025-04-01"),
    ]
    check(
        "rfm_migration",
        "string string bigint",
        [("Lost", "VIP", 1), ("None", "Lost", 1), ("None", "Average", 1)],
        customers=[{"customer_id": customer} for customer in (1, 3, 4)],
        shop_orders=[
            {"customer_id": customer, "created_at": day} for customer, day in orders
        ],
    )


def test_cohort_revenue_is_averaged_over_all_registered_customers(check):
    check(
        "cohort_revenue",
        f"date int bigint {AMOUNT} {AMOUNT} {AMOUNT}",
        [(FEBRUARY, -1, 8, 1, 1, Decimal("0.13")), (FEBRUARY, 2, 8, 7, 8, 1)],
        customers=[{"registered_at": "2025-02-28"}] * 8,
        shop_orders=[
            {"total_amount": 1},
            {"total_amount": 7, "created_at": "2025-04-01"},
            {"customer_id": 99},
        ],
    )


def test_purchase_at_review_timestamp_verifies_review(check):
    check(
        "verified_ratings",
        "bigint bigint decimal(2,1) bigint decimal(2,1)",
        [(1, 1, 5, 2, Decimal("1.5"))],
        reviews=[
            {"customer_id": customer, "rating": rating}
            for customer, rating in [(1, 5), (1, 1), (2, 2), (3, 1)]
        ],
        shop_orders=[
            {},
            {},
            {"customer_id": 2, "created_at": START + timedelta(microseconds=1)},
        ],
        order_items=make_order_items((1, 1, 1), (2, 1, 1), (3, 1, 1)),
    )


def test_wishlist_conversion_uses_half_open_720_hour_window(check):
    delays = [
        timedelta(0),
        timedelta(hours=720, microseconds=-1),
        timedelta(hours=720),
        timedelta(microseconds=-1),
    ]
    check(
        "wishlist_conversion",
        "bigint bigint bigint decimal(4,1)",
        [(1, 1, 1, 100), (2, 1, 1, 100), (3, 1, 0, 0), (4, 1, 0, 0)],
        wishlists=[
            *({"customer_id": 1, "product_id": product} for product in (1, 2, 3, 4)),
            {"added_at": None},
        ],
        shop_orders=[{"created_at": START + delay} for delay in delays],
        order_items=make_order_items(*((i, i, 1) for i in (1, 2, 3, 4))),
    )


def test_price_drops_exclude_deleted_accounts_and_prior_buyers(check):
    check(
        "wishlist_price_drops",
        f"bigint bigint string {PRICE} {PRICE} decimal(4,1)",
        [(1, 1, "emai1", 16, 15, Decimal("6.3"))],
        customers=[{}, {}, {"is_deleted": True}],
        products=[{"price": 16}],
        product_updates=[{"product_id": 1, "new_price": price} for price in (1, 15, 0)],
        wishlists=[{"added_at": None}, {}, {}, {"customer_id": 1}],
        shop_orders=[{"status": "cancelled"}, {"customer_id": 2}],
        order_items=make_order_items((1, 1, 1), (2, 1, 1)),
    )


def test_copurchase_edge_requires_at_least_10_percent_of_baskets_for_both_products(
    check,
):
    baskets = (
        [[1, 2]] * 2 + [[1]] * 18 + [[2, 3]] * 2 + [[4, 5]] * 2 + [[4]] * 19 + [[6, 7]]
    )
    lines = make_order_items(
        *(
            (order, product, 1)
            for order, basket in enumerate(baskets)
            for product in basket
        )
    )
    expected = [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)]
    check(
        "copurchase_groups", "bigint bigint bigint bigint", expected, order_items=lines
    )


def test_frequent_pair_threshold_is_relative_to_total_pair_count(check):
    lines = make_order_items(
        *((1, product, 1) for product in range(1, 202)), (2, 1, 1), (2, 2, 1), (2, 2, 1)
    )
    check(
        "approx_frequent_pairs", "bigint bigint bigint", [(1, 2, 2)], order_items=lines
    )


def test_similarity_and_min_buyer_thresholds_are_inclusive(check):
    buyers_by_product = {
        1: range(1, 6),
        2: range(4, 11),
        3: range(9, 15),
        4: range(1, 5),
    }
    check(
        "similar_products",
        "bigint bigint bigint double",
        [(1, 2, 2, 0.2)],
        shop_orders=[{"customer_id": customer} for customer in range(1, 15)],
        order_items=make_order_items(
            *(
                (buyer, product, 1)
                for product, buyers in buyers_by_product.items()
                for buyer in buyers
            )
        ),
    )


def test_validation_reports_first_invalid_line_and_ignores_stock(check):
    requests = [([1], [100]), ([1, 1], [100, 1]), ([1, 2, 1], [1, 1, 0]), ([1], [1, 1])]
    check(
        "validate_requests",
        "bigint string int",
        [
            (1, None, None),
            (2, "total_overflow", 2),
            (3, "unknown_product", 2),
            (4, "length_mismatch", None),
        ],
        customers=[{}],
        products=[{"price": "99999999.99"}, {"is_active": False}],
        order_requests=[
            {"customer_id": 1, "product_ids": ids, "quantities": units}
            for ids, units in requests
        ],
    )


def test_promo_code_is_case_sensitive_and_validity_dates_are_inclusive(check):
    timestamps = [
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-01-02 23:59:59",
        "2025-01-03",
    ]
    boundary_rows = [
        (1, "not_started", 1, None),
        (2, "valid", 1, 5),
        (3, "valid", 1, 5),
        (4, "expired", 1, None),
    ]
    check(
        "resolve_promos",
        "bigint string bigint decimal(5,2)",
        [
            *boundary_rows,
            (5, "unknown", None, None),
            (6, "used_up", 2, None),
            (7, "none", None, 0),
        ],
        promo_codes=[
            {
                "code": "A",
                "discount_pct": 5,
                "valid_from": "2025-01-01",
                "valid_until": "2025-01-02",
            },
            {"code": "B", "max_uses": 3, "times_used": 3},
        ],
        order_requests=[
            *({"promo_code": "A", "requested_at": ts} for ts in timestamps),
            *({"promo_code": code} for code in ("a", "B", None)),
        ],
    )


def test_quote_is_rounded_once_after_summing_lines(check):
    cents = [Decimal(count) / 100 for count in range(16)]
    check(
        "price_requests",
        f"bigint int bigint int {PRICE} {AMOUNT} {AMOUNT}",
        [
            (1, 1, 1, 1, cents[5], cents[5], cents[8]),
            (1, 2, 1, 2, cents[5], cents[10], cents[8]),
        ],
        products=[{"price": "0.05"}],
        promo_codes=[{"code": "HALF", "discount_pct": 50}],
        order_requests=[
            {"product_ids": [1, 1], "quantities": [1, 2], "promo_code": "HALF"},
            {"product_ids": [1, 1], "quantities": [1, 0]},
        ],
    )


def test_line_ids_continue_from_max_existing_id_in_request_order(check):
    requests = [(9, [5]), (2, [7, None]), (9, [5]), (4, [])]
    check(
        "assign_line_ids",
        "bigint int bigint bigint",
        [(2, 1, 7, 41), (2, 2, None, 42), (9, 1, 5, 43)],
        order_items=[{"item_id": 40}],
        order_requests=[
            {"request_id": request, "product_ids": ids} for request, ids in requests
        ],
    )


PRICE_CHANGES = [
    {"product_id": 1, "new_price": price, "changed_at": day}
    for price, day in [
        (12, "2026-01-03"),
        (11, "2026-01-02"),
        (12, "2026-01-02"),
        (0, "2026-01-04"),
    ]
]


def test_price_periods_follow_event_time_and_use_last_update_per_timestamp(check):
    expected = [(1, 1, 10, None, at("2026-01-02")), (1, 2, 12, at("2026-01-02"), None)]
    expected_types = f"bigint int {PRICE} timestamp timestamp"
    check(
        "price_periods",
        expected_types,
        expected,
        products=[{"price": 10}],
        product_updates=PRICE_CHANGES,
    )


def test_as_of_price_includes_update_at_request_timestamp(check):
    timestamps = ["2026-01-01 23:59:59", "2026-01-02", "2026-01-05"]
    check(
        "price_requests_as_of",
        f"bigint int bigint {PRICE} {PRICE} bigint",
        [(1, 2, 1, 10, 10, None), (2, 2, 1, 10, 12, 3), (3, 2, 1, 10, 12, 1)],
        products=[{"price": 10}],
        product_updates=PRICE_CHANGES,
        order_requests=[
            {"product_ids": [9, 1], "requested_at": ts} for ts in timestamps
        ],
    )


def test_image_urls_use_sku_verbatim(check):
    expected = [
        (1, i, i, f"https://cdn.shop.example/img/ a/B_{i}.webp") for i in (1, 2)
    ]
    check(
        "derive_product_images",
        "bigint smallint bigint string",
        expected,
        products=[{"sku": " a/B"}],
    )


def test_reconciliation_reports_one_cent_mismatch(check):
    cent = Decimal("0.01")
    mismatches = [
        (2, 0, "never_totalled"),
        (3, 10, "discount_missed"),
        (4, 9 + cent, "above"),
        (5, 9 - cent, "below"),
    ]
    check(
        "reconcile_order_totals",
        f"bigint decimal(12,2) {AMOUNT} {AMOUNT} string",
        [(order, total, 9, total - 9, reason) for order, total, reason in mismatches],
        promo_codes=[{"discount_pct": 10}],
        shop_orders=[
            {"promo_id": 1, "total_amount": total}
            for total in (9, 0, 10, 9 + cent, 9 - cent, 77)
        ],
        order_items=make_order_items(*((order, 1, 10) for order in range(1, 6))),
    )


def test_delete_blockers_report_only_referenced_deletion_candidates(check):
    check(
        "delete_blockers",
        "string bigint string bigint",
        [
            ("customers", 1, "shop_orders", 2),
            ("products", 1, "order_items", 1),
            ("categories", 2, "products", 1),
        ],
        customers=[{"is_deleted": True}] * 2,
        categories=[{}, {"parent_id": 1}, {}],
        products=[{"is_active": False}, {"category_id": 2}],
        shop_orders=[{"status": "cancelled"}, {}],
        order_items=make_order_items((9, 1, 1), (1, 2, 1)),
    )


def test_missing_values_are_counted_per_key(check):
    review = {"review_id": 7, "rating": None}
    check(
        "audit_required_columns",
        "string string string bigint",
        [("reviews", "rating", "7", 2), ("wishlists", "added_at", "1:1", 1)],
        reviews=[review, review],
        wishlists=[{"added_at": None}],
    )


def test_unique_keys_compare_exactly_and_skip_nulls(check):
    check(
        "audit_unique_keys",
        "string string string bigint",
        [
            ("customers", "email", "a", 2),
            ("reviews", "product_id,customer_id", "1:1", 2),
        ],
        customers=[{"email": email} for email in ("a", "a", "A", "a ")],
        reviews=[{}, {}, {"product_id": None}, {"product_id": None}],
    )


def test_value_rules_handle_boundary_values(check):
    check(
        "audit_value_rules",
        "string string bigint",
        [
            ("promo_codes", "discount_pct", 2),
            ("promo_codes", "discount_pct", 3),
            ("shop_orders", "status", 1),
        ],
        promo_codes=[{"discount_pct": percent} for percent in (100, "100.01", 0)],
        shop_orders=[{"status": "new "}],
        reviews=[{"rating": None}, {"rating": 5}],
    )


def test_null_foreign_key_is_not_a_violation(check):
    expected = [("categories", "parent_id", "3", 9)]
    categories = [{}, {"parent_id": 2}, {"parent_id": 9}]
    check(
        "audit_references",
        "string string string bigint",
        expected,
        categories=categories,
    )


def test_text_lengths_count_code_points(check):
    customers = [{"first_name": "🙂" * 60}, {"first_name": "x" * 60 + " "}]
    expected = [("customers", "first_name", 2, 61, 60)]
    check(
        "audit_text_lengths",
        "string string bigint int int",
        expected,
        customers=customers,
    )


def test_categories_resolve_to_root_orphan_or_cycle(check):
    acyclic_rows = [
        (1, "rooted", 1, 0),
        (2, "rooted", 1, 1),
        (3, "lost_parent", 3, 0),
        (4, "lost_parent", 3, 1),
    ]
    check(
        "audit_category_roots",
        "bigint string bigint int",
        [
            *acyclic_rows,
            (5, "below_loop", 6, 1),
            (6, "on_loop", 6, 0),
            (7, "on_loop", 6, 0),
        ],
        categories=[{"parent_id": parent} for parent in (None, 1, 99, 3, 7, 7, 6)],
    )


def test_order_audit_allows_equal_created_shipped_and_delivered_timestamps(check):
    before = START - timedelta(seconds=1)
    after = START + timedelta(seconds=1)
    timestamps = [(START, START), (before, None), (after, START)]
    check(
        "audit_order_consistency",
        "bigint string",
        [(2, "shipped_too_early"), (3, "delivered_too_early")],
        shop_orders=[
            {"shipped_at": shipped, "delivered_at": delivered}
            for shipped, delivered in timestamps
        ],
        order_items=make_order_items((1, 1, 1), (2, 1, 1), (3, 1, 1)),
    )


def test_allocation_uses_largest_remainder_and_breaks_ties_by_lowest_id(check):
    lines = [
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 0),
        (2, 1, -4),
        (3, 1, 1),
        (3, 1, 2),
        (3, 1, -9),
    ]
    allocations = ["0.34", "0.33", "0.33", "-0.03", "-0.02", "0.03", "0.07", "0.00"]
    check(
        "allocate_order_totals",
        f"bigint bigint bigint {AMOUNT} decimal(12,2)",
        [
            (item, *line, Decimal(amount))
            for item, (line, amount) in enumerate(zip(lines, allocations), 1)
        ],
        shop_orders=[
            {"total_amount": total} for total in ("1.00", "-0.05", "0.10", "5.00")
        ],
        order_items=make_order_items(*lines),
    )


def test_backlog_has_no_date_gaps_and_removes_orders_on_ship_date(check):
    daily_metrics = [
        (1, 5, 0, 0),
        (2, 12, 1, 0),
        (1, 7, 1, 1),
        (0, 0, None, 1),
        (1, 1, 0, 1),
    ]
    check(
        "order_backlog",
        f"date bigint {AMOUNT} int bigint",
        [
            (date(2025, 1, day), *metrics)
            for day, metrics in enumerate(daily_metrics, 1)
        ],
        shop_orders=[
            {
                "status": "delivered",
                "total_amount": 5,
                "shipped_at": "2025-01-03 23:00",
                "delivered_at": "2025-01-04",
            },
            {
                "status": "shipped",
                "total_amount": 7,
                "created_at": "2025-01-02",
                "shipped_at": "2025-01-04",
            },
            {"created_at": "2025-01-05"},
            {"status": "shipped", "created_at": "2025-01-09"},
        ],
    )
