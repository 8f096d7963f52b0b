"""Report tests that check hand-computed results and row ordering."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, physical_plan, collect_records, rows, write_shop
from tillworks import Store
from tillworks.plans import insights, reports, views


def to_decimal_rows(*values):
    return [(None if value is None else Decimal(str(value)),) for value in values]


def test_revenue_ties_share_rank_and_same_name_products_are_not_merged(spark, shop):
    input_dir = shop(
        categories=[{"name": "b"}, {"name": "B"}],
        products=[{"name": "Twin"}, {"name": "Twin"}, {}, {"category_id": 2}],
        shop_orders=[{}, {"status": "refunded"}],
        order_items=[
            *(
                {"product_id": product, "unit_price": price}
                for product, price in [(3, 50), (1, 100), (2, 100), (4, 0)]
            ),
            {"product_id": 3, "order_id": 2, "unit_price": 900},
        ],
    )
    ranked_df = reports.product_rank_in_category(spark, input_dir)
    assert rows(ranked_df, "product_id", "rank_in_category") == [
        (4, 1),
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert rows(
        reports.product_revenue_share(spark, input_dir), "pct_of_category"
    ) == to_decimal_rows(None, 40, 40, 20)


def test_moving_average_skips_days_without_orders(spark, shop):
    days = [f"2025-01-0{day}" for day in range(1, 8)] + ["2025-02-06"]
    input_dir = shop(
        shop_orders=[
            {"created_at": day, "total_amount": 10 * n} for n, day in enumerate(days, 1)
        ]
    )
    assert rows(
        reports.revenue_moving_average(spark, input_dir), "moving_avg_7d"
    ) == to_decimal_rows(10, 15, 20, 25, 30, 35, 40, 50)


def test_cohorts_include_only_buyers_and_allow_negative_month_offsets(spark, shop):
    input_dir = shop(
        customers=[{"registered_at": "2024-03-31 23:00"}] * 3,
        shop_orders=[
            {"customer_id": 1, "created_at": "2024-01-31"},
            {"customer_id": 1, "created_at": "2024-03-01"},
            {"customer_id": 2, "created_at": "2024-03-09", "status": "cancelled"},
            {"customer_id": 2, "created_at": "2025-04-01"},
        ],
    )
    retention_df = reports.cohort_retention(spark, input_dir).drop("cohort_month")
    assert rows(retention_df) == [(2, -2, 1, 50), (2, 0, 2, 100), (2, 13, 1, 50)]


def test_orders_with_same_timestamp_share_running_total(spark, shop):
    input_dir = shop(
        customers=[{"last_name": "Young"}, {"last_name": "Abara"}],
        shop_orders=[
            {"total_amount": 5, "created_at": "2025-02-01"},
            {"total_amount": 10},
            {"total_amount": 20},
            {"total_amount": 7, "customer_id": 2},
        ],
    )
    history = rows(
        reports.customer_running_totals(spark, input_dir),
        "order_id",
        "running_total",
        "diff_vs_prev",
    )
    assert history == [(4, 7, None), (2, 30, None), (3, 30, 10), (1, 35, -15)]


def test_cancelled_orders_count_as_baskets_and_as_purchases(spark, shop):
    lines = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]
    input_dir = shop(
        products=[{}, {}, {}, {}, {"is_active": False}, {"created_at": "2020-01-01"}],
        shop_orders=[{}, {"status": "cancelled"}],
        order_items=[
            {"order_id": order, "product_id": product} for order, product in lines
        ],
    )
    assert rows(
        reports.bought_together(spark, input_dir),
        "product_a_id",
        "product_b_id",
        "together",
    ) == [(1, 2, 2)]
    assert rows(reports.never_purchased(spark, input_dir), "product_id") == [(6,), (4,)]


def test_quintiles_break_ties_by_id_with_larger_buckets_first(spark, shop):
    input_dir = shop(
        customers=[{}] * 7,
        shop_orders=[{"customer_id": buyer} for buyer in range(1, 8)],
    )
    assert rows(
        reports.rfm_segments(spark, input_dir), "customer_id", "f", "segment"
    ) == [
        (7, 5, "VIP"),
        (6, 4, "VIP"),
        (5, 3, "Average"),
        (3, 2, "Lost"),
        (4, 2, "Lost"),
        (1, 1, "Lost"),
        (2, 1, "Lost"),
    ]


def test_growth_skips_empty_months_and_requires_positive_prior_revenue(spark, shop):
    totals = {"2025-01-15": 100, "2025-03-15": 150, "2025-04-15": 0, "2025-05-15": 40}
    input_dir = shop(
        shop_orders=[
            {"created_at": day, "total_amount": total} for day, total in totals.items()
        ]
    )
    assert rows(
        reports.monthly_growth(spark, input_dir), "growth_pct"
    ) == to_decimal_rows(None, 50, -100, None)


def test_subtree_rooted_in_cycle_lists_each_category_once(spark, shop):
    categories = [
        {"name": "A", "parent_id": 2},
        {"name": "B", "parent_id": 1, "slug": "start"},
        {"name": "C", "parent_id": 1},
    ]
    input_dir = shop(categories=categories, products=[{"is_active": False}])
    assert rows(reports.category_subtree(spark, input_dir, "start")) == [
        (1, "    A", 1),
        (2, "B", 0),
        (3, "        C", 0),
    ]


def test_paths_by_id_and_by_depth_differ_when_parent_has_higher_id(spark, shop):
    input_dir = shop(
        categories=[
            {"category_id": 2, "name": "C", "parent_id": 9},
            {"category_id": 9, "name": "R"},
        ],
        products=[{"category_id": 99}],
    )
    assert rows(views.category_tree(spark, input_dir), "full_path", "depth") == [
        ("R", 1),
        ("R → C", 2),
    ]
    assert sorted(rows(views.category_paths(spark, input_dir))) == [
        (2, "C → R", "R → C"),
        (9, "R", "R"),
        (99, None, None),
    ]


def test_catalog_shows_average_rating_or_zero(spark, shop):
    ratings = [(1, 4), (2, 4), (3, 4), (4, 5), (4, 1)]
    input_dir = shop(
        categories=[{}],
        brands=[{"name": "Acme"}],
        products=[{"brand_id": 1}, {}],
        reviews=[
            {"customer_id": author, "rating": rating} for author, rating in ratings
        ],
    )
    catalog_df = views.product_catalog(spark, input_dir).orderBy("product_id")
    assert rows(catalog_df, "brand", "avg_rating", "review_count") == [
        ("Acme", Decimal("4.3"), 4),
        (None, 0, 0),
    ]


def test_longest_gap_is_zero_for_same_day_orders_and_null_for_single_order(spark, shop):
    orders = [
        (1, "2025-01-01"),
        (2, "2025-01-01"),
        (2, "2025-01-01 23:00"),
        (3, "2025-01-01 23:00"),
        (3, "2025-01-02"),
    ]
    input_dir = shop(
        customers=[{}] * 4,
        shop_orders=[
            {"customer_id": buyer, "created_at": day} for buyer, day in orders
        ],
    )
    profiles_df = insights.customer_profile(spark, input_dir).orderBy("customer_id")
    assert rows(profiles_df, "orders_count", "longest_gap_days") == [
        (1, None),
        (2, 0),
        (2, 1),
        (0, None),
    ]


def test_sql_views_and_functions_match_jobs_and_can_be_republished(
    spark, untidy_dir, shop
):
    views.publish_views(spark, shop())
    counts = dict(rows(views.publish_views(spark, untidy_dir)))

    paths_df = (
        views.category_paths(spark, untidy_dir)
        .filter("path IS NOT NULL")
        .select("category_id", "path")
    )
    path_query = "SELECT category_id, fn_category_path(category_id) AS path FROM store_categories"
    top_ten_df = views.top_products_by_revenue(spark, untidy_dir)
    expected_by_source = {
        "FROM v_product_catalog": views.product_catalog(spark, untidy_dir),
        "FROM v_customer_stats": views.customer_stats(spark, untidy_dir),
        "FROM v_category_tree": views.category_tree(spark, untidy_dir),
        f"FROM ({path_query}) WHERE path IS NOT NULL": paths_df,
        "FROM fn_top_products_by_revenue(DATE '2025-07-01', DATE '2025-09-30')": top_ten_df,
    }
    for (source, expected_df), count in zip(
        expected_by_source.items(), counts.values(), strict=True
    ):
        actual = collect_records(spark.sql(f"SELECT * {source}"))
        assert to_multiset(actual) == to_multiset(collect_records(expected_df))
        assert len(actual) == count > 0

    top_three_df = spark.sql(
        "SELECT * FROM fn_top_products_by_revenue(DATE '2025-02-01', DATE '2025-03-01', top => 3)"
    )
    expected_df = views.top_products_by_revenue(
        spark, untidy_dir, date(2025, 2, 1), date(2025, 3, 1), limit=3
    )
    assert rows(top_three_df) == rows(expected_df)
    assert "TakeOrderedAndProject" in physical_plan(top_three_df)
    assert rows(spark.sql("SELECT fn_category_path(12345)")) == [(None,)]


def test_resumed_run_recomputes_only_incomplete_reports(
    spark, untidy_dir, output_dir, monkeypatch
):
    def failing_report(session, _):
        return session.range(4, numPartitions=4).selectExpr(
            "assert_true(id < 3) IS NULL AS fine"
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="id < 3"):
        patch.setitem(reports.REPORTS, "monthly_growth", failing_report)
        reports.run_reports(spark, untidy_dir, output_dir)
    completed = Store(spark, output_dir).files
    assert set(completed) == set(reports.REPORTS) - {
        "monthly_growth",
        "product_revenue_share",
    }

    counts = dict(rows(reports.run_reports(spark, untidy_dir, output_dir)))
    store = Store(spark, output_dir)
    assert all(store.files[name] == files for name, files in completed.items())
    for name, report in reports.REPORTS.items():
        expected = collect_records(report(spark, untidy_dir))
        assert to_multiset(collect_records(store[name])) == to_multiset(expected)
        assert counts[name] == len(expected)


def test_reports_are_recomputed_when_input_changes(spark, shop, output_dir):
    for num_products in (1, 2):
        counts_df = reports.run_reports(
            spark,
            shop(products=[{}] * num_products),
            output_dir,
            names=("never_purchased",),
        )
        assert rows(counts_df) == [("never_purchased", num_products)]
    with pytest.raises(ValueError, match="No such reports: typo"):
        reports.run_reports(spark, shop(), names=("typo",))


def test_reports_are_recomputed_when_input_file_is_overwritten(
    spark, tmp_path_factory, output_dir
):
    input_dir = tmp_path_factory.mktemp("shop")
    for num_products in (1, 3):
        write_shop(input_dir, products=[{}] * num_products)
        assert (
            rows(
                reports.run_reports(
                    spark, str(input_dir), output_dir, names=("never_purchased",)
                )
            )[0][1]
            == num_products
        )
