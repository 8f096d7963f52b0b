import random
from decimal import Decimal

import pytest

from tests import one_by_one
from tests.support import (
    assert_store_matches_reference,
    at,
    snapshot_store,
    read_shop,
    rows,
    settings,
)
from tillworks import Store
from tillworks.operators.allocation import find_shortages
from tillworks.operators.requests import REJECTION_REASONS
from tillworks.plans import ordering
from tillworks.session import TASK_ROWS_SETTING
from tillworks.sources.scratch import materialize

JOBS_AND_REFERENCES = [
    (ordering.place_orders, one_by_one.place_orders),
    (ordering.place_orders_with_restocks, one_by_one.place_orders_with_updates),
]


@pytest.mark.parametrize(("job", "serve"), JOBS_AND_REFERENCES)
def test_sample_requests_match_sequential_reference(
    spark, sample_dir, output_dir, job, serve
):
    job(spark, sample_dir, output_dir)
    shop = read_shop(sample_dir)
    assert_store_matches_reference(Store(spark, output_dir), shop, serve(shop))


@pytest.mark.parametrize(("job", "serve"), JOBS_AND_REFERENCES)
def test_multi_pass_run_on_dirty_data_matches_reference_and_is_idempotent(
    spark, untidy_dir, output_dir, job, serve
):
    with settings(spark, {TASK_ROWS_SETTING: "25"}):
        job(spark, untidy_dir, output_dir)
    shop = read_shop(untidy_dir)
    assert_store_matches_reference(Store(spark, output_dir), shop, serve(shop))

    before = snapshot_store(Store(spark, output_dir))
    job(spark, untidy_dir, output_dir)
    assert snapshot_store(Store(spark, output_dir)) == before


def test_rejected_request_does_not_consume_stock_or_promo_uses(spark, shop, output_dir):
    requests = [
        {"product_ids": [1, 2], "quantities": [3, 2], "promo_code": "ONCE"},
        {"product_ids": [1], "quantities": [4], "promo_code": "ONCE"},
        {"product_ids": [2], "quantities": [1], "promo_code": "ONCE"},
        {"product_ids": [1, 1], "quantities": [1, 1]},
        {"product_ids": [1, 2], "quantities": [1, 1]},
    ]
    input_dir = shop(
        customers=[{}],
        products=[{"price": 10, "stock_qty": 5}, {"price": 4, "stock_qty": 1}],
        promo_codes=[{"code": "ONCE", "discount_pct": 10, "max_uses": 1}],
    )
    feed_dir = shop(
        order_requests=[request | {"customer_id": 1} for request in requests]
    )
    outcomes = ordering.place_orders(
        spark, input_dir, output_dir, f"{feed_dir}/order_requests.parquet"
    )
    assert sorted(rows(outcomes)) == [
        (1, "insufficient_stock", None, None),
        (2, "accepted", 1, Decimal("36.00")),
        (3, "invalid_promo", None, None),
        (4, "insufficient_stock", None, None),
        (5, "accepted", 2, Decimal("14.00")),
    ]
    assert rows(
        ordering.deduct_stock(spark, output_dir), "stock_before", "ordered_qty"
    ) == [(0, 0), (0, 0)]
    assert rows(
        ordering.record_promo_use(spark, output_dir), "new_uses", "times_used"
    ) == [(0, 1)]


def test_first_failed_check_determines_rejection_reason(spark, shop):
    valid_request = {"customer_id": 1, "product_ids": [1], "quantities": [1]}
    requests = [
        valid_request | {"quantities": [1, 1], "promo_code": "NONE"},
        valid_request | {"promo_code": "NONE", "customer_id": None},
        valid_request | {"customer_id": 9, "address_id": 9},
        valid_request | {"address_id": 9, "product_ids": []},
        valid_request | {"product_ids": None},
        valid_request | {"product_ids": [9, 2], "quantities": [0, 1]},
        valid_request | {"product_ids": [2, 9], "quantities": [-1, 1]},
        valid_request | {"product_ids": [1, 2], "quantities": []},
        valid_request | {"product_ids": [1, 9], "quantities": [101, 1]},
    ]
    products = [{"price": "99999999.99", "stock_qty": 500}, {"stock_qty": -3}]
    outcomes = ordering.place_orders(
        spark, shop(customers=[{}], products=products, order_requests=requests)
    )
    assert rows(outcomes.orderBy("request_id"), "outcome") == [
        (reason,) for reason in REJECTION_REASONS
    ]


def test_lost_sales_count_only_valid_requests_rejected_for_insufficient_stock(
    spark, shop
):
    requests = [
        {"product_ids": [1], "quantities": [4]},
        {"product_ids": [2, 1], "quantities": [1, 2], "requested_at": "2026-01-03"},
        {"product_ids": [1], "quantities": [3], "requested_at": "2026-01-02"},
        {"product_ids": [1, 9], "quantities": [7, 1]},
    ]
    input_dir = shop(
        customers=[{}],
        products=[{"price": 10, "stock_qty": 5}, {"stock_qty": 1}],
        order_requests=[request | {"customer_id": 1} for request in requests],
    )
    assert rows(ordering.lost_sales(spark, input_dir)) == [
        (1, 2, 5, 50, at("2026-01-02"))
    ]


def test_lost_sale_is_attributed_to_each_product_with_insufficient_stock(spark, shop):
    input_dir = shop(
        customers=[{}],
        products=[{"price": 1}, {"price": 1000}, {"stock_qty": 9}],
        order_requests=[
            {"customer_id": 1, "product_ids": [1, 2, 3, 2], "quantities": [1, 1, 1, 1]}
        ],
    )
    lost_sales = ordering.lost_sales(spark, input_dir)
    assert sorted(rows(lost_sales, "product_id", "lost_requests", "lost_revenue")) == [
        (1, 1, 1),
        (2, 1, 2000),
    ]


def test_out_of_range_discounts_do_not_fail_job_or_consume_promo_uses(
    spark, shop, output_dir
):
    codes_and_quantities = [("HUGE", 50), ("MINUS", 49), ("MINUS", 1)]
    requests = [
        {"promo_code": code, "quantities": [units]}
        for code, units in codes_and_quantities
    ]
    input_dir = shop(
        customers=[{}],
        products=[{"price": "99999999.99", "stock_qty": 50}],
        promo_codes=[
            {"code": "HUGE", "discount_pct": 999},
            {"code": "MINUS", "discount_pct": -500, "max_uses": 1},
        ],
        order_requests=[
            request | {"customer_id": 1, "product_ids": [1]} for request in requests
        ],
    )
    assert sorted(rows(ordering.place_orders(spark, input_dir, output_dir))) == [
        (1, "total_overflow", None, None),
        (2, "accepted", 1, Decimal("4899999999.51")),
        (3, "accepted", 2, Decimal("99999999.99")),
    ]
    assert rows(Store(spark, output_dir)["promo_codes"], "times_used") == [(0,), (0,)]


def refused(spark, baskets, capacity):
    claims = [
        (request_id, 0, pool, amount, amount, capacity, True)
        for request_id, basket in enumerate(baskets)
        for pool, amount in basket.items()
    ]
    schema = "request_id long, turn long, pool long, amount long, wanted long, capacity long, eligible boolean"
    return {
        request_id
        for (request_id,) in rows(
            find_shortages(materialize(spark.createDataFrame(claims, schema))),
            "request_id",
        )
    }


def test_long_dependency_chain_resolves_in_few_passes(spark, caplog):
    chain = [{link: 1, link + 1: 1} for link in range(300)]
    with settings(spark, {TASK_ROWS_SETTING: "251"}), caplog.at_level(
        "INFO", "tillworks"
    ):
        assert refused(spark, chain, capacity=1) == set(range(1, 300, 2))
    assert 0 < caplog.text.count("undecided") <= 4


def test_independent_chains_resolve_in_parallel(spark, caplog):
    chains = [
        {100 * chain + link: 1, 100 * chain + link + 1: 1}
        for chain in range(40)
        for link in range(10)
    ]
    with settings(spark, {TASK_ROWS_SETTING: "20"}), caplog.at_level(
        "INFO", "tillworks"
    ):
        assert refused(spark, chains, capacity=1) == set(range(1, 400, 2))
    assert caplog.text.count("undecided") == 2


def test_iterative_passes_alone_resolve_skewed_pool(spark):
    rng = random.Random(3)
    baskets = [
        {0: rng.randint(1, 4), rng.randint(1, 6): rng.randint(10, 40)}
        for _ in range(120)
    ]
    remaining, expected = dict.fromkeys(range(7), 90), set()
    for request_id, basket in enumerate(baskets):
        if all(amount <= remaining[pool] for pool, amount in basket.items()):
            remaining |= {
                pool: remaining[pool] - amount for pool, amount in basket.items()
            }
        else:
            expected.add(request_id)
    with settings(spark, {TASK_ROWS_SETTING: "2"}):
        assert refused(spark, baskets, capacity=90) == expected
