"""Test the approximate reports against exact counts and ranks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import to_multiset, read_valid_orders, collect_records
from tillworks.plans import AS_OF, estimates, reports


@pytest.fixture(params=["untidy", "sf0.1"])
def folder(request, untidy_dir, data_root):
    return untidy_dir if request.param == "untidy" else str(data_root / request.param)


@pytest.fixture
def orders(folder):
    return read_valid_orders(folder).values()


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_cohort_retention_is_within_tolerance(spark, folder):
    expected = collect_records(reports.cohort_retention(spark, folder))
    actual = collect_records(
        estimates.approx_cohort_retention(spark, folder).orderBy(
            "cohort_month", "months_since"
        )
    )
    for row, exact in zip(actual, expected, strict=True):
        assert (row["cohort_month"], row["months_since"]) == (
            exact["cohort_month"],
            exact["months_since"],
        )
        assert (row["active"], row["cohort_size"]) == (
            approx_estimate(exact["active"]),
            approx_estimate(exact["cohort_size"]),
        )
        retention_rate = min(row["active"] / row["cohort_size"], 1)
        assert float(row["retention_pct"]) == pytest.approx(
            100 * retention_rate, abs=0.0501
        )


def test_approx_rolling_buyers_are_within_tolerance(spark, folder, orders):
    buyers_by_day = defaultdict(list)
    for order in orders:
        buyers_by_day[order["created_at"].date()].append(order["customer_id"])
    actual = collect_records(
        estimates.approx_rolling_buyers(spark, folder).orderBy("day")
    )
    assert [row["day"] for row in actual] == sorted(buyers_by_day)
    buyers_to_date = set()
    for row in actual:
        assert row["orders_count"] == len(buyers_by_day[row["day"]])
        buyers_to_date.update(buyers_by_day[row["day"]])
        assert row["buyers_to_date"] == approx_estimate(len(buyers_to_date))
        for window_days in (7, 30):
            buyers = set().union(
                *(
                    ids
                    for day, ids in buyers_by_day.items()
                    if 0 <= (row["day"] - day).days < window_days
                )
            )
            assert row[f"buyers_{window_days}d"] == approx_estimate(len(buyers))


def test_approx_quantiles_are_order_totals_within_rank_tolerance(spark, folder, orders):
    totals_by_period = defaultdict(list)
    for order in orders:
        for period in ("all", f"{order['created_at']:%Y-%m}"):
            totals_by_period[period].append(order["total_amount"])
    actual = collect_records(estimates.approx_order_value_quantiles(spark, folder))
    assert sorted(row["period"] for row in actual) == sorted(totals_by_period)
    for row in actual:
        values = sorted(totals_by_period[row["period"]])
        assert row["orders_count"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(values, row[column]) + 1,
                bisect_right(values, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_approx_rfm_scores_are_within_quintile_tolerance(spark, folder, orders):
    orders_by_customer = defaultdict(list)
    for order in orders:
        orders_by_customer[order["customer_id"]].append(order)
    rfm_scores = estimates.approx_rfm_scores(spark, folder)
    assert to_multiset(collect_records(rfm_scores.drop("r", "f", "m"))) == to_multiset(
        {
            "customer_id": customer_id,
            "recency_days": (
                AS_OF - max(order["created_at"] for order in customer_orders).date()
            ).days,
            "frequency": len(customer_orders),
            "monetary": sum(order["total_amount"] for order in customer_orders),
        }
        for customer_id, customer_orders in orders_by_customer.items()
    )
    actual = collect_records(rfm_scores)
    for score_col, metric_col, sign in (
        ("r", "recency_days", -1),
        ("f", "frequency", 1),
        ("m", "monetary", 1),
    ):
        values = sorted(sign * row[metric_col] for row in actual)
        value_scores = sorted(
            {(sign * row[metric_col], row[score_col]) for row in actual}
        )
        assert len(value_scores) == len(set(values)) and value_scores == sorted(
            value_scores, key=lambda pair: pair[1]
        )
        for value, score in value_scores:
            assert bisect_right(values, value) / len(values) >= (score - 1) / 5 - 0.01
            assert bisect_left(values, value) / len(values) <= score / 5 + 0.01
