"""Tests for model quality on holdout data and model behavior with sparse training data."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from tests.support import at, read_valid_orders, read_shop, collect_records, rows
from tillworks.plans import predictions

CUTOFF = at("2025-10-01")


def table(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_recommendations_outperform_best_seller_baseline(spark, sample_dir):
    shop = read_shop(sample_dir)
    orders = read_valid_orders(sample_dir)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in shop["order_items"]:
        if order := orders.get(line["order_id"]):
            (train if order["created_at"] < CUTOFF else holdout)[
                order["customer_id"]
            ].add(line["product_id"])
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    active = {row["product_id"] for row in shop["products"] if row["is_active"]}
    best_sellers = sorted(active, key=lambda product: (-buyer_counts[product], product))

    recs_by_customer = defaultdict(list)
    for row in collect_records(
        predictions.recommend_products(spark, sample_dir).orderBy("position")
    ):
        recs_by_customer[row["customer_id"]].append(row)
    assert recs_by_customer.keys() == train.keys()
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        recommended = {row["product_id"] for row in recs}
        scores = [row["score"] for row in recs]
        assert [row["position"] for row in recs] == list(range(1, 11))
        assert len(recommended) == 10 and recommended <= active - train[customer]
        assert scores == sorted(scores, reverse=True)
        hits += len(recommended & holdout[customer])
        baseline_hits += len(
            holdout[customer]
            & set(islice((p for p in best_sellers if p not in train[customer]), 10))
        )
    assert hits > 1.25 * baseline_hits


def test_recommends_only_unpurchased_active_products(spark, shop):
    input_dir = shop(
        products=[{}] * 30 + [{"is_active": False}],
        shop_orders=[
            {},
            {"created_at": CUTOFF},
            {"customer_id": 2, "status": "cancelled"},
        ],
        order_items=[
            *({"product_id": product} for product in range(1, 28)),
            {"order_id": 2, "product_id": 28},
            {"order_id": 3},
        ],
    )
    recs_df = predictions.recommend_products(spark, input_dir)
    assert sorted(rows(recs_df.drop("score"))) == [(1, 1, 28), (1, 2, 29), (1, 3, 30)]


def test_predicted_ratings_outperform_mean_baseline(spark, sample_dir):
    result = table(predictions.predict_ratings(spark, sample_dir))
    assert result.predicted_rating.between(1, 5).all()
    assert np.sqrt(
        np.mean((result.predicted_rating - result.rating) ** 2)
    ) <= 0.95 * result.rating.std(ddof=0)


def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    result = table(predictions.predict_repeat_purchase(spark, sample_dir))
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.probability, result.ordered_again) >= 0.75
    assert np.mean(
        (result.probability - result.ordered_again) ** 2
    ) <= 0.9 * result.ordered_again.var(ddof=0)


def test_clusters_are_compact_and_converged(spark, sample_dir):
    result = table(predictions.cluster_customers(spark, sample_dir))
    spend = result.monetary.astype(float).clip(0)
    features = np.column_stack(
        [result.recency_days, np.log(result.frequency), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.cluster.to_numpy() - 1
    centroids = [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    distances = np.column_stack(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize(
    ("different", "alike"), [(1, 0), (1, 200), (2, 0), (3, 200), (5, 0), (5, 200)]
)
def test_up_to_k_distinct_feature_vectors_get_one_cluster_each(
    spark, shop, different, alike
):
    spends = [1] * alike + list(range(1, different + 1))
    input_dir = shop(
        shop_orders=[
            {"customer_id": buyer, "total_amount": spend}
            for buyer, spend in enumerate(spends)
        ]
    )
    assignments = set(
        rows(predictions.cluster_customers(spark, input_dir), "monetary", "cluster")
    )
    assert sorted(cluster for _, cluster in assignments) == list(
        range(1, different + 1)
    )


def test_forecasts_outperform_previous_period_baseline(spark, sample_dir):
    shop = read_shop(sample_dir)
    order_times = {
        order_id: order["created_at"]
        for order_id, order in read_valid_orders(sample_dir).items()
    }
    result = table(predictions.forecast_product_demand(spark, sample_dir))
    assert sorted(result.product_id) == sorted(
        row["product_id"] for row in shop["products"] if row["is_active"]
    )
    periods = {
        "previous_units": ("2025-11-06", "2025-12-04"),
        "actual_units": ("2025-12-04", "2026-01-01"),
    }
    for column, (start, end) in periods.items():
        units = Counter()
        for line in shop["order_items"]:
            if line["order_id"] in order_times and at(start) <= order_times[
                line["order_id"]
            ] < at(end):
                units[line["product_id"]] += max(line["quantity"], 0)
        assert list(result[column]) == [units[product] for product in result.product_id]
    assert (result.forecast_units >= 0).all()
    errors = (
        result[["forecast_units", "previous_units"]]
        .sub(result.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_units"] <= 0.95 * errors["previous_units"]


def test_forecast_includes_orders_from_prior_years(spark, shop):
    def run_forecast(historical_units):
        input_dir = shop(
            products=[{"created_at": "2020-01-01"}] * 2,
            shop_orders=[{"created_at": "2025-12-01"}, {"created_at": "2023-12-01"}],
            order_items=[
                {"quantity": 50},
                {"product_id": 2, "quantity": 50},
                {"order_id": 2, "quantity": historical_units},
            ],
        )
        return (
            predictions.forecast_product_demand(spark, input_dir)
            .where("product_id = 1")
            .first()
            .forecast_units
        )

    assert run_forecast(1000) > run_forecast(0) == 49.5


def test_recommendations_pair_first_and_last_items_of_large_baskets(spark, shop):
    baskets = [[1, *range(10, 25), 99], [1, *range(30, 45), 99], [1], [50], [50], [50]]
    input_dir = shop(
        products=[{}] * 99,
        shop_orders=[{"customer_id": customer} for customer in range(1, 7)],
        order_items=[
            {"order_id": order, "product_id": item}
            for order, ids in enumerate(baskets, 1)
            for item in ids
        ],
    )
    recs_df = predictions.recommend_products(spark, input_dir).where(
        "customer_id = 3 AND position = 1"
    )
    assert rows(recs_df, "product_id") == [(99,)]


@pytest.mark.parametrize("active", [True, False])
def test_low_ranked_association_rule_contributes_to_score(spark, shop, active):
    baskets = [
        range(1, 14),
        range(1, 14),
        range(1, 13),
        range(1, 13) if active else [1],
    ]
    input_dir = shop(
        products=[{}] + [{"is_active": active}] * 11 + [{}],
        shop_orders=[{"customer_id": customer} for customer in range(1, 5)],
        order_items=[
            {"order_id": order, "product_id": item}
            for order, ids in enumerate(baskets, 1)
            for item in ids
        ],
    )
    recs_df = predictions.recommend_products(spark, input_dir).where("customer_id = 4")
    assert rows(recs_df, "product_id", "score") == [(13, 0.5 + 0.25 * len(baskets[3]))]


def test_negative_review_classifier_meets_auc_threshold(spark, sample_dir):
    result = table(predictions.score_review_comments(spark, sample_dir))
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.probability, result.is_negative) >= 0.85


def test_comment_scoring_handles_unicode_case_and_long_text(spark, shop):
    # Synthetic review comments.
    train = [
        ("ужасно", 1),
        ("很差", 2),
        ("👎", 1),
        ("отлично", 5),
        ("很好", 4),
        ("👍", 5),
    ] * 3
    holdout = [
        "УЖАСНО",
        "ужасно",
        "质量差",
        "👎",
        "well " * 6_000 + "ужасно",
        "отлично",
        "?!",
        "   ",
    ]
    reviews = [{"comment": text, "rating": rating} for text, rating in train]
    reviews += [{"comment": text, "created_at": CUTOFF} for text in holdout]
    input_dir = shop(
        reviews=[row | {"customer_id": author} for author, row in enumerate(reviews)]
    )
    scored_df = predictions.score_review_comments(spark, input_dir).orderBy("review_id")
    *negative_scores, positive_score, punctuation_score = table(scored_df).probability
    assert len(negative_scores) == 5 and negative_scores[0] == negative_scores[1]
    assert positive_score < punctuation_score < min(negative_scores)


def flipped_ratings(shop, cutoff):
    def flip_rating(review):
        is_holdout = review["created_at"] >= cutoff and review["rating"] in range(1, 6)
        return review | {"rating": 6 - review["rating"]} if is_holdout else review

    return shop | {"reviews": [flip_rating(review) for review in shop["reviews"]]}


def without_later_orders(shop, cutoff):
    return shop | {
        "shop_orders": [
            order for order in shop["shop_orders"] if order["created_at"] < cutoff
        ]
    }


@pytest.mark.parametrize(
    ("job", "alter", "cutoff", "columns"),
    [
        (
            predictions.recommend_products,
            without_later_orders,
            CUTOFF,
            ["customer_id", "position", "product_id", "score"],
        ),
        (
            predictions.predict_repeat_purchase,
            without_later_orders,
            CUTOFF,
            ["customer_id", "probability"],
        ),
        (
            predictions.forecast_product_demand,
            without_later_orders,
            at("2025-12-04"),
            ["product_id", "forecast_units"],
        ),
        (
            predictions.predict_ratings,
            flipped_ratings,
            CUTOFF,
            ["review_id", "predicted_rating"],
        ),
        (
            predictions.score_review_comments,
            flipped_ratings,
            CUTOFF,
            ["review_id", "probability"],
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, shop, untidy_dir, job, alter, cutoff, columns
):
    baseline = sorted(rows(job(spark, untidy_dir), *columns))
    assert baseline and all(None not in row for row in baseline)
    assert (
        sorted(rows(job(spark, shop(**alter(read_shop(untidy_dir), cutoff))), *columns))
        == baseline
    )
