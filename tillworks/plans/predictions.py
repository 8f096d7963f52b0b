"""Machine learning jobs. Each trains on data before a cutoff, and most return actuals alongside predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import before
from tillworks.models import (
    comments,
    demand,
    ratings,
    recommendations,
    repeat_purchase,
    segments,
)
from tillworks.operators.reviews import counted_reviews
from tillworks.plans import AS_OF, SEED
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store, open_store

# Hold out the last quarter by default so that every run can be evaluated against it.
CUTOFF = date(2025, 10, 1)


def recommend_products(
    spark: SparkSession, data_dir: str | Store, cutoff: date = CUTOFF, limit: int = 10
) -> DataFrame:
    """Recommend active products that each buyer has not yet purchased."""
    store = open_store(spark, data_dir)
    train_orders = store["shop_orders"].filter(before("created_at", cutoff))
    return recommendations.recommend_products(
        store["order_items"], train_orders, store["products"], limit
    )


def predict_ratings(
    spark: SparkSession, data_dir: str | Store, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the rating of each review on or after the cutoff, using only its product and customer."""
    reviews = materialize(
        counted_reviews(open_store(spark, data_dir)["reviews"].drop("comment"))
    )
    is_train = before("created_at", cutoff)
    return ratings.RatingModel.fit(reviews.filter(is_train)).predict(
        reviews.filter(~is_train).drop("created_at")
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str | Store,
    cutoff: date = CUTOFF,
    horizon_days: int = 92,
) -> DataFrame:
    """Estimate each buyer's probability of a repeat purchase."""
    return repeat_purchase.predict_repeat_purchases(
        open_store(spark, data_dir)["shop_orders"], cutoff, horizon_days
    )


def cluster_customers(
    spark: SparkSession,
    data_dir: str | Store,
    as_of: date = AS_OF,
    clusters: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Segment buyers by clustering rather than by fixed rules."""
    return segments.cluster_customers(
        open_store(spark, data_dir)["shop_orders"], as_of, clusters, seed
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str | Store,
    first_day: date = date(2025, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast unit demand for each active product over ``days`` days starting at ``first_day``."""
    store = open_store(spark, data_dir)
    return demand.forecast_demand(
        store["order_items"], store["shop_orders"], store["products"], first_day, days
    )


def score_review_comments(
    spark: SparkSession, data_dir: str | Store, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each comment on or after the cutoff is negative, using only its text."""
    reviews = materialize(
        comments.label_commented_reviews(
            counted_reviews(open_store(spark, data_dir)["reviews"])
        )
    )
    is_train = before("created_at", cutoff)
    scored = comments.CommentModel.fit(reviews.filter(is_train)).score(
        reviews.filter(~is_train)
    )
    return scored.select("review_id", "probability", "is_negative")
