"""Product reviews. Only one is allowed per customer and product, but the feed may contain several."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from tillworks.functions.money import ratio
from tillworks.functions.text import first_matching_label
from tillworks.operators.rows import flag_known_ids
from tillworks.operators.sales import sold_lines
from tillworks.sources.schema import REVIEWS

REVIEW_KEY = ["product_id", "customer_id"]


def counted_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate valid reviews by product and customer, keeping the lowest ``review_id``."""
    value_columns = [name for name in reviews.columns if name not in REVIEW_KEY]
    return (
        reviews.filter(
            f"product_id IS NOT NULL AND customer_id IS NOT NULL AND {REVIEWS.checks['rating']}"
        )
        .groupBy(*REVIEW_KEY)
        .agg(*(min_by(name, "review_id").alias(name) for name in value_columns))
        .select(*reviews.columns)
    )


def compute_rating_totals(reviews: DataFrame) -> DataFrame:
    """Compute the review count and rating sum for each product."""
    return reviews.groupBy("product_id").agg(
        count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
    )


def mean_rating(
    rating_sum: str = "rating_sum", review_count: str = "review_count"
) -> Column:
    """Return the mean rating to one decimal place, or null if there are no reviews."""
    return ratio(col(rating_sum), col(review_count), 1, digits=2)


def get_superseding_reviews(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return incoming reviews that have a new key or supersede the current review, with any ``displaced_rating``.

    ``history`` holds every review that has ever counted toward the rating totals.
    """
    candidates = counted_reviews(incoming.select(*history.columns))
    current_reviews = counted_reviews(
        history.join(candidates, REVIEW_KEY, "left_semi")
    ).selectExpr(*REVIEW_KEY, "review_id AS displaced_id", "rating AS displaced_rating")
    return (
        candidates.join(current_reviews, REVIEW_KEY, "left")
        .filter("displaced_id IS NULL OR review_id < displaced_id")
        .select(*history.columns, "displaced_rating")
    )


def merge_rating_totals(
    stored_totals: DataFrame, superseding_reviews: DataFrame
) -> DataFrame:
    """Incrementally update stored ``compute_rating_totals`` output with rows from ``get_superseding_reviews``."""
    deltas = superseding_reviews.selectExpr(
        "product_id",
        "if(displaced_rating IS NULL, 1, 0) AS review_count",
        "rating - coalesce(displaced_rating, 0) AS rating_sum",
    )
    return (
        stored_totals.select(*deltas.columns)
        .unionByName(deltas)
        .groupBy("product_id")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )


def verified_ratings(
    reviews: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate each product's ratings, split by whether the customer had purchased it by the review time."""
    first_purchases = (
        sold_lines(order_items, orders, "customer_id", "created_at")
        .groupBy(*REVIEW_KEY)
        .agg(F.min("created_at").alias("bought_at"))
    )
    return (
        counted_reviews(reviews)
        .join(first_purchases, REVIEW_KEY, "left")
        .withColumn("verified", expr("(bought_at <= created_at) IS TRUE"))
        .groupBy("product_id")
        .agg(
            expr("count_if(verified) AS verified_count"),
            expr("sum(rating) FILTER (WHERE verified) AS verified_sum"),
            expr("count_if(NOT verified) AS other_count"),
            expr("sum(rating) FILTER (WHERE NOT verified) AS other_sum"),
        )
        .select(
            "product_id",
            "verified_count",
            mean_rating("verified_sum", "verified_count").alias("verified_rating"),
            "other_count",
            mean_rating("other_sum", "other_count").alias("other_rating"),
        )
    )


def with_rejection_reason(
    df: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    **failure_conditions: Column,
) -> DataFrame:
    """Add a rejection ``reason`` from the foreign key checks and ``failure_conditions``, null for valid rows."""
    flagged = flag_known_ids(
        df, "product_id", products.select("product_id"), "has_product"
    )
    flagged = flag_known_ids(
        flagged, "customer_id", customers.select("customer_id"), "has_customer"
    )
    foreign_key_checks = {
        "unknown_product": ~col("has_product"),
        "unknown_customer": ~col("has_customer"),
    }
    return flagged.select(
        *df.columns,
        first_matching_label(foreign_key_checks | failure_conditions).alias("reason"),
    )


def validate_reviews(
    submitted: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate submitted reviews and add a rejection ``reason``, null for valid reviews."""
    is_invalid_rating = expr(f"({REVIEWS.checks['rating']}) IS NOT TRUE")
    return with_rejection_reason(
        submitted.distinct(), products, customers, invalid_rating=is_invalid_rating
    )


def get_review_outcomes(
    submitted: DataFrame, stored: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Label each submitted review as rejected, inserted or skipped, with the review ID stored for its key."""
    deduplicated = submitted.select("review_id", *REVIEW_KEY).distinct()
    outcome_conditions = {
        "rejected": col("is_rejected"),
        "inserted": expr("review_id = kept_review_id"),
    }
    return (
        flag_known_ids(
            deduplicated, "review_id", rejected.select("review_id"), "is_rejected"
        )
        .join(
            stored.selectExpr(*REVIEW_KEY, "review_id AS kept_review_id"),
            REVIEW_KEY,
            "left",
        )
        .select(
            "review_id",
            first_matching_label(outcome_conditions, "skipped").alias("outcome"),
            expr("if(is_rejected, NULL, kept_review_id) AS kept_review_id"),
        )
    )
