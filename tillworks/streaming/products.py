"""Streaming jobs for product updates and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import reviews
from tillworks.operators.edits import UPDATE_COLUMN_MAP
from tillworks.operators.rows import prune_to_batch_id_ranges
from tillworks.plans.products import edit_merge, get_logged_price_changes, price_capture
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Change, Store, open_store
from tillworks.streaming.feeds import process_available_files, publish_batches

COUNTED_REVIEWS_DDL = (
    "customer_id bigint, product_id bigint, review_id bigint, rating smallint"
)
RATINGS_DDL = (
    "product_id bigint, review_count bigint, rating_sum bigint, avg_rating decimal(2,1)"
)


def start_price_changes(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``products`` prices and append to ``price_history``. New update ids must increase across batches."""
    return publish_batches(updates, store, "price_changes", price_capture, every=every)


def stream_price_changes(
    spark: SparkSession,
    data_dir: str | Store,
    feed_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Log price changes from the available updates and return the price history so far."""
    store = open_store(spark, data_dir).branch(output_dir)
    process_available_files(start_price_changes, store, ["product_updates"], feed_dir)
    return get_logged_price_changes(store)


def start_product_state(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge updates into ``products`` and log price changes. Updates may be late, duplicated or out of order."""
    return publish_batches(updates, store, "product_state", edit_merge, every=every)


def stream_product_state(
    spark: SparkSession,
    data_dir: str | Store,
    feed_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the available updates and return each product's price, stock and availability."""
    store = open_store(spark, data_dir).branch(output_dir)
    process_available_files(start_product_state, store, ["product_updates"], feed_dir)
    return store["products"].select("product_id", *UPDATE_COLUMN_MAP)


def start_product_ratings(
    store: Store, submitted: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``product_ratings``, counting the lowest-id review per customer and product even if it arrives late."""
    return publish_batches(
        submitted.drop("comment"),
        store,
        "product_ratings",
        _update_ratings,
        every=every,
    )


def _update_ratings(store: Store, arrivals: DataFrame) -> Change:
    """Build a batch's rating updates. ``counted_reviews`` is sorted by customer, so reads skip unrelated id ranges."""
    prior_reviews = prune_to_batch_id_ranges(
        store.get("counted_reviews", COUNTED_REVIEWS_DDL), arrivals, "customer_id"
    )
    superseding_df = materialize(
        reviews.get_superseding_reviews(arrivals, prior_reviews)
    )
    prior_ratings = prune_to_batch_id_ranges(
        store.get("product_ratings", RATINGS_DDL), superseding_df, "product_id"
    )
    totals = reviews.merge_rating_totals(
        prior_ratings.join(superseding_df, "product_id", "left_semi"), superseding_df
    )
    return Change(
        patch={
            "product_ratings": totals.withColumn("avg_rating", reviews.mean_rating())
        },
        append={
            "counted_reviews": superseding_df.drop(
                "displaced_rating"
            ).sortWithinPartitions("customer_id")
        },
    )


def stream_product_ratings(
    spark: SparkSession,
    data_dir: str | Store,
    feed_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the available reviews and return each reviewed product's average rating."""
    store = open_store(spark, data_dir).branch(output_dir)
    process_available_files(start_product_ratings, store, ["reviews"], feed_dir)
    return store.get("product_ratings", RATINGS_DDL).drop("rating_sum")
