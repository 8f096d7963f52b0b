"""Product catalog maintenance jobs: edits, price history, new listings and images.

Every job that applies product updates tracks them in the shared ``product_versions`` table and logs its
price changes. The jobs can therefore run in any order without applying an update twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import or_zero
from tillworks.operators import catalog, edits, listings, prices
from tillworks.operators.rows import (
    conform_to_schema,
    prune_to_batch_id_ranges,
    unseen,
    get_unseen_or_none,
)
from tillworks.session import hint_shuffle_join
from tillworks.sources.schema import PRODUCT_UPDATES, PRODUCTS
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Change, Store, open_store

LISTING_OUTCOMES_DDL = "update_id bigint, outcome string, product_id bigint, category_id bigint, brand_id bigint"


def get_pending_edits(
    store: Store,
    updates: DataFrame,
    columns: Sequence[str] = tuple(edits.UPDATE_COLUMN_MAP),
) -> tuple[DataFrame, DataFrame]:
    """Return the unapplied updates and the ``product_versions`` patch that marks them as applied."""
    versions = prune_to_batch_id_ranges(
        store.get("product_versions", edits.VERSIONS_DDL), updates, "product_id"
    )
    if "product_versions" in store:
        updated_ids = hint_shuffle_join(updates.select("product_id").distinct())
        versions = materialize(versions.join(updated_ids, "product_id", "left_semi"))
    matched_updates = updates.join(
        hint_shuffle_join(store["products"].select("product_id")),
        "product_id",
        "left_semi",
    )
    pending = materialize(
        edits.get_unapplied_updates(matched_updates, versions, columns)
    )
    return pending, edits.advance_versions(versions, pending)


def _build_edit_change(
    store: Store, updates: DataFrame, columns: Sequence[str], **log_tables: DataFrame
) -> Change:
    pending, versions = get_pending_edits(store, updates, columns)
    if "product_versions" in store and pending.isEmpty():
        return Change(append=log_tables)
    return Change(
        patch={"products": edits.product_patch(pending), "product_versions": versions},
        append={
            "price_history": prices.price_changes(pending, store["products"]),
            **log_tables,
        },
    )


def price_capture(store: Store, updates: DataFrame) -> Change:
    """Build the change that applies only the prices in ``updates`` and logs each actual price change."""
    return _build_edit_change(store, updates, ["price"])


def edit_merge(store: Store, updates: DataFrame) -> Change:
    """Build the change that merges partial edits, logs price changes and quarantines rejects in ``refused_updates``."""
    already_rejected = store.get(
        "refused_updates", f"{PRODUCT_UPDATES.ddl}, reason string"
    )
    candidates = unseen(updates, already_rejected, "update_id")
    if "refused_updates" in store:
        candidates = materialize(candidates)
    rejected = edits.refused_updates(candidates, store["products"])
    return _build_edit_change(
        store, candidates, list(edits.UPDATE_COLUMN_MAP), refused_updates=rejected
    )


def get_logged_price_changes(store: Store) -> DataFrame:
    """Return the price history, keyed by the originating ``update_id``."""
    return store.get("price_history").withColumnRenamed("id", "update_id")


def capture_price_changes(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Apply price updates to products, recording the old and new price of every change."""
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(price_capture, store["product_updates"])
    return get_logged_price_changes(store)


def apply_product_updates(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Apply price, stock and availability updates, logging every price change including intermediate ones."""
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(edit_merge, store["product_updates"])
    return (
        store["products"]
        .join(
            edits.count_updates_per_product(store["product_updates"]),
            "product_id",
            "left",
        )
        .select("product_id", *edits.UPDATE_COLUMN_MAP, or_zero("updates_applied"))
    )


def price_periods(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Return the validity period of each price for each product."""
    store = open_store(spark, data_dir)
    return prices.price_periods(store["product_updates"], store["products"])


def price_requests_as_of(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Return the price of each requested product as of the request timestamp."""
    store = open_store(spark, data_dir)
    return prices.get_prices_at_request_time(
        store["order_requests"], store["product_updates"], store["products"]
    )


def conform_listings(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Parse supplier listings into typed columns and report the fields that fail to parse."""
    return listings.conform_listings(
        open_store(spark, data_dir)["product_updates"]
    ).drop("listing")


def listing_import(store: Store, updates: DataFrame) -> Change:
    """Validate unprocessed listings and build the change that appends each to ``products`` or ``refused_listings``."""
    existing_outcomes = store.get("listing_outcomes", LISTING_OUTCOMES_DDL)
    pending = get_unseen_or_none(
        updates.filter("listing IS NOT NULL"), existing_outcomes, "update_id"
    )
    if pending is None:
        return Change()
    parsed_listings = listings.conform_listings(pending)
    lookups = store["products"], store["categories"], store["brands"]
    evaluated = materialize(
        listings.evaluate_listings(
            parsed_listings, *lookups, store.highest_id("products")
        )
    )
    inserted = evaluated.filter("outcome = 'inserted'")
    rejected = evaluated.filter("outcome != 'inserted'")
    return Change(
        append={
            "products": conform_to_schema(inserted, PRODUCTS),
            "refused_listings": rejected.select(
                "update_id", "listing", "bad_fields", "outcome"
            ),
            "listing_outcomes": evaluated.select(*existing_outcomes.columns),
        }
    )


def import_listings(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Insert valid listings as new products, quarantine the rest, and return each listing's outcome."""
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(listing_import, store["product_updates"])
    return store["listing_outcomes"]


def derive_product_images(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    base_url: str = catalog.IMAGE_BASE_URL,
    per_product: int = 2,
) -> DataFrame:
    """Rebuild the image URL table from product SKUs."""
    store = open_store(spark, data_dir).branch(output_dir)
    store.commit(
        Change(
            replace={
                "product_images": catalog.product_images(
                    store["products"], base_url, per_product
                )
            }
        )
    )
    return store["product_images"].select("product_id", "sort_order", "image_id", "url")
