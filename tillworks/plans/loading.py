"""Ingestion jobs: full loads, incremental loads, review and wishlist feeds, and synthetic data generation."""

from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillworks.functions.dates import before
from tillworks.operators import reviews, wishlists
from tillworks.operators.loading import LOADED, classify_rows
from tillworks.operators.rows import (
    Tables,
    exclude_existing_keys,
    get_insertable_rows,
    count_table_rows,
    union_all,
)
from tillworks.operators.synthetic import Lookups, ShopSize, SyntheticShop
from tillworks.plans import AS_OF, LOADED_AT, SEED
from tillworks.session import run_concurrently
from tillworks.sources.schema import DERIVED_TABLE_NAMES, TABLES, DEPENDENCY_TIERS
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Change, Store, TableFiles, open_store

# Tables that receive daily incremental loads, in dependency order (parents first).
INCREMENTAL_TABLES = ("customers", "addresses", "shop_orders", "order_items")

LOAD_OUTCOMES_DDL = "table_name string, row_id bigint, batch_no int, outcome string"


def full_load(store: Store, extracts: Tables, load_time: datetime) -> Change:
    """Overwrite each table with the valid rows of its extract, and its quarantine table with the invalid rows."""
    staged_files: dict[str, TableFiles] = {}

    def stage_table(name: str) -> None:
        table = TABLES[name]
        parent_tables = {
            parent: staged_files[parent].read(store.spark)
            for parent in table.parents - {name}
        }
        # A single write partitioned by outcome produces both tables. It requires a sort anyway, and sorting
        # by id, which is roughly chronological, lets later scans skip row groups.
        classified_df = classify_rows(
            extracts[name], table, parent_tables, load_time
        ).sortWithinPartitions("outcome", *table.key)
        files = store.stage(name, classified_df, partition_by="outcome")
        partition_dirs = files.partitions()
        staged_files[name] = TableFiles(
            extracts[name].schema.toDDL(),
            [partition_dirs.pop(LOADED)] if LOADED in partition_dirs else [],
        )
        staged_files[f"{name}_quarantine"] = TableFiles(
            files.ddl, list(partition_dirs.values()), "outcome"
        )

    for tier in DEPENDENCY_TIERS:
        run_concurrently(
            store.spark,
            stage_table,
            [table.name for table in tier if table.name in extracts],
        )
    return Change(replace=staged_files)


def load_store(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    load_time: datetime = LOADED_AT,
) -> DataFrame:
    """Load raw extracts into a store, enforcing all declared constraints, and count rows by table and outcome.

    Invalid rows are written intact to ``<table>_quarantine`` with their ``outcome``. Parent tables
    are loaded first, so quarantining a row cascades to all rows that reference it.
    """
    source = open_store(spark, data_dir)
    store = Store(spark, output_dir)
    extracts = run_concurrently(
        spark,
        source.checked,
        [name for name in TABLES if name in source or name not in DERIVED_TABLE_NAMES],
    )
    store.update(full_load, extracts, load_time)
    outcome_dfs = (
        df.select(lit(name).alias("table_name"), "outcome")
        for name in extracts
        for df in (
            store[name].withColumn("outcome", lit(LOADED)),
            store[f"{name}_quarantine"],
        )
    )
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def incremental_load(
    store: Store, batch: Tables, batch_no: int, load_time: datetime = LOADED_AT
) -> Change:
    """Append a batch's valid rows to their tables, and rejected rows to ``refused_<table>``.

    Foreign keys may reference existing rows or valid rows in the same batch. ``load_outcomes`` records each
    row's outcome. Reloading an already processed ``batch_no`` is a no-op.
    """
    if unsupported_tables := set(batch) - set(INCREMENTAL_TABLES):
        raise ValueError(
            f"These tables are not loaded in batches: {', '.join(sorted(unsupported_tables))}"
        )
    checkpoint_key = f"load_batch/{batch_no}"
    if checkpoint_key in store.marks or not batch:
        return Change()
    staged_files = {}
    inserted_dfs = {}
    outcome_dfs = []

    def union_with_inserted(name: str) -> DataFrame:
        return (
            store.get(name).unionByName(inserted_dfs[name])
            if name in inserted_dfs
            else store.get(name)
        )

    for table in (TABLES[name] for name in INCREMENTAL_TABLES if name in batch):
        name, rejected_table = table.name, f"refused_{table.name}"
        parent_tables = {
            parent: union_with_inserted(parent) for parent in table.parents
        }
        classified_df = classify_rows(
            batch[name],
            table,
            parent_tables,
            load_time,
            stored=store[name] if name in store else None,
        )
        classified_df = classified_df.withColumn("batch_no", lit(batch_no))
        destination = when(col("outcome") == LOADED, name).otherwise(rejected_table)
        staged_files |= store.stage_split(
            classified_df,
            destination,
            {name: table.columns, rejected_table: classified_df.columns},
        )
        inserted_dfs[name] = staged_files[name].read(store.spark)
        id_cols = (
            lit(name).alias("table_name"),
            col(table.id).alias("row_id"),
            lit(batch_no).alias("batch_no"),
        )
        outcome_dfs.append(
            inserted_dfs[name].select(*id_cols, lit("inserted").alias("outcome"))
        )
        outcome_dfs.append(
            staged_files[rejected_table].read(store.spark).select(*id_cols, "outcome")
        )
    return Change(
        append=staged_files | {"load_outcomes": union_all(outcome_dfs)},
        marks={checkpoint_key: True},
    )


def load_increments(
    spark: SparkSession,
    data_dir: str | Store,
    batch_dir: str,
    batch_no: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and load a batch of customers, addresses, orders and line items, and return all load outcomes to date."""
    store = open_store(spark, data_dir).branch(output_dir)
    batch_store = Store(spark, batch_dir)
    batch = {
        name: batch_store.checked(name)
        for name in INCREMENTAL_TABLES
        if name in batch_store
    }
    store.update(incremental_load, batch, batch_no)
    return store.get("load_outcomes", LOAD_OUTCOMES_DDL)


def seed_store(
    store: Store,
    size: ShopSize = ShopSize(),
    seed: int = SEED,
    as_of: date = AS_OF,
    lookups: Lookups = Lookups(),
) -> None:
    """Overwrite all thirteen tables with synthetic data."""
    store.update(
        lambda _: Change(
            replace=SyntheticShop(store.spark, size, seed, as_of, lookups).tables()
        )
    )


def generate_store(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    scale: float = 1.0,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate a synthetic store ``scale`` times the size of the source, for load tests without personal data."""
    source = open_store(spark, data_dir)
    store = Store(spark, output_dir)
    row_counts = count_table_rows(
        {table.name: source[table.name] for table in fields(ShopSize)}, "table_name"
    ).collect()
    seed_store(
        store,
        ShopSize(**{name: max(round(count * scale), 1) for name, count in row_counts}),
        seed,
        as_of,
    )
    return count_table_rows(store.shop_tables(), "table_name")


def _build_insert_change(
    store: Store, name: str, validated_df: DataFrame, conflict_key: list[str]
) -> Change:
    """Idempotently append valid, non-conflicting rows to the table and invalid rows to ``rejected_<table>``."""
    table = TABLES[name]
    validated_df = materialize(validated_df)
    valid_df = validated_df.filter("reason IS NULL").drop("reason")
    invalid_df = validated_df.filter("reason IS NOT NULL")
    already_rejected_df = store.get(f"rejected_{name}", f"{table.ddl}, reason string")
    return Change(
        append={
            name: get_insertable_rows(
                valid_df, store.get(name), conflict_key, table.senior_by
            ),
            f"rejected_{name}": exclude_existing_keys(
                invalid_df, already_rejected_df, sorted({*table.key, table.senior_by})
            ),
        }
    )


def review_insert(store: Store, submitted: DataFrame) -> Change:
    """Insert a batch of reviews, keeping any existing review for the same product and customer."""
    validated_df = reviews.validate_reviews(
        submitted, store["products"], store["customers"]
    )
    return _build_insert_change(store, "reviews", validated_df, reviews.REVIEW_KEY)


def wishlist_insert(store: Store, saved: DataFrame, load_time: datetime) -> Change:
    """Insert the new (customer, product) pairs from a batch of wishlist items, keeping the earliest row per pair."""
    validated_df = wishlists.validate_wishlist_items(
        saved, store["customers"], store["products"], load_time
    )
    return _build_insert_change(
        store, "wishlists", validated_df, wishlists.WISHLIST_KEY
    )


def insert_reviews(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Build a clean reviews table from the submitted reviews, and return each review's outcome.

    Reviews created before ``cutoff`` are inserted first, so they take precedence over later ones regardless of id.
    """
    source = open_store(spark, data_dir)
    store = source.branch(output_dir, without=["reviews"])
    submitted_df = source["reviews"]
    for batch_filter in (before("created_at", cutoff), ~before("created_at", cutoff)):
        store.update(review_insert, submitted_df.filter(batch_filter))
    return reviews.get_review_outcomes(
        submitted_df, store["reviews"], store["rejected_reviews"]
    )


def insert_wishlists(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    load_time: datetime = LOADED_AT,
) -> DataFrame:
    """Build and return a wishlist table deduplicated by customer and product."""
    source = open_store(spark, data_dir)
    store = source.branch(output_dir, without=["wishlists"])
    store.update(wishlist_insert, source["wishlists"], load_time)
    return store["wishlists"]
