"""Routine store maintenance: feed processing, account merging and compaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.money import or_zero
from tillworks.operators import accounts
from tillworks.operators.rows import Tables, count_table_rows
from tillworks.plans.ordering import order_cancellation, order_placement
from tillworks.plans.products import edit_merge, listing_import
from tillworks.plans.views import register_views
from tillworks.sources import upkeep
from tillworks.sources.schema import FEEDS
from tillworks.sources.store import Change, Store, open_store

# (step, input feed) pairs in execution order.
CYCLE = (
    (listing_import, "product_updates"),
    (edit_merge, "product_updates"),
    (order_placement, "order_requests"),
    (order_cancellation, "order_cancellations"),
)


def run_cycle(store: Store, feeds: Tables, batch_id: str) -> None:
    """Import listings, apply edits, place orders and cancel orders, each in one commit.

    Steps already completed for this ``batch_id`` are skipped. With a different id they run again, but
    only process rows that are new to the store.
    """
    for step, feed in CYCLE:
        checkpoint_key = f"cycle/{step.__name__}"
        if store.marks.get(checkpoint_key) != batch_id:
            store.update(step, feeds[feed], marks={checkpoint_key: batch_id})


def build_inventory_report(store: Store) -> DataFrame:
    """Return each product in the registered ``v_product_catalog`` with its price change count and units on new orders."""
    price_changes_df = (
        store.get("price_history")
        .groupBy("product_id")
        .agg(count("*").alias("price_changes"))
    )
    open_lines_df = store["order_items"].join(
        store["shop_orders"].filter("status = 'new'"), "order_id", "left_semi"
    )
    open_units_df = open_lines_df.groupBy("product_id").agg(
        F.sum("quantity").alias("open_units")
    )
    catalogue_df = store.spark.table("v_product_catalog").select(
        "product_id", "price", col("stock_qty").cast("bigint")
    )
    joined_df = catalogue_df.join(price_changes_df, "product_id", "left").join(
        open_units_df, "product_id", "left"
    )
    return joined_df.select(
        *catalogue_df.columns, or_zero("price_changes"), or_zero("open_units")
    )


def run_store_cycle(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Process the three feeds, keeping the SQL views up to date, and return the inventory report.

    Feeds are read from the ``NAME.parquet`` tables in ``feed_dir``, or from the store itself by default.
    """
    store = open_store(spark, data_dir).branch(output_dir)
    source = Store(spark, feed_dir) if feed_dir else store
    register_views(store)
    run_cycle(store, {name: source[name] for name in FEEDS}, source.edition(FEEDS))
    return build_inventory_report(store)


def account_merge(store: Store) -> Change:
    """Merge linked accounts. ``merged_accounts`` maps each removed account to its surviving account."""
    survivors_df = accounts.select_survivors(store["customers"])
    updated_tables, dropped_rows = accounts.merge_accounts(
        store.shop_tables(), survivors_df
    )
    mapping_df = accounts.update_survivor_mapping(
        store.get("merged_accounts", accounts.MERGED_DDL), survivors_df
    )
    quarantine_tables = {f"dropped_{name}": df for name, df in dropped_rows.items()}
    return Change(
        replace=updated_tables | {"merged_accounts": mapping_df},
        append=quarantine_tables,
    )


def merge_customer_accounts(
    spark: SparkSession, data_dir: str | Store, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate customer accounts and summarize the records of each surviving account."""
    store = open_store(spark, data_dir).branch(output_dir)
    store.update(account_merge)
    return accounts.summarize_survivors(store.shop_tables(), store["merged_accounts"])


def compact_store(
    spark: SparkSession,
    data_dir: str | Store,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
    keep: int = 1,
) -> DataFrame:
    """Compact small files in place, expire all but ``keep`` snapshots, and return file and row counts per table.

    Files are deleted only by the ``Store`` instance that wrote them. Files from earlier runs that no retained
    snapshot references are listed in ``unused_folders`` for manual cleanup.
    """
    store = open_store(spark, data_dir)
    read_physical_rows = partial(upkeep.rows_on_disk, store)
    files_before = {
        name: len(read_physical_rows(name).inputFiles()) for name in store.files
    }
    upkeep.compact(store, target_bytes)
    unused_paths = upkeep.expire_snapshots(store, keep)

    def get_file_stats(name: str) -> tuple:
        unused_folders = [
            path for path in unused_paths if path.startswith(f"{store.root}/{name}/")
        ]
        return (
            name,
            files_before[name],
            len(read_physical_rows(name).inputFiles()),
            unused_folders,
        )

    ddl = "table_name string, files_before bigint, files_after bigint, unused_folders array<string>"
    live_counts_df = count_table_rows(
        {name: store[name] for name in store.files}, "table_name"
    )
    physical_counts_df = count_table_rows(
        {name: read_physical_rows(name) for name in store.files}, "table_name"
    ).toDF("table_name", "rows_on_disk")
    return live_counts_df.join(physical_counts_df, "table_name").join(
        spark.createDataFrame(map(get_file_stats, store.files), ddl), "table_name"
    )
