"""Derived tables for downstream consumers: a sales mart, running customer totals and a test sample."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.functions.dates import before, utc_month
from tillworks.operators import customers, extracts
from tillworks.operators.rows import unseen
from tillworks.plans import SEED
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Change, Store, open_store

CUSTOMER_TOTALS_DDL = "customer_id bigint, orders_count bigint, total_spent decimal(38,2), last_order_at timestamp"

CATALOGUE_TABLES = ("brands", "categories", "promo_codes", "products")


def build_sales_mart(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    months: tuple[date, ...] = (),
) -> DataFrame:
    """Write ``sales_mart``, one denormalized row per sold line item partitioned by month, and return the full table.

    If ``months`` is given, only those partitions are overwritten. Any date within a month selects that month.
    """
    source = open_store(spark, data_dir)
    output = Store(spark, output_dir)
    orders = source["shop_orders"]
    month_starts = {month.replace(day=1) for month in months} or None
    if month_starts:
        orders = orders.filter(
            ~before("created_at", min(month_starts))
            & utc_month("created_at").isin(*month_starts)
        )
    sales_df = extracts.denormalize_sales_lines(source.shop_tables(), orders)
    output.commit(
        Change(
            replace={
                "sales_mart": output.stage_partitions(
                    "sales_mart", sales_df, "order_month", month_starts
                )
            }
        )
    )
    return output["sales_mart"]


def order_batch_merge(store: Store, batch: str, orders: DataFrame) -> Change:
    """Merge a batch's unprocessed orders into ``customer_totals``.

    ``totalled_orders`` records the batch in which each order was processed.
    """
    new_orders_df = materialize(
        unseen(
            orders,
            store.get("totalled_orders", "order_id bigint, batch string"),
            "order_id",
        )
    )
    totals_df = customers.merge_order_totals(
        store.get("customer_totals", CUSTOMER_TOTALS_DDL), new_orders_df
    )
    processed_ids_df = new_orders_df.select("order_id", lit(batch).alias("batch"))
    return Change(
        replace={"customer_totals": totals_df},
        append={"totalled_orders": processed_ids_df},
    )


def refresh_customer_stats(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Merge orders in the range ``[start, end)`` into the stored totals, and return totals for all open accounts.

    Date ranges may overlap, repeat or run out of order. Each order is counted once, even if it arrives late.
    """
    source = open_store(spark, data_dir)
    output = Store(spark, output_dir)
    orders = source["shop_orders"].select(
        "order_id", "customer_id", "total_amount", "created_at"
    )
    if start:
        orders = orders.filter(~before("created_at", start))
    if end:
        orders = orders.filter(before("created_at", end))
    output.update(order_batch_merge, f"{start or ''}..{end or ''}", orders)
    open_accounts_df = customers.filter_open_accounts(source["customers"]).select(
        "customer_id"
    )
    return customers.with_order_totals(open_accounts_df, output["customer_totals"])


def sample_store(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Copy a random sample of customers and all their orders to a small store, and return row counts per customer.

    The sample references the source's catalogue files instead of copying them, so reports run on it unchanged.
    """
    source = open_store(spark, data_dir)
    sample = Store(spark, output_dir)
    catalogue_files = {
        name: source.files[name] for name in CATALOGUE_TABLES if name in source
    }
    sample.update(
        lambda _: Change(
            replace=catalogue_files
            | extracts.sample_customers(source.shop_tables(), fraction, seed)
        )
    )
    return extracts.count_rows_per_customer(sample.shop_tables())
