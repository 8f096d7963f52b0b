"""Merge duplicate customer accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, count, expr

from tillworks.functions.money import or_zero
from tillworks.operators.customers import linked_accounts, compute_order_totals
from tillworks.operators.rows import Tables
from tillworks.operators.windows import top_per_group
from tillworks.sources.scratch import materialize

MERGED_DDL = "customer_id bigint, survivor_id bigint"


def select_survivors(customers: DataFrame) -> DataFrame:
    """Map each account of a person with several to a ``survivor_id``: their oldest account, preferring non-deleted ones."""
    linked = linked_accounts(customers).filter("accounts > 1")
    accounts = materialize(
        linked.join(customers.select("customer_id", "is_deleted"), "customer_id")
    )
    survivors = accounts.groupBy("person_id").agg(
        expr("min(struct(is_deleted, customer_id)).customer_id AS survivor_id")
    )
    return materialize(
        accounts.join(materialize(survivors), "person_id").select(
            "customer_id", "survivor_id"
        )
    )


def merge_accounts(
    tables: Tables, survivor_mapping: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Merge accounts using the mapping from ``select_survivors``. Return the updated tables and the dropped rows.

    For each product, a survivor keeps the review with the lowest id and the earliest wishlist entry.
    """

    def remap_customer_ids(name: str) -> DataFrame:
        joined = tables[name].join(survivor_mapping, "customer_id", "left")
        return joined.withColumn("customer_id", coalesce("survivor_id", "customer_id"))

    removed_accounts = survivor_mapping.filter("customer_id != survivor_id")
    updated_tables = {
        name: remap_customer_ids(name) for name in ("addresses", "shop_orders")
    }
    updated_tables["customers"], dropped_rows = (
        tables["customers"].join(removed_accounts, "customer_id", "left_anti"),
        {},
    )

    def remap_and_deduplicate(
        name: str, keys: list[Column | str], order_by: Column
    ) -> None:
        remapped = materialize(remap_customer_ids(name))
        affected = remapped.filter("survivor_id IS NOT NULL")
        deduplicated = top_per_group(
            affected, ["customer_id", *keys], [order_by], 1
        ).drop("position")
        updated_tables[name] = remapped.filter("survivor_id IS NULL").unionByName(
            deduplicated
        )
        dropped_rows[name] = affected.select(*tables[name].columns).exceptAll(
            deduplicated.select(*tables[name].columns)
        )

    remap_and_deduplicate(
        "reviews",
        ["product_id", expr("if(product_id IS NULL, review_id, NULL)")],
        asc("review_id"),
    )
    remap_and_deduplicate("wishlists", ["product_id"], asc_nulls_last("added_at"))
    return {
        name: df.select(*tables[name].columns) for name, df in updated_tables.items()
    }, dropped_rows


def update_survivor_mapping(
    existing_mapping: DataFrame, new_mapping: DataFrame
) -> DataFrame:
    """Map every removed account to its current survivor, remapping existing entries whose survivor is now merged too."""
    joined = existing_mapping.join(
        new_mapping.toDF("survivor_id", "next_id"), "survivor_id", "left"
    )
    remapped = joined.select(
        "customer_id", coalesce("next_id", "survivor_id").alias("survivor_id")
    )
    return remapped.unionByName(new_mapping.filter("customer_id != survivor_id"))


def summarize_survivors(tables: Tables, merged_accounts: DataFrame) -> DataFrame:
    """Return each survivor's account, address, order, review and wishlist counts and total spend after the merge."""
    summary = merged_accounts.groupBy(col("survivor_id").alias("customer_id")).agg(
        expr("count(*) + 1 AS accounts")
    )
    for name, count_col in {
        "addresses": "address_count",
        "reviews": "review_count",
        "wishlists": "wish_count",
    }.items():
        counts = tables[name].groupBy("customer_id").agg(count("*").alias(count_col))
        summary = summary.join(counts, "customer_id", "left")
    totals = map(
        or_zero,
        ("address_count", "orders_count", "review_count", "wish_count", "total_spent"),
    )
    with_orders = summary.join(
        compute_order_totals(tables["shop_orders"]), "customer_id", "left"
    )
    return with_orders.select("customer_id", "accounts", *totals)
