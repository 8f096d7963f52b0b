"""The ten standard reports, run individually or together in one resumable job."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import (
    baskets,
    catalog,
    cohorts,
    customers,
    hierarchy,
    rfm,
    sales,
)
from tillworks.operators.rows import count_table_rows
from tillworks.plans import AS_OF
from tillworks.session import run_concurrently
from tillworks.sources.store import Change, Store, open_store


def _compute_product_revenue(store: Store) -> DataFrame:
    return sales.product_revenue(
        store["order_items"],
        store["shop_orders"],
        store["products"],
        store["categories"],
    )


def product_rank_in_category(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Rank products by revenue within each category."""
    return sales.rank_in_category(_compute_product_revenue(open_store(spark, data_dir)))


def revenue_moving_average(
    spark: SparkSession, data_dir: str | Store, days: int = 7
) -> DataFrame:
    """Compute daily revenue and its moving average over the last ``days`` days with sales."""
    return sales.compute_revenue_moving_average(
        open_store(spark, data_dir)["shop_orders"], days
    )


def cohort_retention(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Count active buyers by monthly registration cohort and months since registration."""
    store = open_store(spark, data_dir)
    return cohorts.compute_cohort_retention(store["customers"], store["shop_orders"])


def category_subtree(
    spark: SparkSession, data_dir: str | Store, slug: str = "electronics"
) -> DataFrame:
    """Return the indented category subtree rooted at ``slug``, with a product count for each node."""
    store = open_store(spark, data_dir)
    return hierarchy.build_category_subtree(
        hierarchy.resolve_ancestors(store["categories"]), store["products"], slug
    )


def customer_running_totals(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Compute each order's sequence number and cumulative spend per customer."""
    store = open_store(spark, data_dir)
    return customers.compute_customer_running_totals(
        store["shop_orders"], store["customers"]
    )


def bought_together(
    spark: SparkSession, data_dir: str | Store, min_orders: int = 2, limit: int = 15
) -> DataFrame:
    """Return the product pairs that co-occur in the most orders."""
    store = open_store(spark, data_dir)
    return baskets.find_top_product_pairs(
        store["order_items"], store["products"], min_orders, limit
    )


def rfm_segments(
    spark: SparkSession, data_dir: str | Store, as_of: date = AS_OF
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM) quintiles."""
    store = open_store(spark, data_dir)
    return rfm.rfm_segments(store["shop_orders"], store["customers"], as_of)


def product_revenue_share(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Compute each product's share of its category's revenue."""
    return sales.compute_category_share(
        _compute_product_revenue(open_store(spark, data_dir))
    )


def never_purchased(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Return active products that have never been ordered."""
    store = open_store(spark, data_dir)
    return catalog.never_purchased(store["products"], store["order_items"])


def monthly_growth(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Compute monthly revenue and order counts, with month-over-month growth."""
    return sales.monthly_growth(open_store(spark, data_dir)["shop_orders"])


REPORTS = {
    report.__name__: report
    for report in (
        product_rank_in_category,
        revenue_moving_average,
        cohort_retention,
        category_subtree,
        customer_running_totals,
        bought_together,
        rfm_segments,
        product_revenue_share,
        never_purchased,
        monthly_growth,
    )
}

# The share report reuses the rank report's revenue to avoid a second scan of all order items.
RANKS = product_rank_in_category.__name__
SHARES = product_revenue_share.__name__


def run_reports(
    spark: SparkSession,
    data_dir: str | Store,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    names: tuple[str, ...] = tuple(REPORTS),
) -> DataFrame:
    """Write each standard report to a directory named after it and return the row counts.

    All reports read the same snapshot. Each is committed on completion together with its input
    version, so a restart recomputes only missing or stale reports.
    """
    if unknown := set(names) - set(REPORTS):
        raise ValueError(f"No such reports: {', '.join(sorted(unknown))}")
    source = open_store(spark, data_dir)
    output = Store(spark, output_dir)
    reports = REPORTS | {"rfm_segments": partial(rfm_segments, as_of=as_of)}
    input_version = f"{as_of} {source.edition(source.shop_tables())}"

    def is_up_to_date(name: str) -> bool:
        return output.marks.get(name) == input_version

    def publish_report(name: str) -> None:
        if name == SHARES and is_up_to_date(RANKS):
            df = sales.compute_category_share(output[RANKS].drop("rank_in_category"))
        else:
            df = reports[name](spark, source)
        output.commit(Change(replace={name: df}, marks={name: input_version}))

    pending = {name for name in names if not is_up_to_date(name)}
    for batch in (pending - {SHARES}, pending & {SHARES}):
        run_concurrently(spark, publish_report, sorted(batch))
    return count_table_rows({name: output[name] for name in names}, "report")
