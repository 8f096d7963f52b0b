"""Tests for physical plan properties that only matter at scale."""

from datetime import date

import pytest

from tests.support import physical_plan, rows, settings
from tillworks.operators.rows import unseen
from tillworks.plans import baskets, insights, ordering, reports, views
from tillworks.sources.scratch import materialize

# Disable automatic broadcast joins and lower the AQE skew threshold so kilobyte-sized partitions count as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    plan = physical_plan(
        views.top_products_by_revenue(
            spark, sample_dir, date(2025, 1, 1), date(2025, 1, 31)
        )
    )
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "TakeOrderedAndProject" in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    "job", [views.product_catalog, insights.verified_ratings, insights.customer_profile]
)
def test_rating_aggregations_prune_comment_column(spark, sample_dir, job):
    assert "comment" not in physical_plan(job(spark, sample_dir))


def test_deduplication_pushes_down_batch_id_ranges(spark):
    batch_df = spark.range(995, 1002).union(spark.range(3, 4))
    new_df = unseen(batch_df, materialize(spark.range(1000)), "id")
    assert (
        "LessThanOrEqual(id,3)),And(GreaterThanOrEqual(id,995),LessThanOrEqual(id,1001))"
        in physical_plan(new_df)
    )
    assert sorted(rows(new_df)) == [(1000,), (1001,)]


def test_product_join_splits_skewed_partition(spark, sample_dir):
    with settings(spark, LARGE_SCALE_CONF):
        quotes_df = ordering.price_requests(spark, sample_dir)
        quotes_df.collect()
    assert "SortMergeJoin(skew=true) [product_id" in physical_plan(quotes_df)


def test_top_n_per_product_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in physical_plan(
        baskets.product_companions(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.customer_running_totals,
        reports.rfm_segments,
        insights.product_abc_classes,
    ],
)
def test_large_window_partitions_are_split_into_blocks(
    spark, untidy_dir, tiny_tasks, job
):
    assert "_block" in physical_plan(job(spark, untidy_dir))


def test_result_can_be_collected_again_after_shuffle_cleanup(spark):
    counts_df = spark.range(1000).selectExpr("id % 7 AS key").groupBy("key").count()
    assert (
        sorted(counts_df.collect())
        == sorted(counts_df.collect())
        == sorted(counts_df.collect())
    )


def test_rocksdb_state_store_disables_disk_preallocation(spark):
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true")
        == "false"
    )
