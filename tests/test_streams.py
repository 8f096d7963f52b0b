"""Streaming jobs must match their batch results, despite duplicates across micro-batches and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array_compact, desc, explode, window

from tests import one_by_one
from tests.support import (
    build_arrow_table,
    assert_store_matches_reference,
    physical_plan,
    read_shop,
    rows,
)
from tillworks import Store
from tillworks.operators.windows import top_per_group
from tillworks.sources.schema import DECLARED_TABLES
from tillworks.streaming import feeds, orders, products, revenue
from tillworks.streaming.feeds import read_feed


def write_feed_batch(feed_dir, table, batch):
    table_dir = Path(feed_dir, table)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table, batch),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def ascending_with_repeats(table, feed):
    sorted_rows = sorted(feed, key=lambda row: row[DECLARED_TABLES[table].id])
    midpoint = len(sorted_rows) // 2
    return (
        sorted_rows[:midpoint][::-1],
        sorted_rows[midpoint:] + sorted_rows[:midpoint:3],
    )


def descending_with_repeats(table, feed):
    return ascending_with_repeats(table, feed)[::-1]


def split_interleaved(_, table_rows):
    return table_rows[::2], table_rows[1::2]


def stop_after_next_commit(patch):
    """Inject a failure between the store commit and Spark's checkpoint commit, so Spark replays the batch."""
    original_commit = Store.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped for the test")

    patch.setattr(Store, "commit", commit_then_fail)


@pytest.fixture
def run_with_a_stop(spark, untidy_dir, output_dir, tmp_path, monkeypatch):
    def run(job, tables, split_batches):
        feed_dir = str(tmp_path / "feeds")
        shop = read_shop(untidy_dir)
        batches = {table: split_batches(table, shop[table]) for table in tables}
        for table in tables:
            write_feed_batch(feed_dir, table, batches[table][0])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            stop_after_next_commit(patch)
            job(spark, untidy_dir, feed_dir, output_dir)
        for table in tables:
            write_feed_batch(feed_dir, table, batches[table][1])
        return job(spark, untidy_dir, feed_dir, output_dir)

    return run


def test_replaying_request_batch_is_idempotent(
    spark, run_with_a_stop, untidy_dir, output_dir
):
    run_with_a_stop(
        orders.stream_place_orders, ["order_requests"], ascending_with_repeats
    )
    shop = read_shop(untidy_dir)
    assert_store_matches_reference(
        Store(spark, output_dir), shop, one_by_one.place_orders(shop)
    )


def test_state_persists_in_rocksdb_across_runs(spark, shop, output_dir, tmp_path):
    data_dir = shop()
    for batch in ([{"total_amount": 10}] * 49, [{"order_id": 50, "total_amount": 5}]):
        write_feed_batch(tmp_path, "shop_orders", batch)
        daily_revenue = revenue.stream_daily_revenue(
            spark, data_dir, str(tmp_path), output_dir
        )
    assert rows(daily_revenue, "orders_count", "revenue") == [(50, 495)]
    assert (
        "RocksDBStateStoreProvider"
        in Path(output_dir, "_streams/daily_revenue/offsets/0").read_text()
    )


def test_single_row_batch_writes_only_a_patch_row_until_compaction(
    spark, shop, output_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 2)
    data_dir = shop(products=[{"price": 10, "description": "long"}] * 50)
    write_feed_batch(tmp_path, "product_updates", [{"product_id": 7, "new_price": 12}])
    products.stream_product_state(spark, data_dir, str(tmp_path), output_dir)
    patch_table = pq.read_table(Path(output_dir, "products"))
    assert patch_table.num_rows == 1 and "description" not in patch_table.column_names

    write_feed_batch(
        tmp_path, "product_updates", [{"update_id": 2, "product_id": 7, "new_stock": 3}]
    )
    products.stream_product_state(spark, data_dir, str(tmp_path), output_dir)
    store = Store(spark, output_dir)
    assert store.files["products"].patches is None
    assert rows(
        store["products"].filter("product_id = 7"), "price", "stock_qty", "description"
    ) == [(12, 3, "long")]
    assert rows(store["price_history"], "old_price", "new_price") == [(10, 12)]


def test_updates_are_merged_without_broadcast(
    spark, shop, output_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    data_dir = shop(products=[{"price": 10, "stock_qty": 1}] * 2)
    for update_id, changes in [
        (3, {"new_price": 12}),
        (1, {"new_price": 11, "new_stock": 4}),
    ]:
        invalid = {"update_id": update_id + 1, "product_id": 2, "new_price": 0}
        write_feed_batch(
            tmp_path,
            "product_updates",
            [{"update_id": update_id, "product_id": 1, **changes}, invalid],
        )
        state = products.stream_product_state(
            spark, data_dir, str(tmp_path), output_dir
        )
    assert sorted(rows(state, "product_id", "price", "stock_qty")) == [
        (1, 12, 4),
        (2, 10, 1),
    ]
    assert plans and not any(
        "BroadcastExchange" in plan for plan in [*plans, physical_plan(state)]
    )


def test_concurrent_streams_do_not_lose_product_updates(spark, shop, tmp_path):
    store = Store(
        spark, shop(customers=[{}], products=[{"stock_qty": 5}, {"price": 1}])
    ).branch()
    write_feed_batch(
        tmp_path,
        "order_requests",
        [{"customer_id": 1, "product_ids": [1], "quantities": [2]}],
    )
    write_feed_batch(tmp_path, "product_updates", [{"product_id": 2, "new_price": 9}])
    start_fns = {
        "order_requests": orders.start_placing_orders,
        "product_updates": products.start_product_state,
    }
    for query in [
        start(store, read_feed(spark, table, str(tmp_path / table)))
        for table, start in start_fns.items()
    ]:
        query.awaitTermination()
    assert sorted(rows(store["products"], "product_id", "price", "stock_qty")) == [
        (1, 1, 3),
        (2, 9, 0),
    ]


def test_lateness_threshold_drops_requests_for_closed_windows(spark, tmp_path):
    store = Store(spark)
    for request_id, day in enumerate(["2026-01-20", "2026-01-01"]):
        request = {
            "request_id": request_id,
            "product_ids": [request_id],
            "requested_at": day,
        }
        write_feed_batch(tmp_path, "order_requests", [request])
        requests = read_feed(
            spark, "order_requests", str(tmp_path / "order_requests"), files_per_batch=1
        )
        orders.start_trending_products(
            store, requests, lateness="3 days"
        ).awaitTermination()
    assert (
        rows(store["trending_products"], "product_id", "request_count") == [(0, 1)] * 4
    )


def test_each_request_is_counted_in_one_slot_and_uses_one_state_row(spark, tmp_path):
    store = Store(spark)
    write_feed_batch(
        tmp_path, "order_requests", [{"product_ids": [1, 2]}, {"product_ids": [1]}]
    )
    query = orders.start_trending_products(
        store, read_feed(spark, "order_requests", f"{tmp_path}/order_requests")
    )
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2]
    assert sorted(
        rows(store["trending_slot_counts"], "product_id", "request_count")
    ) == [(1, 2), (2, 1)]


@pytest.mark.parametrize(
    ("length", "slide"), [("24 hours", "6 hours"), ("10 hours", "4 hours")]
)
def test_slot_sums_match_sliding_windows_with_late_duplicate_and_malformed_requests(
    spark, tmp_path, length, slide
):
    request_rows = [
        (1, "2026-01-01 00:00", [3, 3, None]),
        (2, "2026-01-01 05:59:59.999999", [1, 2]),
        (3, "2026-01-02 17:00", [1, 2, 4]),
        (4, None, [1]),
        (None, "1969-12-31 23:00", [5]),
        (5, "2026-01-01 23:59", [3, 4]),
        (6, "2026-01-01 06:00", [3]),
        (7, "2026-03-01", []),
        (8, "2026-03-01", None),
    ]
    feed = [
        dict(zip(("request_id", "requested_at", "product_ids"), request))
        for request in request_rows
    ]
    store = Store(spark)
    requests_dir = f"{tmp_path}/order_requests"
    for batch in (feed[:5] + feed[:1], feed[1:7], feed[7:]):
        write_feed_batch(tmp_path, "order_requests", batch)
        requests = read_feed(spark, "order_requests", requests_dir)
        orders.start_trending_products(
            store, requests, length=length, slide=slide, limit=2
        ).awaitTermination()

    line_items = (
        spark.read.parquet(requests_dir)
        .withColumn("product_id", explode(array_compact("product_ids")))
        .distinct()
    )
    counts = line_items.groupBy(
        window("requested_at", length, slide), "product_id"
    ).count()
    expected = top_per_group(counts, ["window"], [desc("count"), "product_id"], 2)
    assert sorted(rows(store["trending_products"])) == sorted(
        rows(expected, "window.start", "position", "product_id", "count")
    )
