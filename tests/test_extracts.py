from collections import Counter
from datetime import date

from tests.support import to_multiset, read_shop, collect_records, rows
from tillworks import Store
from tillworks.plans import extracts, views


def test_sales_mart_rebuild_overwrites_only_selected_month_partitions(
    spark, shop, output_dir
):
    def write_sales(quantity, march_status):
        orders = [{"created_at": "2025-01-31 23:59"}, {"created_at": "2025-02-01"}]
        orders.append({"created_at": "2025-03-01", "status": march_status})
        return shop(
            shop_orders=orders,
            order_items=[
                {"order_id": order_id, "quantity": quantity} for order_id in (1, 2, 3)
            ],
        )

    extracts.build_sales_mart(spark, write_sales(1, "new"), output_dir)
    before = Store(spark, output_dir).files["sales_mart"].partitions()
    assert list(before) == ["2025-01-01", "2025-02-01", "2025-03-01"]

    mart = extracts.build_sales_mart(
        spark,
        write_sales(2, "cancelled"),
        output_dir,
        (date(2025, 2, 14), date(2025, 3, 1)),
    )
    assert sorted(rows(mart, "order_month", "quantity")) == [
        (date(2025, 1, 1), 1),
        (date(2025, 2, 1), 2),
    ]
    assert (
        Store(spark, output_dir).files["sales_mart"].partitions()["2025-01-01"]
        == before["2025-01-01"]
    )


def test_out_of_order_and_replayed_batches_match_full_recompute(
    spark, untidy_dir, output_dir
):
    cutoff = date(2025, 7, 1)
    for start, end in [(cutoff, None), (None, cutoff), (cutoff, None)]:
        stats = extracts.refresh_customer_stats(
            spark, untidy_dir, output_dir, start, end
        )
    assert to_multiset(collect_records(stats)) == to_multiset(
        collect_records(
            views.customer_stats(spark, untidy_dir).drop("full_name", "email")
        )
    )


def test_sample_includes_all_related_rows_of_sampled_customers(
    spark, sample_dir, output_dir
):
    counts = {
        row[0]: row[1:]
        for row in rows(extracts.sample_store(spark, sample_dir, output_dir))
    }
    shop = read_shop(sample_dir)
    sample = Store(spark, output_dir)

    customer_ids = sorted(row["customer_id"] for row in shop["customers"])
    for subset in (
        customer_ids,
        customer_ids[: len(customer_ids) // 2],
        customer_ids[len(customer_ids) // 2 :],
    ):
        assert (
            abs(len(counts.keys() & subset) - len(subset) / 10)
            <= 1.5 * len(subset) ** 0.5
        )

    customer_tables = ("customers", "addresses", "shop_orders")
    expected = {
        name: [row for row in shop[name] if row["customer_id"] in counts]
        for name in customer_tables
    }
    customer_by_order = {
        row["order_id"]: row["customer_id"] for row in expected["shop_orders"]
    }
    expected["order_items"] = [
        row for row in shop["order_items"] if row["order_id"] in customer_by_order
    ]
    expected["products"] = shop["products"]
    for name, table in expected.items():
        assert to_multiset(collect_records(sample.checked(name))) == to_multiset(table)
    addresses, orders = (
        Counter(row["customer_id"] for row in expected[name])
        for name in ("addresses", "shop_orders")
    )
    items = Counter(
        customer_by_order[row["order_id"]] for row in expected["order_items"]
    )
    assert counts == {
        customer: (addresses[customer], orders[customer], items[customer])
        for customer in counts
    }


def test_sampling_depends_only_on_seed_and_customer_id(spark, shop):
    def sample_ids(ids, seed):
        input_dir = shop(
            customers=[{"customer_id": customer_id} for customer_id in ids]
        )
        return {
            row[0] for row in rows(extracts.sample_store(spark, input_dir, seed=seed))
        }

    assert (
        sample_ids(range(300), 1)
        == sample_ids(range(600, -1, -1), 1) & set(range(300))
        != sample_ids(range(300), 2)
    )


def test_late_arriving_orders_and_overlapping_date_ranges_are_counted_once(
    spark, shop, output_dir
):
    initial = {"created_at": "2025-03-01"}
    late = {"created_at": "2025-02-01"}
    batches = [
        ([initial], None, 1),
        ([initial, late], None, 2),
        ([initial, late], date(2025, 2, 15), 2),
    ]
    for orders, start, expected in batches:
        stats = extracts.refresh_customer_stats(
            spark, shop(customers=[{}], shop_orders=orders), output_dir, start
        )
        assert rows(stats, "orders_count") == [(expected,)]
