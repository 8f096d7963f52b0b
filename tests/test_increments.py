"""Test the I/O behavior of incremental loads and their handling of invalid rows."""

from collections import Counter

from pyspark.sql import DataFrameWriter

from tests.support import snapshot_store, physical_plan, rows, settings
from tillworks import Store
from tillworks.plans import loading
from tillworks.sources import upkeep
from tillworks.sources.schema import CUSTOMERS


def test_new_rows_are_written_once_without_shuffling_full_rows(
    spark, shop, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        if "password_hash" in writer._df.columns:
            plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    batch_dir = shop(
        customers=[{"customer_id": 2, "email": "b"}, {"customer_id": 3, "email": None}]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes = loading.load_increments(
            spark, shop(customers=[{"email": "a"}]), batch_dir, 1
        )
    assert sorted(rows(outcomes)) == [
        ("customers", 2, 1, "inserted"),
        ("customers", 3, 1, "not_null"),
    ]
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_null_and_duplicate_keys_get_one_outcome_per_row(spark, shop, output_dir):
    existing = [(1, "a"), (1, "a"), (None, None)]
    incoming = [
        (1, "b"),
        (2, "a"),
        (2, "c"),
        (3, "d"),
        (3, "d"),
        (4, "d"),
        (None, "e"),
        (None, "e"),
        (5, None),
    ]
    # The names and the password hash are dummy values.
    dummy_fields = dict.fromkeys(["first_name", "last_name", "password_hash"], "x")
    input_dir, batch_dir = (
        shop(
            customers=[
                {"customer_id": key, "email": email, **dummy_fields}
                for key, email in accounts
            ]
        )
        for accounts in (existing, incoming)
    )
    outcomes = loading.load_increments(spark, input_dir, batch_dir, 1, output_dir)
    rejected = [
        (1, "duplicate"),
        (2, "duplicate"),
        (3, "repeated"),
        (4, "duplicate"),
        (5, "not_null"),
    ]
    rejected += [(None, "not_null"), (None, "repeated")]
    assert Counter(rows(outcomes, "row_id", "outcome")) == Counter(
        [(2, "inserted"), (3, "inserted"), *rejected]
    )
    quarantine = Store(spark, output_dir)["refused_customers"]
    assert quarantine.columns == [*CUSTOMERS.columns, "outcome", "batch_no"]
    assert Counter(rows(quarantine, "customer_id", "outcome")) == Counter(rejected)


def test_compaction_and_snapshot_expiry_preserve_empty_valid_and_rejected_batches(
    spark, shop
):
    store = Store(spark)
    batches = [
        [],
        [{"email": "a"}],
        [{"customer_id": 2, "email": "a"}],
        [{"customer_id": 3, "email": "b"}],
    ]
    for batch_no, batch in enumerate(batches):
        store.update(
            loading.incremental_load,
            {"customers": Store(spark, shop(customers=batch))["customers"]},
            batch_no,
        )
        assert store.checked("customers").columns == list(CUSTOMERS.columns)
    before = snapshot_store(store)
    upkeep.compact(store)
    assert upkeep.expire_snapshots(store) == [] and snapshot_store(store) == before
    assert sorted(rows(upkeep.rows_on_disk(store, "customers"), "customer_id")) == [
        (1,),
        (3,),
    ]
