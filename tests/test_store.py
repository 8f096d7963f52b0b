from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import build_arrow_table, rows
from tillworks import Change, Store
from tillworks.session import run_concurrently
from tillworks.sources.scratch import (
    discarding_intermediates,
    materialize,
    new_scratch_path,
)


def brands(spark, *ids):
    return spark.createDataFrame(
        build_arrow_table("brands", [{"brand_id": brand_id} for brand_id in ids])
    )


def test_branch_inherits_tables_without_modifying_source(spark, shop, output_dir):
    input_dir = shop(brands=[{}], products=[{}])
    original_paths = sorted(Path(input_dir).rglob("*"))
    Store(spark, input_dir).branch(output_dir).commit(
        Change(append={"brands": brands(spark, 5)}, marks={"batch": 3})
    )

    reopened = Store(spark, input_dir).branch(output_dir)
    assert sorted(rows(reopened["brands"], "brand_id")) == [(1,), (5,)]
    assert (reopened.version, reopened.marks, reopened["products"].count()) == (
        1,
        {"batch": 3},
        1,
    )
    assert sorted(Path(input_dir).rglob("*")) == original_paths


def test_reader_snapshot_is_isolated_from_later_commits(spark, shop):
    store_dir = shop(brands=[{}])
    snapshot_df = Store(spark, store_dir)["brands"]
    Store(spark, store_dir).commit(Change(replace={"brands": brands(spark, 7)}))
    assert rows(snapshot_df, "brand_id") == [(1,)]
    assert rows(Store(spark, store_dir)["brands"], "brand_id") == [(7,)]


def test_failed_write_commits_no_tables(spark, output_dir):
    failing_df = spark.range(2).selectExpr("assert_true(id = 0) IS NULL AS fine")
    with pytest.raises(Exception, match="id = 0"):
        Store(spark, output_dir).commit(
            Change(replace={"brands": brands(spark, 1), "other": failing_df})
        )
    with pytest.raises(KeyError, match="no table brands"):
        Store(spark, output_dir)["brands"]


def test_commit_from_stale_snapshot_is_rejected(spark, output_dir):
    writer = Store(spark, output_dir)
    stale_writer = Store(spark, output_dir)
    writer.commit(Change(replace={"brands": brands(spark, 1)}))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Change(replace={"brands": brands(spark, 2)}))
    assert rows(Store(spark, output_dir)["brands"], "brand_id") == [(1,)]


def test_highest_id_reflects_appended_rows(spark):
    store = Store(spark)
    assert store.highest_id("brands") == 0
    for ids, expected_max in [((4, 9), 9), ((6,), 9), ((12,), 12)]:
        store.commit(Change(append={"brands": brands(spark, *ids)}))
        assert store.highest_id("brands") == expected_max


def test_append_widens_decimal_column_type(spark):
    store = Store(spark)
    for amount_expr in ("CAST(1.5 AS decimal(12,2))", "CAST(1e20 AS decimal(38,2))"):
        store.commit(
            Change(append={"amounts": spark.sql(f"SELECT {amount_expr} AS amount")})
        )
    assert sorted(rows(store["amounts"])) == [(1.5,), (10**20,)]


@pytest.mark.parametrize("deferred", [False, True])
def test_patches_update_existing_rows_and_insert_only_complete_rows(
    spark, output_dir, deferred
):
    patches = [
        "1L AS brand_id, 'first' AS country",
        "1L AS brand_id, 'renamed' AS name",
        "9L AS brand_id, 'no such brand' AS name",
        "3L AS brand_id, 'added' AS name, string(NULL) AS country",
        "1L AS brand_id, 'second' AS country",
    ]
    store = Store(spark, output_dir)
    store.commit(Change(replace={"brands": brands(spark, 1)}))
    for values in patches:
        store.commit(Change(patch={"brands": spark.sql(f"SELECT {values}")}), deferred)
    store.commit(Change(append={"brands": brands(spark, 2)}))
    expected = [(1, "renamed", "second"), (2, "name1", None), (3, "added", None)]
    assert sorted(rows(Store(spark, output_dir)["brands"])) == expected


def test_branch_patch_overrides_source_patches(spark):
    store = Store(spark)
    store.commit(Change(replace={"brands": brands(spark, 1)}))
    for name in ("older", "newer"):
        store.commit(
            Change(
                patch={"brands": spark.sql(f"SELECT 1L AS brand_id, '{name}' AS name")}
            ),
            deferred=True,
        )
        store = store.branch()
    assert rows(store["brands"], "name") == [("newer",)]


def test_cleanup_deletes_only_intermediates_created_inside_context(spark):
    outer_df = materialize(brands(spark, 1))
    store = Store(spark)
    with discarding_intermediates(spark):
        inner_df = run_concurrently(spark, lambda _: materialize(outer_df), ["thread"])[
            "thread"
        ]
        store.commit(Change(replace={"brands": inner_df}))
    assert rows(store["brands"]) == rows(outer_df)
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        inner_df.count()


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_scratch_directory():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/tillworks-app/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "x")
