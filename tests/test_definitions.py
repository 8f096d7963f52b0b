"""Test each batch job against its reference SQL query and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import (
    SMALL_TASK_CONF,
    to_multiset,
    physical_plan,
    query_duckdb,
    settings,
    write_shop,
)
from tillworks.jobs import JOBS, load_reference_queries

# The excluded jobs need more than a directory of extracts and are tested separately.
BATCH_JOBS = [
    name
    for name in JOBS
    if not name.startswith(("stream_", "load_increments", "compact_store"))
]
REFERENCE_QUERIES = {
    name: sql for name, sql in load_reference_queries().items() if name in BATCH_JOBS
}


def run_selected_jobs(request, spark, input_dir):
    """Run the jobs of all selected tests that use this fixture, concurrently because small jobs mostly wait."""

    def run_job(name):
        result = JOBS[name](spark, input_dir)
        return result.toArrow(), physical_plan(result)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in sorted({test.callspec.params["name"] for test in tests})
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_untidy(request, spark, untidy_dir):
    with settings(spark, SMALL_TASK_CONF):
        return run_selected_jobs(request, spark, untidy_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_shop(tmp_path_factory.mktemp("empty"))
    )


def normalize_column_types(table):
    """Return column types without widths, because DuckDB picks different widths and sums integers as decimals."""

    def normalize_type(dtype):
        return (
            ("exact", getattr(dtype, "scale", 0))
            if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype)
            else dtype.id
        )

    return dict(zip(table.column_names, map(normalize_type, table.schema.types)))


def assert_matches_reference_query(result, input_dir, name):
    expected = query_duckdb(input_dir, REFERENCE_QUERIES[name])
    assert expected.num_rows
    assert result.column_names == expected.column_names
    assert normalize_column_types(result) == normalize_column_types(expected)
    assert to_multiset(result.to_pylist()) == to_multiset(expected.to_pylist())


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_on_sample_data(on_sample, sample_dir, name):
    result, plan = on_sample[name].result()
    assert_matches_reference_query(result, sample_dir, name)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_on_dirty_data_with_skewed_groups_split(
    on_untidy, untidy_dir, name
):
    result, _ = on_untidy[name].result()
    assert_matches_reference_query(result, untidy_dir, name)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_handles_empty_tables(on_nothing, name):
    result, _ = on_nothing[name].result()
    assert result.num_rows == {
        "run_reports": 10,
        "publish_views": 5,
        "generate_store": 13,
    }.get(name, 0)
