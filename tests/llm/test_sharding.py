import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, read
from tests.support import physical_plan, collect_records, rows
from tillworks.llm import queries, sharding


@pytest.mark.parametrize("size", [1, 2, 3, 7, 16, 17, 1001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = sharding.Permutation(size, seed=5)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position_of(col("id"))
    )
    ids, positions, recovered_ids = zip(
        *rows(permuted_df.withColumn("back", permutation.number_at(col("position"))))
    )
    assert sorted(positions) == list(range(size)) and recovered_ids == ids


def test_permutation_stays_in_range_for_trillions_of_rows(spark):
    size = 7 * 10**12 + 1
    permutation = sharding.Permutation(size, seed=0)
    permuted_df = spark.range(size - 100, size).withColumn(
        "position", permutation.position_of(col("id"))
    )
    for row_id, position, recovered_id in rows(
        permuted_df.withColumn("back", permutation.number_at(col("position")))
    ):
        assert 0 <= position < size and recovered_id == row_id


def assert_balanced_and_contiguous(assignments, num_shards):
    assert sorted(slot * num_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )


def test_shuffles_sample_into_balanced_shards_without_python_udfs(spark, sample_dir):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    manifest = collect_records(manifest_df)
    assert_balanced_and_contiguous(
        [(row["shard"], row["slot"]) for row in manifest], 16
    )
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read(sample_dir, "documents")
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in manifest} == {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert (
        abs(
            np.corrcoef(
                [(row["doc_id"], row["slot"]) for row in manifest], rowvar=False
            )[0, 1]
        )
        < 0.15
    )
    assert "Python" not in physical_plan(manifest_df) and "Arrow" not in physical_plan(
        manifest_df
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark, tiny_tasks):
    docs_df = documents(
        spark, [{"doc_id": i if i % 3 else None, "text": str(i)} for i in range(300)]
    )

    def collect_assignments(df, seed):
        return sorted(
            rows(sharding.assign_shards(df, 7, seed), "text", "shard", "slot")
        )

    assert (
        collect_assignments(docs_df, 1)
        == collect_assignments(docs_df.repartition(5), 1)
        != collect_assignments(docs_df, 2)
    )


def test_assigns_and_writes_edge_case_rows_to_shards(odd_docs, no_docs, output_dir):
    sharded_df = sharding.assign_shards(odd_docs, shards=3)
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 3)
    assert Counter(rows(sharded_df, "doc_id", "text", "row")) == Counter(
        rows(odd_docs, "doc_id", "text", "row")
    )
    sharding.write_shards(sharded_df, output_dir, rows_per_file=2)
    assert pq.read_table(f"{output_dir}/shard=1/part=1")["slot"].to_pylist() == [2, 3]
    assert sharding.assign_shards(no_docs).isEmpty()
