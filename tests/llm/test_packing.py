from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, edge_case_rows, generate_text, read, table
from tests.support import to_multiset, collect_records, settings
from tillworks.llm import frames, packing, queries


@pytest.mark.parametrize("length", [1, 7, 64])
def test_best_fit_decreasing_matches_linear_search(length):
    sizes = np.random.default_rng(length).integers(1, length + 1, 300)
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size),
            default=length,
        )
        if best_fit in free_capacities:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - size)
    sequence_ids, _ = packing.best_fit_decreasing(sizes, length)
    assert sorted(length - np.bincount(sequence_ids, sizes)) == sorted(free_capacities)


def assert_lossless(packed, docs, encode, eos_id, length):
    segments = Counter()
    for row, ids, positions in zip(
        packed.to_pylist(),
        packing.to_matrix(packed),
        packing.to_matrix(packed, "position_ids"),
    ):
        assert len(ids) == length and (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (
            0,
            row["n_tokens"],
        )
        assert (ids[row["n_tokens"] :] == eos_id).all()
        spans = pairwise(row["cu_seqlens"])
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], spans, strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments[doc_id, offset, tuple(ids[start:end].tolist())] += 1
    encoded = [(doc["doc_id"], (*encode(doc["text"] or ""), eos_id)) for doc in docs]
    expected_segments = (
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), length)
    )
    assert segments == Counter(expected_segments)
    assert len(packed.group_by(["pool", "sequence"]).aggregate([])) == len(packed)


def test_written_sample_is_lossless_with_little_padding(
    spark, sample_dir, output_dir, vocabulary, tiktoken_ids
):
    queries.packed_sequences(spark, sample_dir, output_dir)
    packed = pq.read_table(output_dir)
    assert_lossless(
        packed, read(sample_dir, "documents"), tiktoken_ids, len(vocabulary), 2048
    )
    assert packed["n_tokens"].to_numpy().mean() > 0.99 * 2048


def test_edge_case_rows_pack_losslessly_regardless_of_partitioning(
    odd_docs, no_docs, vocabulary, tiktoken_ids
):
    packed = packing.pack(
        odd_docs, vocabulary, length=500, pool_bytes=100_000
    ).toArrow()
    assert_lossless(
        packed, table(edge_case_rows()).to_pylist(), tiktoken_ids, len(vocabulary), 500
    )
    assert to_multiset(
        collect_records(packing.pack(odd_docs.repartition(3), vocabulary, 500, 100_000))
    ) == to_multiset(packed.to_pylist())
    assert packing.pack(no_docs, vocabulary).isEmpty()


def test_many_duplicate_rows_are_packed_in_bounded_batches(
    spark, vocabulary, tiktoken_ids, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_LOAD_BYTES", 2000)
    duplicate_rows = [{"doc_id": 1, "text": generate_text(1, 10)}] * 300
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        packed = packing.pack(
            documents(spark, duplicate_rows), vocabulary, length=128
        ).toArrow()
    assert_lossless(packed, duplicate_rows, tiktoken_ids, len(vocabulary), 128)
    assert (packed["sequence"].to_numpy() >> 32).max() > 3
