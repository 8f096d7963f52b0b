import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_text
from tests.support import to_multiset, collect_records, rows
from tillworks.llm import jaccard, queries
from tillworks.llm.jaccard import SimilarityConfig
from tillworks.llm.shingles import Tile, shingle_sets


def generate_near_duplicates(seed):
    """Generate clusters of texts through small cumulative edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(6):
        variants = [
            generate_text((seed, cluster_id), rng.choice([3, 12, 40, 150])).split()
        ]
        for _ in range(25):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng.random(), rng.choice([1, 1, 2, 9])
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return list(dict.fromkeys(texts))


def brute_force_similar_pairs(texts, shingle_size, threshold):
    word_lists = [text.split() for text in texts]
    doc_shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in word_lists
    ]
    similarities = {
        (a + 1, b + 1): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(doc_shingles), 2)
    }
    return doc_shingles, {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


@pytest.mark.parametrize(
    ("words", "threshold", "block"), [(4, 0.85, 1 << 20), (5, 0.8, 300), (1, 0.5, 200)]
)
def test_groups_match_brute_force_for_any_block_size(spark, words, threshold, block):
    texts = generate_near_duplicates(words)
    doc_shingles, similar_pairs = brute_force_similar_pairs(texts, words, threshold)
    component_ids = np.arange(len(texts) + 1)
    for pair in similar_pairs:
        low, high = sorted(component_ids[list(pair)])
        component_ids[component_ids == high] = low
    result = jaccard.find_similar_groups(
        documents(spark, texts), SimilarityConfig(words, threshold, block)
    )
    assert sorted(rows(result)) == [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(doc_shingles, 1)
    ]


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates(9)
    result = jaccard.find_similar_pairs(
        documents(spark, texts + texts[:5]), SimilarityConfig(block_shingles=900)
    )
    assert sorted(rows(result)) == sorted(
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(texts, 5, 0.8)[1].items()
    )


def test_bit_counts_give_upper_bound_on_overlap():
    tile = Tile(shingle_sets(pa.array(generate_near_duplicates(1)), 3), Fraction(4, 5))
    indices = np.arange(len(tile.sets))
    for i in indices[::10]:
        assert (
            tile.overlap_bounds(i, indices) >= [tile.overlap(i, j) for j in indices]
        ).all()


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [
        " ".join(words),
        "\t".join(words[:20]).upper(),
        " ".join(words[4:]),
        "É a",
        "é a",
        "é  A\n",
    ]
    result = jaccard.find_similar_groups(
        documents(spark, texts), SimilarityConfig(4, 0.85)
    )
    assert sorted(rows(result)) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 16, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 5),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    assignment_counts = []
    original_merges = jaccard._merges

    def merges_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_merges(assignments_df, *args)

    monkeypatch.setattr(jaccard, "_merges", merges_spy)
    near_duplicates_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 40)} ', id) AS text"
    )
    result = jaccard.find_similar_groups(
        near_duplicates_df, SimilarityConfig(block_shingles=3000)
    )
    assert rows(result.groupBy("component_id").count()) == [(0, 6000)]
    assert sum(assignment_counts) <= 2 * 6000


def test_sample_groups_match_reference_query(spark, sample_dir, defined):
    assert to_multiset(
        collect_records(queries.similar_documents(spark, sample_dir))
    ) == to_multiset(defined("similar_documents", sample_dir))


def test_edge_case_rows_stay_ungrouped_and_only_exact_duplicate_is_dropped(
    odd_docs, no_docs
):
    groups = rows(jaccard.find_similar_groups(odd_docs))
    assert len(groups) == odd_docs.count() and all(
        doc_id == component_id for doc_id, _, component_id in groups
    )
    assert {doc_id for doc_id, num_shingles, _ in groups if num_shingles == 0} == {
        1,
        2,
        3,
        None,
    }
    deduplicated_df = jaccard.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(rows(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        set(rows(odd_docs, "doc_id", "text")), key=str
    )
    assert jaccard.find_similar_groups(no_docs).isEmpty()
