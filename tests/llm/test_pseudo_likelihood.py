import math
import random

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, read
from tests.support import collect_records, rows
from tillworks.llm import pseudo_likelihood, queries
from tillworks.llm import window_network as network
from tillworks.llm.window_network import NUM_CELLS, PADDING_CELL


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(0, 0.3, network.NUM_WEIGHTS)


def test_gradient_matches_finite_differences(weights):
    cells = np.array(
        [
            PADDING_CELL,
            PADDING_CELL,
            5,
            700,
            5,
            PADDING_CELL,
            PADDING_CELL,
            4095,
            64,
            PADDING_CELL,
            PADDING_CELL,
        ]
    )
    gradient = np.zeros(network.NUM_WEIGHTS)
    layer_gradients, embedding_indices = network.Batch(
        network.unpack_weights(weights), cells
    ).backpropagate()
    for name, values in layer_gradients.items():
        network.unpack_weights(gradient)[name][
            embedding_indices if name == "embeddings" else ...
        ] = values
    for name in network.LAYER_SHAPES:
        step = np.zeros(network.NUM_WEIGHTS)
        network.unpack_weights(step)[name][:] = np.random.default_rng(1).normal(
            0, 1e-5, network.LAYER_SHAPES[name]
        )
        loss_plus, loss_minus = (
            -network.log_probabilities(weights + sign * step, cells).sum()
            for sign in (1, -1)
        )
        assert gradient @ step == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-3
        ), name


def test_masked_token_probabilities_sum_to_one(weights):
    stream = np.array(
        [
            [PADDING_CELL, PADDING_CELL, 1, 2, cell, 3, 4, PADDING_CELL, PADDING_CELL]
            for cell in range(NUM_CELLS)
        ]
    )
    masked_log_probs = network.log_probabilities(weights, stream.ravel()).reshape(
        stream.shape
    )[:, 4]
    assert np.exp(masked_log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("offset", [-200, 200])
def test_probabilities_are_stable_under_large_logit_shifts(weights, offset):
    cells = np.array(
        [PADDING_CELL, PADDING_CELL, 5, 700, 4095, PADDING_CELL, PADDING_CELL]
    )
    shifted_weights = weights.astype(np.float32)
    for name in ("row_bias", "column_bias"):
        network.unpack_weights(shifted_weights)[name] += offset
    expected = network.log_probabilities(weights, cells)
    assert network.log_probabilities(shifted_weights, cells) == pytest.approx(
        expected, abs=1e-3
    )


def generate_sentences(seed, count):
    """Generate synthetic three-word sentences as a flat word list. Words in a sentence share a numeric suffix."""
    suffixes = random.Random(seed).choices(range(20), k=count)
    return [
        word
        for suffix in suffixes
        for word in (f"left{suffix}", f"middle{suffix}", f"right{suffix}")
    ]


def test_predicts_held_out_text_bidirectionally_regardless_of_partitioning(spark):
    corpus = documents(
        spark, [" ".join(generate_sentences(seed, 300)) for seed in range(600)]
    )
    model = pseudo_likelihood.fit(corpus, averagings=2, pool_bytes=1_200_000)
    held_out_words = generate_sentences("held out", 100)
    eval_sequences = [
        held_out_words,
        random.Random(0).sample(held_out_words, len(held_out_words)),
    ]
    eval_sequences += [
        ["left1", "middle1", "right1"],
        ["left2", "middle1", "right1"],
        ["left1", "middle1", "right2"],
    ]
    scored_df = pseudo_likelihood.score(
        documents(spark, map(" ".join, eval_sequences)), model
    ).orderBy("doc_id")
    in_order, shuffled, matching, wrong_left, wrong_right = (
        row["pseudo_perplexity"] for row in collect_records(scored_df)
    )
    assert in_order < 3 and shuffled > 60
    assert 2 * matching < min(wrong_left, wrong_right)
    assert (
        pseudo_likelihood.fit(corpus.repartition(3), 2, 1_200_000).weights
        == model.weights
    ).all()


def test_rare_words_with_shared_prefix_are_counted_separately(spark):
    singleton_words = [f"the{i}" for i in range(20_000)]
    frequent_words = [f"the{i}x" for i in range(NUM_CELLS)]
    corpus = documents(
        spark, [" ".join(singleton_words + frequent_words * 5 + ["thethrice"] * 3)]
    )
    eval_docs = documents(spark, ["theunseen", "thethrice", *singleton_words[:200]])
    scored_df = pseudo_likelihood.score(
        eval_docs, pseudo_likelihood.fit(corpus, averagings=1)
    ).orderBy("doc_id")
    unseen_score, thrice_score, *singleton_scores = (
        log_likelihood for (log_likelihood,) in rows(scored_df, "log_likelihood")
    )
    smoothing = pseudo_likelihood.SMOOTHING
    assert singleton_scores == pytest.approx(
        [unseen_score + math.log1p(1 / smoothing)] * 200, abs=1e-4
    )
    assert thrice_score == pytest.approx(
        unseen_score + math.log1p(3 / smoothing), abs=1e-4
    )


def test_joined_and_broadcast_counts_give_same_scores(spark):
    corpus = documents(spark, [generate_text(i % 20, 2000) for i in range(22)])
    broadcast_model, join_model = (
        pseudo_likelihood.fit(corpus, averagings=1, sent_tokens=limit)
        for limit in (1 << 20, 100)
    )
    assert broadcast_model.rare.isEmpty() and 0 < len(join_model.common_tokens) <= 100
    log_likelihoods = [
        dict(rows(pseudo_likelihood.score(corpus, model), "doc_id", "log_likelihood"))
        for model in (broadcast_model, join_model)
    ]
    assert log_likelihoods[1] == pytest.approx(log_likelihoods[0], abs=1e-3)


def test_scores_every_word_in_sample(spark, sample_dir):
    scores = rows(queries.likelihood_scores(spark, sample_dir))
    expected = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read(sample_dir, "documents")
    }
    assert {doc_id: n_tokens for doc_id, n_tokens, _, _ in scores} == expected
    assert all(
        log_likelihood < 0
        and perplexity == pytest.approx(math.exp(-log_likelihood / n))
        for _, n, log_likelihood, perplexity in scores
    )


def test_edge_case_rows_get_well_defined_scores(odd_docs, no_docs):
    for corpus in (odd_docs, no_docs):
        model = pseudo_likelihood.fit(corpus, averagings=1)
        result = pseudo_likelihood.score(odd_docs, model)
        scores = rows(result, "text", "n_tokens", "log_likelihood", "pseudo_perplexity")
        assert len(scores) == odd_docs.count()
        for text, n_tokens, log_likelihood, perplexity in scores:
            assert n_tokens == len((text or "").encode().split())
            assert (
                math.isfinite(perplexity)
                if n_tokens
                else (log_likelihood, perplexity) == (0, None)
            )
    assert pseudo_likelihood.score(no_docs, model).isEmpty()
