import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, generate_text, read, write_corpus
from tests.support import collect_records, rows
from tillworks.llm import queries, toxicity
from tillworks.llm.factorization_machine import FactorizationMachine

# Fictional insults and identity groups for synthetic test data.
INSULTS = ("blorg", "snarf", "gronk")
GROUPS = ("martians", "venusians", "jovians")


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_linear_time_formula_matches_pairwise_sum():
    params = np.random.default_rng(0).normal(size=(5, 4))
    model = FactorizationMachine(np.array([0.3]), params[:, 0], params[:, 1:])
    active_features = [0, 2, 3]
    pairwise_sum = sum(
        params[a, 1:] @ params[b, 1:]
        for a in active_features
        for b in active_features
        if a < b
    )
    odds = np.exp(0.3 + params[active_features, 0].sum() + pairwise_sum)
    assert model.probabilities(np.array([[1.0, 0, 1, 1, 0]])) == pytest.approx(
        odds / (1 + odds)
    )


def test_learns_insult_group_interaction_that_linear_model_misses(spark):
    rng = random.Random(0)
    doc_terms = [
        rng.sample(INSULTS + GROUPS, rng.choice([0, 2, 2])) for _ in range(1500)
    ]
    labels = [int(len(set(terms) & set(INSULTS)) == 1) for terms in doc_terms]
    docs_df = documents(
        spark,
        [" ".join([generate_text(i, 15), *terms]) for i, terms in enumerate(doc_terms)],
    )

    def held_out_accuracy(rank):
        model = toxicity.fit(
            docs_df,
            create_labels_df(spark, list(enumerate(labels[:1200], 1))),
            rank=rank,
        )
        predictions = rows(
            toxicity.score(docs_df.filter("doc_id > 1200"), model),
            "doc_id",
            "predicted",
        )
        return np.mean(
            [predicted == labels[doc_id - 1] for doc_id, predicted in predictions]
        )

    assert held_out_accuracy(rank=8) > 0.98
    assert held_out_accuracy(rank=0) < 0.85


def test_distinguishes_high_from_low_term_frequency(spark):
    def make_text(doc_id, num_words, num_insults):
        return generate_text(doc_id, num_words) + " blorg" * num_insults

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1, 401)]
    # Both classes cover every document length, so length does not leak the label.
    counts_by_label = {
        0: [(40, 1), (300, 2), (900, 5)],
        1: [(40, 3), (300, 25), (900, 70)],
    }
    docs_df = documents(
        spark,
        [
            make_text(doc_id, *counts_by_label[toxic][doc_id % 3])
            for doc_id, toxic in labels
        ],
    )
    model = toxicity.fit(docs_df, create_labels_df(spark, labels))
    test_df = documents(
        spark,
        [
            make_text(501, 40, 3),
            make_text(502, 600, 3),
            make_text(503, 3000, 240),
            make_text(504, 10, 1),
        ],
    )
    assert rows(toxicity.score(test_df, model).orderBy("doc_id"), "predicted") == [
        (1,),
        (0,),
        (1,),
        (0,),
    ]


def test_high_recall_and_low_false_positive_rate_on_held_out_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read(data_dir, "labels")}
    scores = collect_records(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scores
    )
    positive_rates = [
        np.mean(
            [
                row["predicted"]
                for row in scores
                if row["held_out"] and labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [
            generate_text(doc_id) + " blorg" * (doc_id % 4 == 0)
            for doc_id in range(1, 101)
        ],
    )

    def compute_scores(flip_held_out):
        doc_ids = range(1, 101)
        labels = [
            int(
                (doc_id % 4 == 0)
                ^ (flip_held_out and zlib.crc32(str(doc_id).encode()) % 5 == 0)
            )
            for doc_id in doc_ids
        ]
        pq.write_table(
            pa.table({"doc_id": doc_ids, "toxic": labels}), tmp_path / "labels.parquet"
        )
        return sorted(rows(queries.toxicity_scores(spark, data_dir)))

    assert compute_scores(flip_held_out=False) == compute_scores(flip_held_out=True)


def test_scoring_does_not_truncate_long_documents(spark):
    docs_df = documents(
        spark,
        [
            generate_text(doc_id) + " blorg" * (doc_id % 4 == 0)
            for doc_id in range(1, 201)
        ],
    )
    model = toxicity.fit(
        docs_df,
        create_labels_df(
            spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1, 201)]
        ),
    )
    test_df = documents(spark, ["filler " * 100_000, "filler " * 100_000 + "BLORG!"])
    assert rows(toxicity.score(test_df, model).orderBy("doc_id"), "predicted") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, None), (None, 1), (6, 0), (7, 0), (50, 0), (50, 1), (99, 1)]],
)
def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs, labels):
    model = toxicity.fit(odd_docs, create_labels_df(spark, labels))
    predictions = rows(toxicity.score(odd_docs, model), "score", "predicted")
    assert len(predictions) == odd_docs.count() and all(
        0 < score < 0.5 and not predicted for score, predicted in predictions
    )
    assert toxicity.score(
        no_docs, toxicity.fit(no_docs, create_labels_df(spark, labels))
    ).isEmpty()
