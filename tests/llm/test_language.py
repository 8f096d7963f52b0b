import random
import string
import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, read
from tests.support import collect_records, rows
from tillworks.llm import language, queries
from tillworks.llm.output_codes import build_codewords, codeword_distances


@pytest.mark.parametrize("classes", [2, 3, 4, 6, 7, 8, 9, 100])
def test_codeword_hamming_distance_exceeds_half_the_length(classes):
    codewords = build_codewords(classes)
    assert all(
        2 * (a != b).sum() > codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (np.abs(codewords.sum(axis=0)) < classes).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    reliability = np.ones(codewords.shape)
    single_bit_errors = codewords[2] * (1 - 2 * np.eye(7))
    assert (
        codeword_distances(single_bit_errors, codewords, reliability).argmin(axis=1)
        == 2
    ).all()

    flipped_bits = np.flatnonzero(codewords[2] != codewords[0])[:3]
    margins = 3.0 * codewords[2:3]
    margins[0, flipped_bits] *= -1
    assert codeword_distances(margins, codewords, reliability).argmin() == 0
    reliability[:, flipped_bits] = 0.05
    assert codeword_distances(margins, codewords, reliability).argmin() == 2


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read(sample_dir, "documents")}
    predictions = collect_records(queries.language_predictions(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_small_training_sample_covers_all_languages_despite_class_imbalance(spark):
    def generate_document(lang, seed):
        alphabet = random.Random(lang).sample(string.ascii_lowercase, 12)
        return {
            "lang": f"l{lang}",
            "text": "".join(random.Random(seed).choices([*alphabet, " ", " "], k=400)),
        }

    corpus = [
        generate_document(lang, seed)
        for lang in range(12)
        for seed in range(2000 if lang == 0 else 30)
    ]
    model = language.fit(documents(spark, corpus), max_documents=300)
    predictions_df = language.identify_language(
        documents(spark, [generate_document(lang, "unseen") for lang in range(12)]),
        model,
    )
    assert predictions_df.filter("lang = lang_pred AND NOT ambiguous").count() == 12


def test_prediction_uses_full_text_and_unknown_script_is_ambiguous(spark):
    corpus = [
        {"text": generate_text(seed, lang=lang), "lang": lang}
        for lang in ("aa", "bb")
        for seed in range(30)
    ]
    eval_docs = documents(
        spark, [f"{generate_text(1, 2000)} {generate_text(2, 9000, 'bb')}", "日本語"]
    )
    predictions_df = language.identify_language(
        eval_docs, language.fit(documents(spark, corpus))
    ).orderBy("doc_id")
    assert (
        rows(predictions_df, "ambiguous") == [(False,), (True,)]
        and predictions_df.first().lang_pred == "bb"
    )


def test_edge_case_rows_get_known_language_or_undetermined(odd_docs, no_docs):
    for corpus, expected_langs in [
        (odd_docs, {"aa", "bb"}),
        (odd_docs.filter("lang = 'aa'"), {"aa"}),
        (no_docs, {"und"}),
    ]:
        model = language.fit(corpus)
        predictions = rows(
            language.identify_language(odd_docs, model), "text", "lang_pred", "score"
        )
        assert len(predictions) == odd_docs.count()
        for text, lang_pred, score in predictions:
            assert lang_pred in (
                expected_langs if any(map(str.isalpha, text or "")) else {"und"}
            )
            assert score == 0 if lang_pred == "und" else 0 < score <= 1
    assert language.identify_language(no_docs, model).isEmpty()
