"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit of the code splits the languages into two groups. One binary naive
Bayes classifier per bit is trained on hashed character n-grams. The predicted language is the one whose codeword
is nearest to the classifiers' margins, so a few classifiers can be wrong without changing the prediction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, pmod, xxhash64

from tillworks.llm.arrays import (
    code_points,
    mix64,
    lengths_to_run_ids,
    run_start_mask,
    split_letters,
)
from tillworks.llm.frames import (
    map_chunks,
    sample_texts,
    sanitize_text,
    with_computed_columns,
)
from tillworks.llm.output_codes import build_codewords, codeword_distances
from tillworks.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKETS = 1 << 16
# The model takes 128 MB at this limit. A column with more distinct labels is unlikely to hold languages.
MAX_LANGUAGES = 512
MAX_GATHER_VALUES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``weights`` has a row per n-gram bucket; ``code`` and ``reliability`` have a row per language.

    All three have a column per bit. ``reliability`` is each bit classifier's accuracy on a language's documents.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def fit(docs: DataFrame, max_documents: int = 20_000, seed: int = 0) -> LanguageModel:
    """Train a model on the full ``text`` and the ``lang`` label of at most ``max_documents`` documents.

    The sample is roughly balanced across languages so that rare ones are represented. Rows with a null id or
    language are ignored, and duplicates are not removed. With no usable rows, the model has no languages.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label")).dropna()
    label_counts = materialize(labels.groupBy("label").count())
    languages = tuple(sorted(row.label for row in label_counts.take(MAX_LANGUAGES + 1)))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.zeros((BUCKETS, 0), np.float32), np.ones(code.shape)
        )

    # A uniform hash scaled by the language's document count approximates a random rank within that language.
    sort_key = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 52)).cast("double") * col(
        "count"
    )
    sampled_docs = sample_texts(
        docs, labels.join(broadcast(label_counts), "label"), sort_key, max_documents
    )
    language_id = array_position(lit(list(languages)), col("label")) - 1
    sample = materialize(sampled_docs.select(language_id.alias("language"), "text"))

    frequencies = _ngram_frequencies(sample, len(languages))
    likelihoods = [
        frequencies @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    ]
    weights = np.log(likelihoods[0] / likelihoods[1]).astype(np.float32)
    return LanguageModel(
        languages, code, weights, _estimate_reliability(sample, code, weights)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.75
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and an ``ambiguous`` flag for scores below ``min_score``.

    The score drops when other codewords are nearly as close, as with very short or mixed-language texts. The full
    text is scored, and ties go to the language that sorts first. If the text is null or has no letters, or the
    model has no languages, the result is ``und`` with a score of 0 and is not flagged as ambiguous. Rows are
    scored independently, including duplicates, and empty input gives empty output.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> list:
        nearest = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        valid = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(model.languages)
        if valid.any():
            distances = codeword_distances(
                _compute_margins(texts, model.weights)[valid],
                model.code,
                model.reliability,
            )
            nearest[valid] = distances.argmin(axis=1)
            scores[valid] = (
                1 / np.exp(distances.min(axis=1, keepdims=True) - distances).sum(axis=1)
            ).round(9)
        return [labels.take(nearest), scores, valid & (scores < min_score)]

    return with_computed_columns(
        docs,
        sanitize_text(),
        predict,
        "lang_pred string, score double, ambiguous boolean",
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams' word indices and hash buckets for each n-gram length. Words are space-padded on both ends."""
    characters = code_points(
        "".join([f" {word} " for word in words.to_numpy(zero_copy_only=False)])
    )
    word_ids = lengths_to_run_ids(pc.utf8_length(words).to_numpy() + 2)
    hashes = np.zeros(len(characters) + 1, np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + characters[offset:])
        within_word = word_ids[: len(hashes)] == word_ids[offset:]
        yield word_ids[offset:][within_word], (
            hashes[within_word] & (BUCKETS - 1)
        ).astype(np.int64)


def _scatter_add_rows(
    totals: np.ndarray, targets: np.ndarray, table: np.ndarray, sources: np.ndarray
) -> None:
    """Scatter-add ``table[sources]`` into ``totals[targets]`` in bounded chunks. Targets must ascend and may repeat."""
    chunk_size = MAX_GATHER_VALUES // max(table.shape[1], 1)
    for offset in range(0, len(targets), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        starts = np.flatnonzero(run_start_mask(targets[chunk]))
        totals[targets[chunk][starts]] += np.add.reduceat(
            table.take(sources[chunk], axis=0), starts, dtype=np.float64
        )


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each classifier's log-odds for each text.

    Overlapping n-grams are highly correlated, so the sum is divided by the square root of the n-gram count.
    """
    words = split_letters(texts)
    augmented_weights = np.column_stack([weights, np.ones(BUCKETS, np.float32)])
    word_sums, text_sums = (
        np.zeros((len(rows), augmented_weights.shape[1]))
        for rows in (words.distinct, texts)
    )
    for word_ids, buckets in _hash_ngrams(words.distinct):
        _scatter_add_rows(word_sums, word_ids, augmented_weights, buckets)
    _scatter_add_rows(
        text_sums, lengths_to_run_ids(words.counts), word_sums, words.index
    )
    return text_sums[:, :-1] / np.sqrt(np.maximum(text_sums[:, -1:], 1))


def _ngram_frequencies(sample: DataFrame, n_languages: int) -> np.ndarray:
    """Return the smoothed relative frequency of each n-gram bucket, as a matrix with a column per language."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partial_counts = np.zeros((n_languages, BUCKETS))
        for batch in batches:
            for language_id in batch["language"].unique().to_pylist():
                words = split_letters(
                    batch["text"].filter(pc.equal(batch["language"], language_id))
                )
                occurrences = np.bincount(words.index)
                for word_ids, buckets in _hash_ngrams(words.distinct):
                    partial_counts[language_id] += np.bincount(
                        buckets, occurrences[word_ids], BUCKETS
                    )
        yield [
            np.flatnonzero(partial_counts),
            partial_counts[partial_counts > 0].astype(np.int64),
        ]

    counts = _sum_partial_counts(
        map_chunks(sample, count_ngrams, "cell int, count bigint"),
        (n_languages, BUCKETS),
    ).T
    # Use the same smoothing term for every language so that unseen n-grams favor none of them.
    return counts / np.maximum(counts.sum(axis=0), 1) + 0.05 / BUCKETS


def _estimate_reliability(
    sample: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partial_counts = np.zeros((2, *code.shape), np.int64)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            is_correct = (
                _compute_margins(batch["text"], weights) * code[language_ids] > 0
            )
            np.add.at(partial_counts[0], language_ids, is_correct)
            np.add.at(partial_counts[1], language_ids, 1)
        yield [np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]]

    correct, total = _sum_partial_counts(
        map_chunks(sample, count_correct, "cell int, count bigint"), (2, *code.shape)
    )
    return (correct + 1) / (total + 2)


def _sum_partial_counts(
    partial_counts: DataFrame, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the per-task ``count`` values into a dense array, using ``cell`` as the flat index."""
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    dense_counts = np.zeros(shape)
    dense_counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return dense_counts
