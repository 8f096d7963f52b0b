"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and every pair of terms in a document adds the dot product
of their vectors to the score. This captures interactions, such as an insult co-occurring with a group mention.

The stems of a word are the word itself and its prefixes, so inflected forms share features.
A stem produces one term for its presence and one more for each relative frequency threshold it reaches, which
distinguishes frequent use from a passing mention in a long text. Spark counts the terms in the labelled sample
and selects those associated with the label.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, when, xxhash64

from tillworks.llm.arrays import (
    find_sorted,
    hash_strings,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    split_letters,
)
from tillworks.llm.factorization_machine import FactorizationMachine
from tillworks.llm.frames import (
    map_chunks,
    sample_texts,
    sanitize_text,
    with_computed_columns,
)
from tillworks.sources.scratch import materialize

PREFIX_LENGTHS = range(3, 9)
FREQUENCY_THRESHOLDS = (1 / 128, 1 / 64, 1 / 32, 1 / 16, 1 / 8)
# A term is encoded as its stem hash, with the frequency level (number of thresholds) stored in these bits.
LEVEL_MASK = 0b111
# Minimum G-statistic for selecting a term, corresponding to a p-value of about 0.001.
MIN_G_STATISTIC = 10.83
DENSE_ROWS = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected ``terms``, and a factorization machine with one feature per term."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_terms: int = 2048,
    rank: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the full text of a sample of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Null ids and labels are ignored, and a document is toxic if any
    of its labels is. The model uses the ``max_terms`` most informative terms and latent vectors of length ``rank``;
    fitting needs one bit per document and term. With no labels, or only one class, every text gets
    the same score, which is below 0.5 unless that class is toxic.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(
        sample_texts(docs, matched_labels, xxhash64(lit(seed), "doc_id"), max_documents)
    )
    terms = _select_informative_terms(sample, max_terms)

    def pack_features(texts: pa.Array) -> list:
        return [
            [
                row.tobytes()
                for presence in _term_presence_matrices(texts, terms)
                for row in np.packbits(presence, axis=1)
            ]
        ]

    features = with_computed_columns(sample, col("text"), pack_features, "bits binary")
    # Deduplicate by doc_id so that the number of examples stays within max_documents.
    examples = (
        features.groupBy("doc_id", "label")
        .agg(F.max("bits").alias("bits"))
        .toArrow()
        .sort_by("doc_id")
    )
    packed = np.frombuffer(b"".join(examples["bits"].to_pylist()), np.uint8).reshape(
        len(examples), -(-len(terms) // 8)
    )
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            packed, examples["label"].to_numpy(), len(terms), rank, seed
        ),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    A single occurrence of a stem counts regardless of text length. Null or empty text scores the same as text with
    no known terms. Rows are scored independently, so identical texts get equal scores. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> list:
        scores = [
            model.machine.probabilities(presence.astype(np.float64))
            for presence in _term_presence_matrices(texts, model.terms)
        ]
        # Round off floating-point noise that depends on the row's position in the batch.
        rounded = np.concatenate(scores).round(12)
        return [rounded, (rounded >= 0.5).astype(np.int32)]

    return with_computed_columns(
        docs, sanitize_text(), score_batch, "score double, predicted int"
    )


def _extract_stems(
    texts: pa.Array, allowed_stems: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, stem hash and number of ``FREQUENCY_THRESHOLDS`` reached for each stem of each text.

    A stem that occurs once reaches none, however short the text. ``allowed_stems`` is an optional filter of sorted hashes.
    """
    words = split_letters(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_ids = [np.arange(len(lengths))]
    hashes = [~hash_strings(words.distinct)]
    for length in PREFIX_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length))
        hashes.append(
            hash_strings(
                pc.utf8_slice_codeunits(words.distinct.take(word_ids[-1]), 0, length)
            )
        )
    word_ids = np.concatenate(word_ids)
    hashes = np.concatenate(hashes).view(np.int64) & ~LEVEL_MASK
    vocabulary = sorted_distinct(hashes) if allowed_stems is None else allowed_stems

    stem_ids = find_sorted(vocabulary, hashes)
    word_ids = word_ids[stem_ids >= 0]
    stem_ids = stem_ids[stem_ids >= 0]
    stems_per_word = np.bincount(word_ids, minlength=len(lengths))
    stems_per_token = stems_per_word[words.index]
    token_stem_ids = stem_ids[np.argsort(word_ids, kind="stable")][
        concat_ranges(lengths_to_offsets(stems_per_word)[words.index], stems_per_token)
    ]
    pairs = np.sort(
        np.repeat(lengths_to_run_ids(words.counts), stems_per_token) << 32
        | token_stem_ids
    )
    run_starts = np.flatnonzero(run_start_mask(pairs))
    rows = pairs[run_starts] >> 32
    counts = np.diff(run_starts, append=len(pairs))
    levels = np.searchsorted(
        FREQUENCY_THRESHOLDS, counts / words.counts[rows], "right"
    ) * (counts > 1)
    return rows, vocabulary[pairs[run_starts] & 0xFFFFFFFF], levels


def _extract_terms(
    texts: pa.Array, allowed_stems: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash for each distinct term of each text, using all stems by default."""
    rows, stem_hashes, levels = _extract_stems(texts, allowed_stems)
    return np.repeat(rows, levels + 1), concat_ranges(stem_hashes, levels + 1)


def _term_presence_matrices(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield boolean document-term matrices in batches, with one row per text and one column per vocabulary term."""
    stems = sorted_distinct(vocabulary & ~LEVEL_MASK)
    for start in range(0, len(texts), DENSE_ROWS):
        batch = texts[start : start + DENSE_ROWS]
        rows, terms = _extract_terms(batch, stems)
        columns = find_sorted(vocabulary, terms)
        presence = np.zeros((len(batch), len(vocabulary)), bool)
        presence[rows[columns >= 0], columns[columns >= 0]] = True
        yield presence


def _select_informative_terms(sample: DataFrame, limit: int) -> np.ndarray:
    """Select up to ``limit`` terms most strongly associated with the label, using the G-test."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows, terms = _extract_terms(batch["text"])
            vocabulary, term_ids = np.unique(terms, return_inverse=True)
            is_toxic = batch["label"].to_numpy(zero_copy_only=False)[rows]
            yield [
                vocabulary,
                *(
                    np.bincount(term_ids[mask], minlength=len(vocabulary))
                    for mask in (is_toxic, ~is_toxic)
                ),
            ]

    def entropy(positives: Column, negatives: Column) -> Column:
        return sum(
            when(count > 0, count * log((positives + negatives) / count)).otherwise(0.0)
            for count in (positives, negatives)
        )

    total_toxic, total_clean = map(
        lit, sample.selectExpr("count_if(label)", "count_if(NOT label)").first()
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    gain = (
        entropy(total_toxic, total_clean)
        - entropy(toxic, clean)
        - entropy(total_toxic - toxic, total_clean - clean)
    )
    counts = map_chunks(
        sample.select("label", "text"), count_terms, "term bigint, toxic int, clean int"
    )
    significant_terms = (
        counts.groupBy("term")
        .agg((2 * gain).alias("evidence"))
        .filter(col("evidence") >= MIN_G_STATISTIC)
    )
    return np.sort(
        significant_terms.orderBy(desc("evidence"), "term")
        .limit(limit)
        .toArrow()["term"]
        .to_numpy()
    )
