"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each word is masked in turn and predicted from its left and right context, and the log-probabilities are
summed. The model is trained on the whole corpus. Spark counts all words and hash-partitions the documents
into pools. Each task trains a model replica on one pool, and Spark averages the replicas after each round.

A word's token is its 64-bit hash. The most frequent tokens get a dedicated cell in the network's table.
The others share a cell with tokens that have the same prefix, and split its probability by count. The counts
table grows with the corpus, so only common token counts are sent to tasks and the rest are joined in.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from tillworks.llm.arrays import (
    TokenizedTexts,
    find_sorted,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    sum_runs,
)
from tillworks.llm.frames import (
    fingerprint,
    map_chunks,
    map_pools,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
    with_struct_fields,
)
from tillworks.llm.window_network import (
    NUM_CELLS,
    PADDING_CELL,
    CONTEXT_RADIUS,
    initial_weights,
    log_probabilities,
    train,
)
from tillworks.sources.scratch import materialize

NUM_SHARED_CELLS = 1024
PREFIX_CHARS = 3
# Additive smoothing: the pseudo-count for every token, and for one unseen token in each shared cell.
SMOOTHING = 0.01
# Weights and log-probabilities are quantized to these steps before summing, since integer sums are order-independent.
WEIGHT_STEP = 2.0**-16
LOG_STEP = 2.0**-26
# A task flushes its partial counts to Spark once it has buffered this many.
MAX_PARTIAL_COUNTS = 1 << 20


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent ``tokens``, sorted, and the dedicated cell of each."""

    tokens: np.ndarray
    cells: np.ndarray

    def cells_of(self, tokens: np.ndarray, shared_cells: np.ndarray) -> np.ndarray:
        indices = find_sorted(self.tokens, tokens)
        return np.where(indices < 0, shared_cells, np.append(self.cells, 0)[indices])


@dataclass(frozen=True)
class MaskedModel:
    """The network's ``weights``, the smoothed count of each cell, and the count of every token.

    A token's count is either in ``common_counts``, aligned with the sorted ``common_tokens``, or in ``rare``.
    """

    weights: np.ndarray
    head: FrequentTokens
    cell_counts: np.ndarray
    common_tokens: np.ndarray
    common_counts: np.ndarray
    rare: DataFrame


def fit(
    docs: DataFrame,
    averagings: int = 4,
    pool_bytes: int = 6 << 20,
    seed: int = 0,
    sent_tokens: int = 1 << 20,
) -> MaskedModel:
    """Train a model for one epoch over all documents, averaging the tasks' weights ``averagings`` times.

    Each pool holds about ``pool_bytes`` of text. The model depends on the rows and the seed, but not on row
    order or partitioning. Duplicate rows count once per occurrence, null and empty texts contribute nothing,
    and a corpus with no words gives a uniform distribution. The counts of at most ``sent_tokens`` tokens
    are sent to tasks; this limit only affects performance.
    """
    shuffle_key = xxhash64(lit(seed), "doc_id", sanitize_text())
    texts_df = docs.select(shuffle_key.alias("draw"), sanitize_text().alias("text"))
    counts_df, text_bytes = _count_tokens(texts_df)
    frequent_tokens, cell_counts = _assign_cells(counts_df)

    weights = initial_weights(cell_counts, seed)
    num_pools = averagings * max(1, math.ceil(text_bytes / pool_bytes / averagings))
    pooled_df = texts_df.withColumn("pool", pmod("draw", lit(num_pools)))
    for round_idx in range(averagings):
        weights = _train_and_average(
            pooled_df.filter(col("pool") % averagings == round_idx),
            weights,
            frequent_tokens,
            seed,
        )

    is_rare = col("count") <= _rare_count_threshold(counts_df, sent_tokens)
    common_table = (
        counts_df.filter(~is_rare).select("token", "count").toArrow().sort_by("token")
    )
    return MaskedModel(
        weights,
        frequent_tokens,
        cell_counts,
        *_to_numpy_columns(common_table),
        counts_df.filter(is_rare)
    )


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed over all words of the text) and ``pseudo_perplexity``.

    Text is lowercased and split on whitespace. Perplexity is exp(-log_likelihood / n_tokens), and is lower
    for more predictable texts. A null text or one with no words gets 0, 0 and null. Each row is scored
    independently and without truncation, so identical texts get the same score. Empty input gives empty output.
    """
    texts_df = docs.select(
        fingerprint(sanitize_text()).alias("key"), sanitize_text().alias("text")
    )
    partial_df = materialize(
        _score_without_rare(texts_df, model).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    correction = F.round(log1p(col("count") / SMOOTHING) / LOG_STEP).cast("bigint")
    rare_counts_df = partial_df.select("row", explode("missing").alias("token")).join(
        model.rare, "token"
    )
    corrections_df = materialize(
        rare_counts_df.groupBy("row").agg(F.sum(correction).alias("gain"))
    )
    log_likelihood = col("total") + coalesce("gain", lit(0)) * LOG_STEP
    n_tokens = F.min("n_tokens")
    log_likelihood = F.min(log_likelihood)
    perplexity = exp(try_divide(-log_likelihood, n_tokens))
    scores = struct(
        n_tokens.alias("n_tokens"),
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("pseudo_perplexity"),
    )

    key_col = unique_column_name(docs, "key")
    scores_col = unique_column_name(docs, "scored")
    scores_df = materialize(
        partial_df.join(corrections_df, "row", "left")
        .groupBy("key")
        .agg(scores)
        .toDF(key_col, scores_col)
    )
    joined_df = docs.withColumn(key_col, fingerprint(sanitize_text())).join(
        scores_df, key_col, "left"
    )
    return with_struct_fields(joined_df, col(scores_col)).drop(key_col, scores_col)


def _score_without_rare(texts_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Replace each text with ``n_tokens`` and a log-likelihood ``total`` that treats its ``missing`` tokens as unseen."""
    weights = model.weights
    frequent_tokens = model.head
    cell_counts = model.cell_counts
    common_tokens = model.common_tokens
    common_counts = np.append(model.common_counts, 0)

    def score_batch(texts: pa.Array) -> list:
        words, tokens, shared_cells = _tokenize(texts)
        cells = frequent_tokens.cells_of(tokens, shared_cells)
        common_idx = find_sorted(common_tokens, tokens)
        log_probs_in_cell = np.log(
            (common_counts[common_idx] + SMOOTHING) / cell_counts[cells]
        )
        stream, positions = _build_padded_stream(cells[words.index], words.counts)
        totals = sum_runs(
            log_probabilities(weights, stream)[positions]
            + log_probs_in_cell[words.index],
            words.counts,
        )
        is_missing = (common_idx < 0)[words.index]
        missing_counts = np.diff(
            lengths_to_offsets(is_missing)[lengths_to_offsets(words.counts)]
        )
        return [
            words.counts,
            totals,
            to_list_array(tokens[words.index[is_missing]], missing_counts),
        ]

    schema = "n_tokens bigint, total double, missing array<bigint>"
    return with_computed_columns(texts_df, col("text"), score_batch, schema).drop(
        "text"
    )


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words of the texts, plus the token and shared cell of each distinct word."""
    words = split_words(pc.utf8_lower(texts))
    prefixes = pc.utf8_slice_codeunits(
        words.distinct, 0, PREFIX_CHARS
    ).dictionary_encode()
    shared_cells = (hash_strings(prefixes.dictionary) % NUM_SHARED_CELLS).astype(
        np.int16
    )[prefixes.indices.to_numpy()]
    return words, hash_strings(words.distinct).view(np.int64), shared_cells


def _build_padded_stream(
    cells: np.ndarray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells as one stream with padding around each document, and the non-padding positions."""
    starts = lengths_to_offsets(doc_lengths + CONTEXT_RADIUS) + CONTEXT_RADIUS
    stream = np.full(starts[-1], PADDING_CELL)
    positions = concat_ranges(starts[:-1], doc_lengths)
    stream[positions] = cells
    return stream, positions


def _to_numpy_columns(table: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]


def _count_tokens(texts_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``token`` with its shared ``cell`` and ``count``, and the total text bytes (summed under cell -1)."""

    def merge_counts(partial_counts: list[pa.Table]) -> list:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["token", "cell"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return _to_numpy_columns(totals.select(["token", "cell", "count_sum"]))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partial_counts, text_bytes = [], 0
        for batch in batches:
            words, tokens, cells = _tokenize(batch["text"])
            partial_counts.append(
                pa.table(
                    {"token": tokens, "cell": cells, "count": np.bincount(words.index)}
                )
            )
            text_bytes += pc.sum(pc.binary_length(batch["text"])).as_py()
            if sum(map(len, partial_counts)) >= MAX_PARTIAL_COUNTS:
                yield merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield merge_counts(partial_counts)
        yield [[0], [-1], [text_bytes]]

    partial_counts_df = map_chunks(
        texts_df.select("text"),
        count_partition,
        "token bigint, cell smallint, count bigint",
    )
    totals_df = materialize(
        partial_counts_df.groupBy("token", "cell").agg(F.sum("count").alias("count"))
    )
    return (
        totals_df.filter("cell >= 0"),
        totals_df.filter("cell < 0").select(F.sum("count")).first()[0] or 0,
    )


def _assign_cells(counts_df: DataFrame) -> tuple[FrequentTokens, np.ndarray]:
    """Return the tokens that get a dedicated cell, and the smoothed count of every cell."""
    top_tokens_df = counts_df.orderBy(desc("count"), "token").limit(
        NUM_CELLS - NUM_SHARED_CELLS
    )
    tokens, previous_cells, token_counts = _to_numpy_columns(top_tokens_df.toArrow())
    cells, totals, distinct_counts = _to_numpy_columns(
        counts_df.groupBy("cell").agg(F.sum("count"), count("*")).toArrow()
    )
    dedicated_cells = NUM_SHARED_CELLS + np.arange(len(tokens))
    cell_counts = np.zeros((2, NUM_CELLS), np.int64)
    cell_counts[:, cells] = totals, distinct_counts
    for counts, delta in zip(cell_counts, (token_counts, 1)):
        np.subtract.at(counts, previous_cells, delta)
        counts[dedicated_cells] = delta
    order = np.argsort(tokens)
    return FrequentTokens(tokens[order], dedicated_cells[order]), cell_counts[
        0
    ] + SMOOTHING * (cell_counts[1] + 1)


def _rare_count_threshold(counts_df: DataFrame, limit: int) -> int:
    """Return the lowest count that at most ``limit`` tokens exceed."""
    histogram = counts_df.groupBy("count").agg(count("*").alias("tokens")).toArrow()
    counts, num_tokens = _to_numpy_columns(histogram.sort_by([("count", "descending")]))
    return int(counts[np.cumsum(num_tokens) > limit].max(initial=0))


def _train_and_average(
    pooled_df: DataFrame,
    weights: np.ndarray,
    frequent_tokens: FrequentTokens,
    seed: int,
) -> np.ndarray:
    def train_on_pool(pool: pa.Table, _load: int) -> list:
        words, tokens, shared_cells = _tokenize(
            pool.sort_by("draw")["text"].combine_chunks()
        )
        cells = frequent_tokens.cells_of(tokens, shared_cells)[words.index]
        delta = (
            train(weights, _build_padded_stream(cells, words.counts)[0], seed) - weights
        )
        return [np.arange(len(delta)), np.rint(delta / WEIGHT_STEP).astype(np.int64)]

    deltas_df = map_pools(
        pooled_df, ["pool"], train_on_pool, "weight int, steps bigint"
    )
    mean_deltas = (
        deltas_df.groupBy("weight")
        .agg((F.sum("steps") / count("*")).alias("steps"))
        .toArrow()
    )
    new_weights = weights.copy()
    new_weights[mean_deltas["weight"].to_numpy()] += (
        mean_deltas["steps"].to_numpy() * WEIGHT_STEP
    )
    return new_weights
