"""Suffix arrays of token streams, and detection of substrings shared across streams."""

import numpy as np

from tillworks.llm.arrays import run_start_mask, sorted_distinct


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys, using a faster plain sort when each key and its index pack into 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array (suffix starts in lexicographic order) of non-negative tokens by prefix doubling.

    As in Larsson and Sadakane (2007), a suffix's rank is the first index of its group of tied suffixes,
    and each doubling round sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(tokens))
    rank = np.full(len(tokens) + 1, -1)
    tied_idx = suffixes.copy()
    keys = tokens.astype(np.int64)
    prefix_length = 1
    while len(tied_idx):
        sort_order = _argsort(keys)
        suffixes[tied_idx] = tied_suffixes = suffixes[tied_idx][sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        rank[tied_suffixes] = np.maximum.accumulate(tied_idx * is_group_start)
        tied_idx = tied_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffixes[tied_idx]
        keys = (
            rank[tied_suffixes] * (len(tokens) + 1)
            + rank[np.minimum(tied_suffixes + prefix_length, len(tokens))]
            + 1
        )
        prefix_length *= 2
    return suffixes


def substring_counts(
    tokens: np.ndarray, stream_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the streams that contain the ``length``-token substring starting at each position.

    Return those counts and one start position for each distinct substring.
    ``stream_ids`` gives the stream of each token. Every stream must end with a unique sentinel token.
    Suffixes that begin with the same substring are adjacent in the suffix array, so each run of suffixes
    with a long enough common prefix corresponds to one substring.
    """
    suffixes = suffix_array(tokens)
    padded_tokens = np.append(tokens, np.full(length, -1, tokens.dtype))
    is_run_start = np.zeros(len(tokens), bool)
    for offset in range(length):
        is_run_start |= run_start_mask(padded_tokens[suffixes + offset])
    substring_ids = np.cumsum(is_run_start) - 1
    stream_counts = np.zeros(len(tokens), np.int64)
    stream_counts[suffixes] = np.bincount(
        sorted_distinct(substring_ids << 32 | stream_ids[suffixes]) >> 32
    )[substring_ids]
    return stream_counts, suffixes[is_run_start]


def max_over_covering_windows(window_values: np.ndarray, length: int) -> np.ndarray:
    """Return each token's maximum over the ``length``-token windows covering it, given values indexed by window start."""
    max_values = window_values.copy()
    for offset in range(1, length):
        np.maximum(
            max_values[offset:], window_values[:-offset], out=max_values[offset:]
        )
    return max_values


def count_sharing_streams(
    tokens: np.ndarray, stream_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, per token, the maximum number of streams sharing a covering substring of at least ``min_length`` tokens."""
    return max_over_covering_windows(
        substring_counts(tokens, stream_ids, min_length)[0], min_length
    )
