"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of about this size to bound the memory used by intermediate arrays.
CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of rows. An empty run sums to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    if len(values):
        sums[lengths > 0] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][lengths > 0]
        )
    return sums


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is many times faster than the hash table of ``np.unique`` on large integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that have a total weight of at most ``limit`` or contain a single element."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Slice a string or list array into chunks of about ``CHUNK_BYTES`` bytes or elements. No value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_weight(length_fn(values).fill_null(0).to_numpy(), CHUNK_BYTES)


def to_list_array(values, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once.

    ``index`` holds each word's position in ``distinct``, in text order. ``counts`` holds the word count per text.
    """

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(words.flatten()).to_numpy() > 0
    encoded = words.flatten().filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(lengths_to_offsets(non_empty)[words.offsets.to_numpy()]),
    )


def split_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters and combining marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )
