"""Word shingle sets as sorted arrays of 64-bit keys, and their Jaccard comparison within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    chunk_slices,
    find_sorted,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, after ASCII lowercasing.

    A text with fewer words has one shingle, and a text with no words has none. The top byte of a key decreases
    with shingle length and the rest is a hash, so long shingles, which tend to be rare, sort first.
    """
    return [
        keys
        for chunk in chunk_slices(texts)
        for keys in _chunk_shingle_sets(texts[chunk], shingle_size)
    ]


def _chunk_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # Pad each text so that shingles do not cross into the next one.
    starts = lengths_to_offsets(words.counts + shingle_size - 1)
    positions = concat_ranges(starts[:-1], words.counts)
    padded_size = starts[-1]
    word_hashes, word_lengths = np.zeros((2, padded_size + shingle_size), np.uint64)
    word_hashes[positions] = hash_strings(words.distinct)[words.index]
    word_lengths[positions] = pc.binary_length(words.distinct).to_numpy()[words.index]

    shingle_hashes, shingle_lengths = np.zeros((2, padded_size), np.uint64)
    for offset in range(shingle_size):
        shingle_hashes = mix64(
            shingle_hashes + word_hashes[offset : offset + padded_size]
        )
        shingle_lengths += word_lengths[offset : offset + padded_size]
    keys = (255 - np.minimum(shingle_lengths, 255)) << 56 | shingle_hashes >> 8
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        sorted_distinct(keys[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


@dataclass(frozen=True)
class RarityOrder:
    """A global shingle ordering: by key, except that those in the sorted ``common`` array come last, by ``counts``."""

    common: np.ndarray
    counts: np.ndarray

    def prefix(self, shingles: np.ndarray, length: int) -> np.ndarray:
        """Return the first ``length`` shingles of a set under this ordering."""
        common_idx = find_sorted(self.common, shingles)
        is_common = common_idx >= 0
        common_shingles = shingles[is_common][
            np.argsort(self.counts[common_idx[is_common]], kind="stable")
        ]
        return np.concatenate([shingles[~is_common], common_shingles])[:length]


class Tile:
    """Sets of similar size with their bitmap signatures (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

    Every shingle flips one bit of its set's signature. Two signatures can differ only in bits flipped by
    shingles that one of the sets lacks, so their Hamming distance gives an upper bound on the sets' overlap.
    """

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self.sets = sets
        self.sizes = np.fromiter(map(len, sets), np.int64)
        self._threshold = threshold
        num_bits = max(64, 2 << int(self.sizes.max()).bit_length())
        flip_counts = (
            np.bincount((shingles % num_bits).astype(np.int64), minlength=num_bits)
            for shingles in sets
        )
        self._signatures = np.stack(
            [np.packbits(counts & 1).view(np.uint64) for counts in flip_counts]
        )

    def overlap_bounds(self, i: int, candidates: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[i]
        ).sum(axis=1, dtype=np.int64)
        return (self.sizes[i] + self.sizes[candidates] - hamming_distances) // 2

    def overlap(self, i: int, j: int) -> int:
        return np.count_nonzero(find_sorted(self.sets[i], self.sets[j]) >= 0)

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield ``(i, j, similarity)``, with ``i < j``, for every pair of sets that meets the Jaccard threshold."""
        for i in range(len(self.sets)):
            for j in self._candidates(i, np.arange(i + 1, len(self.sets))):
                if self._suffices(overlap := self.overlap(i, j), i, j):
                    yield i, j, overlap / (self.sizes[i] + self.sizes[j] - overlap)

    def merge_classes(self, labels: np.ndarray) -> np.ndarray:
        """Merge the clusters of similar sets, keeping the lowest label. Sets already in one cluster are not compared."""
        labels = labels.copy()
        for i in range(len(self.sets) - 1):
            for j in self._candidates(i, i + np.flatnonzero(labels[i:] != labels[i])):
                min_label, max_label = sorted((labels[i], labels[j]))
                if min_label != max_label and self._suffices(self.overlap(i, j), i, j):
                    labels[labels == max_label] = min_label
        return labels

    def _candidates(self, i: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            self._suffices(
                np.minimum(self.sizes[candidates], self.sizes[i]), i, candidates
            )
        ]
        return candidates[
            self._suffices(self.overlap_bounds(i, candidates), i, candidates)
        ]

    def _suffices(self, overlap, i: int, candidates):
        union_size = self.sizes[i] + self.sizes[candidates] - overlap
        return (
            self._threshold.denominator * overlap
            >= self._threshold.numerator * union_size
        )
