"""Approximate substring matching within a maximum edit distance, using the q-gram lemma.

If a probe of m characters is at most k edits from a substring of the text, the two share at least
m + 1 - q(k + 1) q-grams, all on k + 1 adjacent diagonals. Counting shared q-grams in overlapping bands of
diagonals therefore finds every candidate region (Rasmussen, Stoye and Myers, 2006), and only those are aligned.
Counts use a sliding window over each string, so a probe can start at any offset while each q-gram is indexed once.

Strings are arrays of code points, where 0 is padding and never matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    slice_by_weight,
)

# Batch sizes: q-gram hits held in memory at once, and regions aligned at once.
MAX_HITS = 1 << 19
MAX_REGIONS = 4096
# Interval, in characters, at which alignments over their edit budget are pruned.
PRUNE_EVERY = 8
# Maximum number of adjacent probes that are prefiltered together by aligning their common substring.
NEIGHBOURS = 20


def _hash_qgrams(code_points: np.ndarray, q: int, hash_bits: int) -> np.ndarray:
    """Hash the q-gram at each position of the last axis. Collisions only add hits, so no match is missed."""
    num_qgrams = max(code_points.shape[-1] - q + 1, 0)
    hashes = np.zeros_like(code_points[..., :num_qgrams])
    for offset in range(q):
        hashes += code_points[..., offset : offset + num_qgrams]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> (32 - hash_bits)


@dataclass(frozen=True)
class Matches:
    """Per match: the index of its probe's source string, its start and end in the text, and its edit distance."""

    probes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class ProbeIndex:
    """An inverted index of q-gram positions in a set of strings, which may be zero-padded.

    Every window of a string's width is a probe with that string's edit budget. By default each string is one probe.
    """

    def __init__(
        self,
        strings: Sequence[np.ndarray],
        max_edits: np.ndarray,
        q: int,
        widths: np.ndarray | None = None,
    ):
        lengths = np.array([np.count_nonzero(string) for string in strings], np.int64)
        self._source = np.concatenate(
            [
                np.zeros(0, np.uint32),
                *(string[:n] for string, n in zip(strings, lengths)),
            ]
        )
        self._bounds = lengths_to_offsets(lengths)
        self._string_at = lengths_to_run_ids(lengths).astype(np.int32)
        self._widths = lengths if widths is None else widths
        self._budgets = max_edits
        self._q = q
        self._needed = self._widths + 1 - q * (max_edits + 1)
        if (self._needed < 1).any():
            raise ValueError(
                "q is too large for the edit budget: a match need not share any q-gram"
            )
        # A band is two bins wide and starts at every bin, so any k + 1 adjacent diagonals lie in one band.
        self._bin_bits = int(max_edits.max(initial=1)).bit_length()
        self._band = 2 << self._bin_bits
        # Offset added to diagonals so that every diagonal in a band is non-negative.
        self._lift = len(self._source) + self._band
        self._hash_bits = min(len(self._source).bit_length() + 5, 23)

        positions = concat_ranges(self._bounds[:-1], lengths - q + 1)
        hashes = _hash_qgrams(self._source, q, self._hash_bits)[positions]
        self._starts = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << self._hash_bits)
        ).astype(np.int32)
        self._entries = positions[np.argsort(hashes)]

    @property
    def reach(self) -> int:
        """The maximum region length. A text must be padded with this many zeros at both ends."""
        return int(self._widths.max(initial=0)) + self._band

    def search(self, text: np.ndarray) -> Matches:
        """Return the best match, if any, in each region. Overlapping matches of the same string may be merged."""
        results = [np.zeros((4, 0), np.int64)]
        for probes, band_starts in self.regions(text):
            probes, band_starts = self._hopeful(text, probes, band_starts)
            string_ids = self._string_at[probes]
            matched_idx, *match_fields = self._align(
                text, probes, band_starts, self._widths[string_ids]
            )
            results.append(merge_overlaps(string_ids[matched_idx], *match_fields))
        return Matches(*np.concatenate(results, axis=1))

    def regions(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe starts, band starts in the text) for probes that share enough q-grams with a band."""
        hashes = _hash_qgrams(text, self._q, self._hash_bits)
        bucket_starts = self._starts[hashes]
        hit_counts = self._starts[1:][hashes] - bucket_starts
        text_positions = np.flatnonzero(
            (hit_counts > 0) & (text[: len(hit_counts)] > 0)
        )
        bucket_starts = bucket_starts[text_positions]
        hit_counts = hit_counts[text_positions]

        for span in slice_by_weight(hit_counts, MAX_HITS):
            # Batches overlap enough that every region is fully contained in one of them.
            batch = slice(
                span.start,
                np.searchsorted(
                    text_positions, text_positions[span.stop - 1] + self.reach
                ),
            )
            source_positions = self._entries[
                concat_ranges(bucket_starts[batch], hit_counts[batch])
            ]
            bins = (
                np.repeat(text_positions[batch] + self._lift, hit_counts[batch])
                - source_positions
            ) >> self._bin_bits
            hits = np.sort(bins << 32 | source_positions)
            # A hit counts in the band that starts at its bin and in the previous band. The stable sort acts as a merge.
            yield self._full_windows(
                np.sort(np.concatenate([hits - (1 << 32), hits]), kind="stable")
            )

    def _full_windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate regions from sorted hits, packed as band (high 32 bits) and position (low 32 bits).

        A probe is detected from its first hit, provided the last required hit falls within the same window.
        """
        shifted_hits = hits[self._needed.min() - 1 :]
        first_idx = np.flatnonzero(
            shifted_hits - hits[: len(shifted_hits)] <= self._widths.max() - self._q
        )
        string_ids = self._string_at[hits[first_idx] & 0xFFFFFFFF]
        band = hits[first_idx] >> 32 << 32
        widths = self._widths[string_ids]
        padded_hits = np.concatenate([[-1], hits, [1 << 62]])
        prev_pos = padded_hits[first_idx] - band
        last_pos = (
            padded_hits.take(first_idx + self._needed[string_ids], mode="clip") - band
        )
        min_starts = np.maximum.reduce(
            [prev_pos + 1, last_pos + self._q - widths, self._bounds[string_ids]]
        )
        max_starts = np.minimum(
            hits[first_idx] - band, self._bounds[string_ids + 1] - widths
        )
        probe_counts = np.maximum(max_starts - min_starts + 1, 0)
        probes = concat_ranges(min_starts, probe_counts)
        return probes, probes + np.repeat(
            (band >> 32 << self._bin_bits) - self._lift, probe_counts
        )

    def _hopeful(
        self, text: np.ndarray, probes: np.ndarray, band_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter out groups of adjacent probes in a band whose common substring alone exceeds the edit budget."""
        string_ids = self._string_at[probes]
        first_idx = np.flatnonzero(
            run_start_mask(probes - band_starts)
            | run_start_mask(probes // NEIGHBOURS)
            | run_start_mask(string_ids)
        )
        group_sizes = np.diff(first_idx, append=len(probes))
        last_idx = first_idx + group_sizes - 1
        common_lengths = np.maximum(
            probes[first_idx] + self._widths[string_ids[first_idx]] - probes[last_idx],
            0,
        )
        matched_groups = self._align(
            text, probes[last_idx], band_starts[last_idx], common_lengths
        )[0]
        candidate_idx = concat_ranges(
            first_idx[matched_groups], group_sizes[matched_groups]
        )
        return probes[candidate_idx], band_starts[candidate_idx]

    def _align(
        self,
        text: np.ndarray,
        probes: np.ndarray,
        band_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Run a banded semi-global alignment of each probe, with free start and end positions in the text.

        Return the index, start, end and edit distance of the probes within budget. Regions advance one probe
        character at a time. Each DP cell stores edits * band width + the diagonal on which its alignment started.
        """
        width = self._band
        max_edits = self._budgets[self._string_at[probes]]
        diagonals = np.arange(
            width, dtype=np.min_scalar_type(-width * (self.reach + 1))
        )[:, None]
        results = [np.zeros((4, 0), np.int64)]
        for batch_start in range(0, len(probes), MAX_REGIONS):
            active = np.arange(batch_start, min(batch_start + MAX_REGIONS, len(probes)))
            costs = np.repeat(diagonals, len(active), axis=1)
            row = 0
            while len(active):
                num_rows = min(PRUNE_EVERY, lengths[active].min() - row)
                window = text.take(
                    band_starts[active]
                    + np.arange(row, row + num_rows + width)[:, None],
                    mode="clip",
                )
                for offset, probe_chars in enumerate(
                    self._source[
                        probes[active] + np.arange(row, row + num_rows)[:, None]
                    ]
                ):
                    next_costs = costs + diagonals.dtype.type(width) * (
                        window[offset : offset + width] != probe_chars
                    )
                    np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
                    for gap in (1 << bit for bit in range(self._bin_bits + 1)):
                        np.minimum(
                            next_costs[gap:],
                            next_costs[:-gap] + gap * width,
                            out=next_costs[gap:],
                        )
                    costs = next_costs
                row += num_rows
                edits, start_diag = np.divmod(costs.min(axis=0), width)
                in_budget = edits <= max_edits[active]
                done = in_budget & (lengths[active] == row)
                pending = in_budget & (lengths[active] > row)
                band_start = band_starts[active[done]]
                end_diag = costs[:, done].argmin(axis=0)
                results.append(
                    np.stack(
                        [
                            active[done],
                            band_start + start_diag[done],
                            band_start + end_diag + row,
                            edits[done],
                        ]
                    )
                )
                active = active[pending]
                costs = costs.compress(pending, axis=1)
        return np.concatenate(results, axis=1)


def merge_overlaps(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Sort matches by key and start, and merge overlapping or adjacent ones per key, keeping the lowest edit distance."""
    matches = np.stack([keys, starts, ends, edits])[:, np.lexsort((starts, keys))]
    if not len(keys):
        return matches
    keys, starts, ends, edits = matches
    key_offsets = np.cumsum(np.diff(keys, prepend=keys[0]) != 0) << 32
    first_idx = np.flatnonzero(
        np.append(
            True,
            (key_offsets + starts)[1:] > np.maximum.accumulate(key_offsets + ends)[:-1],
        )
    )
    max_ends = np.maximum.reduceat(ends, first_idx)
    min_edits = np.minimum.reduceat(edits, first_idx)
    return np.stack([keys[first_idx], starts[first_idx], max_ends, min_edits])
