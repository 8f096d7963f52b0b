"""Byte-level BPE with the ranks of a ``.tiktoken`` file.

A text is cut into pre-tokens by a pattern, and each is looked up in two tiers. A minimal perfect hash
resolves, for a whole chunk at once, those that are a token of the vocabulary themselves. The others are
merged from their bytes, which are kept in a linked list, with a heap of the possible merges.
"""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import hash_strings, to_list_array, sum_runs
from tillworks.llm.frames import sanitize_text, with_computed_columns
from tillworks.llm.perfect_hash import PerfectHash

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokens that those ranks were learned on: contractions, words, numbers, punctuation and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task remembers the ids of this many merged pre-tokens of up to this many bytes.
MERGE_CACHE_SIZE = 500_000
MAX_CACHED_PIECE_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """The ``tokens`` in the order of their ranks, which are also their ids, and the pattern that goes with them."""

    tokens: pa.Array
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a local rank file, by default ``DEFAULT_RANKS_FILE`` in the folder that ``TOKENIZER_DIR`` names."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if (
            by_rank.keys() != set(range(len(by_rank)))
            or sum(len(token) == 1 for token in by_rank.values()) != 256
        ):
            raise ValueError(
                f"{file} must number its tokens from 0 without gaps and have one for every byte"
            )
        return cls(
            pa.array([by_rank[rank] for rank in range(len(by_rank))], pa.binary()),
            pattern,
        )

    def __len__(self) -> int:
        return len(self.tokens)

    def ranks(self) -> dict[bytes, int]:
        return {
            token: rank
            for rank, token in enumerate(self.tokens.to_numpy(zero_copy_only=False))
        }

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids, or null if the list is null or holds an id that is not in the vocabulary."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(self))))
        joined = pc.binary_join(
            to_list_array(
                tokens, pc.list_value_length(token_ids).fill_null(0).to_numpy()
            ),
            b"",
        )
        return pc.if_else(token_ids.is_valid(), joined, None)


class Encoder:
    """Encodes chunks of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pattern = regex.compile(vocabulary.pattern)
        keys = hash_strings(vocabulary.tokens)
        self._hash = PerfectHash.of(keys)
        self._id_in_slot = np.argsort(self._hash.slots(keys))
        self._merged: dict[bytes, tuple[int, ...]] = {}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return self._vocabulary.ranks()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of token ids of each text."""
        split = [
            self._pattern.findall(text, concurrent=False)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(split)), pa.binary()
        ).dictionary_encode()
        distinct = zip(
            pieces.dictionary.to_numpy(zero_copy_only=False),
            self.whole_ids(pieces.dictionary).tolist(),
        )
        resolved = [
            (rank,) if rank >= 0 else self._merged.get(piece) or self._merge(piece)
            for piece, rank in distinct
        ]
        ids = pa.array(resolved, pa.list_(pa.int32())).take(pieces.indices)
        return to_list_array(
            ids.flatten(),
            sum_runs(
                ids.value_lengths().to_numpy(), np.fromiter(map(len, split), np.int64)
            ),
        )

    def whole_ids(self, pieces: pa.Array) -> np.ndarray:
        """The id of each pre-token that is a token itself, and -1 for the others."""
        ids = self._id_in_slot[self._hash.slots(hash_strings(pieces))]
        return np.where(
            pc.equal(self._vocabulary.tokens.take(ids), pieces).to_numpy(
                zero_copy_only=False
            ),
            ids,
            -1,
        )

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        ids = merge_bytes(piece, self._ranks)
        if len(self._merged) >= MERGE_CACHE_SIZE:
            self._merged.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self._merged[piece] = ids
        return ids


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Merge neighbouring parts, lowest rank first and leftmost on ties, in O(n log n) for n bytes.

    A part is known by the position of its first byte. ``after`` and ``before`` link it to its neighbours,
    and a part that was merged into its left neighbour has -1 in ``after``.
    """
    size, rank_of = len(piece), ranks.get
    after = list(range(1, size + 1))
    before = list(range(-1, size))
    heap = [
        (rank, at, at + 2)
        for at in range(size - 1)
        if (rank := rank_of(piece[at : at + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if not start < middle < end or after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, -1, start
        if start and (rank := rank_of(piece[before[start] : end])) is not None:
            heappush(heap, (rank, before[start], end))
        if end < size and (rank := rank_of(piece[start : after[end]])) is not None:
            heappush(heap, (rank, start, after[end]))
    return tuple(
        [ranks[piece[start:end]] for start, end in enumerate(after) if end > 0]
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the ids of the whole ``text``, without special tokens.

    A null or empty text gives an empty array. Every row is encoded by itself, however long it is and
    however often it is repeated, and nothing is shuffled. An empty table stays empty.
    """
    encoder = Encoder(vocabulary)
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: [encoder.encode(texts)],
        "token_ids array<int>",
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for. They need not end on a whole character.

    It is null where the array is null or holds a null or unknown id.
    """
    return with_computed_columns(
        rows, col("token_ids"), lambda ids: [vocabulary.decode(ids)], "decoded binary"
    )
