"""Pack documents into fixed-length training sequences without truncation.

Implements best-fit packing from Ding et al., "Fewer truncations improve language modeling" (2024). Only
documents longer than a sequence are split. The pieces are hash-partitioned into pools of bounded size, and each
pool is packed independently with best-fit decreasing: longest piece first, into the fullest sequence it fits.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tillworks.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)
from tillworks.llm.bpe import Encoder, Vocabulary
from tillworks.llm.frames import map_chunks, map_pools, sanitize_text

PIECES_SCHEMA = "doc_id bigint, doc_offset bigint, ids binary"
SEQUENCES_SCHEMA = (
    "pool bigint, sequence bigint, seq_length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)
# Per-piece memory overhead in a pool, on top of the token ids.
PIECE_OVERHEAD_BYTES = 32
# tiktoken's regex engine overflows its stack on very long runs, so longer texts fall back to our own encoder.
MAX_TIKTOKEN_TEXT_LENGTH = 200_000


class FreeSpaceTree:
    """A segment tree that indexes open sequences by free space for best-fit lookups.

    Leaf ``r`` holds ``r`` if some sequence has exactly that much free space, and 0 otherwise. Internal nodes
    hold the maximum of their children, so a lookup is O(log(length)) regardless of the number of open sequences.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._waiting: dict[int, list[int]] = {}

    def put(self, sequence_id: int, free_space: int) -> None:
        self._waiting.setdefault(free_space, []).append(sequence_id)
        self._set(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest sequence that fits ``size`` tokens. Return its id and free space, or None if none fits."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= size else 2 * node + 1
        free_space = node - self._leaves
        sequence_id = self._waiting[free_space].pop()
        if not self._waiting[free_space]:
            self._set(free_space, 0)
        return sequence_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces of 1 to ``length`` tokens, returning each piece's sequence id and start offset within it."""
    sequence_ids = np.zeros(len(sizes), np.int64)
    starts = np.zeros(len(sizes), np.int64)
    tree, n_sequences = FreeSpaceTree(length), 0
    for piece_index in np.argsort(-sizes, kind="stable"):
        size = int(sizes[piece_index])
        sequence_id, free_space = tree.take(size) or (n_sequences, length)
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids[piece_index], starts[piece_index] = (
            sequence_id,
            length - free_space,
        )
        tree.put(sequence_id, free_space - size)
    return sequence_ids, starts


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of ``length`` tokens, one row per sequence.

    Rows are keyed by ``pool`` and ``sequence``. Every document ends with the EOS token id ``len(vocabulary)``,
    which also pads a row after its first ``n_tokens`` tokens.

    - ``input_ids`` and ``position_ids`` hold ``seq_length`` little-endian integers: 16-bit if all possible
      values fit, otherwise 32-bit. Decode them with ``to_matrix``. Positions restart at 0 in every segment.
    - ``cu_seqlens`` holds the cumulative segment lengths, from 0 to ``n_tokens``.
    - ``doc_ids`` and ``doc_offsets`` hold each segment's source document and its token offset in that document.

    Longer documents are split into full sequences plus a remainder, so no tokens are lost. Null or empty text
    produces only the EOS token. Null ids stay null, duplicate rows are not removed, other columns are ignored,
    and empty input gives empty output. Pieces of equal size are placed in id order. Each pool holds about
    ``pool_bytes`` of text, and pool assignment is independent of the input partitioning.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    total_bytes = texts.select(
        F.sum(octet_length("text").cast("bigint") + PIECE_OVERHEAD_BYTES)
    ).first()[0]
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)
    eos_id = len(vocabulary)

    def pack_pool(pieces: pa.Table, batch_index: int) -> list:
        return _pack_sequences(pieces, batch_index, length, eos_id)

    pieces = _tokenize_and_split(texts, vocabulary, length)
    pooled = pieces.withColumn("pool", pmod(xxhash64(*pieces.columns), lit(n_pools)))
    return map_pools(pooled, ["pool"], pack_pool, SEQUENCES_SCHEMA)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write the output of ``pack`` to a new Parquet directory and return a DataFrame that reads it back."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def to_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` from one or more packed rows into a matrix for training."""
    rows = sequences[column].to_pylist()
    length = sequences["seq_length"][0].as_py()
    return np.frombuffer(b"".join(rows), f"<u{len(rows[0]) // length}").reshape(
        -1, length
    )


def _smallest_uint_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


def _tokenize_and_split(
    texts: DataFrame, vocabulary: Vocabulary, length: int
) -> DataFrame:
    eos_id = len(vocabulary)
    fallback_encoder = Encoder(vocabulary)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = tiktoken.Encoding(
            "",
            pat_str=vocabulary.pattern,
            mergeable_ranks=vocabulary.ranks(),
            special_tokens={},
        )

        def tokenize(text: str) -> np.ndarray:
            if len(text) <= MAX_TIKTOKEN_TEXT_LENGTH:
                return encoder.encode_to_numpy(text, disallowed_special=())
            return fallback_encoder.encode(pa.array([text])).flatten().to_numpy()

        for batch in batches:
            row_indices, offsets, pieces = [], [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                token_ids = np.append(tokenize(text), eos_id).astype(
                    _smallest_uint_dtype(eos_id)
                )
                for offset in range(0, len(token_ids), length):
                    row_indices.append(row_index)
                    offsets.append(offset)
                    pieces.append(token_ids[offset : offset + length].tobytes())
            yield [batch["doc_id"].take(row_indices), offsets, pieces]

    return map_chunks(texts, split_documents, PIECES_SCHEMA)


def _pack_sequences(
    pieces: pa.Table, batch_index: int, length: int, eos_id: int
) -> list:
    """Pack one batch of a pool's pieces and return columns matching ``SEQUENCES_SCHEMA``."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    )
    token_dtype = _smallest_uint_dtype(eos_id)
    token_buffers = pieces["ids"].to_pylist()
    sizes = np.fromiter(map(len, token_buffers), np.int64) // token_dtype.itemsize
    sequence_ids, starts = best_fit_decreasing(sizes, length)
    segment_counts = np.bincount(sequence_ids)
    n_sequences = len(segment_counts)
    flat_starts = sequence_ids * length + starts

    input_ids = np.full((n_sequences, length), eos_id, token_dtype)
    position_ids = np.zeros((n_sequences, length), _smallest_uint_dtype(length - 1))
    flat_indices = concat_ranges(flat_starts, sizes)
    input_ids.ravel()[flat_indices] = np.frombuffer(
        b"".join(token_buffers), token_dtype
    )
    position_ids.ravel()[flat_indices] = flat_indices - np.repeat(flat_starts, sizes)

    order = np.argsort(flat_starts)
    cu_seqlens = np.insert(
        (starts + sizes)[order], lengths_to_offsets(segment_counts)[:-1], 0
    )
    return [
        np.full(n_sequences, pieces["pool"][0].as_py()),
        (batch_index << 32) + np.arange(n_sequences),
        np.full(n_sequences, length),
        sum_runs(sizes[order], segment_counts),
        [row.tobytes() for row in input_ids],
        [row.tobytes() for row in position_ids],
        to_list_array(cu_seqlens, segment_counts + 1),
        to_list_array(pieces["doc_id"].take(order).combine_chunks(), segment_counts),
        to_list_array(
            pieces["doc_offset"].take(order).combine_chunks(), segment_counts
        ),
    ]
