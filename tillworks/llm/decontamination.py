"""Detect benchmark contamination in a corpus, including lightly edited copies of benchmark items.

Texts are normalized to lowercase letters and digits, with each run of other characters collapsed to one space. A
probe starts at every offset of an item, so an excerpt is detected regardless of its position in the item. Items are
indexed in bounded-size blocks, and each task searches its own partition of documents (see ``qgrams``).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    xxhash64,
)

from tillworks.llm.arrays import code_points, to_list_array, lengths_to_offsets
from tillworks.llm.frames import (
    fingerprint,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from tillworks.llm.qgrams import ProbeIndex, merge_overlaps
from tillworks.operators import windows
from tillworks.sources.scratch import materialize

MATCHES_TYPE = "array<struct<item_id bigint, start int, end int, edits int>>"
SPACE = ord(" ")
WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy match settings. A leak is a document span within ``edit_percent`` edits per 100 characters of a probe.

    Probes are sliding windows of ``probe_chars`` characters over an item, so a verbatim excerpt is always detected
    if it is at least the probe length minus the edit budget: 45 characters by default. An item shorter than two
    probes is also used as a single full-length probe. Items under ``min_chars`` characters, such as a bare "yes",
    are skipped because they also occur in clean texts. ``q`` affects only performance.
    """

    probe_chars: int = 50
    edit_percent: int = 10
    min_chars: int = 25
    q: int = 7


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add ``matches``, the spans of the full text that match the benchmark, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text``. Each match holds the ``item_id``, the ``start`` and exclusive
    ``end`` code point offsets in the original text, and the minimum ``edits`` across its probes. Overlapping matches
    of an item are merged, and the edit budget is inclusive. Null and empty texts on either side never match, null
    ids are preserved, duplicate items match once, and duplicate documents each keep their row. An empty benchmark
    marks all documents as clean, and an empty corpus returns no rows.

    Each task receives at most ``block_chars`` characters of items, plus one item. A single-block benchmark
    is searched without a shuffle; a larger one requires one corpus scan per block, plus a join.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = (
        items.select(F.sum(F.length("text"))).first()[0] or 0
    ) // block_chars + 1
    if num_blocks == 1:
        result_df = _search(docs, items, config)
    else:
        result_df = _search_in_blocks(docs, items, config, num_blocks, block_chars)
    return result_df.withColumn("contaminated", size("matches") > 0)


def _search_in_blocks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig,
    num_blocks: int,
    block_chars: int,
) -> DataFrame:
    hashed_items = materialize(items.withColumn("draw", xxhash64("item_id", "text")))
    end_offset = windows.running_sum(F.length("text"))
    items_with_offsets = materialize(
        windows.over(hashed_items, order=["item_id"], tiebreak="draw", end=end_offset)
    )
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.drop("matches").withColumn(join_key, fingerprint(sanitize_text()))

    def search_block(block_id: int) -> DataFrame:
        result_df = _search(
            keyed_docs.select(join_key, "text"),
            items_with_offsets.filter(f"end DIV {block_chars} = {block_id}"),
            config,
        )
        return materialize(
            result_df.select(join_key, explode("matches").alias("match"))
        )

    all_matches = reduce(
        lambda acc, df: acc.union(df), map(search_block, range(num_blocks))
    )
    matches_by_text = materialize(
        all_matches.groupBy(join_key).agg(
            sort_array(collect_set("match")).alias("matches")
        )
    )
    joined_df = keyed_docs.join(matches_by_text, join_key, "left").drop(join_key)
    return joined_df.withColumn(
        "matches", coalesce("matches", array().cast(MATCHES_TYPE))
    )


def _search(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    block = (
        items.select("item_id", "text")
        .toArrow()
        .sort_by("item_id", null_placement="at_start")
    )
    encoded_ids = block["item_id"].combine_chunks().dictionary_encode("encode")
    index, text_indices = _index_probes(block["text"].combine_chunks(), config)
    probe_to_item = encoded_ids.indices.to_numpy()[text_indices]
    item_ids = encoded_ids.dictionary

    def find_matches(texts: pa.Array) -> list:
        buffer = _NormalizedTextBuffer(texts, index.reach)
        hits = index.search(buffer.characters)
        rows, starts, ends = buffer.locate(hits.starts, hits.ends)
        keys, *span_fields = merge_overlaps(
            rows << 32 | probe_to_item[hits.probes], starts, ends, hits.edits
        )
        rows, item_indices, *span_fields = np.array(
            [*np.divmod(keys, 1 << 32), *span_fields], np.int32
        )
        matches = pa.StructArray.from_arrays(
            [item_ids.take(item_indices), *span_fields],
            ["item_id", "start", "end", "edits"],
        )
        return [to_list_array(matches, np.bincount(rows, minlength=len(texts)))]

    return with_computed_columns(
        docs, sanitize_text(), find_matches, f"matches {MATCHES_TYPE}"
    )


class _NormalizedTextBuffer:
    """Normalized texts concatenated into one ``characters`` array, with ``gap`` zeros of padding around each."""

    def __init__(self, texts: pa.Array, gap: int):
        raw_lengths = pc.utf8_length(texts).to_numpy()
        self._raw_starts = lengths_to_offsets(raw_lengths + 1)
        raw = code_points(
            "".join([f"{text} " for text in texts.to_numpy(zero_copy_only=False)])
        )
        lookup_table = np.zeros(raw.max(initial=0) + 1, np.uint32)
        lookup_table[raw] = SPACE
        for code_point in np.flatnonzero(lookup_table):
            if WORD_CHARACTER.match(chr(code_point)):
                lookup_table[code_point] = ord(chr(code_point).lower()[0])

        normalized = lookup_table[raw]
        # Every text is followed by a space, so collapsing runs of spaces also strips each text's leading spaces.
        keep_mask = normalized != SPACE
        keep_mask[1:] |= normalized[:-1] != SPACE
        self._origins = np.flatnonzero(keep_mask)
        self._firsts = np.searchsorted(self._origins, self._raw_starts)
        self.lengths = np.maximum(np.diff(self._firsts) - 1, 0)
        self.starts = lengths_to_offsets(self.lengths + gap) + gap
        self.characters = np.zeros(self.starts[-1], np.uint32)
        normalized = normalized[keep_mask]
        for dest_start, src_start, length in zip(
            self.starts, self._firsts, self.lengths
        ):
            self.characters[dest_start : dest_start + length] = normalized[
                src_start : src_start + length
            ]

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each span of ``characters`` to its text index and its start and end offsets in the original text."""
        rows = np.searchsorted(self.starts, (starts + ends) // 2, "right") - 1
        relative_offsets = np.clip(
            np.stack([starts, ends - 1]) - self.starts[rows], 0, self.lengths[rows] - 1
        )
        first, last = (
            self._origins[self._firsts[rows] + relative_offsets]
            - self._raw_starts[rows]
        )
        return rows, first, last + 1


def _index_probes(
    texts: pa.Array, config: MatchConfig
) -> tuple[ProbeIndex, np.ndarray]:
    """Build a probe index and return it with the position in ``texts`` of each indexed string.

    In a text shorter than two probes, edits in the middle affect every probe, so the full text is indexed as well.
    """
    buffer = _NormalizedTextBuffer(texts, 0)
    width = config.probe_chars
    is_searchable = buffer.lengths >= config.min_chars
    sliding_rows = np.flatnonzero(is_searchable & (buffer.lengths > width))
    short_rows = np.flatnonzero(is_searchable & (buffer.lengths < 2 * width))
    text_indices = np.append(sliding_rows, short_rows)
    widths = np.append(np.full(len(sliding_rows), width), buffer.lengths[short_rows])
    strings = [
        buffer.characters[buffer.starts[i] : buffer.starts[i + 1]] for i in text_indices
    ]
    return (
        ProbeIndex(strings, widths * config.edit_percent // 100, config.q, widths),
        text_indices,
    )
