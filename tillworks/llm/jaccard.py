"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are compared in *tiles*: bounded groups from one band of set sizes, within which bitmap signatures
prune most pairs before the sorted shingle arrays are intersected (see ``shingles.Tile``).

Tiling whole bands would take quadratic time, so prefix filtering first splits each band into *candidate groups*,
with no false negatives. Similar sets share several of their rarest shingles (Wang, Li and Feng, 2012). Texts that
share such a shingle are grouped under the one with the lowest hash (the ``leader``), and a text that shares too
few is never shuffled to a tile.

Identical texts are deduplicated by ``digest`` and compared once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    encode,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import to_list_array
from tillworks.llm.frames import (
    fingerprint,
    map_chunks,
    bloom_prefilter,
    sanitize_text,
    unique_column_name,
)
from tillworks.llm.shingles import RarityOrder, Tile, shingle_sets
from tillworks.operators.components import find_component_representatives
from tillworks.operators.windows import top_per_group
from tillworks.sources.scratch import materialize, materialize_with_count

# The list of frequent shingles sent to every task has at most COMMON_BUCKETS * COMMON_PER_BUCKET entries.
COMMON_BUCKETS = 4096
COMMON_PER_BUCKET = 256
# Approximate maximum number of documents per block, regardless of how short they are.
BLOCK_DOCUMENTS = 1024
# A set's prefix of rarest shingles is extended by one for every this many shingles of required overlap.
OVERLAP_PER_EXTRA_SHINGLE = 12
BAND_KEYS = ["leader", "band"]
TILE_KEYS = [*BAND_KEYS, "tile"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A tile holds up to two blocks of about ``block_shingles`` shingles. The block size never affects results.
    """

    words: int = 5
    threshold: float = 0.8
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. The similarity threshold
    is inclusive. A null text or one without words has no shingles and forms its own component. Rows are grouped
    by text, so duplicate rows are all returned, and a null id gets the lowest non-null id in its component, or
    null if there is none. Other columns are ignored, and empty input returns no rows.
    """
    components = _assign_components(docs, similarity)
    component_ids = materialize(
        components.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    )
    return components.join(component_ids, "class").select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each group from ``find_similar_groups``, keeping the row with the lowest id and all its columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    min_row = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("row")
    representatives = _assign_components(docs, similarity).groupBy("class").agg(min_row)
    join_key = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    representative_keys = materialize(
        representatives.select(
            _row_key(col("row.doc_id"), col("row.digest")).alias(join_key)
        )
    )
    # Spark applies the one-row-per-key limit in each task before the shuffle, and the join reuses that shuffle.
    deduplicated_df = (
        docs.withColumn(join_key, _row_key(col("doc_id"), fingerprint(sanitize_text())))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(join_key).orderBy("doc_id")),
        )
        .filter(col(row_number_col) == 1)
    )
    return deduplicated_df.join(representative_keys, join_key, "left_semi").drop(
        join_key, row_number_col
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the matching pairs of distinct texts as ``doc_id_a``, ``doc_id_b`` and ``similarity``.

    Identical texts are represented by their lowest id, and edge cases are handled as in ``find_similar_groups``.
    Many near-duplicates of one text produce a quadratic number of pairs, which ``find_similar_groups`` never lists.
    """

    def find_tile_pairs(members: pa.Table) -> pa.Table:
        members = members.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        ids = members["doc_id"].to_pylist()
        pairs = [
            (ids[i], ids[j], score)
            for i, j, score in _build_tile(members, similarity).links()
        ]
        pair_type = pa.struct(
            {"doc_id_a": pa.int64(), "doc_id_b": pa.int64(), "similarity": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(pairs, pair_type))

    members = _assign_bands(_build_profiles(docs, similarity), similarity)
    tile_assignments = _assign_tiles(
        members.withColumn("settled", lit(False)), similarity
    )
    tiles = (
        tile_assignments.join(_get_member_texts(members, docs), "digest")
        .select(*TILE_KEYS, "doc_id", "digest", "text")
        .groupBy(*TILE_KEYS)
    )
    return tiles.applyInArrow(
        find_tile_pairs, "doc_id_a bigint, doc_id_b bigint, similarity double"
    ).distinct()


def _row_key(doc_id: Column, digest: Column) -> Column:
    return concat(
        digest, encode(concat_ws("", lit("#"), doc_id.cast("bigint")), "utf-8")
    )


def _build_tile(members: pa.Table, similarity: SimilarityConfig) -> Tile:
    return Tile(
        shingle_sets(members["text"].combine_chunks(), similarity.words),
        similarity.fraction,
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``size``, with a ``class`` that identifies its connected component.

    A multi-block band is usually a large cluster of near-duplicates. The first pass assigns each member to two
    random tiles, which connects such a cluster in linear time. The second pass compares members outside the
    band's largest component against the whole band, so no match is missed.
    """
    profiles = _build_profiles(docs, similarity)
    members = _assign_bands(profiles, similarity).withColumn("class", col("digest"))
    texts = _get_member_texts(members, docs)
    components = profiles.select(
        "doc_id", "digest", "size", col("digest").alias("class")
    )

    random_tiles = array_distinct(
        array(*(_block(col("blocks"), salt) for salt in (1, 2)))
    )
    merges = _merges(
        members.withColumn("tile", explode(random_tiles)), texts, similarity
    )
    components = _merged(components, merges)

    large_band_members = members.filter("blocks > 1")
    if not large_band_members.isEmpty():
        tile_assignments, count = materialize_with_count(
            _assign_tiles(
                _mark_largest_component(_merged(large_band_members, merges)), similarity
            )
        )
        if count:
            components = _merged(
                components, _merges(tile_assignments, texts, similarity)
            )
    singleton_key = _row_key(col("doc_id"), col("digest"))
    return materialize(
        components.withColumn(
            "class", when(col("size") == 0, singleton_key).otherwise(col("class"))
        )
    )


def _build_rarity_order(texts: DataFrame, words: int) -> RarityOrder:
    """Build a frequency ordering from the shingles that recur across documents in the same chunk.

    Any ordering yields the same matches. This one prevents boilerplate from grouping unrelated documents.
    """

    def count_recurring_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            keys, counts = np.unique(
                np.concatenate(shingle_sets(batch["text"].unique(), words)),
                return_counts=True,
            )
            yield [keys[counts > 1].view(np.int64), counts[counts > 1]]

    partial_counts = map_chunks(
        texts.select("text"), count_recurring_shingles, "shingle bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    bucketed_counts = total_counts.withColumn(
        "bucket", pmod("shingle", lit(COMMON_BUCKETS))
    )
    top_shingles = top_per_group(
        bucketed_counts, ["bucket"], [desc("count"), "shingle"], COMMON_PER_BUCKET
    )
    frequency_table = top_shingles.select("shingle", "count").toArrow()
    keys = frequency_table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return RarityOrder(keys[order], frequency_table["count"].to_numpy()[order])


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, shingle set ``size`` and prefix of ``rarest`` shingles.

    The prefix length is the most shingles a matching set can lack, plus one, plus ``spare`` extra shingles. This
    guarantees that the prefix overlap of two matching sets exceeds the ``spare`` count of either.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        fingerprint(sanitize_text()).alias("digest"),
        sanitize_text().alias("text"),
    )
    rarity_order = _build_rarity_order(texts, similarity.words)
    threshold = similarity.fraction

    def profile_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.words)
            sizes = np.fromiter(map(len, sets), np.int64)
            min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
            num_extra = min_overlap // OVERLAP_PER_EXTRA_SHINGLE
            prefixes = list(
                map(rarity_order.prefix, sets, sizes - min_overlap + 1 + num_extra)
            )
            prefix_array = to_list_array(
                np.concatenate(prefixes).view(np.int64), list(map(len, prefixes))
            )
            yield [batch["doc_id"], batch["digest"], sizes, num_extra, prefix_array]

    ddl = (
        "doc_id bigint, digest binary, size bigint, spare bigint, rarest array<bigint>"
    )
    return materialize(map_chunks(texts, profile_documents, ddl))


def _find_candidate_groups(profiles: DataFrame) -> DataFrame:
    """Return the texts in each ``leader``'s candidate group, each with its lowest id.

    Matching texts share at least one group. A text can drop up to ``spare / 2`` prefix shingles and still share one
    with a matching text that does the same. This prunes it from groups it joins only through a coincidental phrase
    or two. The large shuffles key texts by a short hash; collisions only add candidates.
    """
    short_hash = xxhash64("digest").alias("short")
    postings = profiles.select(short_hash, "rarest").select(
        "short", explode("rarest").alias("shingle")
    )
    shingle_leaders = postings.groupBy("shingle").agg(
        F.min("short").alias("leader"), F.max("short").alias("last")
    )
    shared_shingles = materialize(shingle_leaders.filter("leader != last").drop("last"))
    shared_postings = bloom_prefilter(postings, shared_shingles, "shingle").join(
        shared_shingles, "shingle"
    )
    overlap_counts = shared_postings.groupBy("leader", "short").agg(
        F.count("*").alias("ties")
    )

    agg_exprs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    texts = profiles.groupBy("digest", "size", "spare").agg(*agg_exprs)
    text_window = Window.partitionBy("short", "digest")
    return (
        overlap_counts.join(texts.select("*", short_hash), "short")
        .withColumns(
            {
                "all_ties": F.sum("ties").over(text_window),
                "weaker": F.sum("ties").over(text_window.orderBy("ties", "leader")),
            }
        )
        .filter(
            "size > 0 AND all_ties > spare * copies AND 2 * weaker > spare * copies"
        )
        .select("leader", "digest", "doc_id", "size")
    )


def _assign_bands(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts in each size ``band`` of each ``leader``'s group, with the band's number of ``blocks``.

    Bands are wide enough that matching sets fall in the same or adjacent bands, and every text is also
    replicated to the next band up (``guest`` = 1).
    """
    base_band = floor(log("size") / (0.01 - math.log(similarity.threshold)))
    replicated_df = _find_candidate_groups(profiles).withColumn(
        "guest", explode(array(lit(0), lit(1)))
    )
    members = materialize(replicated_df.withColumn("band", base_band + col("guest")))
    bands = members.groupBy(*BAND_KEYS).agg(
        _count_blocks(lit(True), similarity).alias("blocks"),
        expr("count(*) > 1 AND min(guest) = 0 AS has_pairs"),
    )
    return materialize(
        members.join(materialize(bands.filter("has_pairs")), BAND_KEYS).drop(
            "guest", "has_pairs"
        )
    )


def _get_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the distinct ``digest`` and ``text`` of the band members."""
    texts = docs.select(
        fingerprint(sanitize_text()).alias("digest"), sanitize_text().alias("text")
    )
    member_digests = members.select("digest")
    return materialize(
        bloom_prefilter(texts, member_digests, "digest")
        .join(member_digests, "digest", "left_semi")
        .distinct()
    )


def _count_blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members that satisfy ``condition``."""
    block_fraction = least(
        greatest(col("size") / similarity.block_shingles, lit(1 / BLOCK_DOCUMENTS)),
        lit(1.0),
    )
    return ceil(F.sum(when(condition, block_fraction).otherwise(0.0)))


def _block(num_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64(lit(salt), "leader", "digest"), num_blocks)


def _mark_largest_component(members: DataFrame) -> DataFrame:
    """Flag the members of each band's largest component as ``settled``."""
    members = materialize(members)
    component_sizes = members.groupBy(*BAND_KEYS, "class").count()
    largest_components = component_sizes.groupBy(*BAND_KEYS).agg(
        F.max(struct("count", "class"))["class"].alias("largest")
    )
    return members.join(materialize(largest_components), BAND_KEYS).withColumn(
        "settled", col("class") == col("largest")
    )


def _assign_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign members to tiles so that every pair in a band shares a tile, unless both are ``settled``.

    Unsettled members are hashed to the band's first blocks and settled members to the rest. A tile is a pair of blocks.
    """
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    bands = members.groupBy(*BAND_KEYS).agg(
        _count_blocks(~is_settled, similarity).alias("open_blocks"),
        _count_blocks(is_settled, similarity).alias("settled_blocks"),
    )
    block_id = when(is_settled, open_blocks + _block(settled_blocks)).otherwise(
        _block(open_blocks)
    )
    paired_block_ids = sequence(
        lit(0), open_blocks + when(is_settled, 0).otherwise(settled_blocks) - 1
    )
    return (
        members.join(materialize(bands.filter(open_blocks > 0)), BAND_KEYS)
        .select("*", block_id.alias("own"), explode(paired_block_ids).alias("partner"))
        .withColumn(
            "tile", shiftleft(least("own", "partner"), 32) + greatest("own", "partner")
        )
    )


def _merges(
    placed: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the members of each tile and map each matched ``class`` to its ``merged`` component representative."""

    def merge_components(members: pa.Table) -> pa.Table:
        labels, label_indices = np.unique(
            members["class"].to_numpy(), return_inverse=True
        )
        merged_indices = np.arange(len(labels))
        merged_indices[label_indices] = _build_tile(members, similarity).merge_classes(
            label_indices
        )
        is_merged = merged_indices != np.arange(len(labels))
        return pa.table(
            {
                "a": pa.array(labels[merged_indices[is_merged]], pa.binary()),
                "b": pa.array(labels[is_merged], pa.binary()),
            }
        )

    tiles = (
        placed.join(texts, "digest")
        .select(*TILE_KEYS, "class", "text")
        .groupBy(*TILE_KEYS)
    )
    return find_component_representatives(
        tiles.applyInArrow(merge_components, "a binary, b binary")
    ).toDF("class", "merged")


def _merged(df: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        df.join(merges, "class", "left")
        .withColumn("class", coalesce("merged", "class"))
        .drop("merged")
    )
