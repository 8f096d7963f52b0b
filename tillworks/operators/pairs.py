"""Exact co-occurrence counts for item pairs across groups, such as baskets or buyers.

Enumerating a group's pairs is quadratic in its size, so only small groups are enumerated, which
keeps that work linear in the input. Large groups are instead probed for candidate pairs that could still
reach their threshold. Candidates come from the small groups, and from a prefix filter over the large ones
(Chaudhuri, Ganti and Kaushik, 2006): two items that share n groups share one that is not among the
n - 1 largest of either. With a threshold of 2 or more, the largest group is therefore never enumerated.
Every group still contributes fully to the counts.

Overlapping large groups can link a quadratic number of pairs. Items with the same support and the same
large groups are interchangeable within those groups, so such links are computed between equivalence classes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from tillworks.operators import windows
from tillworks.sources.scratch import materialize

SMALL_GROUP_SETTING = "spark.tillworks.smallGroupSize"
DEFAULT_SMALL_GROUP = 256

PAIR_COLUMNS = ["a", "b"]

# Upper bound on a pair's co-occurrence count, given its count in small groups.
PAIR_COUNT_UPPER_BOUND = "together + least(coalesce(reach_a, 0), coalesce(reach_b, 0))"


def get_small_group_size(spark: SparkSession) -> int:
    """Return the maximum group size for which pairs are enumerated directly."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP)))


@dataclass(frozen=True)
class CooccurrencePairs:
    """Linked pairs of items ``a`` and ``b``, with their co-occurrence count (``together``) and both supports.

    ``direct`` holds the pairs that share a small group. ``classes`` maps each large-group ``item`` to ``twin``,
    the lowest item of its equivalence class. ``between`` holds the representatives ``a <= b`` whose classes are
    fully linked by large groups alone. A direct pair also covered by ``between`` is flagged ``implied``.
    """

    direct: DataFrame
    classes: DataFrame
    between: DataFrame

    def pairs(self) -> DataFrame:
        """Return every linked pair ``a < b``, with ``together`` and the sum of its supports as ``both``."""
        metric_cols = ["together", "support_a", "support_b"]
        expanded_pairs = (
            _join_both_sides(self.between, self.classes.select("twin", "item"), "inner")
            .filter("a < b OR item_a < item_b")
            .selectExpr(
                "least(item_a, item_b) AS a",
                "greatest(item_a, item_b) AS b",
                *metric_cols,
            )
        )
        grouped = (
            self.direct.drop("implied")
            .unionByName(expanded_pairs)
            .groupBy(*PAIR_COLUMNS)
        )
        return grouped.agg(
            expr("max(together) AS together"),
            expr("max(support_a + support_b) AS both"),
        )

    def degrees(self) -> DataFrame:
        """Return the degree of each linked ``item`` as ``links``, without enumerating the pairs."""
        class_sizes = materialize(self.classes.groupBy(col("twin").alias("b")).count())
        class_edges = symmetrize_pairs(self.between.filter("a < b")).unionByName(
            self.between.filter("a = b").select(*PAIR_COLUMNS)
        )
        class_degrees = (
            class_edges.join(class_sizes, "b")
            .groupBy("a")
            .agg(expr("sum(count - int(a = b))"))
            .toDF("twin", "links")
        )
        direct_links = symmetrize_pairs(self.direct.filter("NOT implied")).selectExpr(
            "a AS item", "1 AS links"
        )
        counts = (
            self.classes.join(materialize(class_degrees), "twin")
            .select("item", "links")
            .unionByName(direct_links)
        )
        return counts.groupBy("item").agg(F.sum("links").alias("links"))

    def skeleton(self) -> DataFrame:
        """Return a sparse edge list with the same connected components, linking class members via their representative."""
        linked_items = self.classes.join(
            self.between.selectExpr("explode(array(a, b)) AS twin"), "twin", "left_semi"
        )
        return (
            self.direct.select(*PAIR_COLUMNS)
            .union(self.between.select(*PAIR_COLUMNS))
            .union(linked_items.select("twin", "item"))
        )


@dataclass(frozen=True)
class Groups:
    """Item sets split by size. ``small`` has a sorted array per group; ``large``, if present, has a row per member."""

    small: DataFrame
    large: DataFrame | None = None

    @classmethod
    def of(cls, members: DataFrame) -> "Groups":
        """Build from (group, item) rows, which may contain duplicates. The input is scanned several times."""
        members = members.toDF("group", "item")
        group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
        large_groups = materialize(
            group_sizes.filter(col("size") > get_small_group_size(members.sparkSession))
        )
        large_members = None
        if not large_groups.isEmpty():
            large_members = materialize(members.join(large_groups, "group").distinct())
            members = members.join(large_groups, "group", "left_anti")
        return cls(materialize(cls.all_small(members).small), large_members)

    @classmethod
    def all_small(cls, members: DataFrame) -> "Groups":
        """Like ``of``, but assumes that no group has more than ``get_small_group_size`` distinct items."""
        items = sort_array(collect_set("item"))
        return cls(
            members.toDF("group", "item").groupBy("group").agg(items.alias("items"))
        )

    @property
    def _small_size(self) -> int:
        return get_small_group_size(self.small.sparkSession)

    def count(self) -> int:
        """Return the number of groups."""
        return self.small.count() + (
            0 if self.large is None else self.large.select("group").distinct().count()
        )

    @cached_property
    def supports(self) -> DataFrame:
        """Each ``item`` with its ``support``, the number of groups that contain it."""
        items = self.small.selectExpr("explode(items) AS item")
        if self.large is not None:
            items = items.unionByName(self.large.select("item"))
        return materialize(items.groupBy("item").agg(F.count("*").alias("support")))

    def frequent_pairs(self, at_least: int, best: int | None = None) -> DataFrame:
        """Return the item pairs ``a < b`` whose co-occurrence count, ``together``, is ``at_least`` or more.

        Pass ``best=5`` if only the top five pairs are needed, overall or per item, with ties broken by
        the lowest item. Pairs guaranteed to lose that tie-break may then be pruned.
        """
        pairs = self._counts_in_small()
        if self.large is not None:
            pairs = self._completed(pairs, at_least, best)
        return pairs.filter(col("together") >= at_least)

    def links(
        self, threshold_fn: Callable[[Column, Column], Column]
    ) -> CooccurrencePairs:
        """Return the pairs that share at least ``threshold_fn(support_a, support_b)`` groups.

        The threshold must be positive, symmetric and non-decreasing in each support.
        """
        threshold = threshold_fn(col("support_a"), col("support_b"))
        small_counts = self.with_supports(self._counts_in_small())
        if self.large is None:
            direct = materialize(
                small_counts.filter(col("together") >= threshold).withColumn(
                    "implied", lit(False)
                )
            )
            return CooccurrencePairs(
                direct,
                direct.selectExpr("a AS item", "b AS twin").limit(0),
                direct.limit(0),
            )

        candidates = (
            _join_both_sides(small_counts, self._reach, "left")
            .filter(expr(PAIR_COUNT_UPPER_BOUND) >= threshold)
            .select(*small_counts.columns)
        )
        candidates = materialize(candidates)
        large_count = coalesce("in_large", lit(0))
        direct = (
            candidates.join(
                self._counts_in_large(candidates).toDF(*PAIR_COLUMNS, "in_large"),
                PAIR_COLUMNS,
                "left",
            )
            .withColumns(
                {
                    "together": col("together") + large_count,
                    "implied": large_count >= threshold,
                }
            )
            .filter(col("together") >= threshold)
        )

        classes = self._classes(threshold_fn(col("support"), lit(1)))
        representatives = classes.filter("item = twin").select("item", "reach", "need")
        class_pairs = (
            classes.filter("item != twin")
            .selectExpr("twin AS a", "twin AS b", "reach AS together")
            .distinct()
        )
        if not representatives.isEmpty():
            class_pairs = class_pairs.unionByName(
                self._counts_in_large(
                    self._large_only_candidates(representatives, None).distinct()
                )
            )
        class_pairs = self.with_supports(class_pairs).filter(
            col("together") >= threshold
        )
        return CooccurrencePairs(
            materialize(direct.drop("in_large")),
            classes.select("item", "twin"),
            materialize(class_pairs),
        )

    def with_supports(self, pairs: DataFrame) -> DataFrame:
        """Add ``support_a`` and ``support_b``."""
        return _join_both_sides(pairs, self.supports, "inner")

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return one row for each given pair and each ``group`` that contains it."""
        small_matches = self._pairs_in_small().join(pairs, PAIR_COLUMNS, "left_semi")
        return (
            small_matches
            if self.large is None
            else small_matches.unionByName(self._found_in_large(pairs))
        )

    def _pairs_in_small(self) -> DataFrame:
        exploded = self.small.filter("size(items) > 1").selectExpr(
            "*", "posexplode(items) AS (index, a)"
        )
        return exploded.selectExpr(
            "group", "a", "explode(slice(items, index + 2, size(items))) AS b"
        )

    @cached_property
    def _reach(self) -> DataFrame:
        """For each item in a large group, the number of large groups that contain it."""
        return materialize(self.large.groupBy("item").agg(F.count("*").alias("reach")))

    def _classes(self, threshold: Column) -> DataFrame:
        """Return items whose large-group count (``reach``) meets ``threshold``, with their class representative (``twin``)."""
        checksums = (
            bit_xor(xxhash64(lit(salt), "group")).alias(f"groups_{salt}")
            for salt in (1, 2)
        )
        signatures = self.large.groupBy("item").agg(
            F.count("*").alias("reach"), *checksums
        )
        eligible = materialize(
            signatures.join(self.supports, "item")
            .withColumn("need", threshold)
            .filter("reach >= need")
        )
        class_key = ["support", "groups_1", "groups_2"]
        return materialize(
            eligible.join(
                materialize(
                    eligible.groupBy(*class_key).agg(F.min("item").alias("twin"))
                ),
                class_key,
            )
        )

    def _counts_in_small(self) -> DataFrame:
        return (
            self._pairs_in_small()
            .groupBy(*PAIR_COLUMNS)
            .agg(F.count("*").alias("together"))
        )

    def _counts_in_large(self, pairs: DataFrame) -> DataFrame:
        return (
            self._found_in_large(pairs)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.count("*").alias("together"))
        )

    def _completed(
        self, small_counts: DataFrame, at_least: int, best: int | None
    ) -> DataFrame:
        """Add large-group counts to the small-group counts for pairs that could reach ``at_least``."""
        candidates = (
            _join_both_sides(small_counts, self._reach, "left")
            .filter(f"{PAIR_COUNT_UPPER_BOUND} >= {at_least}")
            .select(*small_counts.columns)
        )
        eligible = self._reach.withColumn("need", lit(at_least)).filter("reach >= need")
        if not eligible.isEmpty():
            large_candidates = self._large_only_candidates(eligible, best).withColumn(
                "together", lit(0)
            )
            candidates = _merge_pair_counts(candidates, large_candidates)
        candidates = materialize(candidates)
        return _merge_pair_counts(
            candidates,
            self._found_in_large(candidates).select(
                *PAIR_COLUMNS, lit(1).alias("together")
            ),
        )

    def _large_only_candidates(self, items: DataFrame, best: int | None) -> DataFrame:
        """Return candidate pairs of ``items`` that could reach their threshold (``need``) through large groups alone."""
        members = materialize(self.large.join(items, "item"))
        ranked = windows.over(
            members.withColumn("group_hash", xxhash64("group")),
            by=["item"],
            order=[-col("size")],
            tiebreak="group_hash",
            place=windows.row_number(),
        )
        prefix = materialize(ranked.filter("place >= need").select("group", "item"))
        pruned_prefix = (
            prefix
            if best is None
            else prefix.join(self._outranked_twins(members, best), "item", "left_anti")
        )

        # Split each group's items into hash buckets so that each task joins one pair of buckets.
        bucket_counts = materialize(
            prefix.groupBy("group").agg(
                ceil(F.count("*") / self._small_size).alias("tiles")
            )
        )
        item_bucket = "pmod(xxhash64(item), tiles)"
        all_buckets = "explode(sequence(0, tiles - 1))"
        left = prefix.join(bucket_counts, "group").selectExpr(
            "group", "item AS x", f"{item_bucket} AS row", f"{all_buckets} AS col"
        )
        right = pruned_prefix.join(bucket_counts, "group").selectExpr(
            "group", "item AS y", f"{all_buckets} AS row", f"{item_bucket} AS col"
        )
        return (
            left.join(right.hint("shuffle_hash"), ["group", "row", "col"])
            .filter("x < y" if best is None else "x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        )

    def _outranked_twins(self, members: DataFrame, best: int) -> DataFrame:
        """Return the items that belong to exactly the same large groups as more than ``best`` lower items."""
        item_groups = (
            members.filter(f"reach <= {self._small_size}")
            .groupBy("item")
            .agg(sort_array(collect_list("group")).alias("groups"))
        )
        return item_groups.join(
            windows.top_per_group(item_groups, ["groups"], ["item"], best + 1),
            "item",
            "left_anti",
        )

    def _found_in_large(self, pairs: DataFrame) -> DataFrame:
        """Find the large groups containing each pair by probing those of its less frequent item for the other item."""
        probes = _join_both_sides(
            pairs.select(*PAIR_COLUMNS), self._reach, "inner"
        ).selectExpr(
            *PAIR_COLUMNS,
            "if(reach_a <= reach_b, a, b) AS item",
            "if(reach_a <= reach_b, b, a) AS other",
        )
        return (
            probes.join(self.large, "item")
            .join(
                self.large.selectExpr("group", "item AS other"),
                ["group", "other"],
                "left_semi",
            )
            .select("group", *PAIR_COLUMNS)
        )


def _merge_pair_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )


def _join_both_sides(pairs: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """Join ``items`` to both sides of each pair, suffixing the added columns with ``_a`` and ``_b``."""
    for side in PAIR_COLUMNS:
        pairs = pairs.join(
            items.toDF(side, *(f"{name}_{side}" for name in items.columns[1:])),
            side,
            how,
        )
    return pairs


def symmetrize_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each pair in both directions, as ``a, b`` and ``b, a``."""
    return pairs.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *extra_cols
    )
