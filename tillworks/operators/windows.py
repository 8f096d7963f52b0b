"""Skew-resistant window functions that stay parallel when one group holds most of the rows.

Spark sorts each window partition in a single task. ``over`` samples the input to find oversized groups
and range-partitions them into blocks. Each block is windowed independently, then joined to a summary
table with one row per block that supplies the contribution of the group's other blocks. Sampling only
affects the block boundaries; results are always exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillworks.session import get_shuffle_partitions, get_rows_per_task

# Blocks are hash-partitioned across tasks, so several per task are needed to balance the load.
BLOCKS_PER_TASK = 8
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 20
MAX_ID = 2**63 - 1
LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


@dataclass(frozen=True)
class WindowSpecs:
    """Window specs with the same partitioning: unordered, ordered with ties, and ordered with a tiebreaker."""

    whole: WindowSpec
    tied: WindowSpec
    strict: WindowSpec

    @property
    def earlier(self) -> WindowSpec:
        return self.strict.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed for block-wise evaluation.

    ``within`` evaluates the function inside one block. ``summary`` aggregates a block, ``across``
    derives each block's carry-over from its group's summaries, and ``merge`` applies it to the local result.
    """

    within: Callable[[WindowSpecs], Column]
    summary: Column
    across: Callable[[Column, WindowSpecs], Column]
    merge: Callable[[Column, Column], Column] = _null_safe_add


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within the group."""
    return BlockWindowFunction(
        lambda row_specs: F.row_number().over(row_specs.strict).cast("bigint"),
        count("*"),
        lambda size, block_specs: F.sum(size).over(block_specs.earlier),
    )


def rank() -> BlockWindowFunction:
    """Return the 1-based rank within the group, with gaps after ties, ignoring the tiebreaker."""
    return BlockWindowFunction(
        lambda row_specs: F.rank().over(row_specs.tied).cast("bigint"),
        count("*"),
        lambda size, block_specs: F.sum(size).over(block_specs.tied)
        - F.sum(size).over(block_specs.tied.rangeBetween(0, 0)),
    )


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return BlockWindowFunction(
        lambda row_specs: F.sum(value).over(
            row_specs.strict.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.sum(value),
        lambda subtotal, block_specs: F.sum(subtotal).over(block_specs.earlier),
    )


def running_sum_with_ties(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum of a non-null value, including tied rows and ignoring the tiebreaker."""
    return BlockWindowFunction(
        lambda row_specs: F.sum(value).over(row_specs.tied),
        F.sum(value),
        lambda subtotal, block_specs: F.sum(subtotal).over(block_specs.tied) - subtotal,
    )


def group_sum(value: Column | str) -> BlockWindowFunction:
    """Return the sum of a non-null value over the whole group."""
    return BlockWindowFunction(
        lambda row_specs: F.sum(value).over(row_specs.whole),
        F.sum(value),
        lambda subtotal, block_specs: F.sum(subtotal).over(block_specs.whole)
        - subtotal,
    )


def group_size() -> BlockWindowFunction:
    """Return the number of rows in the group."""
    return group_sum(lit(1))


def previous(col_name: str) -> BlockWindowFunction:
    """Return the last non-null value of a column before the current row."""
    return BlockWindowFunction(
        lambda row_specs: last(col_name, ignorenulls=True).over(row_specs.earlier),
        max_by(col_name, when(isnotnull(col_name), col("_position"))),
        lambda last_value, block_specs: last(last_value, ignorenulls=True).over(
            block_specs.earlier
        ),
        coalesce,
    )


def following(col_name: str) -> BlockWindowFunction:
    """Return a column's value in the next row. The column may be null only in the first row of a group."""
    return BlockWindowFunction(
        lambda row_specs: lead(col_name).over(row_specs.strict),
        min_by(col_name, "_position"),
        lambda first_value, block_specs: lead(first_value).over(block_specs.strict),
        coalesce,
    )


def tile(position: Column, size: Column, num_buckets: int) -> Column:
    """Compute SQL's ``ntile`` from a ``row_number`` and a ``group_size``. Any larger buckets come first."""
    base_size = floor(size / num_buckets)
    remainder = size % num_buckets
    boundary_checks = (
        position > base_size * bucket + least(remainder, lit(bucket))
        for bucket in range(1, num_buckets)
    )
    return sum((check.cast("int") for check in boundary_checks), lit(1))


def over(
    rows: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[Column | str] = (),
    tiebreak: str,
    row_count: int | None = None,
    **measures: BlockWindowFunction,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned on ``by``.

    Rows are sorted ascending, nulls first, by ``order`` and then by the id column ``tiebreak``;
    negate a number to sort it descending. ``rows`` is scanned several times, so pass a table or a
    materialized result. Passing ``row_count`` saves one scan.
    """
    order_cols = [f"_order_{index}" for index in range(len(order))]
    sort_keys = {
        name: col(key) if isinstance(key, str) else key
        for name, key in zip(order_cols, order)
    }
    position = struct(
        xxhash64(lit(0), *by).alias("group"),
        *order_cols,
        col(tiebreak).cast("bigint").alias("tiebreak"),
    )
    keyed_df = rows.withColumns(sort_keys).withColumn("_position", position)
    splits = _compute_block_boundaries(
        keyed_df.select("_position"),
        rows.count() if row_count is None else row_count,
        always=not by,
    )
    if not splits:
        row_specs = _build_window_specs(by, order_cols, tiebreak)
        return keyed_df.select(
            *rows.columns,
            *(fn.within(row_specs).alias(name) for name, fn in measures.items()),
        )

    keyed_df = _with_block_index(keyed_df, splits)
    block_key = struct(*by, "_block").alias("_key")
    group_window = Window.partitionBy(*by)
    block_specs = WindowSpecs(
        group_window,
        tied=group_window.orderBy("_start"),
        strict=group_window.orderBy("_block"),
    )
    carryover_df = (
        keyed_df.filter(
            f"_position.group IN ({', '.join({str(split.group) for split in splits})})"
        )
        .groupBy(*by, "_block")
        .agg(
            F.min(struct("_position.group", *order_cols)).alias("_start"),
            *(fn.summary.alias(name) for name, fn in measures.items()),
        )
        .select(
            block_key,
            *(
                fn.across(col(name), block_specs).alias(f"_{name}")
                for name, fn in measures.items()
            ),
        )
    )
    row_specs = _build_window_specs([*by, "_block"], order_cols, tiebreak)
    local_df = keyed_df.select(
        *rows.columns,
        block_key,
        *(fn.within(row_specs).alias(name) for name, fn in measures.items()),
    )
    # Safe to broadcast: at most four carry-over rows per split point, and at most MAX_BLOCKS split points.
    return local_df.join(broadcast(carryover_df), "_key", "left").select(
        *rows.columns,
        *(
            fn.merge(col(name), col(f"_{name}")).alias(name)
            for name, fn in measures.items()
        ),
    )


def _build_window_specs(
    by: Sequence[str], order: Sequence[str], tiebreak: str
) -> WindowSpecs:
    window = Window.partitionBy(*by)
    return WindowSpecs(window, window.orderBy(*order), window.orderBy(*order, tiebreak))


def _compute_block_boundaries(
    positions_df: DataFrame, num_rows: int, always: bool
) -> list[Row]:
    """Return split points, in ascending order, for groups larger than one block.

    Each split point has its ``group`` and three JSON-encoded positions: its own (``at``) and the bounds
    ``before`` and ``after`` all tied rows. Input that fits in one task is not split unless ``always`` is set.
    """
    spark = positions_df.sparkSession
    num_tasks = max(
        min(num_rows // get_rows_per_task(spark), get_shuffle_partitions(spark)),
        int(always),
    )
    num_blocks = min(num_tasks * BLOCKS_PER_TASK, MAX_BLOCKS, num_rows)
    if num_blocks < 2:
        return []

    stride = min(SAMPLES_PER_BLOCK, num_rows // num_blocks)
    sample_df = positions_df.sample(num_blocks * stride / num_rows, seed=0)
    quantiles = F.filter(
        sort_array(collect_list("_position")), lambda _, index: index % stride == 0
    )
    tiebreak_values = {
        "before": lit(None),
        "at": col("cut.tiebreak"),
        "after": lit(MAX_ID),
    }
    json_cols = (
        to_json(col("cut").withField("tiebreak", value), LOSSLESS_JSON_OPTIONS).alias(
            name
        )
        for name, value in tiebreak_values.items()
    )
    candidates = (
        sample_df.select(explode(quantiles).alias("cut"))
        .select("cut.group", *json_cols)
        .collect()
    )
    return [
        split
        for prev_split, split in pairwise(candidates)
        if prev_split.group == split.group
    ]


def _with_block_index(df: DataFrame, splits: list[Row]) -> DataFrame:
    """Add a ``_block`` column with the number of boundaries below each row's position."""
    # Isolate rows that tie with a split point in their own blocks, so that a block holds either
    # rows from a single peer group (rows with equal sort keys) or only complete peer groups.
    boundaries = []
    for (before, after), tied_splits in groupby(
        splits, lambda split: (split.before, split.after)
    ):
        boundaries += [before, *(split.at for split in tied_splits), after]

    # Binary search: each step determines one bit of the block index, most significant first.
    array_type = ArrayType(df.schema["_position"].dataType)
    df = df.withColumn("_block", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"),
            array_type,
            LOSSLESS_JSON_OPTIONS,
        )
        is_above_midpoint = when(
            get(midpoints, "_block") < col("_position"), 1
        ).otherwise(0)
        df = df.withColumn("_block", expr("2 * _block") + is_above_midpoint)
    return df


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``position``.

    Spark applies the limit in every task before the shuffle, so large groups do not need to be split.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)
