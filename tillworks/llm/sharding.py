"""A deterministic shuffle of a corpus into shards of equal row counts, using native Spark expressions.

Rows are numbered from 0 in id order. A Feistel network keyed by the seed permutes the row numbers
(Black and Rogaway, "Ciphers with arbitrary finite domains", 2002), and shard and slot are the remainder
and quotient of the permuted number divided by the shard count. A row's position can therefore be computed
from its row number, and vice versa, without reading any other row.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.frames import let, with_struct_fields
from tillworks.operators import windows

FEISTEL_STEPS = 8


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers in ``[0, size)``.

    The Feistel network permutes the cells of the smallest nearly square grid that fits the range.
    Out-of-range results are mapped back into range by cycle walking.
    """

    size: int
    seed: int

    @property
    def _height(self) -> int:
        return math.isqrt(self.size) + 1

    @property
    def _width(self) -> int:
        return max(1, -(-self.size // self._height))

    def position_of(self, number: Column) -> Column:
        def apply_round(cell: Column, round_idx: Column) -> Column:
            right = cell % self._width
            return (
                right * self._height
                + (_integer_divide(cell, self._width) + self._shift(round_idx, right))
                % self._height
            )

        return self._walk(
            number,
            lambda cell: aggregate(
                sequence(lit(1), lit(FEISTEL_STEPS)), cell, apply_round
            ),
        )

    def number_at(self, position: Column) -> Column:
        """Return the number at ``position``; the inverse of ``position_of``."""

        def invert_round(cell: Column, round_idx: Column) -> Column:
            right = _integer_divide(cell, self._height)
            return (
                pmod(cell - self._shift(round_idx, right), lit(self._height))
                * self._width
                + right
            )

        return self._walk(
            position,
            lambda cell: aggregate(
                sequence(lit(FEISTEL_STEPS), lit(1)), cell, invert_round
            ),
        )

    def _shift(self, round_idx: Column, half: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_idx, half), lit(self._height)
        )

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        """Apply ``permute`` until the result is in range (cycle walking).

        A walk never revisits an out-of-range cell, so the number of such cells bounds its length. There are at
        most sqrt(size) of them, and at most that many inputs need a walk, which keeps the total work linear.
        """
        walk_steps = sequence(lit(0), lit(self._height * self._width - self.size))

        def advance(cell: Column, _: Column) -> Column:
            return when(cell < self.size, cell).otherwise(permute(cell))

        return let(
            permute(start.cast("bigint")),
            lambda cell: when(cell < self.size, cell).otherwise(
                aggregate(walk_steps, cell, advance)
            ),
        )


def assign_shards(
    docs: DataFrame, shards: int = 16, seed: int = 0, tiebreak: str = "text"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Shard row counts differ by at most one. Rows are numbered by ``doc_id``, nulls first, and then by a
    hash of the ``tiebreak`` column, so the result does not depend on input order or partitioning.
    Rows that tie on both get consecutive numbers in arbitrary order. Every row gets a unique position, even
    if its text is null, and empty input gives empty output. ``docs`` is scanned several times.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    nested_df = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64(tiebreak).alias("tiebreak")
    )
    numbered_df = windows.over(
        nested_df, order=["doc_id"], tiebreak="tiebreak", number=windows.row_number()
    )
    rows_df = numbered_df.select(
        col("row").withField("row_number", col("number") - 1).alias("row")
    ).select("row.*")
    assignment = let(
        Permutation(docs.count(), seed).position_of(col("row_number")),
        lambda pos: struct(
            (pos % shards).cast("int").alias("shard"),
            _integer_divide(pos, shards).alias("slot"),
        ),
    )
    return with_struct_fields(rows_df, assignment)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new directory, with one file per ``shard=S/part=P`` partition.

    Slot ``s`` is row ``s % rows_per_file`` of part ``s // rows_per_file``, so no task has to write a whole shard.
    """
    parts_df = sharded_df.withColumn(
        "part", _integer_divide(col("slot"), rows_per_file)
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
