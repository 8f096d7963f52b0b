"""Insert helpers: ID generation, schema conformance, deduplication and foreign key checks."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, struct

from tillworks.operators import windows
from tillworks.session import hint_shuffle_join
from tillworks.sources.schema import LOAD_TIME, Field, Table
from tillworks.sources.scratch import materialize, materialize_with_count

Tables = Mapping[str, DataFrame]

# Maximum number of ID ranges used to prune a lookup in a large table.
LOOKUP_RANGES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_table_rows(tables: Tables, name_column: str) -> DataFrame:
    """Return one row per table with its name in ``name_column`` and its ``row_count``."""
    return union_all(
        df.agg(lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def assign_ids(
    df: DataFrame, id_column: str, in_order_of: str, after: int = 0
) -> DataFrame:
    """Add consecutive IDs starting at ``after + 1``, ordered by the unique ID column ``in_order_of``."""
    numbered = windows.over(
        materialize(df), tiebreak=in_order_of, **{id_column: windows.row_number()}
    )
    return numbered.withColumn(id_column, col(id_column) + after)


def conform_to_schema(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Select exactly the table's columns and cast them to their declared types.

    A column missing from ``df`` is filled with its default, or with null if it is optional and has
    none. Nulls in existing columns are preserved.
    """

    def resolve_column(field: Field) -> Column:
        if field.name in df.columns:
            return col(field.name)
        default = load_time if field.default == LOAD_TIME else field.default
        if default is None and field.required:
            raise ValueError(
                f"No value for the required column {table.name}.{field.name}"
            )
        return lit(default)

    return df.select(
        *(
            resolve_column(field).cast(field.type).alias(field.name)
            for field in table.fields
        )
    )


def exclude_existing_keys(
    df: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``target``."""
    return df.join(target.select(*key), list(key), "left_anti").select(*df.columns)


def prune_to_batch_id_ranges(
    history: DataFrame, batch: DataFrame, id_column: str
) -> DataFrame:
    """Filter a large stored table to the ID ranges covered by a batch.

    The range predicates are pushed down to the scan, which skips other data using Parquet statistics.
    An old outlier ID gets its own range instead of forcing a scan of every ID after it.
    """
    if not history.inputFiles():
        return history
    ids = col(id_column)
    bounds = (F.min(id_column), F.max(id_column))
    min_id, max_id = batch.agg(*bounds).first()
    if min_id is None:
        return history.limit(0)
    bucket = floor(
        (ids.cast("double") - float(min_id))
        / float((max_id - min_id) // LOOKUP_RANGES + 1)
    )
    id_ranges = batch.filter(ids.isNotNull()).groupBy(bucket).agg(*bounds).collect()
    return history.filter(
        reduce(
            or_, (ids.between(lower, upper) for _, lower, upper in sorted(id_ranges))
        )
    )


def unseen(batch: DataFrame, ledger: DataFrame, id_column: str) -> DataFrame:
    """Return the batch rows whose IDs are not yet recorded in ``ledger``."""
    return exclude_existing_keys(
        batch,
        hint_shuffle_join(prune_to_batch_id_ranges(ledger, batch, id_column)),
        [id_column],
    )


def get_unseen_or_none(
    batch: DataFrame, ledger: DataFrame, id_column: str
) -> DataFrame | None:
    """Return the ``unseen`` rows, or None if the ledger is file-backed and no rows remain.

    With a file-backed ledger, the result is materialized so that the lookup runs only once.
    """
    pending = unseen(batch, ledger, id_column)
    if not ledger.inputFiles():
        return pending
    pending, count = materialize_with_count(pending)
    return pending if count else None


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Keep the row with the lowest ``order_column`` per key. Partial aggregation reduces rows before the shuffle."""
    value_columns = [name for name in df.columns if name not in (*key, order_column)]
    first_rows = df.groupBy(*key).agg(
        F.min(struct(order_column, *value_columns)).alias("_first")
    )
    return first_rows.select(*key, "_first.*").select(*df.columns)


def get_insertable_rows(
    df: DataFrame, target: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Return the row with the lowest ``order_column`` for each key not in ``target`` (insert-or-ignore)."""
    return exclude_existing_keys(deduplicate_by_key(df, key, order_column), target, key)


def flag_known_ids(
    df: DataFrame, id_column: str, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where ``id_column`` is in ``ids``, which must be one column of distinct values."""
    known_ids = ids.toDF(id_column).withColumn(flag_column, lit(True))
    return df.join(known_ids, id_column, "left").select(
        *df.columns, isnotnull(flag_column).alias(flag_column)
    )
