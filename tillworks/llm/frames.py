"""DataFrame helpers that the operators share: reading texts, adding results and running bounded numpy work."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import chunk_slices

# A pool that repeated rows have swollen is worked off in loads of at most this size.
MAX_LOAD_BYTES = 24 << 20
# A Bloom filter has at most this many words of 64 bits, however many keys go into it.
BLOOM_FILTER_WORDS = 1 << 20


def sanitize_text(name: str = "text") -> Column:
    """A text column with nulls as empty texts and broken UTF-8 sequences replaced."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def fingerprint(value: Column) -> Column:
    """Sixteen bytes that identify a string or binary value."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a helper column that no column of the rows has."""
    while name in map(str.lower, rows.columns):
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any of the same names.

    Unlike a projection, a generator is not copied into later filters, so the struct is computed once.
    """
    fields = inline(array(struct))
    added = set(rows.select(fields).columns)
    kept = (
        col(f"`{name.replace('`', '``')}`")
        for name in rows.columns
        if name.lower() not in added
    )
    return rows.select(*kept, fields)


def bloom_prefilter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among the keys, and some others: a Bloom filter that spares a join most of its shuffle.

    Its size is fixed, so with very many keys it lets more and more of the other rows through.
    """
    word = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    bit = expr(f"shiftleft(1L, pmod(hash({key}), 64))")
    words = keys.groupBy(word.alias("filter_word")).agg(
        bit_or(bit).alias("filter_bits")
    )
    is_set = (word == col("filter_word")) & (col("filter_bits").bitwiseAND(bit) != 0)
    return rows.join(broadcast(words), is_set, "left_semi")


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=schema)


def with_computed_columns(
    rows: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], ddl: str
) -> DataFrame:
    """Add the columns ``ddl``, which ``compute`` gives for each chunk of one column. No other goes to Python."""
    fields = StructType.fromDDL(ddl)
    schema = to_arrow_schema(fields)

    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunk_slices(values):
                yield _to_record_batch(compute(values[chunk]), schema).to_struct_array()

    return with_struct_fields(rows, arrow_udf(computed, fields)(source))


def map_chunks(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    ddl: str,
) -> DataFrame:
    """Give each task's rows to ``work`` in chunks of bounded ``text``. It yields the columns ``ddl``, in any number."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            yield _to_record_batch(columns, schema)

    mapped.__name__ = work.__name__
    return rows.mapInArrow(mapped, ddl)


def map_pools(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, int], Sequence],
    ddl: str,
) -> DataFrame:
    """Bring the rows of each pool together and call ``work(rows, load)``, which returns the columns ``ddl``.

    Callers deal rows to pools by a hash, so that a pool is normally a single load, number 0. No hash can
    part identical rows, though, and however many there are, no call gets much more than ``MAX_LOAD_BYTES``.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            if sum(earlier.nbytes for earlier in held) >= MAX_LOAD_BYTES:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch)
        yield pa.Table.from_batches(held)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, load in enumerate(loads(batches)):
            yield _to_record_batch(work(load, number), schema)

    mapped.__name__ = work.__name__
    return rows.groupBy(*keys).applyInArrow(mapped, ddl)


def sample_texts(
    docs: DataFrame, labels: DataFrame, order: Column, limit: int
) -> DataFrame:
    """The ``label`` and whole ``text`` of the documents whose labels come first in ``order``, for fitting a model.

    Only the ``limit`` chosen labels are broadcast, so the texts are not shuffled.
    """
    chosen = (
        labels.orderBy(order, "doc_id", "label").limit(limit).select("doc_id", "label")
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(chosen), "doc_id")
        .withColumn("text", sanitize_text())
    )
