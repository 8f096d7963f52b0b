"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.sources.scratch import materialize

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "th er on an re he in ed".split(),
    "bb": "sch ung ei keit zu ver ü pf".split(),
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key _key removal row copy class digest size pool draw label count host cohort number tiebreak position Score "
    "predicted kept n_words clean_text matches contaminated token_ids decoded n_tokens shard slot row_number lang_pred"
).split()


def generate_text(seed, num_words=60, lang="aa"):
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(rows):
    """Build an Arrow documents table from texts or partial row dicts. Default ids start at 1."""
    partial_rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    defaults = (
        {"doc_id": doc_id, "lang": "aa", "source": "site"}
        for doc_id in range(1, len(partial_rows) + 1)
    )
    full_rows = [
        default | {"n_chars": len(row["text"] or "")} | row
        for default, row in zip(defaults, partial_rows)
    ]
    return pa.Table.from_pylist(full_rows, DOCUMENTS_SCHEMA)


def documents(spark, rows):
    return materialize(spark.createDataFrame(table(rows)).coalesce(2))


def edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and an id with two texts."""
    duplicate_row = {"doc_id": 50, "text": generate_text("repeated")}
    return [
        None,
        "",
        " \t\n\n",
        "1234 ?!",
        "🙂 naïve\x00 日本語 İ",
        generate_text("long", 80_000),
        "x" * 30_000,
        {"text": generate_text("no id"), "doc_id": None},
        {"text": generate_text("bare"), "lang": None, "source": None, "n_chars": None},
        dict.fromkeys(DOCUMENTS_SCHEMA.names),
        duplicate_row,
        duplicate_row,
        {"doc_id": 50, "text": generate_text("namesake", lang="bb"), "lang": "bb"},
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map('a', 1) AS `odd.name`",
    )


def write_corpus(corpus_dir, rows, benchmark=()):
    benchmark_columns = {
        "item_id": pa.array(range(len(benchmark)), pa.int64()),
        "text": pa.array(benchmark, pa.string()),
    }
    pq.write_table(table(rows), corpus_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark_columns), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def read(corpus_dir, table_name):
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()
