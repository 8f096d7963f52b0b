import os

import duckdb
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.support import documents, edge_case_rows, with_conflicting_columns
from tillworks.llm import queries
from tillworks.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of rank files")
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture
def defined():
    """Return a function that runs a job's reference SQL on a corpus directory in DuckDB and returns the rows."""

    def run_reference_query(name, corpus_dir):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
            )
            return pa.table(
                connection.sql(queries.load_reference_query(name))
            ).to_pylist()

    return run_reference_query
