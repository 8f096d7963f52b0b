from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read
from tests.support import physical_plan, rows
from tillworks.llm import bpe, queries
from tillworks.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.mark.parametrize("size", [1, 2, 3, 100, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


def test_whole_token_lookup_finds_all_tokens_and_rejects_unknown_ones(
    encoder, vocabulary
):
    assert encoder.whole_ids(vocabulary.tokens).tolist() == list(range(len(vocabulary)))
    assert encoder.whole_ids(pa.array([b" notaword", b"\xff\xfe\xfd"])).tolist() == [
        -1,
        -1,
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text("aaet'sdlS 01\n\t\r\x0b\x1c\x85  .=é́Ж日²🙂\x00", max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(
    encoder, vocabulary, tiktoken_ids, texts
):
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(tiktoken_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_sample_digests_match_tiktoken(spark, sample_dir, tiktoken_ids):
    def compute_expected_digests(row):
        ids = tiktoken_ids(row["text"] or "")
        hashes = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"] or "")
        )
        return row["doc_id"], len(ids), *hashes

    result = queries.token_digests(spark, sample_dir)
    assert (
        "Exchange" not in physical_plan(result)
        and physical_plan(result).count("ArrowEvalPython") == 2
    )
    assert sorted(rows(result)) == sorted(
        map(compute_expected_digests, read(sample_dir, "documents"))
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary, tiktoken_ids):
    actual = rows(
        bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary),
        "text",
        "token_ids",
        "decoded",
        "key",
    )
    assert len(actual) == odd_docs.count()
    for text, ids, decoded, extra in actual:
        assert (ids, decoded, extra) == (
            tiktoken_ids(text or ""),
            (text or "").encode(),
            "extra",
        )
    assert bpe.encode(no_docs, vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [0, None], [0], [len(vocabulary)], [-1], []]
    decoded_df = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>"),
        vocabulary,
    )
    assert rows(decoded_df, "decoded") == [
        (None,),
        (None,),
        (b"!",),
        (None,),
        (None,),
        (b"",),
    ]
