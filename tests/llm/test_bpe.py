import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from auditloom.llm import bpe, queries
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return Path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return bpe.read_ranks(rank_file)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = rank_file.read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    dna_sequence = "".join(random.Random(1).choices("acgt", k=4_000))
    long_words = [
        " " + "a" * 50_001,
        "ha" * 9_001,
        "=" * 5_003,
        " " * 3_000 + "x",
        dna_sequence,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        prose(1, 2_000).replace(" ", ""),
        prose(2, 60_000),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    rows = collect_sorted_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert [
        row["token_ids"] == library(text or "") for row, text in zip(rows, texts)
    ] == [True] * len(texts)
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert (
        {row["position"] for row in rows}
        == {row["dotted.name"] for row in rows}
        == {"mine"}
    )


def test_mixed_whitespace_and_scripts_match_tiktoken(vocabulary, library):
    codec = bpe._Codec(vocabulary)

    @settings(max_examples=60, deadline=None, database=None)
    @given(
        st.lists(
            st.text("  \n\t\u00a0\u2003\u3000\x1c'stlaé語1²!😀", max_size=30),
            min_size=1,
            max_size=20,
        )
    )
    def assert_matches_tiktoken(texts):
        assert codec.encode(pa.array(texts)).to_pylist() == list(map(library, texts))

    assert_matches_tiktoken()


def test_round_trip_handles_nulls_duplicates_and_invalid_utf8(spark, vocabulary):
    docs = documents(spark, [(None, "a"), (1, "b"), (1, "b")]).withColumn(
        "text", expr("text || string(X'FF')")
    )
    decoded = [
        row["decoded"].decode()
        for row in collect_sorted_by_id(bpe.round_trip(docs, vocabulary).drop("text"))
    ]
    assert decoded == ["b\ufffd", "b\ufffd", "a\ufffd"]
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []
    assert bpe.round_trip(documents(spark, [(1, None)]), vocabulary).first()[2:] == (
        [],
        b"",
    )


def test_decode_skips_null_and_out_of_range_token_ids(spark, vocabulary, library):
    rows = [(0, None), (1, []), (2, [None, *library("kept"), -1, 2**40])]
    token_ids_df = table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int64()))
    assert [
        row["decoded"]
        for row in collect_sorted_by_id(bpe.decode(token_ids_df, vocabulary))
    ] == [b"", b"", b"kept"]


def test_round_trip_digests_match_reference_on_sample_documents(
    spark, sample_dir, library
):
    def build_expected_row(doc):
        token_ids = library(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        )
        return doc["doc_id"], len(token_ids), *digests

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert sorted(
        map(tuple, queries.token_round_trip(spark, sample_dir).collect())
    ) == sorted(map(build_expected_row, docs))
