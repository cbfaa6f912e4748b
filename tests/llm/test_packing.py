import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auditloom.llm import packing, queries
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def id_bytes(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def group_by_sequence(chunks):
    """Group chunks by sequence in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return list(sequences.values())


def make_topic_text(doc_id, num_topics):
    """Generate a text that shares half its words with other documents in the same topic."""
    return f"{prose(doc_id % num_topics, 15)} {prose(1000 + doc_id, 15)}"


def test_packs_each_token_exactly_once_for_edge_case_and_long_texts(
    spark, tokenizer_file, id_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 20_000,
        prose(1, 50_000),
        *(prose(seed, 40) for seed in range(50)),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    chunks = packing.pack(
        docs, tokenizer_file, window=100, shard_bytes=100_000
    ).collect()
    reassembled = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (4 * chunk.start, 4 * chunk.length) == (
            len(reassembled[chunk.doc_id]),
            len(chunk.token_ids),
        )
        reassembled[chunk.doc_id] += chunk.token_ids
    assert reassembled == dict(enumerate(map(id_bytes, texts)))
    assert all(
        4 * chunk.doc_tokens == len(reassembled[chunk.doc_id]) for chunk in chunks
    )
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_by_sequence(chunks)
    ]
    assert (
        max(sequence_lengths) == 100
        and len(sequence_lengths) - sequence_lengths.count(100) <= 4
    )


def test_mixed_whitespace_and_scripts_match_reference_tokenizer(
    tokenizer_file, id_bytes
):
    tokenizer = packing._Tokenizer(tokenizer_file)

    @settings(max_examples=40, deadline=None, database=None)
    @given(
        st.lists(
            st.text("  \n\t\u00a0\u2003\x1c'stlaé語1!", max_size=12),
            min_size=30,
            max_size=40,
        )
    )
    def assert_matches_reference(texts):
        encoded = tokenizer.encode(pa.array(texts), 1)
        assert [ids.values.to_numpy().tobytes() for ids in encoded] == list(
            map(id_bytes, texts)
        )

    assert_matches_reference()


def test_packs_related_documents_together_regardless_of_partitioning(
    spark, tokenizer_file
):
    docs = documents(
        spark, [(doc_id, make_topic_text(doc_id, 30)) for doc_id in range(600)]
    )
    input_dfs = docs, docs.repartition(5)
    chunks, repartitioned_chunks = (
        packing.pack(df, tokenizer_file, 512, shard_bytes=70_000).collect()
        for df in input_dfs
    )
    adjacent_pairs = [
        pair for sequence in group_by_sequence(chunks) for pair in pairwise(sequence)
    ]
    assert (
        np.mean(
            [left.doc_id % 30 == right.doc_id % 30 for left, right in adjacent_pairs]
        )
        > 0.6
    )
    assert sorted(chunks) == sorted(repartitioned_chunks)


@pytest.mark.parametrize(
    "ids", [range(2_000), [7] * 2_000], ids=["copies", "repeated rows"]
)
def test_duplicate_texts_do_not_cause_shard_skew(spark, tokenizer_file, ids):
    docs = documents(spark, [(doc_id, prose(1, 40)) for doc_id in ids])
    chunks = (
        packing.pack(docs, tokenizer_file, shard_bytes=200_000)
        .filter("start = 0")
        .collect()
    )
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 600


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, tokenizer_file):
    chunks = packing.pack(
        documents(spark, [(None, None), (1, "same"), (1, "same")]), tokenizer_file
    ).collect()
    assert [(chunk.doc_id, chunk.length, chunk.offset) for chunk in chunks] == [
        (1, 2, 0),
        (1, 2, 2),
        (None, 1, 4),
    ]
    assert packing.pack(documents(spark, [(7, "")]), tokenizer_file).first()[:3] == (
        7,
        0,
        1,
    )
    assert packing.pack(documents(spark, []), tokenizer_file).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack(documents(spark, []), f"{tokenizer_dir}/word_bpe_49k.json")


def test_checksums_and_packing_efficiency_on_sample_documents(
    spark, sample_dir, id_bytes
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    encoded_by_doc = {doc["doc_id"]: id_bytes(doc["text"]) for doc in docs}
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            encoded_by_doc[chunk.doc_id][4 * chunk.start :][: 4 * chunk.length]
        )
    total_tokens = sum(map(len, encoded_by_doc.values())) // 4
    assert (
        sum(chunk.length for chunk in chunks)
        == total_tokens
        > 0.99 * 2048 * len(group_by_sequence(chunks))
    )


def test_corpus_statistics_aggregate_across_partitions(spark):
    texts = [f"common word{doc_id % 40}" for doc_id in range(400)] + [""]
    statistics = packing._compute_corpus_statistics(documents(spark, enumerate(texts)))
    assert (statistics.documents, statistics.text_bytes) == (401, sum(map(len, texts)))
    doc_frequencies = statistics.holders[: packing.NUM_COUNTERS]
    assert sorted(doc_frequencies[doc_frequencies > 0]) == [10] * 40 + [400]
    assert (
        statistics.holder_bytes[doc_frequencies.argmax()]
        == statistics.text_bytes + 400 * packing.ROW_OVERHEAD_BYTES
    )
