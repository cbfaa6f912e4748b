import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from auditloom.llm import near_duplicates, queries, set_sketch
from auditloom.llm.arrays import lengths_to_offsets, splitmix64
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def compute_expected_groups(rows, shingle_size, threshold_pct):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles_by_doc = {doc_id: extract_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        overlap = len(left & right) if 2 * len(left) > len(right) > len(left) / 2 else 0
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            and right_id not in groups[left_id]
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def edited(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = rng.choice(["this", "that"])
    return " ".join(words)


def sketches(*sets):
    return set_sketch.sketch(
        splitmix64(np.concatenate(sets)), lengths_to_offsets(list(map(len, sets))), 2048
    )


@pytest.mark.parametrize("size", [4, 400, 40_000])
def test_sketches_merge_and_estimate_jaccard_similarity(size):
    left_set = np.arange(size)
    right_set = np.arange(size // 4, size + size // 4)
    left_sketch, right_sketch, union_sketch = sketches(
        left_set, right_set, np.union1d(left_set, right_set)
    )
    assert (set_sketch.merge(left_sketch, right_sketch) == union_sketch).all()
    assert np.mean(left_sketch == right_sketch) == pytest.approx(0.61, abs=0.04)
    for threshold, expect_candidate in (0.6, True), (0.8, False):
        estimate, is_candidate = set_sketch.estimate_jaccard(
            left_sketch, size, right_sketch[None], np.array([size]), threshold
        )
        assert (estimate[0], is_candidate[0]) == (
            pytest.approx(0.6, abs=0.051),
            expect_candidate,
        )


def test_clusters_pairs_at_threshold_but_not_below(spark):
    def make_truncated_pair(seed, num_words, num_dropped):
        words = prose(seed, num_words).split()
        return [" ".join(words), " ".join(words[:-num_dropped])]

    texts = [
        text
        for seed in range(150)
        for text in make_truncated_pair(seed, 102, 15 + seed % 2)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "X",
                "two words",
                "TWO\x0bwords",
                "two words more",
                "É",
                "é",
            ]
        )
    )
    expected = compute_expected_groups(rows, 3, 85)
    assert sum(not is_canonical for *_, is_canonical in expected) == 78
    assert_same_rows(
        near_duplicates.cluster(
            with_conflicting_columns(documents(spark, rows)), 3, 0.85
        ),
        expected,
    )


def test_handles_large_clusters_chains_and_shared_passages_with_small_blocks(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    dense_cluster = [edited(prose(1, 100), 1 + seed % 3, seed) for seed in range(200)]
    sparse_cluster = [edited(prose(2, 100), 2, seed) for seed in range(100)]
    transitive_chain = [
        " ".join(prose(3, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    shared_prefix_texts = [
        f"{prose(4, 80)} {prose(100 + seed, 20)}" for seed in range(60)
    ]
    texts = [
        *dense_cluster,
        *sparse_cluster,
        *transitive_chain,
        *shared_prefix_texts,
        *[prose(5, 30)] * 200,
    ]
    rows = list(enumerate(random.Random(1).sample(texts, len(texts))))
    assert_same_rows(
        near_duplicates.cluster(documents(spark, rows), 3, 0.85, block_nodes=8),
        compute_expected_groups(rows, 3, 85),
    )


def test_deduplicate_handles_long_texts_null_ids_and_duplicate_ids(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, long_text),
        (2, edited(long_text, 2_000, 1)),
        (3, long_text[: len(long_text) // 2] + prose(2, 100_000)),
    ]
    rows += [
        (4, "again"),
        (4, "again"),
        (5, "AGAIN"),
        (6, "one text"),
        (6, "another"),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "again"), (None, "again")])
    )
    deduplicated_df = near_duplicates.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "node"),
        [(doc_id, "mine") for doc_id in (1, 3, 4, 6, 7, 8, None, None)],
    )


def test_handles_empty_input(spark):
    assert near_duplicates.cluster(documents(spark, [])).collect() == []


def test_groups_match_reference_on_sample_documents(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = compute_expected_groups(zip(docs["doc_id"], docs["text"]), 3, 85)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
