import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm import crf, queries, toxicity
from auditloom.llm.inputs import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

# Synthetic placeholders for real insults.
INSULTS = ["zorblat", "quéxnard", "vlimp"]
NON_TOXIC_WORDS = prose(0, 300).split()


def make_text_with_insults(seed, num_insults, num_clean_words=60):
    rng = random.Random(seed)
    words = rng.choices(NON_TOXIC_WORDS, k=num_clean_words) + rng.choices(
        INSULTS, k=num_insults
    )
    return " ".join(rng.sample(words, len(words)))


def fitted(spark, rows):
    rows = [
        (None, "vlimp", 0),
        *((doc_id, *row) for doc_id, row in enumerate(rows)),
    ] * bool(rows)
    labelled_df = with_conflicting_columns(
        table(
            spark,
            rows + rows[:9],
            doc_id=pa.int64(),
            text=pa.string(),
            toxic=pa.int32(),
        )
    )
    return toxicity.fit(labelled_df, labelled_df)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_text_with_insults(seed, 3 * (seed % 5 == 0)), int(seed % 5 == 0))
        for seed in range(300)
    ]
    near_duplicates = [(f"{prose(9, 80)} zorblat vlimp {i}", 1) for i in range(100)]
    return fitted(
        spark,
        [*rows, *near_duplicates, (None, 0), ("", 1), ("vlimp", None), ("vlimp", 7)],
    )


@pytest.mark.parametrize("coupling", [-6, 0, 2.5, 30])
def test_forward_backward_matches_brute_force(coupling):
    offsets = np.cumsum([0, 1, 7, 2, 9, 1, 5])
    potentials = np.random.default_rng(1).normal(-2, 6, offsets[-1])
    posterior = crf.forward_backward(
        potentials, np.isin(np.arange(offsets[-1]), offsets), coupling
    )
    for start, stop in pairwise(offsets):
        tags = np.array(list(product([0, 1], repeat=stop - start)))
        tagged_pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ potentials[start:stop] + coupling * tagged_pairs.sum(axis=1)
        )
        assert posterior.tagged[start:stop] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert posterior.continued[start:stop] == pytest.approx(
            [0, *(weights @ tagged_pairs / weights.sum())]
        )
        assert posterior.log_partition[start:stop].sum() == pytest.approx(
            np.log(weights.sum())
        )


def test_tagger_learns_context_dependent_spans_from_word_labels(spark):
    def make_tagged_sentence(seed, phrase, tag):
        words = make_text_with_insults(seed, 0, 6).split()
        return [*words[:3], *phrase.split(), *words[3:]], [False] * 3 + [tag] * 2 + [
            False
        ] * 3

    phrases = [("Dim Bulb", True), ("dim light", False), ("new bulb", False)]
    rows = [make_tagged_sentence(seed, *phrases[seed % 3]) for seed in range(150)]
    rows += [(None, [True]), (["a"], []), ([None], [True]), (["a"], [None]), ([], [])]
    tagger = toxicity.fit_tagger(
        table(spark, rows, words=pa.list_(pa.string()), tags=pa.list_(pa.bool_()))
    )
    text = "😀 İé: a dim light, a new bulb, and you DIM  bulb there"
    [span] = toxicity.score(documents(spark, [(1, text)]), tagger).first().toxic_spans
    assert text[span.start : span.stop] == "DIM  bulb"


def test_model_learns_toxic_spans_from_document_labels(spark, model):
    texts = [
        make_text_with_insults(1000, 3),
        make_text_with_insults(1001, 0),
        prose(9, 80),
        "Vlimp",
        "QUÉXNARD",
    ]
    rows = collect_sorted_by_id(
        toxicity.score(documents(spark, enumerate(texts)).orderBy("doc_id"), model)
    )
    assert [row["toxicity"] >= 0.5 for row in rows[:3]] == [True, False, False]
    for row, text in zip(rows, texts):
        flagged_words = " ".join(
            text[span["start"] : span["stop"]] for span in row["toxic_spans"]
        ).split()
        assert flagged_words == [
            word for word in text.split() if word.lower() in INSULTS
        ]


def test_long_text_is_tagged_without_truncation(spark, model):
    text = f"{make_text_with_insults(1, 0, 500_000)} zorblat {NON_TOXIC_WORDS[0]}"
    [span] = (
        toxicity.score(documents(spark, [(1, text)]), model)
        .select("toxic_spans")
        .first()[0]
    )
    assert text[span.start : span.stop] == "zorblat"


def test_non_toxic_edge_case_rows_pass_through_unchanged(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (1, "")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (99, make_text_with_insults(5, 4))])
    )
    assert collect_sorted_by_id(
        toxicity.filter_non_toxic(docs, model)
    ) == collect_sorted_by_id(with_conflicting_columns(documents(spark, clean_rows)))
    assert all(
        0 < row["toxicity"] <= 1
        for row in collect_sorted_by_id(toxicity.score(docs, model))
    )
    assert (
        toxicity.score(documents(spark, [(1, None)]), model).first().toxic_spans == []
    )
    assert toxicity.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("only clean words", 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    docs = documents(spark, [(1, "zorblat vlimp")])
    assert toxicity.filter_non_toxic(docs, fitted(spark, rows)).count() == 1


def test_held_out_accuracy_on_sample_documents(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    positive_rates_df = (
        scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(positive_rates_df.collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
