import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from auditloom.llm import language, queries
from auditloom.llm.inputs import read_table
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

# Two synthetic languages with overlapping alphabets, plus null-text and null-label rows that training should ignore.
TRAINING_ROWS = [
    (prose(1, 400, "abcdé"), "one"),
    (prose(2, 400, "cdéfg"), "two"),
    (None, "two"),
    ("zzz", None),
]


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, text=pa.string(), lang=pa.string())
    )


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(create_labelled_df(spark, TRAINING_ROWS))


def plain_identify(text):
    def extract_features(word, n):
        ngrams = [f" {word} "[start : start + n] for start in range(len(word) + 3 - n)]
        return [ngram for ngram in ngrams if ngram != " "] if n else [word]

    scores = Counter(one=0, two=0)
    for word in text.split():
        for n in 0, 4, 3, 2, 1:
            counts_by_lang = {
                lang: Counter(f for w in corpus.split() for f in extract_features(w, n))
                for corpus, lang in TRAINING_ROWS[:2]
            }
            if known_features := [
                f
                for f in extract_features(word, n)
                if any(f in counts for counts in counts_by_lang.values())
            ]:
                for lang, counts in counts_by_lang.items():
                    scores[lang] += sum(
                        math.log(counts[f] / counts.total() or 5e-7)
                        for f in known_features
                    ) / len(known_features)
                break
    (best_lang, best_score), (_, second_score) = scores.most_common()
    return best_lang, pytest.approx(
        1 / (1 + math.exp((second_score - best_score) / math.sqrt(len(text.split()))))
    )


def test_word_and_ngram_backoff_scores_match_reference(spark, model):
    texts = [
        TRAINING_ROWS[0][0][:30],
        "qqaqq",
        "xyz",
        *(prose(seed, 3, "abcdéfgq") for seed in range(10, 30)),
    ]
    rows = collect_sorted_by_id(
        language.identify_language(documents(spark, enumerate(texts)), model)
    )
    assert [(row["lang_pred"], row["lang_score"]) for row in rows] == list(
        map(plain_identify, texts)
    )


def test_handles_non_alphabetic_texts_ties_and_duplicate_rows(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! 😀 \u0301"),
        (3, "日本語"),
        (4, "«FÉG», GÉF!"),
        (4, "«FÉG», GÉF!"),
        (None, "ab"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = collect_sorted_by_id(language.identify_language(docs, model))
    assert [row["lang_pred"] for row in predictions] == [
        "und",
        "und",
        "und",
        "one",
        "two",
        "two",
        "one",
    ]
    assert [row["lang_score"] for row in predictions[:4]] == [0, 0, 0, 0.5]
    assert (
        collect_sorted_by_id(language.filter_by_language_score(docs, model))
        == collect_sorted_by_id(docs)[4:]
    )


def test_long_text_is_scored_without_truncation(spark, model):
    text = " ".join(
        [prose(3, 100_000, "abcdé"), "c" * 100_000, prose(4, 300_000, "cdéfg")]
    )
    assert (
        language.identify_language(documents(spark, [(1, text)]), model)
        .select("lang_pred")
        .first()[0]
        == "two"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert language.identify_language(documents(spark, []), model).collect() == []
    empty_model = language.fit(create_labelled_df(spark, []))
    assert language.identify_language(
        documents(spark, [(1, "word")]), empty_model
    ).first()[2:] == ("und", 0)


def test_fit_rejects_model_exceeding_max_entries(spark):
    with pytest.raises(ValueError, match="min_frequency"):
        language.fit(create_labelled_df(spark, TRAINING_ROWS), max_entries=100)


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()
    assert count > 250 and accuracy > 0.98
