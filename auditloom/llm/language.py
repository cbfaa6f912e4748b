"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification".
A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest in-vocabulary n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, least, lit, sequence

from auditloom.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    reduce_lists,
    to_struct,
)
from auditloom.llm.batches import (
    CHUNK_BYTES,
    apply_kernel,
    sanitized_text,
    chunk_text_batches,
    with_struct_fields,
)
from auditloom.llm.words import (
    NOT_LETTERS,
    find_code_point_offsets,
    find_indices,
    normalize_texts,
    from_bytes,
    split_words,
    to_bytes,
)
from auditloom.storage import materialize, materialize_with_metrics

UNDETERMINED = "und"
WHOLE_WORD = 0

# Smoothing: a feature unseen in a language is assigned this fraction of `min_frequency`.
UNSEEN_SHARE = 0.25


class Frequencies(NamedTuple):
    """Sparse per-language log frequencies for features of one length, relative to an unseen feature."""

    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    backoff: dict[int, Frequencies]  # whole words, then n-grams by descending length


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, 2 * CHUNK_BYTES):
        words = split_words(normalize_texts(batch["text"]), NOT_LETTERS)
        languages = batch["lang"].dictionary_encode()
        lang_idx = languages.indices.to_numpy().astype(np.int64)[owners(words.bounds)]
        pairs, counts = np.unique(lang_idx << 32 | words.codes, return_counts=True)
        lang = languages.dictionary.take(pairs >> 32)
        word = words.distinct.take(pairs & 0xFFFFFFFF)
        yield pa.record_batch({"lang": lang, "feature": word, "count": counts})


def feature_frequencies(
    docs: DataFrame, max_ngram_length: int = 4, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Compute each `feature`'s relative `frequency` per `lang` and `gram_length` (0 for words) over labelled texts."""
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), sanitized_text(text).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, feature string, count long"
    )
    words = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )

    length = col("gram_length")
    padded = col("padded")
    ngrams = (
        words.select(
            "lang", "count", concat(lit(" "), "feature", lit(" ")).alias("padded")
        )
        .withColumn(
            "gram_length",
            explode(sequence(lit(1), least(lit(max_ngram_length), F.length(padded)))),
        )
        .withColumn("start", explode(sequence(lit(1), F.length(padded) - length + 1)))
        .groupBy("lang", length, padded.substr(col("start"), length).alias("feature"))
        .agg(F.sum("count").alias("count"))
        .filter(col("feature") != " ")
    )
    counts = materialize(ngrams).unionByName(
        words.withColumn("gram_length", lit(WHOLE_WORD))
    )
    totals = materialize(
        counts.groupBy("lang", length).agg(F.sum("count").alias("total"))
    )
    frequency = (col("count") / col("total")).alias("frequency")
    return counts.join(totals, ["lang", "gram_length"]).select(
        "lang", length, "feature", frequency
    )


def fit(
    docs: DataFrame,
    max_ngram_length: int = 4,
    min_frequency: float = 2e-6,
    max_entries: int = 10_000_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a model on all rows with a non-null `lang`. Rows are not deduplicated.

    Only features that reach `min_frequency` are kept, so there are at most 1 / `min_frequency` per language and length,
    regardless of corpus size. The model is sent to every task, so exceeding `max_entries` raises ValueError.
    """
    frequent = feature_frequencies(docs, max_ngram_length, text, lang).filter(
        col("frequency") >= min_frequency
    )
    frequent, metrics = materialize_with_metrics(frequent, entries=count("*"))
    if metrics["entries"] > max_entries:
        raise ValueError(
            f"The model would have {metrics['entries']} entries; raise min_frequency or max_entries"
        )
    entries = frequent.toArrow()
    languages = pc.unique(entries["lang"]).sort()

    def build_frequencies(length: int) -> Frequencies:
        subset = entries.filter(pc.field("gram_length") == length).sort_by("feature")
        features = subset["feature"].combine_chunks().dictionary_encode()
        log_ratios = np.log(
            subset["frequency"].to_numpy() / (UNSEEN_SHARE * min_frequency)
        )
        offsets = lengths_to_offsets(np.bincount(features.indices))
        return Frequencies(
            features.dictionary,
            offsets,
            find_indices(subset["lang"], languages),
            log_ratios,
        )

    lengths = [WHOLE_WORD, *range(max_ngram_length, 0, -1)]
    return LanguageModel(
        languages.to_pylist(), {length: build_frequencies(length) for length in lengths}
    )


def _extract_features(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features of the given length in `words`, and the index of each feature's source word."""
    if length == WHOLE_WORD:
        return words, np.arange(len(words))
    data, offsets = to_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    char_offsets = find_code_point_offsets(data)
    offsets = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    sizes = char_offsets[starts + length] - char_offsets[starts]
    return from_bytes(
        data[concat_ranges(char_offsets[starts], sizes)], lengths_to_offsets(sizes)
    ), owners(lengths_to_offsets(counts))


def _score_words(model: LanguageModel, words: pa.Array) -> np.ndarray:
    scores = np.zeros((len(model.languages), len(words)))
    unscored = np.arange(len(words))
    for length, table in model.backoff.items():
        features, word_idx = _extract_features(words.take(unscored), length)
        feature_idx = find_indices(features, table.features)
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        match_counts = np.bincount(word_idx, minlength=len(unscored))
        lang_counts = np.diff(table.bounds)[feature_idx]
        entry_idx = concat_ranges(table.bounds[feature_idx], lang_counts)
        word_idx = np.repeat(word_idx, lang_counts)
        flat_idx = (
            table.languages[entry_idx].astype(np.int64) * len(words)
            + unscored[word_idx]
        )
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            table.gains[entry_idx] / match_counts[word_idx],
        )
        unscored = unscored[match_counts == 0]
    return scores


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    if not model.languages:
        return to_struct(
            lang_pred=[UNDETERMINED] * len(texts), lang_score=np.zeros(len(texts))
        )
    words = split_words(normalize_texts(texts), NOT_LETTERS)
    word_scores = _score_words(model, words.distinct)
    sums = np.array(
        [
            reduce_lists(np.add, scores[words.codes], words.bounds)
            for scores in word_scores
        ]
    )
    # Words in a text are not independent, so divide their summed scores by the square root of the word count.
    odds = np.exp(
        (sums - sums.max(axis=0)) / np.sqrt(np.maximum(np.diff(words.bounds), 1))
    )
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    return to_struct(
        lang_pred=pc.if_else(
            has_letter,
            pa.array(model.languages).take(sums.argmax(axis=0)),
            UNDETERMINED,
        ),
        lang_score=pc.if_else(has_letter, 1 / odds.sum(axis=0), 0.0),
    )


def _prediction_column(model: LanguageModel, text: str) -> Column:
    # Limit the chunk size, since each chunk allocates one score per distinct word and language.
    max_bytes = min(2 * CHUNK_BYTES, 64 * CHUNK_BYTES // max(len(model.languages), 1))
    return apply_kernel(
        sanitized_text(text),
        lambda: partial(_identify_batch, model),
        "lang_pred string, lang_score double",
        max_bytes,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and the confidence `lang_score` from 0 to 1.

    The result is 'und' and 0 if the text is null or has no letters, or if the model is empty. Ties are broken by
    language in code point order. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. Existing columns are preserved unless they share a name with an added column.
    """
    return with_struct_fields(docs, _prediction_column(model, text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows whose `identify_language` score exceeds `min_score`, without adding columns."""
    return docs.filter(_prediction_column(model, text)["lang_score"] > min_score)
