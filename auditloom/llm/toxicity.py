"""Detect toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals.

`fit_tagger` trains on word-level labels. When only document-level labels are available, `fit` first derives
weak word labels: in a toxic document, it tags the words whose surface form or stem is associated with
toxicity about as strongly as the document's strongest cue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    isnull,
    least,
    lit,
    log,
    lower,
    transform,
)

from auditloom.llm import crf
from auditloom.llm.arrays import (
    from_lists,
    splitmix64,
    owners,
    reduce_lists,
    to_lists,
    to_struct,
)
from auditloom.llm.batches import (
    apply_kernel,
    sanitized_text,
    chunk_text_batches,
    with_struct_fields,
)
from auditloom.llm.fitting import bounded_sample, fit_logistic, sigmoid
from auditloom.llm.words import (
    NOT_LETTERS_OR_DIGITS,
    Words,
    find_code_point_offsets,
    normalize_texts,
    split_words,
    to_bytes,
)
from auditloom.storage import materialize, materialize_with_metrics

WORDS_PER_CHAIN = 16
_CUE_STAT_COLUMNS = ("toxic", "clean", "before", "after")

# A word is tagged toxic if its strongest cue exceeds this fraction of the document's maximum cue strength.
ATTRIBUTION_RATIO = 1 / 3

# Prior weights for the intercept, expected toxic word count, toxic word density and maximum marginal.
SCORE_PRIOR = np.array([-4.0, 1.0, 3.0, 2.0])


class ToxicityModel(NamedTuple):
    tagger: crf.Tagger
    score_weights: np.ndarray = SCORE_PRIOR


def _tokenize(texts: pa.Array) -> Words:
    return split_words(normalize_texts(texts), NOT_LETTERS_OR_DIGITS)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each cue's occurrences in toxic and clean texts, with 64-bit bitmaps of its preceding and following bigrams."""
    for batch in chunk_text_batches(batches):
        words = _tokenize(batch["text"])
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()),
            np.uint64,
        )
        hashes, doc_idx = hashes[words.codes], owners(words.bounds)
        shifted = {
            shift: np.roll(hashes, shift) * (np.roll(doc_idx, shift) == doc_idx)
            for shift in (2, 1, -1, -2)
        }
        left_context, right_context = (
            splitmix64(
                splitmix64(splitmix64(hashes) + shifted[side]) + shifted[2 * side]
            )
            for side in (1, -1)
        )
        # Deduplicate occurrences by context within each text, so verbatim repeats count once.
        _, unique_idx = np.unique(
            splitmix64(left_context + splitmix64(doc_idx)) + right_context,
            return_index=True,
        )
        codes = words.codes[unique_idx]
        is_toxic = batch["label"].to_numpy()[doc_idx[unique_idx]] == 1
        word_stats = dict(
            zip(
                _CUE_STAT_COLUMNS,
                np.zeros((len(_CUE_STAT_COLUMNS), len(words.distinct)), np.int64),
            )
        )
        np.add.at(word_stats["toxic"], codes[is_toxic], 1)
        np.add.at(word_stats["clean"], codes[~is_toxic], 1)
        for side, context in ("before", left_context), ("after", right_context):
            np.bitwise_or.at(
                word_stats[side],
                codes,
                1 << (context[unique_idx] % 64).astype(np.int64),
            )
        cue_stats = {
            name: np.tile(values, 1 + len(crf.STEM_LENGTHS))
            for name, values in word_stats.items()
        }
        yield pa.record_batch(
            {"cue": crf.extract_features(words.distinct), **cue_stats}
        ).drop_null()


def _select_significant_cues(labelled_df: DataFrame, max_cues: int) -> pa.Table:
    """Return the statistically significant cues, with the log-likelihood ratio of their toxic rate as `strength`.

    Only occurrences in distinct contexts count, so duplicates of one toxic text do not make all its words significant.
    """
    counts_df = labelled_df.mapInArrow(
        _count_cues,
        ", ".join(["cue string", *(f"{name} long" for name in _CUE_STAT_COLUMNS)]),
    )
    num_contexts = least(
        *(bit_count(bit_or(side)) for side in ("before", "after"))
    ).alias("uses")
    totals_df = counts_df.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), num_contexts
    )
    totals_df, metrics = materialize_with_metrics(
        totals_df, toxic=F.sum("toxic"), clean=F.sum("clean"), cues=count("*")
    )
    base_rate = ((metrics["toxic"] or 0) + 1) / (
        (metrics["toxic"] or 0) + (metrics["clean"] or 0) + 2
    )
    toxic_rate = col("toxic") / (col("toxic") + col("clean"))
    divergence = toxic_rate * log(toxic_rate / base_rate) + coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    cues_df = totals_df.filter(toxic_rate > max(base_rate, 0.5)).select(
        "cue", (col("uses") * divergence).alias("strength")
    )
    cues_df = cues_df.filter(col("strength") > math.log(metrics["cues"] + 1))
    return cues_df.orderBy(desc("strength"), "cue").limit(max_cues).toArrow()


def _attribute_toxicity(
    cues: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cue_strengths = np.append(cues["strength"].to_numpy(), 0)
    for batch in chunk_text_batches(batches):
        words = _tokenize(batch["text"])
        doc_idx = owners(words.bounds)
        word_strengths = cue_strengths[
            crf.lookup_feature_indices(words.distinct, cues["cue"].combine_chunks())
        ].max(axis=0)[words.codes]
        max_strengths = reduce_lists(np.maximum, word_strengths, words.bounds)
        tags = (word_strengths > ATTRIBUTION_RATIO * max_strengths[doc_idx]) & (
            batch["label"].to_numpy()[doc_idx] == 1
        )
        positions = np.arange(len(doc_idx)) - words.bounds[doc_idx]
        chain_offsets = np.append(
            np.flatnonzero(positions % WORDS_PER_CHAIN == 0), len(doc_idx)
        )
        yield pa.record_batch(
            {
                "words": to_lists(words.distinct.take(words.codes), chain_offsets),
                "tags": to_lists(tags, chain_offsets),
                "notable": reduce_lists(np.maximum, word_strengths, chain_offsets) > 0,
            }
        )


def _stratified_sample(df: DataFrame, class_col: str, max_per_class: int) -> DataFrame:
    """Sample up to `max_per_class` rows from each of classes 0 and 1, with `importance` weights that restore the class ratio."""
    counts = dict(df.groupBy(class_col).count().collect())
    downsample_factors = [
        max(counts.get(label, 0) / max_per_class, 1) for label in (0, 1)
    ]
    negatives_df, positives_df = (
        bounded_sample(
            df.filter(col(class_col) == label), max_per_class, counts.get(label, 0)
        ).withColumn(
            "importance", lit(downsample_factors[label] / min(downsample_factors))
        )
        for label in (0, 1)
    )
    return negatives_df.union(positives_df)


def _fit_crf(chains_df: DataFrame, max_chains: int) -> crf.Tagger:
    sample = _stratified_sample(
        chains_df.withColumn("notable", col("notable").cast("int")),
        "notable",
        max_chains // 2,
    )
    sample = sample.toArrow()
    words, offsets = from_lists(sample["words"])
    words = words.dictionary_encode()
    tags = from_lists(sample["tags"])[0].cast(pa.float64()).to_numpy()
    sampled_chains = crf.Chains(words.dictionary, words.indices.to_numpy(), offsets)
    return crf.fit(sampled_chains, tags, sample["importance"].to_numpy())


def fit_tagger(sentences_df: DataFrame, max_sentences: int = 24_000) -> ToxicityModel:
    """Train on a sample of at most `max_sentences` rows of `words` and their boolean `tags`.

    Rows that contain nulls or do not have exactly one tag per word are ignored.
    """
    chains_df = sentences_df.filter(
        (array_size("words") == array_size("tags")) & ~exists("words", isnull)
    )
    chains_df = chains_df.filter(~exists("tags", isnull)).select(
        transform("words", lower).alias("words"),
        "tags",
        array_contains("tags", True).alias("notable"),
    )
    return ToxicityModel(_fit_crf(chains_df, max_sentences))


def _compute_score_features(
    tagger: crf.Tagger, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal probability and each text's scoring features."""
    marginals = crf.marginals(
        tagger, crf.Chains(words.distinct, words.codes, words.bounds)
    )
    expected_count, max_marginal = (
        reduce_lists(ufunc, marginals, words.bounds) for ufunc in (np.add, np.maximum)
    )
    density = 100 * expected_count / (np.diff(words.bounds) + 100)
    return marginals, np.column_stack(
        [
            np.ones(len(max_marginal)),
            np.log1p(expected_count),
            np.log1p(4 * density),
            max_marginal,
        ]
    )


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 20_000,
    max_cues: int = 100_000,
    max_chains: int = 24_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in `labels_df`. Other labels and null ids are ignored.

    Samples at most `max_documents` ids, with each class capped at half that limit, and deduplicates their full texts.
    Word labels and score weights are derived from those texts and their `max_cues` most significant words and stems.
    The tagger is trained on at most `max_chains` 16-word sequences from the same texts. No word is tagged toxic
    unless both classes are present.
    """
    texts_df = docs_df.select(
        col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    valid_labels_df = labels_df.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    # Sample the ids before joining in the texts to avoid shuffling the corpus.
    sampled_ids_df = _stratified_sample(
        materialize(valid_labels_df.join(texts_df, "id", "left_semi")),
        "label",
        max_documents // 2,
    )
    sample_df = (
        texts_df.join(broadcast(materialize(sampled_ids_df)), "id")
        .drop("id")
        .distinct()
    )
    sample_df = materialize(
        sample_df.repartition(max_documents // 2000 + 1, "text").sortWithinPartitions(
            "text", "label"
        )
    )

    schema = "words array<string>, tags array<boolean>, notable boolean"
    chains_df = sample_df.mapInArrow(
        partial(_attribute_toxicity, _select_significant_cues(sample_df, max_cues)),
        schema,
    )
    tagger = _fit_crf(materialize(chains_df), max_chains)

    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_score_features(tagger, _tokenize(texts))[1].tolist())

    features_expr = apply_kernel(col("text"), lambda: compute_features, "array<double>")
    features, targets, sample_weights = (
        sample_df.select(features_expr, "label", "importance").toArrow().columns
    )
    features = from_lists(features)[0].to_numpy().reshape(-1, len(SCORE_PRIOR))
    return ToxicityModel(
        tagger,
        fit_logistic(
            features, targets.to_numpy(), SCORE_PRIOR, sample_weights.to_numpy()
        ),
    )


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    normalized = normalize_texts(texts)
    words = split_words(normalized, NOT_LETTERS_OR_DIGITS)
    marginals, features = _compute_score_features(model.tagger, words)

    toxic_idx = np.flatnonzero(marginals >= 0.5)
    doc_idx = np.searchsorted(words.bounds, toxic_idx, "right") - 1
    span_offsets = np.flatnonzero(
        (np.diff(toxic_idx, prepend=-2, append=-2) != 1)
        | (np.diff(doc_idx, prepend=-1, append=-1) != 0)
    )
    first_word = toxic_idx[span_offsets[:-1]]
    last_word = toxic_idx[span_offsets[1:] - 1]
    doc_idx = doc_idx[span_offsets[:-1]]

    data, offsets = to_bytes(normalized)
    char_offsets = find_code_point_offsets(data)
    doc_start, start, last_start = np.searchsorted(
        char_offsets,
        [offsets[doc_idx], words.starts[first_word], words.starts[last_word]],
    )
    last_length = np.array(
        [len(word) for word in words.distinct.take(words.codes[last_word]).to_pylist()],
        np.int64,
    )
    probability = reduce_lists(np.add, marginals[toxic_idx], span_offsets) / np.diff(
        span_offsets
    )
    spans = to_struct(
        start=start - doc_start,
        stop=last_start + last_length - doc_start,
        probability=probability,
    )
    return to_struct(
        toxicity=sigmoid(features @ model.score_weights),
        toxic_spans=to_lists(
            spans, np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        ),
    )


def _build_score_column(model: ToxicityModel, text_col: str) -> Column:
    schema = "toxicity double, toxic_spans array<struct<start long, stop long, probability double>>"
    return apply_kernel(
        sanitized_text(text_col), lambda: partial(_score_batch, model), schema
    )


def score(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_spans` columns. Each text is scored as one CRF chain, regardless of length.

    A span is a run of consecutive words with marginals of at least 0.5. It has zero-based code point offsets `start`
    and `stop` (exclusive), and the words' mean `probability`. Null or empty texts get no spans and the baseline score.
    Rows are scored independently, so duplicates are preserved and empty input produces empty output.
    Existing columns are preserved unless their names conflict with the added columns.
    """
    return with_struct_fields(docs_df, _build_score_column(model, text_col))


def filter_non_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, without modifying them."""
    return docs_df.filter(_build_score_column(model, text_col)["toxicity"] < threshold)
