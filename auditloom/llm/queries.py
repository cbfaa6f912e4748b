"""Queries that run the corpus operators on the tables in a data directory, with checksums for comparing results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    floor,
    length,
    sha2,
    size,
    transform,
)

from auditloom.llm import (
    bpe,
    inner_products,
    language,
    license_templates,
    licenses,
    lines,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    toxicity,
    vectors,
)
from auditloom.llm.inputs import read_table, tokenizer_file


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and return hashes of both results."""
    vocabulary = bpe.read_ranks(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions_df = language.identify_language(
        docs_df, language.fit(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def frequent_line_removal(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Drop lines that occur in many documents, and return each document's line counts and a hash of its remaining text."""
    cleaned_df = lines.drop_frequent_lines(
        read_table(spark, data_dir, "documents"), min_documents
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    window: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of related text, and return the segments with checksums of their token ids."""
    docs_df = read_table(spark, data_dir, "documents")
    segments_df = packing.pack(
        docs_df, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), window
    )
    return packing.with_checksums(segments_df).drop("token_ids")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and locate its first and last family name matches."""
    family_labels = [label for label, _ in license_templates.NAMES]
    matches = col("license_matches")
    family_matches = F.filter(matches, lambda match: match["label"].isin(family_labels))

    def format_labels(match_array: Column) -> Column:
        return array_join(array_sort(array_distinct(match_array["label"])), ",")

    return licenses.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        col("license_score").alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a fifth of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = toxicity.fit(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        size("toxic_spans").cast("bigint").alias("n_spans"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by word shingle similarity, and flag the one to keep in each cluster."""
    return near_duplicates.cluster(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def highest_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Run an exact top-k inner product search for every 20th embedding, with components quantized to steps of 1/64."""
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        vectors.is_finite(col("embedding"))
    )
    quantized_df = embeddings_df.withColumn(
        "embedding", transform("embedding", lambda x: floor(64 * x.cast("double")))
    )
    return inner_products.top_k(
        quantized_df.filter(col("vec_id") % 20 == 0), quantized_df, k
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the approximate nearest neighbours of every 100th embedding by Euclidean distance."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(
        embeddings_df.filter(col("vec_id") % 100 == 0), embeddings_df, k
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(pages_df, main_text.fit(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
