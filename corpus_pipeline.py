"""Build training sequences from raw documents: filter by language and toxicity, deduplicate, and pack.

Each stage takes a session, the previous stage's output, and the data folder, whose labelled documents
are used to train the two filters. All stages except the last preserve their input columns.
See each stage's underlying operator for its handling of null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from auditloom.llm import language, lines, near_duplicates, packing, toxicity
from auditloom.llm.inputs import read_table, tokenizer_file
from auditloom.storage import materialize_step, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no dominant language among those the model was trained on."""
    return language.filter_by_language_score(
        docs, language.fit(read_table(spark, sf_dir, "documents"))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be more likely toxic than not."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.filter_non_toxic(docs, toxicity.fit(training_docs, labels))


def strip_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in at least ten documents and recompute `n_chars`. No documents are dropped."""
    stripped_docs = lines.drop_frequent_lines(docs, with_counts=False)
    return stripped_docs.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicates.deduplicate(docs, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its token IDs and checksum."""
    return packing.with_checksums(
        packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", strip_frequent_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output in the shared folder.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted,
    so the shared folder never holds more than two versions of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
