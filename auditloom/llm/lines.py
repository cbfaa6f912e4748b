"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from auditloom.llm.batches import temp_column_name
from auditloom.llm.words import WHITE_SPACE
from auditloom.operators.groups import salted_join_totals
from auditloom.storage import materialize


def _line_hash(stripped: Column) -> Column:
    """Hash a line after lowercasing A-Z. The 128-bit hash makes collisions negligible for any corpus."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(stripped) == length(stripped)
    key = when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )
    return unhex(md5(key))


def _frequent_line_positions(
    texts: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the `positions` of the lines to drop, for each (`id`, `version`) that has frequent lines."""
    stripped = btrim(col("line"), lit(WHITE_SPACE.decode()))
    lines = materialize(
        texts.select(
            "id", "version", posexplode(split("text", "\n")).alias("position", "line")
        )
        .filter(length(stripped) >= min_length)
        .select("id", "version", "position", _line_hash(stripped).alias("hash"))
    )
    counts_by_doc = lines.groupBy("hash", "id").count()
    totals = counts_by_doc.groupBy("hash").agg(
        count("*").alias("documents"), F.sum("count").alias("row_count")
    )
    frequent_hashes = materialize(totals.filter(col("documents") >= min_documents))
    lines_to_drop = salted_join_totals(lines, frequent_hashes, ["hash"])
    return lines_to_drop.groupBy("id", "version").agg(
        collect_set("position").alias("positions")
    )


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines from `text` that occur in at least `min_documents` documents.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than `min_length` after trimming are always kept. Every occurrence of a frequent line is
    removed, so no tie-breaking is needed. The remaining lines keep their order, regardless of text length.
    `with_counts` adds `n_lines`, the original line count, and `n_dropped`.

    Null text is treated as empty, which counts as one empty line. All rows are returned. Rows with the same
    id, including null, count as one document. Empty input gives empty output. Other columns are preserved
    unless they share a name with an added column.
    """
    full_text = coalesce(col(text), lit(""))
    text_hash = xxhash64(full_text)
    texts = docs.select(
        col(doc_id).alias("id"), text_hash.alias("version"), full_text.alias("text")
    )
    id_col, version_col, positions_col, lines_col = (
        temp_column_name() for _ in range(4)
    )
    drop_positions = _frequent_line_positions(texts, min_documents, min_length).toDF(
        id_col, version_col, positions_col
    )

    joined = docs.join(
        drop_positions,
        [col(doc_id).eqNullSafe(col(id_col)), text_hash == col(version_col)],
        "left",
    )
    joined = joined.withColumns(
        {
            lines_col: split(full_text, "\n"),
            positions_col: coalesce(positions_col, array()),
        }
    )
    keep_positions = array_except(sequence(lit(0), size(lines_col) - 1), positions_col)
    output_cols = {
        text: array_join(
            transform(keep_positions, lambda position: get(lines_col, position)), "\n"
        )
    }
    if with_counts:
        output_cols |= {
            "n_lines": size(lines_col).cast("bigint"),
            "n_dropped": size(positions_col).cast("bigint"),
        }
    return joined.withColumns(output_cols).drop(
        id_col, version_col, positions_col, lines_col
    )
