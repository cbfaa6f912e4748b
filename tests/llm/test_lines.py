from auditloom.llm import lines, queries
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def clean_lines(spark, rows, min_documents):
    result_df = lines.drop_frequent_lines(
        with_conflicting_columns(documents(spark, rows)), min_documents
    )
    return result_df.filter("position = 'mine' AND `dotted.name` = 'mine'").select(
        "doc_id", "text", "n_lines", "n_dropped"
    )


def test_line_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    rows = [
        (1, "Menü\nown one\n\nÉté\nsolo\nsolo\nsolo"),
        (2, " \tMENü\x0b\r\n\nété\ntwo  words"),
        (3, "\nété\ntwo words\nmenü"),
        (4, "\u00a0menü\ntwo words\n"),
        (5, "menü"),
    ]
    expected = [
        (1, "own one\n\nÉté\nsolo\nsolo\nsolo", 7, 1),
        (2, "\nété\ntwo  words", 4, 1),
        (3, "\nété\ntwo words", 4, 1),
        (4, "\u00a0menü\ntwo words\n", 3, 0),
        (5, "", 1, 1),
    ]
    assert_same_rows(clean_lines(spark, rows, 3), expected)


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "b\na\nc"),
        (None, "a\nd"),
        (None, "d"),
        (2, None),
        (3, ""),
    ]
    expected = [
        (1, "b", 2, 1),
        (1, "b", 2, 1),
        (1, "b\nc", 3, 1),
        (None, "d", 2, 1),
        (None, "d", 1, 0),
    ]
    assert_same_rows(
        clean_lines(spark, rows, 2), [*expected, (2, "", 1, 0), (3, "", 1, 0)]
    )
    assert clean_lines(spark, [], 2).collect() == []


def test_preserves_line_order_in_long_text_with_skewed_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    unique_lines = [f"line {i}" for i in range(60_000)]
    rows = [(1, "\nshared\n".join(unique_lines)), (2, "shared")]
    assert_same_rows(
        clean_lines(spark, rows, 2),
        [(1, "\n".join(unique_lines), 119_999, 59_999), (2, "", 1, 1)],
    )


def test_frequent_line_removal_matches_reference_sql(spark, sample_dir, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS * 5)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in sample_dir, str(tmp_path):
        assert_matches_sql(
            queries.frequent_line_removal(spark, data_dir),
            queries.frequent_line_removal,
            data_dir,
        )
