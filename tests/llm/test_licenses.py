import random
import re

import pyarrow.parquet as pq
import pytest

from auditloom.llm import licenses, queries
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

ISC = """Permission to use, copy, modify, {} distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in {} copies."""


@pytest.mark.parametrize(
    "template, pattern",
    [
        ("a [b [c]] d", "a(bc?)?d"),
        ("[a <any:1-3>] b|c <any:0-2> d", "(a.{1,3})?[bc].{0,2}d"),
        ("<any:2-2> a a [a] <any:0-1>", "..aaa?.?"),
    ],
)
def test_template_automaton_matches_equivalent_regex(spark, template, pattern):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcde", k=rng.randrange(25))) for _ in range(150)]
    rows = collect_sorted_by_id(
        licenses.scan(
            documents(spark, enumerate(map(", ".join, texts))), [("it", template)]
        )
    )
    for row, text in zip(rows, texts):
        spans = [
            (start, stop)
            for start in range(len(text))
            for stop in range(start, len(text) + 1)
        ]
        longest_matches = {
            start: stop
            for start, stop in spans
            if re.fullmatch(pattern, text[start:stop])
        }
        assert [
            (match["start"], match["stop"]) for match in row["license_matches"]
        ] == list(longest_matches.items())


def test_required_wording_must_match_exactly(spark):
    cases = {
        ISC.format("and/or", "all"): {"isc"},
        ISC.format("and", "all").upper(): {"isc"},
        ISC.format("and/or", "some"): set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
        "the GNU Lesser General Public License, version 2.1": {"gpl", "lgpl-2.1"},
        "Copyright 2020 A. Made-up Holder. All rights reserved.": {
            "all-rights-reserved"
        },
        "submit license, MIT licenses, émit license": set(),
    }
    rows = collect_sorted_by_id(licenses.scan(documents(spark, enumerate(cases))))
    assert [
        {match["label"] for match in row["license_matches"]} for row in rows
    ] == list(cases.values())
    assert (
        1
        >= rows[0]["license_score"]
        > rows[3]["license_score"]
        > rows[2]["license_score"]
        == 0
    )


@pytest.mark.parametrize(
    "template", ["a [b", "a ] b", "a <name> b", "[a] <any:1-2>", ""]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="template"):
        licenses.compile_template(template)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "MIT License"), (1, "MIT License"), (None, None)])
    )
    actual = [
        (row["n_words"], row["license_score"], row["label"])
        for row in collect_sorted_by_id(licenses.scan(docs))
    ]
    assert actual == [(2, 0.5, "mine"), (2, 0.5, "mine"), (0, 0, "mine")]
    assert licenses.scan(documents(spark, [])).collect() == []


def plain_mentions(doc):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (doc["text"] or "").encode().lower().decode(),
    )
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    positions = range(len(words))
    matches = {
        pos: label
        for pos in positions
        for label, phrase in phrases.items()
        if words[pos : pos + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc["doc_id"],
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_license_mention_positions_match_reference(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in mit",
        "license first",
        "mit_license;Apache\nLICENSE",
    ]
    texts.append(prose(1, 400_000) + " mit license")
    documents(spark, enumerate(texts)).orderBy("doc_id").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in sample_dir, tmp_path:
        rows = queries.license_mentions(spark, data_dir).collect()
        docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        assert sorted(row[:6] for row in rows) == sorted(map(plain_mentions, docs))
        assert all(
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            for row in rows
        )
