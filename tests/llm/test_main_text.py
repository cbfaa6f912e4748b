import html
import random
import re
from itertools import combinations, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditloom.llm import main_text, queries
from auditloom.llm.inputs import read_table
from tests.llm.made_up import (
    collect_sorted_by_id,
    prose,
    table,
    with_conflicting_columns,
)

# All pages defined in this module are synthetic test data.
FIRST, SECOND, CHATTER = (prose(seed, 40) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Short</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"The title\n{FIRST}\nShort\n{SECOND}"
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(6)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><p>Our site</p></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{CHATTER * 9}</p></article></section></main><aside>{CHATTER}</aside>
        <form><label>Mail</label><input><button>Send</button></form><footer>&copy; Us</footer>""",
    "classes": f"""<div class="page has-sidebar"><div class="cookieNotice">{CHATTER}</div><div class="post-body">
        {ARTICLE_HTML.replace("<p>Short", f"<div class='ad slot'>{CHATTER}</div><p>Short")}</div><div>Terms</div></div>""",
    "topics": f'<main><article class="post tag-social category-search has-comments">{ARTICLE_HTML}</article></main>',
    "anchors": f"""<article>{ARTICLE_HTML.replace("<h1>", "<h1 id='a-search-for-cookies'>")}</article>""",
    "headed": f"""<body class="post"><header>Our site</header><div class="post">
        {ARTICLE_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>")}</div>""",
    "inline": f"""<article>{ARTICLE_HTML.replace("Short", "Short <span class='sponsored'>Buy <b>now</b></span>")}
        <p style="visibility: hidden">no</p></article>""",
    "plain": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><div>Imprint</div>{LINKS}</div>",
    "table": f"<form><table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href='/'>Home</a></table></form>",
    "hidden": f"""<title>Tab</title><script>var end = "</p>";</script><article><style>p {{}}</style><!-- <p>no -->
        <p hidden>no<div style="DISPLAY: none"><p>no</p></div>{ARTICLE_HTML}<noscript>no</noscript></article>""",
}


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), html=pa.string())
    )


def extract_texts(spark, html_pages, weights=main_text.SHAPE_PRIOR):
    return [
        row["text"]
        for row in collect_sorted_by_id(
            main_text.extract_main_text(pages(spark, enumerate(html_pages)), weights)
        )
    ]


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    terminal_weights = [rng.randint(-9, 9) for _ in range(9)]
    edges = [
        (*pair, rng.randint(0, 6))
        for pair in rng.sample(list(combinations(range(9), 2)), 13)
    ]

    def compute_cost(labels):
        smoothness_cost = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return smoothness_cost - sum(
            weight
            for weight, on_source_side in zip(terminal_weights, labels)
            if on_source_side
        ), sum(labels)

    assert tuple(main_text.min_cut_source_side(terminal_weights, edges)) == min(
        product([False, True], repeat=9), key=compute_cost
    )


def test_extracts_article_from_every_layout_with_prior_and_fitted_weights(
    spark, sample_dir
):
    fitted_weights = main_text.fit(read_table(spark, sample_dir, "pages"))
    assert tuple(fitted_weights) != main_text.SHAPE_PRIOR
    for weights in main_text.SHAPE_PRIOR, fitted_weights:
        assert dict(
            zip(LAYOUTS, extract_texts(spark, LAYOUTS.values(), weights))
        ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_ambiguous_block_is_classified_by_adjacent_blocks(spark):
    link = "<p><a href='/'>The source</a></p>"
    html_pages = [
        f"<div><p>{FIRST}</p>{link}<p>{SECOND}</p></div>",
        f"<div>{link}</div>",
    ]
    assert extract_texts(spark, html_pages) == [f"{FIRST}\nThe source\n{SECOND}", ""]


def test_handles_html_entities_whitespace_and_malformed_markup(spark):
    cases = {
        None: "",
        "": "",
        "<article><p> a&amp;b &lt;i&gt;\n&#233;&nbsp; <b>x</b>y<br>z<p>next": "a&b <i> é xy z\nnext",
        "<article></div></p>one<![odd]> two &#"
        + "9" * 5_000
        + "; <a href='cut": "one two \ufffd",
        "<article><header><h1>Head</h1></header>1 < 2 &am": "Head\n1 < 2 &am",
    }
    assert extract_texts(spark, cases) == list(cases.values())


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    long_page = "<article>" + "".join(
        f"<p>Line {i}.</p><div class=ad>Buy</div>" for i in range(20_000)
    )
    nested_page = "<article>" + "<div><b>Level." * 20_000
    assert extract_texts(spark, [long_page, nested_page]) == [
        "\n".join(f"Line {i}." for i in range(20_000)),
        "\n".join(["Level."] * 20_000),
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    pages_df = pages(
        spark, [(1, ARTICLE_HTML), (1, ARTICLE_HTML), (None, None)]
    ).withColumnRenamed("line", "text")
    actual = collect_sorted_by_id(
        main_text.extract_main_text(pages_df, main_text.fit(pages_df))
    )
    assert [(row["text"], row["id"]) for row in actual] == [
        (ARTICLE_TEXT, "mine"),
        (ARTICLE_TEXT, "mine"),
        ("", "mine"),
    ]
    empty_df = pages(spark, [])
    assert (
        main_text.extract_main_text(empty_df, main_text.fit(empty_df)).collect() == []
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        return page["page_id"], page["url"], text, len(text)

    expected = map(
        build_expected_row, pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    )
    assert sorted(
        map(tuple, queries.page_texts(spark, sample_dir).collect())
    ) == sorted(expected)
