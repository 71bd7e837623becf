"""Tests for main-text extraction from HTML. The inline pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns, collect_records
from tillhouse.llm import queries
from tillhouse.llm.extraction import extract_main_text, extract_article

LONG_PARAGRAPH = " ".join(
    ["The river runs to the sea and it is wide at the mouth."] * 5
)
MEDIUM_PARAGRAPH = (
    "This is a paragraph of the story that is long enough to be judged by its words."
)
KEYWORDS = " ".join(["cheap flights hotels cars deals"] * 4)
MENU_HTML = '<div><a href="/">Home</a> <a href="/news">News</a></div>'
FRAGMENTS = [
    *'<>/ \n"=&x',
    "<p>",
    "</p>",
    "<article>",
    "<main>",
    "<h1>",
    "<a>",
    "<li>",
    "<br>",
]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1>A &amp; B</h1><p>x\n\t y&nbsp;&#x1F600;&#65;</p>",
            "A & B\nx y 😀A",
        ),
        (
            "<article><p>un<b>clo</b>sed<p>one<br>line<br> <br>next",
            "unclosed\none line\nnext",
        ),
        ("<article><p>&lt;b&gt; &amp;lt; 1 < 2</p></article>", "<b> &lt; 1 < 2"),
        ('<article><p title="a>b">x<script>"</p>"</script><!-- <p>no -->y</p>', "xy"),
        ("<ARTICLE><UL><LI>one<LI>two</UL><style>p{}</style></ARTICLE>", "one\ntwo"),
        (
            '<article>a<div class="inline-ad">Buy</div>b<p hidden>c</p></article>',
            "a\nb",
        ),
        (
            "<article><header><h1>Title</h1><p>By me</p></header><p>Text</p>",
            "Title\nText",
        ),
        (
            f"<article><p>Text</p><article>{LONG_PARAGRAPH}</article><form>{LONG_PARAGRAPH}</form></article>",
            "Text",
        ),
        (
            f'<div>{LONG_PARAGRAPH}</div><main><p>Text</p><div id="comments">{LONG_PARAGRAPH}</div></main>',
            "Text",
        ),
        (
            f'<article><p>Text</p><p>See <a href="/x">{MEDIUM_PARAGRAPH}</a></p></article>',
            "Text",
        ),
        (
            f'<form><div class="has-sidebar">{MENU_HTML}<h1>T</h1><p>{LONG_PARAGRAPH}</div></form>',
            f"T\n{LONG_PARAGRAPH}",
        ),
        (f"{MENU_HTML}<h1>Title</h1><article><p>Text</p></article>", "Title\nText"),
        (
            f"<nav>{LONG_PARAGRAPH}</nav><aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}</footer>{MENU_HTML}",
            "",
        ),
        (
            '<article><h1><a href="/self">Title</a></h1><p>Text</p></article>',
            "Title\nText",
        ),
        ("Only text", "Only text"),
        ("", ""),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert extract_article(page) == text


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH], [0, 1, 2]),
        ([MENU_HTML, "Short.", MENU_HTML, LONG_PARAGRAPH], [3]),
        ([LONG_PARAGRAPH, "Short.", MENU_HTML], [0]),
        ([LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH, MENU_HTML], [0, 1, 2]),
        ([MENU_HTML, MEDIUM_PARAGRAPH, MENU_HTML, LONG_PARAGRAPH], [3]),
        ([LONG_PARAGRAPH, KEYWORDS, LONG_PARAGRAPH], [0, 2]),
    ],
)
def test_classifies_ambiguous_blocks_by_their_neighbours(blocks, kept):
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_article(page) == "\n".join(blocks[index] for index in kept)


def test_detects_article_by_content_without_semantic_tags():
    article_html = f"<div><h2>Title</h2><p>{LONG_PARAGRAPH}</p><p>The end.</p></div>"
    page = f"{MENU_HTML}<div><p>{KEYWORDS}</p><p>{KEYWORDS * 9}</p></div>{article_html}<div>All rights</div>"
    assert extract_article(page) == f"Title\n{LONG_PARAGRAPH}\nThe end."


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{notice}</div>{menu}<div>{story}</div><div><h3>More</h3>{notice}</div>{comments}",
        "<table><tr><td>{menu}<td>{story}<td><h3>More</h3>{notice}</table>{comments}",
        "{menu}<main><div>{story}</div><div><h3>More</h3>{notice}</div></main>",
        "{menu}<article>{story}<section>{comments}</section></article>",
        "{menu}{story}<h3>2 Comments</h3>{notice}",
    ],
)
def test_removes_notices_and_comments_without_class_hints(layout):
    parts = {
        "menu": MENU_HTML,
        "story": f"<h2>The river</h2><p>{LONG_PARAGRAPH}</p><p>The end.</p>",
        "notice": f"<p>{LONG_PARAGRAPH} {MEDIUM_PARAGRAPH}</p>",
        "comments": f'<div><div><a href="/ann">Ann</a> wrote</div><p>{LONG_PARAGRAPH}</p></div>'
        * 2,
    }
    page = "<title>The river - News</title>" + layout.format(**parts)
    assert extract_article(page) == f"The river\n{LONG_PARAGRAPH}\nThe end."


def test_excludes_site_header_above_long_article():
    article_html = "".join(
        f"<section><h2>Part</h2>{f'<p>{LONG_PARAGRAPH}</p>' * n}</section>"
        for n in (3, 1)
    )
    page = f"<div><h1>The Daily</h1><p>News for all</p></div>{MENU_HTML}<div>{article_html}</div>"
    assert extract_article(page) == "\n".join(
        ["Part", LONG_PARAGRAPH, LONG_PARAGRAPH, LONG_PARAGRAPH, "Part", LONG_PARAGRAPH]
    )


@pytest.mark.parametrize(
    "part", ["<a ", "<!--", "<div>x", "<script>", "</p>", "<b>", "<p a='", "9"]
)
def test_parses_malformed_html_in_linear_time(part):
    start_time = time.process_time()
    extract_article("<![if x]>&#" + part * 50_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_html(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{'<p>😀 word</p>' * 30_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>Twice</p>"),
        (3, "<p>Twice</p>"),
        (None, long_page),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text", "n_chars"
    )
    actual = collect_records(extract_main_text(pages))
    assert [row["n_chars"] for row in actual] == [0, 0, 5, 5, 7 * 30_000 - 1]
    assert [row["text"] for row in actual[:4]] == ["", "", "Twice", "Twice"]
    assert {row["_work"] for row in actual} == {"other"}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, folder):
    def extract_expected_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<b>|<br>", "", part)
            for part in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = pq.read_table(f"{folder}/pages.parquet").sort_by("page_id").to_pylist()
    actual = collect_records(queries.page_texts(spark, folder))
    assert [row["text"] for row in actual] == [
        extract_expected_text(page["html"]) for page in pages
    ]
