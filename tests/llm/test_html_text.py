"""Tests for wrapper inference and main text extraction on synthetic sites and the sample pages."""

import html
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import sorted_rows, prose
from topicloom.llm.html_text import extract_main_text, infer_wrappers, main_text
from topicloom.llm.html_tokens import Page
from topicloom.llm.plans import html_extraction, read_corpus_table
from topicloom.llm.wrappers import Term, from_lists

PAGES_SCHEMA = "url string, html string, expected string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> <nav> <h1> <article> <header> <svg> < ' x".split()
LAYOUTS = {
    "marked.example": (
        "<header><h1>Site</h1>{side}</header><div id=cookie-bar>Accept?</div><main><article><header><h1>{title}</h1>"
        "</header>{body}<div>Enjoyed this story?</div><section class='comments'><article>{side}</article></section>"
        "</article></main><aside>{side}</aside><form>Mail <input></form><footer>{side}</footer>"
    ),
    "unmarked.example": (
        "<div><a href=/>Home</a> | <a href=/x>{title}</a></div><div class=x1>"
        + prose(0, 400)
        + "</div>"
        "<div><div class=k><h1>{title}</h1><div class=q>{body}</div></div><div class=z><p>{side}</p></div></div>"
    ),
    "tables.example": (
        "<form class=has-sidebar><table><tr><td><ul><li><a href=/>{side}</a><li><a href=/>More</a></ul>"
        "<td><h1>{title}</h1>{body}<tr><td>All rights reserved</table></form>"
    ),
}


def generate_site_pages(host: str, n_pages: int) -> list[tuple[str, str, str]]:
    rows = []
    for n in range(n_pages):
        # The first page's article is shorter than the surrounding boilerplate.
        title, paragraphs = prose(n + 1, 3), [
            prose(100 * n + k, 60 if n else 2) for k in range(1 + n % 4)
        ]
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
        page = LAYOUTS[host].format(title=title, body=body, side=prose(5000 + n, 25))
        rows.append((f"https://{host}/{n}", page, "\n".join([title, *paragraphs])))
    return rows


def test_extracts_articles_with_and_without_semantic_markup(spark):
    long_text = prose(1, 100_000)
    rows = [row for host in LAYOUTS for row in generate_site_pages(host, 9)]
    rows += [
        ("http://copies.example/", "<h1>Same</h1><p>every time", "Same\nevery time")
    ] * 5
    rows += [
        (None, None, ""),
        ("", "", ""),
        (None, "bare text", "bare text"),
        ("x", f"<p>{long_text}", long_text),
    ]
    actual = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert sorted_rows((row.url, row.text) for row in actual) == sorted_rows(
        (url, text) for url, _, text in rows
    )


def test_infers_optional_and_repeated_groups_regardless_of_partitioning(spark):
    bodies = [
        "<h1>a</h1><dl><dt>b<dd>c</dl><p>d",
        "<h1>e</h1><h2>f</h2><dl><dt>g<dd>h<dt>i<dd>j</dl><p>k<p>l",
        "<h1>m</h1><dl><dt>n<dd>o<dd>p<dt>q<dd>r</dl>",
    ]
    pages = spark.createDataFrame(
        [("http://example.org/", body, None) for body in bodies * 3], PAGES_SCHEMA
    )
    wrappers = {
        infer_wrappers(pages.repartition(n_partitions)).first().wrapper
        for n_partitions in (1, 4)
    }
    assert [str(from_lists(json.loads(wrapper))) for wrapper in wrappers] == [
        "<><h1>#text</>(<h2>#text</>)?<dl>(<dt>#text</>(<dd>#text</>)+)+</>(<p>#text</>)*</>"
    ]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<P>a\n <b>b</b>c<br>d &amp;lt; &eacute;&#x1F600;&nbsp;e < f<p>g",
            ["a bc d &lt; é😀 e < f", "g"],
        ),
        (
            "<title>x</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->a<script>open",
            ["a"],
        ),
        (
            "<p title='a>b'>c <span class=ad>x<span>y</span>z</span> d <button>e<p>f",
            ["c d", "f"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("a &#" + "9" * 5000 + "; <b", ["a \ufffd"]),
    ],
    ids=["text", "unseen", "muted", "deep", "broken"],
)
def test_parses_text_blocks_from_edge_case_markup(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_main_text_of_malformed_html_is_subset_of_page_blocks(fragments):
    source = "".join(fragments)
    assert set(main_text(source, Term("")).splitlines()) <= {
        block.text for block in Page(source).blocks
    }


def test_extracts_articles_from_sample_pages(spark, sample_source):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article(row.html)
        for row in read_corpus_table(spark, sample_source, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in html_extraction(spark, sample_source).collect()
    } == expected
