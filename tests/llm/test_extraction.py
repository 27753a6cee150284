"""Tests for extracting the main text from HTML. All pages and hosts are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support.frames import rows
from tests.support.sessions import CLUSTER_LIKE_CONF, new_session
from tidytill.llm import queries
from tidytill.llm.alignment import aligned_positions
from tidytill.llm.extraction import extract_main_text, pair_neighbor_pages
from tidytill.llm.html_lines import FURNITURE, extract_visible_lines

LINES = st.lists(st.integers(0, 5), max_size=30)


def make_pages(spark, data):
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", data)
    )


def make_nonsemantic_page(section, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from main content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome to {section}</div><div>Sign in</div><div>{body}</div><p>Thanks, bye</p>"


@given(LINES, LINES)
def test_alignment_is_a_longest_common_subsequence(left, right):
    positions = aligned_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[i] in remaining for i in positions
    )
    assert len(positions) == brute_force.common_subsequence_length(left, right)


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<p> a \n <b>b</b>c<p>d<br>e", ["a bc", "d", "e"]),
        (
            "<P>&lt;b&gt; &amp;amp; &#x1F600;&#65; &copy 1 < 2</P>",
            ["<b> &amp; 😀A © 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<a title="1 > 0" href=x>a</a><p hidden>b</p><div style="display: none">c',
            ["a"],
        ),
        (
            "<ul><li class=ad>a<li>b</ul><table><tr><td id=sideNav>c<td>d</table>",
            ["b", "d"],
        ),
        ("<header>a</header><article><header><h1>b</h1></header><footer>c", ["b"]),
        (
            '<form><p>a</form><div class="has-sidebar">b<button>c</button></div></p></b>',
            ["b"],
        ),
        ("<p>&nbsp;</p><p>a</p><script>never closed", ["a"]),
        ("<div>" * 50_000 + "&#" + "9" * 5000 + ";<a href='cut", ["\ufffd"]),
        ("<!-->a<p><!--->b<p><!-- x --!>c", ["a", "b", "c"]),
        ("<div>a</p>b</br>c</div>", ["a", "b", "c"]),
        (
            "<script src=/x/>x</script><script>'</script-x>';y</script><script src='z'/>a",
            ["a"],
        ),
        ("<b><p>a </b>b</p><span class=ad><span>c</span>d</span>e", ["a b", "e"]),
        ("<body><p>a</p><footer>b</body></html>c", ["a"]),
        (
            "<h2 id=search>a</h2><article><h2 id=related-work>b</h2><h2 class=ad>c</h2>",
            ["b"],
        ),
    ],
    ids=range(15),
)
def test_visible_lines(source, expected):
    assert [
        line.text for line in extract_visible_lines(source) if line.zone != FURNITURE
    ] == expected


def test_removes_boilerplate_shared_with_neighbor_pages(any_session):
    pages = [
        (
            n,
            f"https://site.test/{section}/{n}",
            make_nonsemantic_page(section, n, "x" * n),
        )
        for section, page_ids in (("news", range(1, 60)), ("shop", range(60, 63)))
        for n in page_ids
    ]
    extracted_df = extract_main_text(make_pages(any_session, pages))
    assert collect_by_id(
        extracted_df, "text", "n_shared_lines", "n_furniture_lines"
    ) == {page_id: (f"{page_id}\n{'x' * page_id}", 3, 0) for page_id in range(1, 63)}


def test_neighbor_pairs_are_independent_of_url_partitioning(spark):
    conf = {
        **CLUSTER_LIKE_CONF,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    pages = [(n, f"http://{'ab'[n >= 30]}.test/{n:02}#top") for n in range(33)]
    urls_df = table(new_session(spark, conf), "page long, url string", pages)
    assert rows(pair_neighbor_pages(urls_df), "page", "partner") == [
        (n, m)
        for n in range(33)
        for m in (n - 1, n + 1)
        if 0 <= m < 33 and (n < 30) == (m < 30)
    ]


def test_duplicate_pages_and_quotes_are_not_treated_as_boilerplate(spark):
    template = "<aside>{0}</aside><article><p>Quote</p><p>{0}</p><div>Like it</div></article>{0}!"
    pages = [
        (1, "http://a.test/1", make_nonsemantic_page("a", "Same")),
        (2, "http://a.test/2", make_nonsemantic_page("a", "Same")),
        (3, "http://a.test/3", make_nonsemantic_page("a", "Own 3", "Quote", "End 3")),
        (4, "http://a.test/4", make_nonsemantic_page("a", "Own 4", "Quote", "End 4")),
        (5, "http://b.test/?id=5", template.format("Five")),
        (6, "http://B.test/?id=6", template.format("Six")),
    ]
    actual = collect_by_id(extract_main_text(make_pages(spark, pages)), "text")
    assert "Same" in actual.pop(1)
    assert actual == {
        2: "Same",
        3: "Own 3\nQuote\nEnd 3",
        4: "Own 4\nQuote\nEnd 4",
        5: "Quote\nFive",
        6: "Quote\nSix",
    }


def test_drops_unmarked_comments_outside_title_container_type(spark):
    source = """<div class=p><div class=a><h1>Title</h1><p>The longest paragraph</p></div>
        <div class=b>Buy now</div><div class=a><p>The end</p></div>
        <div class=c><div><p>First!</p></div><div><p>I agree</p></div></div></div>"""
    extracted_df = extract_main_text(make_pages(spark, [(1, "http://a.test/", source)]))
    assert collect_by_id(extracted_df, "text") == {
        1: "Title\nThe longest paragraph\nThe end"
    }


def test_extracts_article_from_misleading_layouts(spark):
    title, body = "<h1>Title</h1>", "<p>The text</p>"
    comment = (
        "<article class=comment><p>A comment that is longer than the text</p></article>"
    )
    layouts = [
        f"<form><nav>Menu</nav><article>{title}{body}<div class=ad>Buy</div></article></form>",
        f"<div class=content-sidebar-wrap><article>{title}{body}{comment}</article>Side</div>",
        f"<article class='post comments-open'>{title}{body}</article>{comment}",
        f"<nav><a href=/>Never closed</a><article>{title}{body}</article>",
        f"<article>{title}{body}</article><aside><article><h1>Teaser</h1></article></aside>",
        f"<main>{title}{body}</main><article><h2><a href=/next>Teaser</a></h2></article>",
        f"<main>{title}<div>Listen</div><article>{body}</article></main>",
        f"<b><article>{title}</b>{body}</article>",
    ]
    expected = dict.fromkeys(layouts, "Title\nThe text")
    expected[f"<header>{title}</header><form>{body}</form>{comment}"] = ""
    pages = [(n, f"http://{n}.test/", source) for n, source in enumerate(expected)]
    actual = collect_by_id(extract_main_text(make_pages(spark, pages)), "text")
    assert actual == dict(enumerate(expected.values()))


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(40_000)]
    pages = [
        (None, None, "<nav>a</nav>😀"),
        (1, "http://a.test/1", None),
        (2, "junk", ""),
    ]
    pages += [(3, "http://a.test/3", make_nonsemantic_page("a", *many_lines))]
    pages += [(4, "http://a.test/4", make_nonsemantic_page("a", "b"))] * 2
    texts = ["😀", "", "", "\n".join(many_lines), "b", "b"]
    assert rows(
        extract_main_text(make_pages(spark, pages)), "page_id", "url", "text", "n_chars"
    ) == [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert extract_main_text(make_pages(spark, [])).collect() == []


def test_query_returns_each_article(spark, data_root):
    def extract_article(source):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_stored_rows(data_root / "sf0.1", "pages", "page_id", "html")
    actual = collect_by_id(queries.page_texts(spark, data_root / "sf0.1"), "text")
    assert actual == {page_id: extract_article(source) for page_id, source in pages}
