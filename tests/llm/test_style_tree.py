"""Tests for main-text extraction. All sites and pages are synthetic, some deliberately malformed."""

from __future__ import annotations

import html
import re

from shelfmart.llm import queries
from shelfmart.llm.style_tree import (
    build_style_tree,
    extract_main_text,
    parse_page_outlines,
)
from shelfmart.llm.tables import read_pages
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_templated_page(title: str, body: str, timestamp: int = 0) -> str:
    """Build a page whose markup does not distinguish boilerplate from the article."""
    return (
        f"<div><div>Home News About</div><div><h1>{title}</h1><p>{body}<p>All rights reserved</div>"
        f"<div><div>{generate_text(300, 1)}</div><div>Served at {timestamp}</div></div></div><p>Imprint"
    )


def test_extracts_exact_article_text_from_corpus(spark, shop_archive):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br|b)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = [
        (page_id, url, extract_article(page))
        for page_id, url, page in read_pages(spark, shop_archive).collect()
    ]
    assert_rows_equal(
        queries.main_texts(spark, shop_archive), [(*row, len(row[2])) for row in pages]
    )


def test_entropy_removes_boilerplate_but_keeps_duplicate_articles(spark):
    def make_article_case(index: int) -> tuple[str, str]:
        title, body = f"Title {index}", f"Story {index}"
        return (
            make_templated_page(title, body, index),
            f"{title}\n{body}\nAll rights reserved",
        )

    long_text = " ".join(generate_text(70_000).split())
    cases = [
        (f"https://u@News.example:{i}/{i}", *make_article_case(i)) for i in range(5)
    ]
    cases += [("http://news.example/copy", *make_article_case(0))] * 30
    cases += [("http://news.example/", "<div><div>Home News About</div></div>", "")]
    cases += [
        ("//copies.example", f"<h1>A</h1><p>B<p>{i}", f"A\nB\n{i}") for i in range(4)
    ]
    cases += [
        (
            "http://alone.example/",
            "<ul><li><a href=/>Home</a></ul><div>Text</div>",
            "Text",
        )
    ]
    cases += [(None, f"<div>Kept</div><div>{i}</div>", f"Kept\n{i}") for i in range(4)]
    cases += [
        (None, None, ""),
        ("not an address", "", ""),
        ("//long.example", f"<p>{long_text}", long_text),
    ]
    page_ids = [None if i % 7 == 0 else i // 2 for i in range(len(cases))]
    pages_df = make_df(
        spark,
        [(page_id, url, page) for page_id, (url, page, _) in zip(page_ids, cases)],
        PAGES_SCHEMA,
    )
    expected = [
        (page_id, url, text, len(text))
        for page_id, (url, _, text) in zip(page_ids, cases)
    ]
    assert_rows_equal(extract_main_text(with_conflicting_columns(pages_df)), expected)


def test_importance_scores_match_hand_computed_values(spark):
    bodies = ["<p>aa</p>", "<p>bb</p>", "<h2>cc</h2>", "<h2>aa</h2>"]
    rows = [
        (1, "//site.example", f"<div>menu..</div><div>{body}</div>") for body in bodies
    ]
    tree_df = build_style_tree(parse_page_outlines(make_df(spark, rows, PAGES_SCHEMA)))
    assert_rows_equal(
        tree_df.select("pages", "chars", "presentation", "content", "importance"),
        [
            (4, 0, 0.0, None, 11 / 48),
            (4, 24, 0.0, 0.0, 0.0),
            (4, 8, 0.5, 5 / 6, 11 / 12),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()


def test_standalone_pages_use_lenient_parsing_and_markup_heuristics(spark):
    cases = [
        ("<nav>m</nav><footer>only furniture</footer>", []),
        ("<p>a <span class=ad>x</span> b<p role=banner>y", ["a b"]),
        ("<p> a\n\t&amp; <b>b</b>c&#x1F600;&lt;p&gt;<br>d", ["a & bc😀<p>", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<nav>m</nav><header>h</header><p>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            "x<article><header><h1>t</h1></header>a<div id=comments>c</div></article>y",
            ["t", "a"],
        ),
        ("<div class='has-sidebar'><p class=ad>x<p hidden>y<p class=read>a", ["a"]),
        (
            "<ul><li class=promo>x<li>a<ul><li>b</ul></ul><table><td>c<td>d",
            ["a", "b", "c", "d"],
        ),
        (f"<a name=top>a&#{'9' * 5000};&#{'0' * 5000}65;", ["a\ufffdA"]),
        ("<p>cut <a href='x", ["cut"]),
        ("<p>cut<!-- open", ["cut"]),
        ("<p>cut &amp", ["cut &"]),
        ("<form><main>a</main></form>", ["a"]),
        ("</div></p><![odd]>a < b", ["a < b"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ]
    pages_df = make_df(
        spark,
        [(page_id, None, page) for page_id, (page, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    expected = enumerate("\n".join(blocks) for _, blocks in cases)
    assert_rows_equal(extract_main_text(pages_df).select("page_id", "text"), expected)
