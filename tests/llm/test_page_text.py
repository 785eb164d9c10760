"""Extraction of the main text from made-up web pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank.llm import page_text, url_filter

SCHEMA = "page_id long, url string, html string, text string, host string, removed string, path string"


def text_of(html):
    return " ".join(t for _, _, t in page_text.page_blocks(html))


@pytest.mark.parametrize("html, expected", [
    (None, ""),
    ("", ""),
    ("plain &lt;b&gt; words", "plain <b> words"),
    ("<p>one<br>two</p><p>th<b>re</b>e\n\t four&nbsp;", "one two three four"),
    ("<nav>menu</nav><article><h1>T</h1><p>a<p><b>b</article><footer>f", "T a b"),
    ("<body class=has-sidebar><div class='ad'>buy</div><main><header>T</header>x</main><div>late</div>", "T x"),
    ("<article>a<div class=ads>buy</div>b<form><p>name</form><section id=comments><article>c</article></section></article>", "a b"),
    ("<article>a<script>var t='</article><p>no';</script><style>p{}</style><!-- <p>no --> b &amp;amp; c</article>", "a b &amp; c"),
    ("<article><a href='/x?id=ad&class=menu'>kept</a> <span class=share>no</span></article>", "kept"),
    ("<header>top</header><h1>Title</h1><ul><li>one<li>two</ul><table><tr><td>x<td>y</table>", "Title one two x y"),
    ("<p>a < b and <3</p><title>no</title></div></p><p>c", "a < b and <3 c"),
    ("<div hidden>no</div><div role=navigation>no</div><p title=\"a > b\">yes", "yes"),
])
def test_blocks(html, expected):
    assert text_of(html) == expected


def test_site_tree_removes_repeated_branches(spark):
    """Twelve pages of one host without telling markup: the side box goes, the texts stay."""
    page = "<div class=x1>All about us <p>Call now</div><div class=x2><p>text {0}</p><p>Same line</p></div>"
    rows = [(i, "http://a.org/x", page.format(i), "-", "-", "-", "-") for i in range(12)]
    rows += [(12, "http://b.org/", page.format(12), None, None, None, None), (13, None, None, None, None, None, None),
             (14, None, "long " * 200_000, None, None, None, None), (0, "http://a.org/x", page.format(0), "-", "-", "-", "-")]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    host = url_filter.url_host(F.col("url"))
    got = page_text.extract_page_text(pages, host)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    texts = sorted((r.page_id, r.text) for r in got.collect())
    assert texts == sorted([(i, f"text {i} Same line") for i in range(12)] + [(0, "text 0 Same line")] + [
        (12, "All about us Call now text 12 Same line"), (13, ""), (14, "long " * 199_999 + "long")])
    assert got.where("n_chars <> length(text)").count() == 0
    tree = {r.path: r for r in page_text.site_style_trees(pages, host).where("host = 'a.org'").collect()}
    assert {p: r.pages for p, r in tree.items()} == {"/div.x1": 13, "/div.x2": 13}
    assert tree["/div.x1"].importance < 0.25 < 0.8 < tree["/div.x2"].importance
    assert page_text.extract_page_text(pages.limit(0), host).count() == 0
