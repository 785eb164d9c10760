"""The main text of web pages by site style trees.

Markup that names its purpose settles a branch of a page: an article is content; menus, footers, forms,
adverts and reader comments are not. For all other branches the pages of a host are merged into one style
tree, whose nodes are the containers that hold text, by the tags and classes on the way to them. A node
whose pages differ in content and layout is important; one that repeats the same on most pages is not, and
its branch is removed from each page.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import stored

HIDDEN_TAGS = frozenset("head title script style noscript template iframe object svg math audio video canvas".split())
NOISE_TAGS = frozenset("nav footer aside form menu dialog button select textarea".split())
CONTENT_TAGS = frozenset(["article", "main"])
CONTAINER_TAGS = frozenset("html body div section header center table tbody thead tfoot ul ol dl figure details fieldset".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre figcaption summary address hr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Which open elements of its own kind a new element ends: those that cannot hold it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
# Words in a class or id that name a part beside the text.
NOISE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo menu nav navbar navigation
    breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices newsletter subscribe popup modal share sharing
    social related comment comments disqus login search toolbar""".split())
NO_NAMES = frozenset(["has", "with", "no", "without"])  # "has-sidebar" names a page around a sidebar, not the sidebar

BLOCK_TAGS = CONTAINER_TAGS | CONTENT_TAGS | NOISE_TAGS | HIDDEN_TAGS | TEXT_TAGS

HIDDEN, NOISE, OPEN, CONTENT = range(4)


# A comment, a tag with its name and attributes, or another declaration.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|[!?/][^>]*+>)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
TELLING = re.compile("class|id|role|hidden", re.I)
# The content of these elements is text up to their own end tag, whatever stands in it.
RAW_END = {tag: re.compile(rf"</{tag}\b|\Z", re.I) for tag in ("script", "style", "title", "textarea", "iframe", "noscript")}


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): unescape(value.strip("\"'")).lower() for name, value in ATTRIBUTE.findall(text)}


@lru_cache(100_000)
def _kind(tag: str, attributes: str, around: int) -> int:
    """What an element inside one of kind ``around`` is."""
    found = _attributes(attributes)
    role, named = found.get("role", ""), re.findall(r"[a-z0-9]+", f"{found.get('class', '')} {found.get('id', '')}")
    if around == HIDDEN or tag in HIDDEN_TAGS or "hidden" in found:
        return HIDDEN
    if tag in ("html", "body"):
        return around
    if tag == "main" or role == "main":
        return CONTENT
    if tag in NOISE_TAGS or role in NOISE_ROLES or (tag == "header" and around != CONTENT):
        return NOISE
    if not NOISE_NAMES.isdisjoint(named) and NO_NAMES.isdisjoint(named):
        return NOISE
    return CONTENT if tag in CONTENT_TAGS and around != NOISE else around


class _Page:
    """The text blocks of a page as (kind, path of the container, text), in page order."""

    def __init__(self, html: str):
        self.blocks: list[tuple[int, str, str]] = []
        self.open: list[tuple[str, int, str]] = [("", OPEN, "")]  # tag, kind, path of the container
        self.text: list[str] = []
        at = 0
        while markup := MARKUP.search(html, at):
            self._add(html[at:markup.start()])
            at = markup.end()
            end, tag, attributes = markup.groups()
            if tag and end:
                self._end(tag.lower())
            elif tag:
                tag = tag.lower()
                self._start(tag, attributes)
                if tag in RAW_END:
                    start, at = at, RAW_END[tag].search(html, at).start()
                    self._add(html[start:at])
        self._add(html[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if text and self.open[-1][1] != HIDDEN:
            self.text.append(unescape(text) if "&" in text else text)

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text.clear()
            if text:
                self.blocks.append((self.open[-1][1], self.open[-1][2], text))

    def _start(self, tag: str, attributes: str) -> None:
        attributes = attributes if attributes and TELLING.search(attributes) else ""
        if tag not in BLOCK_TAGS:
            if tag == "br":
                self.text.append(" ")
            # Other tags are formatting, unless they name a part of the page.
            if tag in VOID_TAGS or not attributes or _kind(tag, attributes, self.open[-1][1]) == self.open[-1][1]:
                return
        self._end_block()
        ended = ENDS.get(tag, ())
        while self.open[-1][0] == "p" or self.open[-1][0] in ended:
            self.open.pop()
        if tag == "hr":
            return
        _, around, path = self.open[-1]
        if tag not in TEXT_TAGS:
            names = sorted(set(_attributes(attributes).get("class", "").split()))
            path = f"{path}/{'.'.join([tag, *names])}"
        self.open.append((tag, _kind(tag, attributes, around), path))

    def _end(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._end_block()
                del self.open[at:]
                return
            if tag in TEXT_TAGS and self.open[at][0] not in TEXT_TAGS:
                return


def page_blocks(html: str | None) -> list[tuple[int, str, str]]:
    """The text blocks of a page that are content or, on a page that declares none, may be."""
    blocks = _Page(html or "").blocks
    found = max((kind for kind, _, _ in blocks), default=OPEN)
    return [b for b in blocks if b[0] == max(found, OPEN)]


def _features(html: str | None) -> Iterator[tuple[str, bool, int]]:
    """What a page adds to the nodes of its site's tree: each text once, and the layout of each node."""
    digest = lambda text: int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
    nodes: dict[str, list[int]] = {}
    for kind, path, text in _Page(html or "").blocks:
        if kind == OPEN:
            nodes.setdefault(path, []).append(digest(text))
    for path, texts in nodes.items():
        yield path, True, len(texts)
        yield from ((path, False, text) for text in set(texts))


def page_features(html: pd.Series) -> pd.Series:
    return pd.Series([list(_features(page)) for page in html], dtype=object)


def site_style_trees(pages: DataFrame, host: Column, html: str = "html", layout_weight: float = 0.1,
                     prior_pages: int = 4) -> DataFrame:
    """The importance (0 to 1) of the nodes that markup leaves open: ``host``, ``path``, ``pages``, ``importance``.

    A text on n of a node's m pages adds log n / log m of noise: nothing if one page has it, 1 if all have.
    Content importance is 1 less the mean of this over the node's texts; layout importance is the entropy of the
    number of text blocks, to base m. Until there are many pages, ``prior_pages`` pages that say "important"
    outweigh them, so a node of one page stays. A NULL host is the empty host.
    """
    read_features = F.pandas_udf(page_features, "array<struct<path: string, layout: boolean, feature: long>>")
    features = pages.select(F.coalesce(host, F.lit("")).alias("host"), F.explode(read_features(html)).alias("f"))
    counted = features.groupBy("host", "f.path", "f.layout", "f.feature").agg(F.count(F.lit(1)).alias("n"))
    # Each page gives a node one layout, so the layouts add up to its pages.
    sums = counted.groupBy("host", "path").agg(
        F.sum(F.when(F.col("layout"), F.col("n"))).alias("pages"),
        F.sum(F.when(F.col("layout"), F.col("n") * F.ln("n"))).alias("layouts"),
        F.avg(F.when(~F.col("layout"), F.ln("n"))).alias("texts"))
    m, base = F.col("pages"), F.ln(F.greatest(F.col("pages"), F.lit(2)))
    layout, content = (F.ln(m) - F.col("layouts") / m) / base, 1 - F.col("texts") / base
    merged = layout_weight * layout + (1 - layout_weight) * content
    return sums.select("host", "path", "pages", ((m * merged + prior_pages) / (m + prior_pages)).alias("importance"))


def remaining_text(html: pd.Series, removed: pd.Series) -> pd.Series:
    """The texts of each page outside the branches whose paths are ``removed``, joined by spaces."""
    def text(page, paths):
        paths = frozenset(() if paths is None else paths)
        return " ".join(t for kind, path, t in page_blocks(page) if kind == CONTENT or path not in paths)

    return pd.Series([text(page, paths) for page, paths in zip(html, removed)], dtype=object)


def extract_page_text(pages: DataFrame, host: Column, page_id: str = "page_id", url: str = "url", html: str = "html",
                      min_importance: float = 0.5) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row for each row.

    On a page with an article (or main part), the text is all of it but the parts whose markup names another
    purpose. Elsewhere it is every branch that the site's style tree finds at least ``min_importance`` important.
    Character references are decoded, white space inside a block becomes one space, and blocks are joined by one
    space. Pages without text, NULL pages and empty ones have an empty text. Repeated rows count as pages of their
    own. Other columns are not read.
    """
    read = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                        F.coalesce(host, F.lit("")).alias("host"))
    # Written first, so that Spark knows the size of this short list when it plans the join.
    noise = stored(site_style_trees(read, F.col("host")).where(F.col("importance") < min_importance)
                   .groupBy("host").agg(F.collect_set("path").alias("removed")), "site-noise")
    text = F.pandas_udf(remaining_text, "string")("html", "removed")
    return (read.join(noise, "host", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
