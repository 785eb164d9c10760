"""Removal of a site's boilerplate lines: those that a large share of its pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import respread, stored

BLOCK_TAGS = "address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def html_lines(html: Column) -> Column:
    """The visible text of a page as lines, one for each block element; no empty lines."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    return text_lines(F.regexp_replace(text, r"<[^>]*>", " "))


def text_lines(text: Column) -> Column:
    """The lines of a text without surrounding spaces; no empty lines. NULL has none."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def drop_site_lines(
    pages: DataFrame,
    page_id: str,
    host: Column,
    lines: Column,
    max_share: float = 0.1,
    min_pages: int = 3,
) -> DataFrame:
    """Drop from each page the lines that over ``max_share`` of its host's pages contain.

    ``min_pages`` is the least number of pages that make a line boilerplate, so that a host with one
    or two pages keeps its text. A line that a page repeats counts once for the page. Returns
    ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and ``text``, the other lines in their order;
    one row for each row of ``pages``. Pages without text have no lines and an empty ``text``; a NULL
    host is a host of its own. Other columns are not read.

    A host has at most (mean lines of a page) / ``max_share`` such lines, which bounds the list that
    joins its pages. Lines are compared by 128 bits of hash.
    """
    split = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), lines.alias("lines"),
                         # never NULL, so that it can be a join key
                         F.concat(F.when(host.isNull(), "-").otherwise("+"), F.coalesce(host, F.lit(""))).alias("site"))

    def key(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))

    counted = (split.select("site", F.explode(F.transform(F.array_distinct("lines"), key)).alias("line"))
               .groupBy("site", "line.a", "line.b").agg(F.count(F.lit(1)).alias("pages")))
    totals = split.groupBy("site").agg(F.count(F.lit(1)).alias("total"))  # reads no page's text
    # Written first, so that Spark knows how short the list is before it plans how to join the pages: in most
    # crawls it fits on every executor, and no page's text moves.
    boilerplate = stored(counted.where(F.col("pages") >= min_pages)
                         .join(totals, "site").where(F.col("pages") > F.col("total") * max_share)
                         .groupBy("site").agg(F.collect_list(F.struct("a", "b")).alias("dropped"))
                         .select(respread(F.col("site")).alias("site_key"), "dropped"), "site-lines")
    joined = (split.withColumn("site_key", respread(F.col("site"))).join(boilerplate, "site_key", "left")
              .withColumn("kept", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
                  F.filter("lines", lambda line: ~F.array_contains("dropped", key(line))))))
    return joined.select("page_id", "host", F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                         F.array_join("kept", "\n").alias("text"))
