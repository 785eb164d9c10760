"""The operators applied to a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (decontaminate, exact_dedup, filter_audit, language_id, language_model, line_dedup, manifest, mixing,
                          near_dedup, page_text, repeats, secrets, url_filter)
from cinerank.llm.tables import read_table

# Which sites and sections to crawl: (verdict, host, path prefix).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def page_text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the lines that its site repeats on many pages."""
    pages = read_table(spark, folder, "pages")
    return line_dedup.drop_site_lines(pages, "page_id", url_filter.url_host(F.col("url")),
                                      line_dedup.html_lines(F.col("html")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its group of identical texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the crawl rules."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of as many words as the corpus has takes."""
    return (mixing.mix_schedule(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how many words differ."""
    return decontaminate.find_benchmark_items(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page; either ``doc_id`` or ``page_id`` is set.

    A document declares its language in its label and belongs to its source; a page declares it in its
    markup and belongs to its host."""
    documents, pages = read_table(spark, folder, "documents"), read_table(spark, folder, "pages")
    none = F.lit(None).cast("long")
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    texts = documents.select("doc_id", none.alias("page_id"), "text", "lang", F.col("source").alias("host")).unionByName(
        pages.select(none.alias("doc_id"), "page_id", F.array_join(line_dedup.html_lines(F.col("html")), "\n").alias("text"),
                     declared.alias("lang"), url_filter.url_host(F.col("url")).alias("host")))
    model = language_id.train_trigram_model(documents)
    return language_id.identify_languages(texts, model, ["doc_id", "page_id"], "text", F.col("lang"), F.col("host"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that shares a passage of at least 50 words, with where its repeated words are."""
    return repeats.repeated_passages(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a model of the documents that a hash of the id doesn't hold out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    documents = read_table(spark, folder, "documents")
    return (language_model.score_texts(documents, documents.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other parts beside it."""
    return page_text.extract_page_text(read_table(spark, folder, "pages"), url_filter.url_host(F.col("url")))


def quality_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove of each language in every order: A short texts, B repeated words,
    C capitals, D markup characters, E copies."""
    cells = filter_audit.document_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.audit_orders(cells, "ABCDE")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof, tried out with lower-cased texts for about a third of the ids."""
    documents = read_table(spark, folder, "documents")
    return manifest.merkle_manifest(documents, manifest.lower_cased_sample(F.col("doc_id"), F.col("text")))
