"""Exact duplicates found by content-defined chunk recipes.

A text is cut where its own content says so, at the first sentence or line end after a least length.
Each chunk gets a short identifier, checked over the whole corpus to stand for one chunk only, and a
document becomes its ordered list of identifiers. Two texts are identical exactly if their lists are. Lists
are a hundredth of the text, so documents are compared and grouped without moving the text itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import ascii_lower, respread, sent_if_few, stored

# 1024 to 8191 characters up to a line or sentence end, or what is left.
CHUNK = r"(?s).{1024,8190}?[\n.]|.{1,8191}"


def chunk_recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """``docs`` (``text`` and other columns) with ``recipe``, the text's list of chunk identifiers, in place of the text.

    An identifier has ``id_bits`` bits. Where it would stand for several chunks of the corpus, those chunks are
    listed by another 64 bits of their digests instead; with 64 bits that happens to a handful of chunks in any
    corpus, about n^2 / 2^65 of n."""
    digests = F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), lambda c: F.sha2(c, 256))
    chunks = F.transform(digests, lambda d: F.struct(
        F.shiftrightunsigned(F.xxhash64(d), 64 - id_bits).alias("id"), F.xxhash64(F.lit(1), d).alias("check")))
    cut = stored(docs.withColumn("chunks", chunks).drop("text"), "chunk-recipes")
    ambiguous = (cut.select(F.explode("chunks").alias("c")).select("c.id", "c.check")
                 .groupBy("id").agg(F.min("check").alias("low"), F.max("check").alias("high"))
                 .where("low <> high").agg(F.collect_list("id")).scalar())
    return cut.withColumn("ambiguous", ambiguous).withColumn("recipe", F.transform("chunks", lambda c: F.when(
        F.array_contains("ambiguous", c["id"]), c["check"]).otherwise(c["id"]))).drop("chunks", "ambiguous")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", id_bits: int = 64) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    One row for each row of ``docs``: ``doc_id``, ``keep_id`` (the largest doc_id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text in UTF-8. A NULL text counts
    as empty, and empty texts are copies of each other. Rows that repeat a doc_id count each. A NULL
    doc_id is never the one to stay unless all of its group are NULL. Other columns are not read.
    """
    lowered = docs.select(F.col(doc_id).alias("doc_id"), ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    listed = chunk_recipes(lowered.withColumn("text_sha256", F.sha2("text", 256)), id_bits)
    groups = (listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select(respread(F.col("recipe")).alias("group"), "keep_id", "group_size"))
    return (listed.withColumn("group", respread(F.col("recipe"))).join(groups, "group", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Rows that repeat both doc_id and text are copies too, and one of them stays."""
    groups = stored(exact_duplicates(docs, doc_id, text), "exact-duplicates")
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest"))
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        gone = sent_if_few(stored(dropped.select("__id"), "dropped-copies"))
        return docs.join(gone, F.col(doc_id).eqNullSafe(F.col("__id")), "left_anti")
    gone = stored(dropped, "dropped-copies")
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text), F.lit(""))), 256)
    return (docs.withColumn("__text", digest)
            .join(gone, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__digest")), "left_anti")
            .dropDuplicates([doc_id, "__text"]).drop("__text"))
