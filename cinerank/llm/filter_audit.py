"""What each filter removes in every order in which a set of filters can run.

A document is reduced to its mask: one bit for each filter that it fails. Documents of a part with the
same mask behave alike in every order, so they are counted once as a cell, and the orders are played
through on cells. A recursive query extends each prefix of filters by every filter not used yet, carries
the filters applied so far as bits, and says for each mask what the new step does to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cinerank.llm.tables import UPPER, WORD, stored

MAX_FILTERS = 6  # 6 filters have 1,957 prefixes and 64 masks; a seventh would pass Spark's limit on recursive rows

STEPS_SQL = """
WITH RECURSIVE steps (prefix, applied, bit, mask) AS (
    SELECT '', 0, 0, mask FROM (SELECT DISTINCT mask FROM {cells})
    UNION ALL
    SELECT concat(prefix, substr({names}, unused + 1, 1)), applied | shiftleft(1, unused), shiftleft(1, unused), mask
    FROM (SELECT prefix, applied, mask, explode(filter(sequence(0, length({names}) - 1),
                 i -> (applied & shiftleft(1, i)) = 0)) AS unused
          FROM steps WHERE length(prefix) < length({names}))
)
SELECT prefix, mask,
       (mask & applied) = 0 AS kept,
       (mask & applied) = bit AND (mask & bit) <> 0 AS removed,
       (mask & bit) <> 0 AND (mask & applied) <> bit AS redundant,
       mask = bit AS unique_fails
FROM steps WHERE prefix <> ''
"""


def text_mask(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: 1 for under 200 words, 2 for fewer distinct words than
    half of all, 4 for over 3% capital letters A-Z, 8 for any of ``#$%&*|``. NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    fails = [F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * capitals > 3 * F.length(text),
             F.length(F.translate(text, "#$%&*|", "")) < F.length(text)]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def document_cells(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   part: str = "lang") -> DataFrame:
    """Documents counted by ``part`` and mask: columns ``part``, ``mask``, ``documents``, ``good`` and ``toxic``.

    The mask has the bits of ``text_mask`` and 16 for a text that a smaller ``doc_id`` has too, in any part.
    A NULL part is the empty string. A NULL id comes after all others; of rows that share id and text, one is
    the original. ``labels`` (``doc_id``, ``quality``, ``toxic``) may lack documents, which are then neither
    good nor toxic; of several labels, any 1 counts. Other columns are not read.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = stored(
        docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                    text_mask(F.col(text)).alias("mask"),
                    F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))
        .join(marks, "id", "left").na.fill(False, ["good", "toxic"]), "document-masks")
    # Equal texts share the first four bits, so the originals are counted with the bit unset, and of all
    # rows what is left over has it set. No text group is ever gathered.
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "part", "good", "toxic")).alias("first")
    originals = rows.groupBy("digest", "mask").agg(first).select("mask", "first.part", "first.good", "first.toxic")
    sign = lambda df, original: df.select("part", "mask", "good", "toxic", F.lit(original).alias("original"))
    counted = sign(rows, 0).unionByName(sign(originals, 1)).groupBy("part", "mask", "good", "toxic").agg(
        F.count(F.when(F.col("original") == 1, 1)).alias("originals"),
        F.count(F.when(F.col("original") == 0, 1)).alias("all"))
    return (counted.select("part", "good", "toxic", F.explode(F.array(
                F.struct("mask", F.col("originals").alias("n")),
                F.struct((F.col("mask") + 16).alias("mask"), (F.col("all") - F.col("originals")).alias("n")))).alias("cell"))
            .groupBy("part", "cell.mask").agg(
                F.sum("cell.n").alias("documents"),
                F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
                F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic")))


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """Play every order of ``filters`` through on ``cells`` (``part``, ``mask``, ``documents``, ``good``, ``toxic``).

    ``filters`` names each filter by one letter, the lowest bit first; at most ``MAX_FILTERS``. Returns one row
    for each part, ``filter_order`` and ``step`` (from 1), with the documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing its filter, removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed and labelled so) and ``shapley``: what its filter removes, summed
    over all orders. No cells give no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or len(set(filters)) < len(filters):
        raise ValueError(f"one to {MAX_FILTERS} different letters are needed, not {filters!r}")
    cells = stored(cells, "filter-cells")
    steps = cells.sparkSession.sql(STEPS_SQL.replace("{names}", f"'{filters}'"), cells=cells)
    total = lambda column, when: F.sum(F.when(F.col(when), F.col(column)).otherwise(0)).alias
    metrics = stored(steps.join(cells, "mask").groupBy("part", "prefix").agg(
        total("documents", "kept")("kept"), total("documents", "removed")("removed"),
        total("documents", "redundant")("redundant"), total("documents", "unique_fails")("unique_fails"),
        total("good", "removed")("good_lost"), total("toxic", "removed")("toxic_lost")), "filter-steps")
    orders = (metrics.select(F.col("prefix").alias("filter_order")).where(F.length("prefix") == len(filters)).distinct()
              .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
              .withColumn("prefix", F.substr("filter_order", F.lit(1), F.col("step"))))
    by_filter = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return (metrics.join(orders, "prefix").withColumn("shapley", F.sum("removed").over(by_filter))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
