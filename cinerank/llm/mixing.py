"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order. A document's virtual finish time is the number of
words of its source up to and including it, divided by the source's target; so all sources reach time
1 when they have given their target. Taking documents from all queues by finish time until the budget
is spent gives every source its share, and any prefix of the mix has the same proportions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.tables import WORD, stored


def source_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], budget: float, max_repeats: int
) -> dict[str | None, float]:
    """Share ``budget`` by weight. A target stops at ``max_repeats`` times its source's size, and the
    excess is shared by weight among the others until none is above."""
    targets, rest, waiting = dict.fromkeys(sizes, 0.0), float(budget), set(sizes)
    while waiting:
        unit = max(0.0, rest) / sum(weights[s] for s in waiting)
        full = {s for s in waiting if unit * weights[s] >= max_repeats * sizes[s]}
        for s in full or waiting:
            targets[s] = float(max_repeats * sizes[s]) if full else unit * weights[s]
        rest -= sum(targets[s] for s in full)
        waiting = waiting - full if full else set()
    return targets


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights from a repeating list, for sources by code point with NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _served(rows: DataFrame) -> DataFrame:
    """Add the running total of ``size`` in each source's order.

    It is built from slices of that order, about the square root of the source's rows in number and in length, so
    no task holds a whole source."""
    key = [F.coalesce("source", F.lit("")), F.col("source").isNull(), "slice"]
    before = (rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("source_"), F.col("slice").alias("slice_"),
                      (F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")).alias("before")))
    served = F.col("before") + F.sum("size").over(Window.partitionBy(*key).orderBy("turn", "doc_id"))
    return (rows.join(before, F.col("source").eqNullSafe(F.col("source_")) & (F.col("slice") == F.col("slice_")))
            .select(*rows.columns, served.alias("served")))


def _last_lap(queue: DataFrame, sizes: dict[str | None, int], targets: dict[str | None, float]) -> DataFrame:
    """The documents with which each source fills what its whole laps leave of its target: ``doc_id``, ``source`` and
    ``at``, the words served up to and including the document.

    A source serves its queue until a document is too long for what is left, passes over it, and goes on with the
    later ones that fit, until none does or a thousandth of the target is left. If the shortest document left out
    ends nearer to the target, it is taken as well, as far as other sources leave room in the budget."""
    laps = {s: targets[s] // sizes[s] * sizes[s] if sizes[s] else 0 for s in sizes}
    gaps = {s: targets[s] - laps[s] for s in sizes if targets[s] > laps[s]}
    waiting, parts, short = queue.where("size > 0"), [], dict(gaps)
    while gaps:
        left = queue.sparkSession.createDataFrame([(s, float(gap), targets[s] - gap) for s, gap in gaps.items()],
                                                  "source_ string, gap double, start double")
        waiting = (waiting.drop("gap", "start", "served").join(left, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
                   .where("size <= gap"))
        waiting = stored(_served(waiting), "mix-last-lap")
        fitting = waiting.where("served <= gap")
        parts.append(fitting.select("doc_id", "source", (F.col("start") + F.col("served")).alias("at")))
        filled = {r.source: r.served for r in fitting.groupBy("source").agg(F.max("served").alias("served")).collect()}
        short |= {s: gaps[s] - words for s, words in filled.items()}
        gaps = {s: short[s] for s in filled if short[s] > targets[s] / 1000}
        waiting = waiting.where("served > gap")
    lap = queue.select("doc_id", "source", F.lit(0.0).alias("at")).limit(0)
    for part in parts:
        lap = lap.unionByName(part)
    taken = lap.select(F.struct("doc_id", "source").alias("key"))
    next_ones = (queue.where("size > 0").withColumn("key", F.struct("doc_id", "source")).join(taken, "key", "left_anti")
                 .groupBy("source").agg(F.min(F.struct("size", "turn", "doc_id")).alias("next")).collect())
    room, last = sum(short.values()), []
    for r in sorted(next_ones, key=lambda r: (-short.get(r.source, 0), r.source or "")):
        if r.next.size < 2 * short.get(r.source, 0) and r.next.size <= room:
            room -= r.next.size
            last.append((r.next.doc_id, r.source, float(targets[r.source] - short[r.source] + r.next.size)))
    return lap.unionByName(queue.sparkSession.createDataFrame(last, lap.schema))


def mix_schedule(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How many words the mix takes of each document.

    The budget is ``share`` of all words. ``weights`` has one entry for each source, by default those
    of ``cycled_weights``. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``copies`` (how often the mix takes the document, at most
    ``max_repeats``), ``taken`` (words, repeats counted) and ``times`` (virtual finish times of its
    copies). Documents are taken whole; one too long for what its source may still give is passed over, so a
    source ends within its shortest document left out, or a thousandth, of its target.

    NULL and empty texts have size 0 and are never taken. NULL is a source of its own. Rows that share
    doc_id and source are one document of their summed size. The order depends on ids and ``seed``
    only, so reruns agree. The driver holds one row for each source.
    """
    items = stored(docs.groupBy(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"))
                   .agg(F.sum(F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0))).cast("long").alias("size")),
                   "document-sizes")
    stats = items.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r.source: r.words for r in stats}
    budget = share * sum(sizes.values())
    targets = source_targets(sizes, weights or cycled_weights(list(sizes)), budget, max_repeats)
    sources = docs.sparkSession.createDataFrame(
        [(r.source, r.words, targets[r.source], math.isqrt(r.rows) + 1) for r in stats],
        "source_ string, source_size long, target double, slices long")
    queue = stored(_served(
        items.join(sources, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
        .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "source"))
        .withColumn("slice", F.floor((F.col("turn") / 2.0**64 + 0.5) * F.col("slices"))).drop("slices")), "mix-queue")
    lap = _last_lap(queue, sizes, targets).select(F.col("doc_id").alias("id_"), F.col("source").alias("source_"), "at")
    place = lambda words, n: F.struct((words / F.col("target")).alias("finish"), F.col("turn"), n.cast("int").alias("copy"))
    laps = F.floor(F.col("target") / F.col("source_size")).cast("int")
    whole = F.transform(F.slice(F.array(*[F.lit(n) for n in range(max_repeats)]), F.lit(1), laps),
                        lambda n: place(n * F.col("source_size") + F.col("served"), n))
    timed = stored(
        queue.join(lap, F.col("doc_id").eqNullSafe(F.col("id_")) & F.col("source").eqNullSafe(F.col("source_")), "left")
        .withColumn("order", F.when((F.col("size") > 0) & (F.col("target") > 0), F.concat(
            whole, F.when(F.col("at").isNull(), F.array()).otherwise(F.array(place(F.col("at"), laps)))))), "mix-times")
    last = _last_within(timed.select("size", F.explode("order").alias("at")), budget, sum(r.rows for r in stats))
    order = F.coalesce("order", F.array())
    taken = F.slice(order, 1, 0) if last is None else F.filter(order, lambda at: at <= last)
    return (timed.withColumn("order", taken).withColumn("copies", F.size("order"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), F.col("order.finish").alias("times")))


def _last_within(copies: DataFrame, budget: float, rows: int):
    """The last of the copies, ordered by ``at``, that the budget covers, as a literal; None if even
    the first is too long. The order is cut in even ranges of time, and only the range in which the
    budget ends is looked at row by row."""
    ranges = math.isqrt(rows) + 1
    # By time 1 only the last document of each source is outstanding.
    ranged = copies.withColumn("range", F.floor(F.least(F.col("at.finish"), F.lit(4.0)) * ranges))
    spent, last_range = 0, None
    for r in sorted(ranged.groupBy("range").agg(F.sum("size").alias("words"), F.max("at").alias("last")).collect(),
                    key=lambda r: r.range):
        if spent + r.words > budget:
            inside = (ranged.where(F.col("range") == r.range)
                      .withColumn("spent", F.sum("size").over(Window.partitionBy("range").orderBy("at")))
                      .where(F.col("spent") <= budget - spent).agg(F.max("at").alias("last")).first())
            last_range = inside.last or last_range
            break
        spent, last_range = spent + r.words, r.last
    if last_range is None:
        return None
    return F.struct(F.lit(last_range.finish).alias("finish"), F.lit(last_range.turn).cast("long").alias("turn"),
                    F.lit(last_range.copy).alias("copy"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` in the order of their virtual finish times, each as often
    as ``mix_schedule`` takes it, with its ``mix_copy`` (from 0) and ``mix_time``.

    Rows are sorted over all files of the result, so any first part of them is a mix as well. Input columns
    of these two names are replaced."""
    plan = (mix_schedule(docs, doc_id=doc_id, source=source, **options).where("copies > 0")
            .select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("times").alias("__times")))
    return (docs.drop("mix_copy", "mix_time")
            .join(plan, F.col(doc_id).eqNullSafe(F.col("__id")) & F.col(source).eqNullSafe(F.col("__source")))
            .select(*[c for c in docs.columns if c not in ("mix_copy", "mix_time")],
                    F.posexplode("__times").alias("mix_copy", "mix_time")).sort("mix_time", doc_id))
