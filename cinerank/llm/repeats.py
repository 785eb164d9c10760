"""Long passages that occur more than once in a corpus, by a sparse suffix array.

Suffixes are kept only at positions that their content selects, so that every copy of a passage is
kept at the same words: of all runs of 30 words that begin in 21 successive places, the one with the
least hash. Every passage of 50 words holds one. Suffixes whose first run occurs once are dropped, the
others are sorted over the cluster, and each is compared with its neighbours and extended both ways.

Neighbours share the most words after the run, but another suffix may share more before it. So what
could still be repeated, given the words shared after the run, is counted by hash: on the spot where all
suffixes with that run are at hand, which leaves little to be counted over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import stored
from cinerank.llm.words import Words, mixed, run_hash, split_words, text_slices
from cinerank.session import tidy_shuffles

PASSAGE_WORDS = 50
RUN_WORDS = 30
CONTEXT_WORDS = PASSAGE_WORDS - RUN_WORDS  # kept on each side of a run to extend matches
_FACTOR = 0xD6E8FEB86659FD93


def selected_suffixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the selected suffixes among all words, and the hash of each one's first run."""
    n = len(words.hash) - RUN_WORDS + 1
    if n <= CONTEXT_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ones = np.ones(len(words.hash), np.uint64)
    power, inverse = (np.multiply.accumulate(ones * np.uint64(f)) for f in (_FACTOR, pow(_FACTOR, -1, 2**64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * power, dtype=np.uint64)])
    runs = mixed((sums[RUN_WORDS:] - sums[:n]) * inverse[:n])
    windows = np.lib.stride_tricks.sliding_window_view(runs, CONTEXT_WORDS + 1)
    begin = np.flatnonzero(words.text[:len(windows)] == words.text[PASSAGE_WORDS - 1:])
    at = np.unique(begin + windows[begin].argmin(1))
    return at, runs[at]


def _contexts(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """16 bits of each word after a run and before it, from the run outwards; 0 beyond the text."""
    short = np.maximum(words.hash >> np.uint64(48), np.uint64(1)).astype(">u2")
    sides = []
    for steps in (RUN_WORDS + np.arange(CONTEXT_WORDS), -1 - np.arange(CONTEXT_WORDS)):
        place = at[:, None] + steps
        inside = (place >= words.first[words.text[at]][:, None]) & (place < words.first[words.text[at] + 1][:, None])
        sides.append(np.where(inside, short[place.clip(0, len(short) - 1)], 0).astype(">u2"))
    return sides[0], sides[1]


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(1)


def _sides(rows: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), ">u2").reshape(-1, CONTEXT_WORDS)


def _passages_around(rows: pa.Table, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of PASSAGE_WORDS that hold a row's run: the row, the words before the run, and a hash of
    the passage. ``chosen`` says which, with a column for each number of words after the run."""
    run = rows.column("run").to_numpy().view(np.uint64)
    after, before = (_sides(rows, name).astype(np.uint64) for name in ("after", "before"))
    found = []
    for right in range(CONTEXT_WORDS + 1):
        left = CONTEXT_WORDS - right
        at = np.flatnonzero(chosen[:, right])
        at = at[(after[at, :right] != 0).all(1) & (before[at, :left] != 0).all(1)]
        split = np.full(len(at), right, np.uint64)
        found.append((at, np.full(len(at), left), run_hash([run[at], split, *after[at, :right].T, *before[at, :left].T])))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold a passage of at least 50 words which also occurs elsewhere, in another
    document or again in the same: ``doc_id``, ``passages`` (start and end in words, end exclusive, in
    order and not overlapping) and ``repeated_words``.

    Words are compared without regard to the case of A-Z. Documents without such a passage have no
    row, so NULL, empty and short texts have none. Rows that repeat a doc_id are texts of one document,
    whose passages come together. Other columns are not read."""
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_slices(batches, "text"):
            words = split_words(data, starts)
            at, run = selected_suffixes(words)
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(words.text[at])), pa.array(run.view(np.int64))], ["doc_id", "run"])

    suffixes = stored(texts.mapInArrow(select, f"doc_id {id_type}, run long"), "suffixes")
    repeated = suffixes.groupBy("run").count().where("count > 1").select(F.struct("run").alias("at"))
    with tidy_shuffles(docs.sparkSession):
        wanted = stored(suffixes.withColumn("at", F.struct("run")).join(repeated, "at", "left_semi")
                        .groupBy(F.col("doc_id").alias("holder")).agg(F.collect_set("run").alias("runs")), "repeated-runs")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_slices(batches, "text"):
            words = split_words(data, starts)
            at, run = selected_suffixes(words)
            lists = rows.column("runs")
            known = np.sort(lists.flatten().to_numpy(zero_copy_only=False))
            keep = np.isin(run.view(np.int64), known)
            at, run = at[keep], run[keep]
            if not len(at):
                continue
            after, before = _contexts(words, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), *(pa.array([r.tobytes() for r in side], pa.binary()) for side in (after, before)),
                 rows.column("doc_id").take(pa.array(words.text[at])), pa.array(at - words.first[words.text[at]])],
                ["run", "after", "before", "doc_id", "place"])

    order = ["run", "after", "before", "doc_id", "place"]
    # Checkpointed rather than stored: the order of partitions and rows is the suffix array.
    with tidy_shuffles(docs.sparkSession):
        array = (texts.join(wanted, F.col("doc_id") == F.col("holder")).select("doc_id", "text", "runs")
                 .mapInArrow(describe, f"run long, after binary, before binary, doc_id {id_type}, place long")
                 .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint())

    def first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                part = pa.array([TaskContext.get().partitionId()], pa.int32())
                yield pa.RecordBatch.from_arrays([part, *batch.slice(0, 1).columns], ["part", *order])
                break

    # One row for each partition: the right neighbour of the last suffix in the partition before.
    heads = array.mapInArrow(first_row, "part int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in array.schema)).toArrow()
    heads = heads.sort_by("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        later = heads.filter(pa.compute.greater(heads.column("part"), part)).slice(0, 1).drop_columns(["part"])
        carried = None

        def matches(rows: pa.Table, first: bool, last: bool) -> Iterator[pa.RecordBatch]:
            """What neighbours share, and what else is repeated of all rows between the outer two: without
            ``passage`` if that is certain, else with the hash to count. An outer row's passages are added, all
            of them, where it has no neighbour beyond to compare with."""
            run, place, ids = (rows.column(c).combine_chunks() for c in ("run", "place", "doc_id"))
            run, place = run.to_numpy(), place.to_numpy()
            equal = run[1:] == run[:-1]
            right, left = (_equal_words(s[1:], s[:-1]) * equal for s in (_sides(rows, "after"), _sides(rows, "before")))
            same = np.flatnonzero(equal & (right + left >= CONTEXT_WORDS))
            both = np.concatenate([same, same + 1])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(both)), pa.array(place[both] - np.tile(left[same], 2)),
                 pa.array(place[both] + RUN_WORDS + np.tile(right[same], 2)), pa.nulls(len(both), pa.int64())],
                ["doc_id", "start", "end", "passage"])
            splits = np.arange(CONTEXT_WORDS + 1)
            shared = equal[:, None] & (splits <= right[:, None]) & (CONTEXT_WORDS - splits <= left[:, None])
            chosen = np.zeros((len(rows), len(splits)), bool)
            # Of neighbours that share a passage, the first one counts for all.
            chosen[1:-1] = (splits <= np.maximum(right[:-1], right[1:])[:, None]) & ~shared[:-1]
            chosen[0] |= first
            chosen[-1] |= last
            at, before, passage = _passages_around(rows, chosen)
            # A run that neither outer row has is complete, and so are the counts of its passages.
            complete = (run[at] != run[0]) & (run[at] != run[-1])
            _, which, count = np.unique(passage[complete], return_inverse=True, return_counts=True)
            keep = ~complete
            keep[complete] = count[which] > 1
            at, before, passage, complete = at[keep], before[keep], passage[keep], complete[keep]
            start = place[at] - before
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at)), pa.array(start), pa.array(start + PASSAGE_WORDS),
                 pa.array(passage.view(np.int64), mask=complete)], ["doc_id", "start", "end", "passage"])

        for batch in batches:
            if len(batch):
                rows = pa.Table.from_batches([batch])
                rows = rows if carried is None else pa.concat_tables([carried, rows.cast(carried.schema)])
                yield from matches(rows, carried is None, False)
                carried = rows.slice(max(0, len(rows) - 2))
        if carried is not None and len(later):
            yield from matches(pa.concat_tables([carried, later.cast(carried.schema)]), False, False)
        elif carried is not None and len(carried) == 2:
            yield from matches(carried, False, True)

    compared = stored(array.mapInArrow(compare, f"doc_id {id_type}, start long, end long, passage long"), "matches")
    counted = compared.where("passage IS NOT NULL")
    again = counted.groupBy("passage").count().where("count > 1").select(F.struct("passage").alias("at"))
    found = (compared.where("passage IS NULL").drop("passage")
             .unionByName(counted.withColumn("at", F.struct("passage")).join(again, "at", "left_semi").drop("at", "passage")))
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.expr("array_repeat(struct(0L AS start, 0L AS end), 0)"),
        lambda done, p: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= p["start"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                             F.greatest(F.try_element_at(done, F.lit(-1))["end"], p["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(p))))
    return (found.groupBy("doc_id").agg(merged.alias("passages"))
            .withColumn("repeated_words", F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])))
