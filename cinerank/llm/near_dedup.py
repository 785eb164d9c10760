"""Near-duplicate documents by HyperMinHash sketches and exact comparison.

A document is the set of its five-word shingles. Its sketch keeps, for each of 240 buckets of hash
values, the least value in 16 bits: the number of its leading zeros and ten bits that follow. Documents
that share a band of five registers are candidates for each other, which joins them into families.
Within a family, sketches estimate which pairs may be similar enough, and these are compared by their
full sets. Families are cut into blocks, and comparison skips pairs that are linked already, so that
neither rows nor links grow with the square of a family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.tables import sent_if_few, stored
from cinerank.llm.words import mixed, run_hash, split_words, text_slices, word_runs

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 48, 5  # at a similarity of 0.75, 2 pairs in a million share no band
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
CHANCE = 0.17 / 2**MANTISSA_BITS  # that registers of unrelated sets agree
MARGIN = 0.15  # five standard deviations of the estimate
BLOCK_SHINGLES = 1_500_000  # of a family that one task compares with as many others
_PROBES = np.array([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)]).T
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes. A text of fewer words is one shingle, and
    one without words has none."""
    words = split_words(data, starts)
    shingles, at = word_runs(words, SHINGLE_WORDS)
    bounds = np.searchsorted(at, words.first).tolist()
    sets = []
    for text, (low, high) in enumerate(zip(bounds, bounds[1:])):
        own = words.hash[words.first[text]:words.first[text + 1]] if low == high else ()
        sets.append(run_hash([own[i:i + 1] for i in range(len(own))]) if len(own) else np.unique(shingles[low:high]))
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, a row of 16-bit numbers. An empty bucket takes the register of the
    first filled one in an order of its own, so that small sets agree as often as they are similar."""
    least = np.full((len(sets), REGISTERS), _EMPTY)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    np.minimum.at(least.ravel(), row * REGISTERS + (values % np.uint64(REGISTERS)).astype(np.int64), mixed(values))
    filled = least != _EMPTY
    zeros = 64 - np.frexp(np.maximum(least, np.uint64(1)).astype(np.float64))[1].clip(1, 64)
    tail = (least << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    registers = (zeros * 2**MANTISSA_BITS).astype(np.uint16) + tail.astype(np.uint16)
    rows = np.flatnonzero(filled.any(1) & ~filled.all(1))
    first, own = registers[rows], filled[rows]
    part, open_ = first.copy(), ~own
    for probe in _PROBES:
        if not open_.any():
            break
        found = open_ & own[:, probe]
        part[found] = first[:, probe][found]
        open_ &= ~found
    registers[rows] = part
    return registers


def similar(shared: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def links_within(sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of which a chain of similar pairs connects them. If there are two
    blocks, only pairs between them are compared."""
    sizes, registers = np.array([len(s) for s in sets]), sketch(sets)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    marked, group, links = np.zeros(local.max(initial=0) + 1, bool), np.arange(len(sets)), []
    across = block.min() != block.max()
    for a in range(len(sets) - 1):
        others = a + 1 + np.flatnonzero(
            (group[a + 1:] != group[a]) & ((block[a + 1:] != block[a]) | (not across))
            & (100 * np.minimum(sizes[a + 1:], sizes[a]) >= percent * np.maximum(sizes[a + 1:], sizes[a])))
        agree = (registers[others] == registers[a]).mean(1)
        others = others[(agree - CHANCE) / (1 - CHANCE) >= percent / 100 - MARGIN]
        if not len(others):
            continue
        marked[local[starts[a]:starts[a + 1]]] = True
        if len(others) < len(sets) // 8:
            shared = np.array([np.count_nonzero(marked[local[starts[b]:starts[b + 1]]]) for b in others])
        else:
            shared = np.add.reduceat(marked[local].astype(np.int64), starts[:-1])[others]
        marked[local[starts[a]:starts[a + 1]]] = False
        for b in others[similar(shared, sizes[a], sizes[others], percent)]:
            if group[b] != group[a]:
                links.append((a, int(b)))
                group[group == group[b]] = group[a]
    return links


def near_duplicates(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more (75 at least).

    One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links reach) and ``kept`` (whether that is its own). Words are compared without regard to the
    case of A-Z. NULL, empty and blank texts have no shingles and no links. Rows that repeat a doc_id
    are one document. A NULL doc_id is never a component's name: such rows should be given ids first.
    Other columns are not read."""
    if percent < 75:
        raise ValueError("bands are made for similarities of 75 % and more")
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_slices(batches, "text"):
            sets = shingle_sets(data, starts)
            registers = sketch(sets).astype(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
            bands = run_hash([band, *np.moveaxis(registers, 2, 0)]).view(np.int64)
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets]).view(np.int64) for f in (np.asarray, mixed)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands.ravel())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    signed = stored(texts.mapInArrow(
        sign, f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    # Equal sets are one node from here on, so groups of copies cost nothing.
    same_set = ["n_shingles", "set_a", "set_b"]
    worded = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = worded.groupBy(*same_set, "bands").agg(F.min("doc_id").alias("node"))
    families = _families(nodes)
    links = _verified_links(texts, families, percent, id_type)
    moved = (worded.groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
             .join(connected_components(links), "node", "left")
             .where("copies > 1 OR component IS NOT NULL")
             .select(F.struct(*same_set).alias("set"), F.coalesce("component", "node").alias("component")))
    return (signed.withColumn("set", F.struct(*same_set)).join(moved, "set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _families(nodes: DataFrame) -> DataFrame:
    """(``node``, ``family``, ``blocks``) of all nodes that share a band with another, directly or by
    way of others; ``blocks`` is the number of parts in which the family is compared."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    leaders = (banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader <> last").select(F.struct("band").alias("at"), "leader"))
    candidates = banded.withColumn("at", F.struct("band")).join(leaders, "at").select("node", "leader").distinct()
    found = connected_components(candidates)
    members = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    weighed = members.join(nodes.select("node", "n_shingles"), "node")
    sizes = (weighed.groupBy("component").agg(F.sum(F.greatest("n_shingles", F.lit(500))).alias("weight"))
             .select(F.struct("component").alias("at"), F.ceil(F.col("weight") / BLOCK_SHINGLES).alias("blocks")))
    return stored(members.withColumn("at", F.struct("component")).join(sizes, "at")
                  .select("node", F.col("component").alias("family"), "blocks"), "families")


def _verified_links(texts: DataFrame, families: DataFrame, percent: int, id_type: str) -> DataFrame:
    def compare(rows: pa.Table) -> pa.Table:
        sets = [s for _, data, starts in text_slices(rows.to_batches(), "text") for s in shingle_sets(data, starts)]
        links = links_within(sets, rows.column("block").to_numpy(), percent)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        node = rows.column("node").combine_chunks()
        return pa.table({"a": node.take(pa.array(pairs[:, 0])), "b": node.take(pa.array(pairs[:, 1]))})

    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (texts.join(sent_if_few(families), F.col("doc_id") == F.col("node")).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "text"))
    return cells.groupBy("family", "low", "high").applyInArrow(compare, f"a {id_type}, b {id_type}")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each component of near-duplicates, with all its columns, and all documents without any.

    Rows that share an id, or have none, are documents of their own; those that repeat the text too stay or go
    together."""
    key = F.xxhash64(doc_id, text)
    gone = stored(near_duplicates(docs.select(key.alias("__row"), text), doc_id="__row", text=text, **options).where("NOT kept")
                  .select(F.col("doc_id").alias("__gone")), "near-duplicates")
    return docs.join(sent_if_few(gone), key == F.col("__gone"), "left_anti")
