"""Search for benchmark items in documents, allowing for some changed, missing or added words.

With an error budget of k words, an item is split into k + 1 pieces: wherever the item occurs within
its budget, at least one piece is unchanged. Unchanged pieces are found by hash in one pass over the
texts, and around each the edit distance is computed bit-parallel after Myers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cinerank.llm.tables import row_key, stored
from cinerank.llm.words import Words, run_hash, split_words, text_slices, without_edge_marks, word_runs

PIECE_WORDS = 5  # the least length of a piece, so that chance hits are rare
ITEMS_PER_SCAN = 50_000
LEAST_WORDS = 4  # of an item; shorter ones occur in any text


def error_budget(words: int, error_rate: float) -> int:
    """Words that may differ, so few that every piece keeps PIECE_WORDS words."""
    return max(0, min(int(words * error_rate), words // PIECE_WORDS - 1))


def _bare_words(data: np.ndarray, starts: np.ndarray) -> Words:
    """Words without the quotation marks, brackets and other punctuation around them."""
    return split_words(without_edge_marks(data, starts), starts)


def best_distance(item: list[int], text: list[int]) -> int:
    """The least number of words to change, drop or add to turn ``item`` into some part of ``text``."""
    m = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance, best = full, 0, m, m  # bits: where the column rises or falls by one
    for word in text:
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        steady = same | down
        up, down = fall | ~(steady | rise) & full, rise & steady
    return best


class ItemIndex:
    """Pieces of a block of benchmark items by the hash of their first words."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        texts = [(text or "").encode() for _, text in items]
        starts = np.cumsum([0, *map(len, texts)])
        words = _bare_words(np.frombuffer(b"".join(texts), np.uint8), starts)
        self.ids = [i for i, _ in items]
        self.words = [words.hash[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
        self.budgets = [error_budget(len(w), error_rate) for w in self.words]
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for item, (own, budget) in enumerate(zip(self.words, self.budgets)):
            length = min(PIECE_WORDS, len(own))
            for piece in range(budget + 1 if len(own) >= LEAST_WORDS else 0):
                at = piece * len(own) // (budget + 1)
                key = int(run_hash([np.array([h], np.uint64) for h in own[at:at + length]])[0])
                pieces.setdefault(length, []).append((key, item, at))
        self.pieces = {}
        for length, found in pieces.items():
            found.sort()
            self.pieces[length] = (np.array([k for k, _, _ in found], np.uint64), [x[1:] for x in found])

    def search(self, data: np.ndarray, starts: np.ndarray) -> dict[tuple[int, int], int]:
        """The distance of each (text, item) within the item's budget."""
        words, found = _bare_words(data, starts), {}
        tried = set()
        for length, (keys, pieces) in self.pieces.items():
            runs, at = word_runs(words, length)
            low = np.searchsorted(keys, runs)
            hits = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == runs)
            for hit in hits.tolist():
                place, text = int(at[hit]), int(words.text[at[hit]])
                for k in range(int(low[hit]), len(keys)):
                    if keys[k] != runs[hit]:
                        break
                    item, offset = pieces[k]
                    if found.get((text, item)) == 0 or (text, item, place - offset) in tried:
                        continue
                    tried.add((text, item, place - offset))
                    budget, begin = self.budgets[item], place - offset
                    window = words.hash[max(words.first[text], begin - budget):
                                        min(words.first[text + 1], begin + len(self.words[item]) + budget)]
                    distance = best_distance(self.words[item], window.tolist())
                    if distance <= min(budget, found.get((text, item), budget)):
                        found[text, item] = distance
        return found


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """All (``doc_id``, ``item_id``) where the document holds the item, and ``distance``, the words
    that differ there. Up to ``error_rate`` of an item's words may differ, but never so many that a
    piece gets shorter than PIECE_WORDS. Words are compared without regard to the case of A-Z and to
    punctuation before and after them.

    NULL and empty texts hold nothing, and items of fewer than LEAST_WORDS words are nowhere found. Rows that repeat a
    document, and items that repeat, are found each. Other columns are not read. The benchmark goes
    to the executors in blocks of ITEMS_PER_SCAN items, each with a pass over the documents."""
    spark = docs.sparkSession
    schema = (f"doc_id {docs.schema[doc_id].dataType.simpleString()}, "
              f"item_id {benchmark.schema[item_id].dataType.simpleString()}, distance int")
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def scan(items: list[tuple[object, str]]) -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex(items, error_rate))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, starts in text_slices(batches, "text"):
                found = sorted(index.value.search(data, starts).items())
                if not found:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array([t for (t, _), _ in found], pa.int64())),
                     pa.array([index.value.ids[i] for (_, i), _ in found], item_type),
                     pa.array([d for _, d in found], pa.int32())], ["doc_id", "item_id", "distance"])

        return texts.mapInArrow(search, schema)

    blocks = batched(((r[0], r[1]) for r in benchmark.select(item_id, item_text).toLocalIterator()), ITEMS_PER_SCAN)
    scans = [scan(list(block)) for block in blocks]
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns. Rows that share an id, or
    have none, are judged each by its own text."""
    key = row_key(text, doc_id)
    found = stored(find_benchmark_items(docs.withColumn("__row", key), benchmark, doc_id="__row", text=text, **options)
                   .select(F.col("doc_id").alias("__found")).distinct(), "contaminated")
    return docs.join(found, key == F.col("__found"), "left_anti")
