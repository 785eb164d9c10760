"""A hashed maximum-entropy language model, trained and applied over the cluster.

The probability of a word is that of its class, given the words before it, times that of the word
within its class. Classes are a softmax over weights of hashed features: the word before, the one before
that (skipping one), and both as a pair. Within a class, the most likely model without features is the
smoothed share of each word's count. Counts cover all training texts. Weights are learned by gradient
steps on each partition's texts, starting from the same weights, and averaged by the number of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import stored
from cinerank.llm.words import Words, mixed, split_words, text_slices

CLASSES, FREQUENT = 64, 23  # class 0 is the end of the text, then one for each of the most frequent words
FEATURE_ROWS = 1 << 13  # for each of the three kinds of features
BATCH, STEP = 8192, 4096  # tokens that are scored at once, and that make one gradient step
HEAD_WORDS = 1 << 22  # words that executors hold in memory at most; the others' counts are joined
BLOCKS = 64  # in which weights travel


@dataclass(frozen=True)
class Model:
    tokens: int  # of the training texts
    texts: int
    vocabulary: int  # distinct tokens
    head: np.ndarray  # hashes of words that make up at least 1 / HEAD_WORDS of the tokens, in order
    head_counts: np.ndarray
    frequent: np.ndarray  # hashes of the words with classes of their own, in order
    class_tokens: np.ndarray
    class_words: np.ndarray
    weights: np.ndarray

    @property
    def bias(self) -> np.ndarray:
        return np.log((self.class_tokens + 1) / (self.class_tokens + 1).sum()).astype(np.float32)


def initials_class(data: np.ndarray, words: Words) -> np.ndarray:
    """The class of each word by its first two bytes, A-Z as a-z."""
    pair = np.stack([data[words.begin], data[np.minimum(words.begin + 1, len(data) - 1)]]).astype(np.uint64)
    pair += np.uint64(32) * ((pair >= 65) & (pair <= 90)).astype(np.uint64)
    groups = np.uint64(CLASSES - 1 - FREQUENT)
    return 1 + FREQUENT + (mixed(pair[0] * np.uint64(256) + pair[1]) % groups).astype(np.int64)


def _find(sorted_: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted array, and whether it is there."""
    if not len(sorted_):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)
    return at, sorted_[at] == values


def _tokens(model: Model, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, feature rows and text of every token: each text's words and its end."""
    texts = len(words.first) - 1
    classes, hashes = np.zeros(len(words.hash) + texts, np.int64), np.zeros(len(words.hash) + texts + 2, np.uint64)
    place = np.arange(len(words.hash)) + words.text
    own, frequent = _find(model.frequent, words.hash)
    classes[place] = np.where(frequent, 1 + own, initials_class(data, words)) if len(place) else 0
    hashes[place + 2] = words.hash
    before, earlier = hashes[1:-1], np.where(hashes[1:-1] == 0, np.uint64(0), hashes[:-2])
    features = [before, mixed(earlier), mixed(before * np.uint64(3) + earlier)]
    rows = np.stack([(f >> np.uint64(51)).astype(np.int64) + k * FEATURE_ROWS for k, f in enumerate(features)])
    text = np.repeat(np.arange(texts), np.diff(words.first) + 1)
    return classes, rows, text


def _log_softmax(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = weights[rows[0]] + bias
    for r in rows[1:]:
        scores += weights[r]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _learn(weights: np.ndarray, squares: np.ndarray, bias: np.ndarray, rows: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step on some tokens, in place. Each row has its own pace, by its past gradients."""
    gradient = np.exp(_log_softmax(weights, bias, rows))
    gradient[np.arange(len(classes)), classes] -= 1
    for r in rows:
        order = np.argsort(r.astype(np.int16), kind="stable")
        sorted_ = r[order]
        begin = np.flatnonzero(np.concatenate([[True], sorted_[1:] != sorted_[:-1]]))
        step, at = np.add.reduceat(gradient[order], begin), sorted_[begin]
        squares[at] += np.einsum("ij,ij->i", step, step)
        weights[at] -= rate * step / np.sqrt(squares[at] + 1)[:, None]


def train_language_model(docs: DataFrame, text: str = "text", rounds: int = 1, rate: float = 0.5) -> tuple[Model, DataFrame]:
    """Learn from the whole text of every row of ``docs``; NULL is an empty text. Returns the model and
    the table of all words' counts (``word``, ``class``, ``n``)."""
    texts, spark = docs.select(F.col(text).alias("text")), docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, starts in text_slices(batches, "text"):
            words = split_words(data, starts)
            word, at, n = np.unique(words.hash, return_index=True, return_counts=True)
            group = initials_class(data, words)[at] if len(at) else at
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.append(word, np.uint64(0)).view(np.int64), np.append(group, 0), np.append(n, len(starts) - 1))],
                ["word", "class", "n"])

    # Word 0 is the end of a text.
    counts = stored(texts.mapInArrow(count, "word long, class long, n long").groupBy("word")
                    .agg(F.min("class").alias("class"), F.sum("n").alias("n")).where("n > 0"), "word-counts")
    classes = {r["class"]: r for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    class_tokens, class_words = (np.array([classes[c][k] if c in classes else 0 for c in range(CLASSES)]) for k in ("n", "words"))
    tokens, texts_seen = int(class_tokens.sum()), int(class_tokens[0])
    top = counts.where("word <> 0").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    top.sort(key=lambda r: r.word % 2**64)
    for own, r in enumerate(top):
        class_tokens[[r["class"], 1 + own]] += [-r.n, r.n]
        class_words[[r["class"], 1 + own]] += [-1, 1]
    # No more than HEAD_WORDS words can be this frequent.
    head = counts.where((F.col("word") != 0) & (F.col("n") * HEAD_WORDS >= tokens)).select("word", "n").toArrow()
    words = head.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    model = Model(tokens, texts_seen, int(class_words.sum()), words[order], head.column("n").to_numpy()[order],
                  np.array([r.word % 2**64 for r in top], np.uint64), class_tokens, class_words,
                  np.zeros((3 * FEATURE_ROWS, CLASSES), np.float32))
    for _ in range(rounds if tokens else 0):
        model = replace(model, weights=_averaged_weights(texts, spark.sparkContext.broadcast(replace(model, head=None, head_counts=None)), rate))
    return model, counts


def _averaged_weights(texts: DataFrame, start, rate: float) -> np.ndarray:
    """Let each partition learn from its texts, and average what they learned."""
    schema = "block int, weights binary, n long"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = start.value, 0
        weights, squares, bias = model.weights.copy(), np.zeros(len(model.weights), np.float32), model.bias
        for _, data, starts in text_slices(batches, "text"):
            classes, rows, _ = _tokens(model, data, split_words(data, starts))
            for at in range(0, len(classes), STEP):
                _learn(weights, squares, bias, rows[:, at:at + STEP], classes[at:at + STEP], rate)
            seen += len(classes)
        if seen:
            yield packed({k: w * np.float32(seen) for k, w in enumerate(np.split(weights, BLOCKS))}, seen)

    def packed(blocks: dict[int, np.ndarray], n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int32()), pa.array([w.tobytes() for w in blocks.values()], pa.binary()),
             pa.array([n] * len(blocks), pa.int64())], ["block", "weights", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums block by block as they arrive, so memory holds one model however many parts there are."""
        sums, n = {}, {}
        for batch in batches:
            for block, weights, seen in zip(*(c.to_pylist() for c in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(weights, np.float32).astype(np.float64)
                n[block] = n.get(block, 0) + seen
        for block, total in sums.items():
            yield packed({block: (total / n[block]).astype(np.float32)}, n[block])

    learned = texts.mapInArrow(learn, schema).repartition("block").mapInArrow(add, schema).toArrow().sort_by("block")
    return np.frombuffer(b"".join(learned.column("weights").to_pylist()), np.float32).reshape(-1, CLASSES)


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each whole text of ``docs`` by a model of the texts in ``training``.

    One row for each row of ``docs``: ``doc_id``; ``n_tokens``, its words and one end; ``n_known``, those
    that occur in training; ``train_tokens``; ``base_score``, log10 of its probability by word counts alone
    with one added to each; and ``score``, log10 of its probability by the model. Words are compared
    without regard to the case of A-Z. NULL is an empty text, which has its end only. Without training
    texts all classes are equally likely. Other columns are not read."""
    model, counts = train_language_model(training, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        bias, sizes = model.bias, np.log10(model.class_tokens + model.class_words + 1.0)
        sizes[0] = 0  # the end is alone in its class
        logs = np.log10(model.head_counts + 1.0)
        for part, data, starts in text_slices(batches, "text"):
            words, n = split_words(data, starts), len(starts) - 1
            classes, rows, of = _tokens(model, data, words)
            chosen = np.concatenate([
                _log_softmax(model.weights, bias, rows[:, at:at + BATCH])[np.arange(len(classes[at:at + BATCH])), classes[at:at + BATCH]]
                for at in range(0, len(classes), BATCH)]).astype(np.float64) / math.log(10) - sizes[classes]
            at, known = _find(model.head, words.hash)
            rare = np.flatnonzero(~known)
            tail = pa.ListArray.from_arrays(np.searchsorted(rare, words.first).astype(np.int32), words.hash[rare].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.first) + 1), pa.array(np.bincount(words.text[known], minlength=n)),
                 pa.array(np.bincount(words.text[known], logs[at[known]], n).astype(np.float64)), pa.array(np.bincount(of, chosen, n)), tail],
                ["doc_id", "n_tokens", "n_known", "counts", "context", "rare"])

    scored = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, counts double, context double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    found = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
             .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counts")))
    words = F.col("counts") + F.coalesce("more_counts", F.lit(0.0))
    total = math.log10(model.tokens + model.vocabulary + 1)
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0)) + (1 if model.texts else 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (words + math.log10(model.texts + 1) - F.col("n_tokens") * total).alias("base_score"), (words + F.col("context")).alias("score"))
