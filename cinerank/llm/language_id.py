"""Language identification by Bayesian fusion of text, declared language and where the text is from.

The text counts through a naive Bayes model of byte trigrams. What a page declares counts as much as
such declarations proved true elsewhere in the corpus. The prior comes from the other texts of the
host, smoothed by its domain, that by the address suffix, and that by the whole corpus.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import respread, row_key, stored
from cinerank.llm.words import text_slices

UNKNOWN = "und"
_BUCKETS = 1 << 15
# Letters in lower case; every other ASCII byte is a gap between words.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter, and the text of each."""
    letters = np.concatenate([[32], _LETTER[data], [32]]).astype(np.uint32)
    at = np.flatnonzero(letters[1:-1] != 32)
    before, after = letters[at], letters[at + 2]
    text = np.searchsorted(starts, at, "right") - 1
    before = np.where(at == starts[text], 32, before)
    after = np.where(at + 1 == starts[text + 1], 32, after)
    mix = (before * 65536 + letters[at + 1] * 256 + after).astype(np.uint32) * np.uint32(2654435761)
    return mix >> np.uint32(17), text


@dataclass(frozen=True)
class TrigramModel:
    languages: list[str]  # the last is UNKNOWN: text in which all trigrams are equally likely
    weights: np.ndarray  # log likelihood of each trigram in each language, against UNKNOWN

    def evidence(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log likelihood of each text in each language. Neighbouring trigrams share letters, so that
        each counts a third."""
        trigrams, text = _trigrams(data, starts)
        return np.stack([np.bincount(text, w[trigrams], len(starts) - 1) / 3 for w in self.weights], 1)


def _language_code(label: Column) -> Column:
    """The first part of a language code in lower case (``en-GB`` is ``en``); NULL if it names no language."""
    code = F.regexp_extract(F.lower(label), "^[a-z]+", 0)
    return F.when(~code.isin("", UNKNOWN), code)


def _constant(value: dict, kind: str) -> Column:
    """A map as one literal, however many entries it has."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def train_trigram_model(
    docs: DataFrame, rows_per_language: int = 5_000,
    doc_id: str = "doc_id", text: str = "text", language: str = "lang",
) -> TrigramModel:
    """Learn trigram frequencies of every language that labels a text, however rare, from all its rows or
    about ``rows_per_language`` of them, chosen by hash."""
    labelled = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _language_code(F.col(language)).alias("label"))
                .where("label IS NOT NULL AND text IS NOT NULL"))
    rows = {r.label: r.rows for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).collect()}
    languages = sorted(rows)
    place = {label: k for k, label in enumerate(languages)}
    limits = _constant({label: math.ceil(1e6 * rows_per_language / n) for label, n in rows.items()}, "map<string, long>")
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(3)), F.lit(1_000_000)) < limits[F.col("label")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS), np.int64)
        for part, data, starts in text_slices(batches, "text"):
            trigrams, at = _trigrams(data, starts)
            label = np.array([place[x] for x in part.column("label").to_pylist()], np.int64)
            counts += np.bincount(label[at] * _BUCKETS + trigrams, minlength=counts.size).reshape(counts.shape)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["cell", "n"])

    cells = (sample.select("text", "label").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(len(languages) * _BUCKETS, 0.1)
    counts[cells.cell.to_numpy(np.int64)] += cells.n.to_numpy(np.float64)
    counts = counts.reshape(-1, _BUCKETS)
    weights = np.log(counts / counts.sum(1, keepdims=True) * _BUCKETS)
    return TrigramModel([*languages, UNKNOWN], np.vstack([weights, np.zeros(_BUCKETS)]))


def identify_languages(
    texts: DataFrame, model: TrigramModel, ids: list[str], text: str = "text",
    declared: Column | None = None, host: Column | None = None, smoothing: float = 20.0,
) -> DataFrame:
    """The language of each row: the columns ``ids``, ``declared_language``, ``language`` and
    ``probability``.

    ``declared`` is a language code as the markup or the supplier states it; only its first part
    counts (``en-GB`` is ``en``). ``host`` is the site; it may be NULL. Text that is less likely in every
    language than letters at random is ``und``, unless it declares a language that the model hasn't
    learned: nothing speaks against that one, so it stands. NULL and empty texts are judged by the other evidence alone, and are ``und`` without a
    declared language. Repeated rows are judged alike, and no row is dropped. ``smoothing`` is the
    number of texts that count as much for a host as what is known of its domain, and so on upwards.
    """
    declared = F.lit(None).cast("string") if declared is None else declared
    host = F.lit(None).cast("string") if host is None else host
    languages = model.languages
    rows = texts.select(F.struct(*ids).alias("ids"), F.col(text).alias("text"),
                        _language_code(declared).alias("declared"),
                        F.coalesce(host, F.lit("")).alias("host"))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, starts in text_slices(batches, "text"):
            evidence = shared.value.evidence(data, starts)
            lists = pa.ListArray.from_arrays(np.arange(len(starts), dtype=np.int32) * len(languages), evidence.ravel())
            yield pa.RecordBatch.from_arrays([part.column("ids"), part.column("declared"), part.column("host"), lists],
                                             ["ids", "declared", "host", "evidence"])

    schema = f"ids {rows.schema['ids'].dataType.simpleString()}, declared string, host string, evidence array<double>"
    weighed = stored(rows.mapInArrow(weigh, schema), "language-evidence")
    known = F.array(*map(F.lit, languages[:-1]))
    told = (weighed.withColumn("learned", F.when(F.array_contains(known, F.col("declared")), F.col("declared")))
            # What the text alone says, for the statistics below; empty texts say nothing.
            .withColumn("guess", F.when(F.exists("evidence", lambda e: e != 0),
                                        F.array_position("evidence", F.array_max("evidence")).cast("int"))))
    # How often texts in each language declare each language: a table of known languages squared.
    pairs = {(r.learned, r.guess): r["count"] for r in told.where("guess IS NOT NULL").groupBy("learned", "guess").count().collect()}
    of = [2.0] * len(languages)
    for (_, g), n in pairs.items():
        of[g - 1] += n
    trust = {d: [math.log((pairs.get((d, g), 0) + (1.0 if languages[g - 1] == d else 0.1)) / of[g - 1])
                 for g in range(1, len(languages) + 1)] for d in languages[:-1]}
    spoken = _constant(trust, "map<string, array<double>>")
    silent = F.array(*[F.lit(0.0)] * len(languages))
    priors = _host_priors(told, len(languages), smoothing)
    scored = (told.withColumn("site", respread(F.col("host"))).join(priors, "site", "left")
              .withColumn("said", F.coalesce(spoken[F.col("learned")], silent))
              .withColumn("scores", F.zip_with(F.zip_with("evidence", "said", lambda e, said: e + said), "prior", lambda e, p: e + F.log(p)))
              .withColumn("best", F.array_max("scores")))
    likeliest = F.array(*map(F.lit, languages))[F.array_position("scores", F.col("best")).cast("int") - 1]
    # No language that the model knows: neither the text nor a declaration names one.
    unknown = (F.col("guess").isNull() & F.col("learned").isNull()) | (likeliest == UNKNOWN)
    unlearned = F.when(F.col("learned").isNull(), F.col("declared"))
    return scored.select(
        "ids.*", F.col("declared").alias("declared_language"),
        F.when(unknown, F.coalesce(unlearned, F.lit(UNKNOWN))).otherwise(likeliest).alias("language"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("best")))).alias("probability"))


def _host_priors(told: DataFrame, n: int, smoothing: float) -> DataFrame:
    """``prior`` of each ``site`` (a host as ``respread`` gives it): the share of each language among
    the host's texts, smoothed by its domain's, its suffix's and the corpus's."""
    counts = [F.count_if(F.col("guess") == g).cast("double") for g in range(1, n + 1)]
    hosts = told.groupBy("host").agg(F.array(*counts).alias("own"))
    hosts = hosts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})

    def level(key: list[str], name: str) -> DataFrame:
        sums = [F.sum(F.col("own")[i]) for i in range(n)]
        return hosts.groupBy(*[respread(F.col(k)).alias(f"{k}_key") for k in key]).agg(F.array(*sums).alias(name))

    def smoothed(own: str, above: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(own, above, lambda c, a: (c + smoothing * a) / (total + smoothing))

    corpus = level([], "own").select("own").first()
    whole = [(c or 0.0) + 1.0 for c in (corpus.own if corpus else [0.0] * n)]
    base = F.array(*[F.lit(c / sum(whole)) for c in whole])
    joined = (hosts.withColumns({"domain_key": respread(F.col("domain")), "suffix_key": respread(F.col("suffix"))})
              .join(level(["domain"], "domain_own"), "domain_key").join(level(["suffix"], "suffix_own"), "suffix_key"))
    return (joined.withColumn("suffix_prior", smoothed("suffix_own", base))
            .withColumn("domain_prior", smoothed("domain_own", F.col("suffix_prior")))
            .select(respread(F.col("host")).alias("site"), smoothed("own", F.col("domain_prior")).alias("prior")))


def keep_known_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         language: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with all their columns; ``und`` goes.

    The model learns from the labels in ``language``, which also count as declared. Rows that share an
    id, or have none, are judged each by its own text."""
    model = train_trigram_model(docs, doc_id=doc_id, text=text, language=language)
    key = row_key(text, doc_id, language, source)
    found = identify_languages(docs.withColumn("__row", key), model, ["__row"], text, F.col(language), F.col(source))
    gone = stored(found.where(F.col("language") == UNKNOWN).select(F.col("__row").alias("__gone")).distinct(), "no-language")
    return docs.join(gone, key == F.col("__gone"), "left_anti")
