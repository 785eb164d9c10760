"""Every order of the filters, against playing them through on the documents themselves."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from cinerank.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, mask string, good string, digest string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that fail different filters, copies of them, and odd rows."""
    rng = random.Random(5)
    texts = [None, "", "", "$", "Ü" * 10, "word " * 100_000]
    for _ in range(60):
        words = [rng.choice(["a", "B", "cé", "dog|", "E"]) if rng.random() < 0.3 else f"w{rng.randrange(400)}"
                 for _ in range(rng.choice([5, 199, 200, 450]))]
        texts.append(rng.choice([" ", "\n", " \x0b"]).join(words))
    texts += rng.choices(texts, k=40)
    return [(i * 3, t, [None, "", "de", "en"][i % 4], "p", "m", "g", "d") for i, t in enumerate(texts)]


def failures(rows):
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < i}
        yield i, lang or "", {f for f, failed in fails.items() if failed}


def test_orders(spark, rows):
    labels = [(i, i % 2, int(i % 5 == 0)) for i, *_ in rows if i % 4] + [(-1, 1, 1), (3, None, 0)]
    quality = {i: q for i, q, _ in labels if q is not None}
    toxic = {i: t for i, _, t in labels}
    expected, by_filter = {}, Counter()
    documents = list(failures(rows))
    for part, order in itertools.product({p for _, p, _ in documents}, map("".join, itertools.permutations("ABCDE"))):
        own = [d for d in documents if d[1] == part]
        left = own
        for step, name in enumerate(order, 1):
            gone = [d for d in left if name in d[2]]
            left = [d for d in left if name not in d[2]]
            by_filter[part, name] += len(gone)
            expected[part, order, step] = (len(left), len(gone), sum(name in d[2] for d in own) - len(gone),
                                           sum(d[2] == {name} for d in own), sum(quality.get(d[0]) == 1 for d in gone),
                                           sum(toxic.get(d[0]) == 1 for d in gone))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.document_cells(docs, marks), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in got} == expected and len(got) == len(expected)
    assert all(r.shapley == by_filter[r.part, r.filter_order[r.step - 1]] for r in got)
    empty = filter_audit.document_cells(docs.limit(0), marks)
    assert filter_audit.audit_orders(empty, "ABCDE").count() == 0


def test_repeated_rows_and_missing_ids(spark):
    """Of rows with equal id and text one is the original; a row without an id comes after the others."""
    docs = spark.createDataFrame([(None, "x", "a"), (2, "x", "b"), (2, "x", "b"), (None, "y", "a")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = {(r.part, r.mask & 16): r.documents for r in filter_audit.document_cells(docs, labels).collect() if r.documents}
    assert cells == {("a", 16): 1, ("b", 0): 1, ("b", 16): 1, ("a", 0): 1}
    with pytest.raises(ValueError):
        filter_audit.audit_orders(filter_audit.document_cells(docs, labels), "AAB")
