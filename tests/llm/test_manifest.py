"""Merkle manifests against trees hashed in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinerank.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def hashed(nodes, fanout):
    """The root of ``nodes`` and for each of them what stands beside it on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i - i % fanout
            proofs[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + fanout])))
            at[k] = i // fanout
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, height, n", [(8, 1, 330), (2, 1, 77), (3, 2, 200), (8, 4, 90)])
def test_manifest(spark, fanout, height, n):
    """Languages of one to many rows, so that blocks and upper levels end in short runs."""
    rows = [(i * 7 % 1000, ["s", None][i % 2], ["en", "en", "dé", None, "en"][i % 5] if i else "one", i if i % 3 else None,
             [f"Text {i}", None, ""][i % 7 % 3], "t", "p", "d") for i in range(n)]
    rows[5] = (*rows[5][:4], "LONG " * 100_000, *rows[5][5:])
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    languages = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    subroots = {name: hashed([leaf(r, r[4]) for r in sorted(trees[name], key=lambda r: r[0])], fanout) for name in languages}
    root, tops = hashed([subroots[name][0] for name in languages], fanout)
    expected = set()
    for name, top in zip(languages, tops):
        subroot, proofs = subroots[name]
        for row, proof in zip(sorted(trees[name], key=lambda r: r[0]), proofs):
            folded = leaf(row, row[4] and row[4].lower() if row[0] % 2 else row[4])
            for before, after in proof + top:
                folded = sha(before + folded + after)
            expected.add((row[0], leaf(row, row[4]), subroot, root, sha("".join(b + a for b, a in proof + top)), folded, folded == root))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = F.when(F.col("doc_id") % 2 == 1, F.lower("text"))
    got = manifest.merkle_manifest(docs, changed, fanout, height).collect()
    assert {tuple(r) for r in got} == expected and len(got) == n


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "a", "x", 1, "B"), (1, "a", "x", 1, "B"), (1, "a", "x", 1, "C")],
                                 "doc_id long, source string, lang string, n_chars int, text string")
    change = manifest.lower_cased_sample(F.col("doc_id"), F.col("text"))
    got = manifest.merkle_manifest(docs, change).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1 and len({r.leaf for r in got}) == 3
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert manifest.merkle_manifest(docs.limit(0), change).count() == 0
