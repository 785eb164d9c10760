"""The chain of stages on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from cinerank.llm import decontaminate, exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(5)) for _ in range(n))


def test_each_stage_drops_its_own(spark, tmp_path):
    item = invented(5000, 16)
    clean = [(i, invented(i), "aa", "st"[i % 2]) for i in range(300)]
    bad = [(1000, invented(5).upper(), "aa", "s"), (1001, invented(6) + " more", "aa", "s"), (1002, f"{invented(900)} {item}", "aa", "t"),
           (1003, "qkjq hmzp " * 20, None, "t"), (None, invented(7) + " more", "aa", "s")]
    reused = [(6, invented(901), "aa", "s")]  # the id of a document that has a near-duplicate
    docs = spark.createDataFrame([(*r, len(r[1])) for r in clean + bad + reused], SCHEMA).repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.text for r in mix}
    assert all(gone not in texts for gone in (bad[2][1], bad[3][1]))
    for one, other in ((clean[5][1], bad[0][1]), (clean[6][1], bad[1][1]), (clean[7][1], bad[4][1])):
        assert not (one in texts and other in texts)
    # The stages before the mix keep every clean document; the mix takes as many words as it is given.
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = {r.text for r in kept.collect()}
    assert len(left) == 301 and reused[0][1] in left and {t for i, t, *_ in clean if i not in (5, 6, 7)} <= left
    assert texts <= left


def test_near_duplicates_under_reused_and_missing_ids(spark):
    rows = [(7, invented(1)), (7, invented(2)), (8, invented(1) + " x"), (None, invented(3)), (None, invented(3) + " x"), (9, None), (9, "")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, node string")
    left = [r.text for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert len(left) == 5 and invented(2) in left and None in left and "" in left
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_an_item_of_one_word_is_no_leak(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "the dog")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The"), (2, "on the mat"), (3, "sat on the mat")], "item_id int, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()] == [(1, 3)]


def test_dropping_copies_leaves_texts_in_place(spark):
    """However small the tables that Spark sends on its own account, the ids of dropped copies go to the texts."""
    docs = spark.createDataFrame([(i, invented(i % 20)) for i in range(30)], "doc_id long, text string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for drop in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates):
            left = drop(docs)
            assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
            assert left.count() == 20
    finally:
        spark.conf.set(threshold, before)


def test_comparing_families_leaves_other_texts_in_place(spark):
    """Only texts of a family travel to where it is compared, however small the tables that Spark sends on its own account."""
    texts = spark.createDataFrame([(i, invented(i // 2)) for i in range(30)], "doc_id long, text string")
    families = spark.createDataFrame([(4, 4, 1), (5, 4, 1)], "node long, family long, blocks long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        links = near_dedup._verified_links(texts, families, 75, "bigint")
        assert "SortMergeJoin" not in links._jdf.queryExecution().executedPlan().toString()
        assert [{r.a, r.b} for r in links.collect()] == [{4, 5}]
    finally:
        spark.conf.set(threshold, before)
