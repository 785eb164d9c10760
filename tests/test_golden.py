"""A hand-checkable golden set: five movies, seven ratings and a two-factor model whose
answers can be worked out on paper (the rows are made up for the test)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cinerank.functions.columns import clip_rating
from cinerank.model import scoring
from cinerank.model.factors import FactorModel
from cinerank.operators import catalog


@pytest.fixture(scope="module")
def golden(spark):
    movies = spark.createDataFrame(
        [(1, "Alpha (1995)"), (2, "Café Beta (1996)"), (3, "Gamma (1997)"), (4, "Gamma (1997)"),
         (5, "Delta (1998)")], "movie_id BIGINT, title STRING")
    ratings = spark.createDataFrame(
        [(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 3, 5), (2, 99, 2), (3, 2, 4), (3, 3, 4), (3, 4, 5)],
        "user_id BIGINT, movie_id BIGINT, rating INT")
    uf = spark.createDataFrame([(1, 0.25, [1.0, 0.5]), (2, -0.5, [0.5, -1.0])],
                               "user_id BIGINT, bias DOUBLE, features ARRAY<FLOAT>")
    mf = spark.createDataFrame([(1, 0.5, [0.5, 0.0]), (2, -0.5, [-1.0, 2.0]), (3, 0.5, [0.5, 0.5]),
                                (4, 1.0, [1.0, 0.0])],
                               "movie_id BIGINT, bias DOUBLE, features ARRAY<FLOAT>")
    model = FactorModel("golden", 4.0, uf, mf, 2)
    return movies, ratings, model


def test_join_drops_orphans_and_unrated(golden):
    movies, ratings, _ = golden
    assert catalog.movie_ratings(movies, ratings).count() == 7


def test_top_movies_ties_and_duplicate_titles(golden):
    movies, ratings, _ = golden
    got = [(r.movie_id, r.average_rating) for r in catalog.top_movies(movies, ratings, 10).collect()]
    assert got == [(4, 5.0), (1, 4.5), (3, 4.5), (2, 3.5)]


def test_unrated_candidates(golden):
    movies, ratings, _ = golden
    got = {}
    for r in scoring.unrated_movies(ratings, movies, block=2).collect():
        got.setdefault(r.user_id, []).append(r.movie_id)
    assert {k: sorted(v) for k, v in got.items()} == {1: [3, 4, 5], 2: [2, 4, 5], 3: [1, 5]}


@pytest.mark.parametrize("block", [1, 2, 2048])
def test_recommendations(golden, spark, block):
    movies, ratings, model = golden
    req = spark.createDataFrame([(1,), (2,), (3,), (7,)], "user_id BIGINT")
    served = req.join(ratings.select("user_id").distinct(), "user_id", "left_semi")
    recs = scoring.recommend_for(served, ratings, movies, model, n=10, block=block).collect()
    got = {}
    for r in sorted(recs, key=lambda r: (r.user_id, r.rank)):
        got.setdefault(r.user_id, []).append((r.movie_id, r.predicted_rating))
    assert got == {1: [(3, 5.0), (4, 5.0), (5, 4.25)],
                   2: [(4, 5.0), (5, 3.5), (2, 1.0)],
                   3: [(1, 4.5), (5, 4.0)]}


def test_default_title(golden, spark):
    movies, _, _ = golden
    ids = spark.createDataFrame([(99,), (1,)], "movie_id BIGINT")
    got = {r.movie_id: r.title for r in catalog.attach_titles(ids, movies).collect()}
    assert got == {99: "Unknown", 1: "Alpha (1995)"}


def test_evaluation_counts_cold_pairs(golden, spark):
    _, _, model = golden
    rows = spark.createDataFrame([(1, 3, 4), (2, 2, 3), (3, 1, 5), (3, 5, 4)],
                                 "user_id BIGINT, movie_id BIGINT, rating INT")
    r = scoring.evaluate(rows, model).first()
    assert r.n == 4
    assert math.isclose(r.rmse, math.sqrt(1.3125), rel_tol=1e-12)
    assert math.isclose(r.mae, 0.875, rel_tol=1e-12)


def test_clip_passes_missing_values_through(spark):
    df = spark.createDataFrame([(0.2,), (3.3,), (7.0,), (None,), (float("nan"),)], "x DOUBLE")
    once = df.select(clip_rating("x").alias("y"))
    got = [r.y for r in once.collect()]
    assert got[:3] == [1.0, 3.3, 5.0] and got[3] is None and math.isnan(got[4])
    twice = [r.z for r in once.select(clip_rating("y").alias("z")).collect()]
    assert twice[:4] == got[:4] and math.isnan(twice[4])


def test_features_with_nulls_or_other_length_give_no_dot(spark):
    uf = spark.createDataFrame([(1, 0.0, [1.0, None]), (2, 0.0, [1.0, 1.0, 1.0]), (3, 0.0, None)],
                               "user_id BIGINT, bias DOUBLE, features ARRAY<FLOAT>")
    mf = spark.createDataFrame([(1, 0.0, [1.0, 1.0])], "movie_id BIGINT, bias DOUBLE, features ARRAY<FLOAT>")
    model = FactorModel("m", 3.0, uf, mf, 2)
    pairs = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "user_id BIGINT, movie_id BIGINT")
    assert {r.predicted_rating for r in scoring.score_pairs(pairs, model).collect()} == {3.0}
    movies = spark.createDataFrame([(1, "x")], "movie_id BIGINT, title STRING")
    seen = spark.createDataFrame([], "user_id BIGINT, movie_id BIGINT")
    blocked = scoring.recommend_for(pairs.select("user_id"), seen, movies, model, 1).collect()
    assert {r.predicted_rating for r in blocked} == {3.0}


def test_stddev_from_moments_matches_builtin(spark):
    df = spark.createDataFrame([(1, r) for r in [1, 5, 5, 2, 3, 10, 0]] + [(2, 4)],
                               "movie_id BIGINT, rating INT")
    movies = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "movie_id BIGINT, title STRING")
    df = df.withColumn("user_id", F.monotonically_increasing_id())
    stats = {r.movie_id: r for r in catalog.movie_rating_stats(movies, df).collect()}
    ref = df.groupBy("movie_id").agg(F.stddev_samp("rating").alias("s")).collect()
    for r in ref:
        if r.s is None:
            assert stats[r.movie_id].stddev_rating is None
        else:
            assert math.isclose(stats[r.movie_id].stddev_rating, r.s, rel_tol=1e-12)
    assert stats[3].n_ratings == 0 and stats[3].average_rating is None
    assert stats[1].count_5 == 2 and stats[1].n_ratings == 7
