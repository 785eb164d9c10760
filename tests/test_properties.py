"""Laws the jobs must keep: splits independent of partitioning, top-n prefixes, agreement of
the blocked and relational scoring paths, and the approximate jobs' error bounds."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from cinerank.model import scoring
from cinerank.model.factors import load_factor_model
from cinerank.operators import approx
from cinerank.plans import analytics, model
from cinerank.sources.tables import TableFolder


def test_top_n_is_prefix_of_top_n_plus_one(spark, small):
    t = TableFolder(spark, small)
    m = load_factor_model(t.model_registry, t.user_factors, t.movie_factors, model.SERVING_MODEL)
    users = t.ratings.select("user_id").distinct()
    r5 = scoring.recommend_for(users, t.ratings, t.movies, m, 5).collect()
    r6 = scoring.recommend_for(users, t.ratings, t.movies, m, 6).collect()
    six = {(r.user_id, r.rank): r.movie_id for r in r6}
    assert all(six[(r.user_id, r.rank)] == r.movie_id for r in r5)


def test_blocked_path_agrees_with_relational_path(spark, small):
    t = TableFolder(spark, small)
    m = load_factor_model(t.model_registry, t.user_factors, t.movie_factors, model.SERVING_MODEL)
    users = t.ratings.select("user_id").distinct()
    seen = t.ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
    # Relational reference: every (user, movie) pair scored, seen pairs removed, then ranked.
    pairs = users.crossJoin(t.movies.select("movie_id")).join(seen, ["user_id", "movie_id"], "left_anti")
    relational = scoring.rank_predictions(scoring.score_pairs(pairs, m), 10).collect()
    blocked = scoring.recommend_for(users, t.ratings, t.movies, m, 10, block=16).collect()
    def key(r):
        return (r.user_id, r.rank, r.movie_id, r.predicted_rating)

    assert sorted(map(key, relational)) == sorted(map(key, blocked))
    seen_set = {(r.user_id, r.movie_id) for r in seen.collect()}
    assert not any((r.user_id, r.movie_id) in seen_set for r in blocked)
    assert all(1.0 <= r.predicted_rating <= 5.0 for r in blocked)


def test_similarity_is_symmetric_and_bounded(spark, small):
    rows = model.similar_movies(spark, small, k=1000).collect()
    sim = {(r.movie_id, r.similar_movie_id): r.similarity for r in rows}
    for (a, b), s in sim.items():
        assert -1.0 - 1e-12 <= s <= 1.0 + 1e-12
        assert math.isclose(s, sim[(b, a)], rel_tol=1e-12, abs_tol=1e-15)


def _exact(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM '{folder}/ratings.parquet'")
    con.execute(f"CREATE VIEW movies AS SELECT * FROM '{folder}/movies.parquet'")
    return con.execute(sql).fetchall()


def test_approximate_distinct_counts_within_bounds(spark, odd):
    got = {r.movie_id: r.approx_users for r in analytics.approx_distinct_raters_per_movie(spark, odd).collect()}
    exact = dict(_exact(odd, "SELECT movie_id, count(DISTINCT user_id) FROM ratings "
                             "WHERE movie_id IS NOT NULL GROUP BY 1"))
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())
    days = {r.day: r for r in analytics.approx_daily_active_raters(spark, odd).collect()}
    exact_days = _exact(odd, "SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE), "
                             "count(*), count(DISTINCT user_id) FROM ratings "
                             "WHERE timestamp IS NOT NULL GROUP BY 1")
    assert len(days) == len(exact_days)
    for d, n, u in exact_days:
        assert days[d].n_rows == n and abs(days[d].approx_users - u) <= max(2, 0.05 * u)


def test_heavy_hitters_guarantees(spark, odd):
    t = TableFolder(spark, odd)
    got = {r.movie_id: r.approx_rows for r in approx.approx_most_rated_movies(t.ratings.repartition(5)).collect()}
    counts = dict(_exact(odd, "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    for m, f in counts.items():
        if f >= 0.01 * n:
            assert m in got
        if f < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert counts[m] - 0.001 * n <= est <= counts[m] + 0.001 * n


def test_quantiles_within_rank_error(spark, odd):
    rows = {r.q: r for r in analytics.approx_user_activity_quantiles(spark, odd).collect()}
    c = sorted(v for (v,) in _exact(odd, "SELECT count(*) FROM ratings GROUP BY user_id"))
    u = len(c)
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * u)
        positions = [i + 1 for i, v in enumerate(c) if v == rows[q].value]
        assert any(abs(p - target) <= 0.01 * u for p in positions)
    assert rows[1.0].value == c[-1] and rows[1.0].n_users == u


def test_approximate_median_within_rank_error(spark, odd):
    got = {r.movie_id: r for r in analytics.approx_movie_median_rating(spark, odd).collect()}
    exact = _exact(odd, "SELECT r.movie_id, list_sort(list(r.rating)) FROM ratings r "
                        "JOIN movies m ON m.movie_id = r.movie_id WHERE r.rating IS NOT NULL GROUP BY 1")
    assert set(got) == {m for m, _ in exact}
    for m, vals in exact:
        n = len(vals)
        assert got[m].n_ratings == n
        positions = [i + 1 for i, v in enumerate(vals) if v == got[m].approx_median]
        assert any(abs(p - math.ceil(n / 2)) <= max(1, 0.01 * n) for p in positions)
