"""Stored daily sketches: errors within their bound, and only new files are read."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from cinerank.model import scoring
from cinerank.plans import analytics
from cinerank.session import current_version

from conftest import duck

EXACT_SQL = """
WITH r AS (SELECT DISTINCT user_id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day
           FROM '{ratings}' WHERE timestamp IS NOT NULL),
d AS (SELECT DISTINCT day FROM r)
SELECT d.day, count(DISTINCT r.user_id) FILTER (WHERE r.day > d.day - 7), count(DISTINCT r.user_id)
FROM d JOIN r ON r.day BETWEEN d.day - 29 AND d.day GROUP BY 1
"""


def test_rolling_raters_from_stored_sketches(spark, small, odd, tmp_path):
    ratings = tmp_path / "ratings.parquet"
    ratings.mkdir()
    versions = []
    for n, folder in enumerate((small, odd, None)):
        if folder:
            shutil.copy(f"{folder}/ratings.parquet", ratings / f"part-{n}.parquet")
        got = {r.day: (r.users_7, r.users_30) for r in analytics.approx_rolling_active_raters(spark, str(tmp_path)).collect()}
        exact = {day: counts for day, *counts in duck(small).execute(EXACT_SQL.format(ratings=f"{ratings}/*.parquet")).fetchall()}
        assert got.keys() == exact.keys()
        assert all(abs(a - b) <= max(2, 0.05 * b) for day in exact for a, b in zip(got[day], exact[day]))
        versions.append(current_version(spark, "daily_rater_sketches", str(tmp_path)))
    assert versions[0] != versions[1] == versions[2]


def test_unrated_movies_of_requested_users(spark, small):
    every = analytics.unrated_movies(spark, small)
    user = every.first().user_id
    some = analytics.unrated_movies(spark, small, users=[user, 987_654_321_987])
    assert sorted(some.collect()) == sorted(every.where(every.user_id == user).collect())


def test_unrated_movies_take_little_space(spark, tmp_path):
    """A table of the pairs holds well under a byte for each, as the same ids recur from user to user."""
    ratings = spark.range(1, 801).select((F.col("id") * 7919).alias("user_id"), (F.col("id") % 3000).alias("movie_id"))
    out = scoring.unrated_movies(ratings, spark.range(3000).withColumnRenamed("id", "movie_id"))
    out.write.parquet(f"{tmp_path}/unrated")
    assert spark.read.parquet(f"{tmp_path}/unrated").distinct().count() == 800 * 2999
    assert sum(f.stat().st_size for f in (tmp_path / "unrated").glob("*.parquet")) < 0.5 * 800 * 2999
