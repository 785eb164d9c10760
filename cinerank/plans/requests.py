"""Jobs that answer single users' requests in bulk, from ``user_requests`` or from given user ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.model import scoring
from cinerank.operators import requests
from cinerank.operators.feed import unique_events
from cinerank.operators.users import user_ratings
from cinerank.plans.model import DEFAULT_N, SERVING_MODEL, stored_model
from cinerank.session import cut_lineage, publish_folder, publish_table
from cinerank.sources.tables import TableFolder


def _requested(spark: SparkSession, t: TableFolder, kind: str, users: Iterable[int] | DataFrame | None) -> DataFrame:
    if users is None:
        return requests.requested_users(t.user_requests, kind)
    if not isinstance(users, DataFrame):
        users = spark.createDataFrame([(int(u),) for u in users], "user_id BIGINT")
    return users.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def ratings_for_users(spark: SparkSession, folder: str, users: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """The stored ratings of every user who asked for them, or of ``users``. Publishes the ids without any
    rating as the table ``users_not_found``."""
    t = TableFolder(spark, folder)
    wanted = _requested(spark, t, "ratings", users)
    publish_table(requests.users_without_ratings(wanted, t.ratings), "users_not_found", folder)
    return user_ratings(t.ratings, wanted)


def recommend_for_users(spark: SparkSession, folder: str, users: Iterable[int] | DataFrame | None = None,
                        n: int = DEFAULT_N, model_name: str = SERVING_MODEL) -> DataFrame:
    """Top-n unrated movies for every user who asked for recommendations, or for ``users``. Ids without
    any rating get no rows."""
    t = TableFolder(spark, folder)
    known = _requested(spark, t, "recommend", users).join(t.ratings.select("user_id"), "user_id", "left_semi")
    recs = scoring.recommend_for(known, t.ratings, t.movies, stored_model(spark, folder, model_name), n)
    return scoring.with_titles(recs, t.movies)


def recommendation_uptake(spark: SparkSession, folder: str, n: int = DEFAULT_N, model_name: str = SERVING_MODEL) -> DataFrame:
    """Per request for recommendations, how many of the listed movies the user went on to rate, and how well, next to
    the other movies they rated."""
    t = TableFolder(spark, folder)
    recs = cut_lineage(recommend_for_users(spark, folder, n=n, model_name=model_name).select("user_id", "movie_id"))
    return scoring.recommendation_uptake(t.user_requests, recs, unique_events(t.rating_feed))


def erase_users(spark: SparkSession, folder: str, users: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Remove all data about users who asked for erasure, or about ``users``, and report rows per table.

    Publishes the remaining rows of all user tables together as ``erased_tables``, which becomes current
    only once every table is written. The input tables stay as they are, for the caller to replace."""
    t = TableFolder(spark, folder)
    erased = cut_lineage(_requested(spark, t, "erase", users))
    version = publish_folder({name: requests.without_users(name, t.table(name), erased)
                              for name in requests.USER_TABLES}, "erased_tables", folder)
    kept = TableFolder(spark, version)
    report = None
    for name in requests.USER_TABLES:
        row = requests.erasure_report(name, requests.rows_of_users(name, t.table(name), erased), kept.table(name))
        report = row if report is None else report.unionByName(row)
    return report
