"""What single users asked the service for: their ratings, recommendations, or erasure.

Requests are a table, so that one request or millions go through the same plan. A user may ask
several times; each kind of request is served once per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables that hold data about users, and the column or text line that names the user.
USER_TABLES = ["ratings", "ratings_base", "ratings_test", "rating_feed", "user_factors", "rating_lines"]


def requested_users(requests: DataFrame, kind: str) -> DataFrame:
    """The distinct ``user_id`` of all requests of ``kind``."""
    return requests.where((F.col("kind") == kind) & F.col("user_id").isNotNull()).select("user_id").distinct()


def users_without_ratings(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requested ids that no ratings row names."""
    return users.select("user_id").distinct().join(ratings.select("user_id"), "user_id", "left_anti")


RATINGS_FOR_USERS_SQL = """
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id IN (SELECT user_id FROM user_requests WHERE kind = 'ratings')
"""


def line_user_id(line: Column | str) -> Column:
    """The user id that a tab-separated ratings line begins with, however broken the rest is; NULL if its
    first field is no number. Spaces, leading zeros and one carriage return after it don't matter."""
    digits = F.regexp_extract(F.col(line) if isinstance(line, str) else line, r"\A *0*([0-9]+) *\r?(?:\t|\z)", 1)
    return digits.try_cast("bigint")


def _with_user(table: str, rows: DataFrame) -> DataFrame:
    user = line_user_id("line") if table == "rating_lines" else F.col("user_id")
    return rows.withColumn("_user", user)


def rows_of_users(table: str, rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of a user table that are about ``users``, with the user in ``_user``."""
    return _with_user(table, rows).join(users.select(F.col("user_id").alias("_user")), "_user", "left_semi")


def without_users(table: str, rows: DataFrame, users: DataFrame) -> DataFrame:
    """All other rows of a user table, unchanged."""
    kept = _with_user(table, rows).join(users.select(F.col("user_id").alias("_user")), "_user", "left_anti")
    return kept.select(*rows.columns)


def erasure_report(table: str, removed: DataFrame, kept: DataFrame) -> DataFrame:
    """One row: the erased users found in a table, and its rows removed and left."""
    per_user = removed.groupBy("_user").agg(F.count("*").alias("n"))
    return per_user.agg(
        F.lit(table).alias("table_name"), F.count("*").alias("n_users"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_removed"),
    ).withColumn("n_kept", kept.select(F.count("*")).scalar())


_ERASED = "(SELECT user_id FROM user_requests WHERE kind = 'erase' AND user_id IS NOT NULL)"

ERASE_USERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(DISTINCT u) FILTER (WHERE gone) AS n_users, "
    "count(*) FILTER (WHERE gone) AS n_removed, count(*) FILTER (WHERE NOT gone) AS n_kept "
    f"FROM (SELECT u, coalesce(u IN {_ERASED}, false) AS gone FROM (SELECT {user} AS u FROM {table}))"
    for table, user in [(t, "user_id") for t in USER_TABLES[:-1]] + [
        ("rating_lines", "TRY_CAST(nullif(regexp_extract(string_split(line, chr(9))[1], "
                         "'^ *([0-9]+) *\\r?$', 1), '') AS BIGINT)")])
