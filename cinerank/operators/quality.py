"""Data-quality jobs over the ratings snapshot: validation, deduplication, split checks,
time-bucketed volumes and value histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import utc_date_from_epoch, utc_month_from_epoch
from cinerank.session import cut_lineage

RATINGS_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]

# Validation reasons, in the order they are tested; the first failing one is reported.
REASONS = ["null_movie", "null_rating", "out_of_range", "null_timestamp", "unknown_movie"]


def classify_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: the first failing check, or 'valid'."""
    catalog = movies.select("movie_id").withColumn("_in_catalog", F.lit(True))
    joined = ratings.select(*RATINGS_COLUMNS).join(catalog, "movie_id", "left")
    reason = (
        F.when(F.col("movie_id").isNull(), F.lit("null_movie"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").between(1, 5), F.lit("out_of_range"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("_in_catalog").isNull(), F.lit("unknown_movie"))
        .otherwise(F.lit("valid"))
    )
    return joined.select(*RATINGS_COLUMNS, reason.alias("reason"))


def write_validated(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Validate once and write two tables: ``<out>/clean`` (valid rows, ratings schema) and
    ``<out>/quarantine`` (other rows with their reason). The classification (one join with
    the catalogue) is materialised once and both writes read it; returns the classified rows."""
    classified = cut_lineage(classify_ratings(ratings, movies))
    classified.where(F.col("reason") == "valid").drop("reason").write.parquet(f"{out_dir}/clean")
    classified.where(F.col("reason") != "valid").write.parquet(f"{out_dir}/quarantine")
    return classified


def outcome_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("reason").agg(F.count("*").alias("n_rows"))


VALIDATE_RATINGS_SQL = """
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN r.movie_id IS NULL THEN 'null_movie'
              WHEN r.rating IS NULL THEN 'null_rating'
              WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
              WHEN r.timestamp IS NULL THEN 'null_timestamp'
              WHEN m.movie_id IS NULL THEN 'unknown_movie'
              ELSE 'valid' END AS reason
  FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
) GROUP BY reason
"""


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie): the largest timestamp, then the largest rating.

    A single aggregation with ``max(struct(timestamp, rating))``; it combines map-side, so
    no pair's rows are ever sorted or gathered."""
    latest = (
        ratings.where(
            F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
            & F.col("timestamp").isNotNull()
        )
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("timestamp", "rating")).alias("_w"))
    )
    return latest.select("user_id", "movie_id", "_w.rating", "_w.timestamp")


DEDUPE_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id, movie_id
"""


def check_base_test_split(ratings: DataFrame, base: DataFrame, test: DataFrame) -> DataFrame:
    """One row of counts that says whether base and test partition the snapshot.

    Whole rows are compared as multisets with NULLs equal: all three tables are tagged and
    grouped by the four columns (GROUP BY treats NULLs as equal), and the per-row surplus on
    either side is summed. No join is needed."""
    def tagged(df, a, b, t):
        return df.select(*RATINGS_COLUMNS, F.lit(a).alias("a"), F.lit(b).alias("b"),
                         F.lit(t).alias("t"))

    rows = tagged(ratings, 1, 0, 0).unionByName(tagged(base, 0, 1, 0)).unionByName(
        tagged(test, 0, 1, 1))
    per_row = rows.groupBy(*RATINGS_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    mismatch = per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))), F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))), F.lit(0)).cast("long").alias("n_extra"),
    )
    pairs = (
        base.select("user_id", "movie_id", F.lit(1).alias("in_base"), F.lit(0).alias("in_test"))
        .unionByName(test.select("user_id", "movie_id", F.lit(0).alias("in_base"),
                                 F.lit(1).alias("in_test")))
    )
    overlap = (
        pairs.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max("in_base").alias("b"), F.max("in_test").alias("t"))
        .where((F.col("b") == 1) & (F.col("t") == 1))
        .select(F.count("*").alias("n_overlap_pairs"))
    )
    users = (
        pairs.groupBy("user_id").agg(F.max("in_base").alias("b"), F.max("in_test").alias("t"))
        .where(F.col("t") == 1)
        .agg(F.count("*").alias("n_test_users"),
             F.count_if(F.col("b") == 0).alias("n_users_without_base"))
    )
    counts = {
        "n_ratings": ratings.select(F.count("*")).scalar(),
        "n_base": base.select(F.count("*")).scalar(),
        "n_test": test.select(F.count("*")).scalar(),
    }
    return mismatch.select(
        *[c.alias(k) for k, c in counts.items()],
        "n_missing", "n_extra",
        overlap.scalar().alias("n_overlap_pairs"),
        users.select("n_test_users").scalar().alias("n_test_users"),
        users.select("n_users_without_base").scalar().alias("n_users_without_base"),
    )


CHECK_BASE_TEST_SPLIT_SQL = """
WITH a AS (SELECT user_id, movie_id, rating, timestamp, count(*) AS c FROM ratings GROUP BY ALL),
b AS (SELECT user_id, movie_id, rating, timestamp, count(*) AS c FROM
        (SELECT * FROM ratings_base UNION ALL SELECT * FROM ratings_test) GROUP BY ALL),
j AS (SELECT coalesce(a.c, 0) AS ca, coalesce(b.c, 0) AS cb FROM a FULL OUTER JOIN b
        ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.movie_id IS NOT DISTINCT FROM b.movie_id
       AND a.rating IS NOT DISTINCT FROM b.rating AND a.timestamp IS NOT DISTINCT FROM b.timestamp)
SELECT (SELECT count(*) FROM ratings) AS n_ratings,
       (SELECT count(*) FROM ratings_base) AS n_base,
       (SELECT count(*) FROM ratings_test) AS n_test,
       (SELECT coalesce(sum(greatest(ca - cb, 0)), 0) FROM j)::BIGINT AS n_missing,
       (SELECT coalesce(sum(greatest(cb - ca, 0)), 0) FROM j)::BIGINT AS n_extra,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings_base
                              WHERE movie_id IS NOT NULL
                              INTERSECT SELECT DISTINCT user_id, movie_id FROM ratings_test
                              WHERE movie_id IS NOT NULL)) AS n_overlap_pairs,
       (SELECT count(DISTINCT user_id) FROM ratings_test) AS n_test_users,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings_test
                              EXCEPT SELECT DISTINCT user_id FROM ratings_base)) AS n_users_without_base
"""


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, NULL included, with each value's share of all rows."""
    total = ratings.select(F.count("*")).scalar()
    return ratings.groupBy("rating").agg(F.count("*").alias("n_rows")).withColumn(
        "share", F.col("n_rows") / total
    )


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


def daily_active_raters(ratings: DataFrame) -> DataFrame:
    """Exact distinct users and rows per UTC day of the rating timestamp."""
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date_from_epoch("timestamp").alias("day"))
        .agg(F.countDistinct("user_id").alias("active_users"), F.count("*").alias("n_rows"))
    )


DAILY_ACTIVE_RATERS_SQL = """
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT user_id) AS active_users, count(*) AS n_rows
FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1
"""


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and mean rating per UTC calendar month."""
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .groupBy(utc_month_from_epoch("timestamp").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("user_id").alias("n_users"),
            F.avg("rating").alias("average_rating"),
        )
    )


MONTHLY_RATING_VOLUME_SQL = """
SELECT CAST(date_trunc('month', CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(rating) AS average_rating
FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1
"""
