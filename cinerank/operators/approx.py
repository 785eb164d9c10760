"""Approximate aggregates for snapshots too large for exact distinct counts or quantiles.

Each one uses a mergeable sketch, so partial results combine map-side and no group's rows
are gathered in one task: HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles and a Misra-Gries summary for heavy hitters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.columns import utc_date_from_epoch
from cinerank.session import cut_lineage

# HLL++ relative standard deviation: 1% keeps a 5% error bound at five standard deviations.
DISTINCT_RSD = 0.01
# Stored sketches have 2^14 counters: a standard error of 0.8%.
SKETCH_BITS = 14
# Greenwald-Khanna accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per movie id (catalogue membership not required)."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_daily_active_raters(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct users per UTC day."""
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date_from_epoch("timestamp").alias("day"))
        .agg(F.count("*").alias("n_rows"),
             F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def daily_rater_sketches(ratings: DataFrame) -> DataFrame:
    """A mergeable sketch of each UTC day's users: ``source``, ``day`` and ``raters``. Rows without a time are left out."""
    return (ratings.where(F.col("timestamp").isNotNull()).groupBy("source", utc_date_from_epoch("timestamp").alias("day"))
            .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("raters")))


def rolling_active_raters(sketches: DataFrame) -> DataFrame:
    """For each day with ratings, estimates of the distinct users of the 7 and 30 days that end with it, from daily
    sketches. A sketch is merged into the 30 days that it counts for."""
    age = F.datediff("on", "day")
    return (sketches.withColumn("on", F.explode(F.sequence("day", F.date_add("day", 29)))).groupBy(F.col("on").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < 7, F.col("raters")))).alias("users_7"),
                 F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("users_30"), F.min(age).alias("last"))
            .where("last = 0").drop("last"))


def approx_movie_median_rating(movies: DataFrame, ratings: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and an approximate median of each rated catalogue movie's ratings."""
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"),
        )
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_semi")


def approx_user_activity_quantiles(ratings: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ratings rows per user, plus the exact maximum (q = 1.0)."""
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("c"))
    summary = per_user.agg(
        F.percentile_approx("c", list(quantiles), accuracy).alias("qs"),
        F.max("c").alias("mx"),
        F.count("*").alias("n_users"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles], F.lit(1.0))
    vals = F.concat(F.col("qs"), F.array(F.col("mx")))
    return summary.select(
        F.explode(F.arrays_zip(qs.alias("q"), vals.alias("value"))).alias("z"), "n_users"
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"), "n_users")


# Heavy hitters -----------------------------------------------------------------------------

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("lower", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("decrement", T.LongType()),
])


def _misra_gries_partition(counters: int):
    """Per partition: a Misra-Gries summary with ``counters`` counters.

    Exact counts of the partition are reduced to the ``counters`` largest minus the
    (counters+1)-th largest count (the summary's decrement ``d``), which keeps
    ``f - d <= lower <= f`` for every item with ``d <= rows / (counters + 1)``. A final row with a
    NULL id carries the partition's row count and decrement."""

    def run(batches):
        parts = []
        n_rows = 0
        for pdf in batches:
            ids = pdf["movie_id"].dropna()
            n_rows += len(ids)
            if len(ids):
                parts.append(ids.astype("int64").value_counts())
        if parts:
            counts = pd.concat(parts).groupby(level=0).sum()
        else:
            counts = pd.Series([], dtype="int64")
        decrement = 0
        if len(counts) > counters:
            values = np.sort(counts.to_numpy())[::-1]
            decrement = int(values[counters])
            counts = counts[counts > decrement] - decrement
        out = pd.DataFrame({
            "movie_id": pd.array(counts.index.to_numpy(), dtype="Int64"),
            "lower": counts.to_numpy().astype("int64"),
            "n_rows": 0, "decrement": 0,
        })
        total = pd.DataFrame({"movie_id": pd.array([None], dtype="Int64"), "lower": [0],
                              "n_rows": [n_rows], "decrement": [decrement]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def approx_most_rated_movies(ratings: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Movies holding at least ``phi`` of all ratings rows, from one pass over the ratings.

    Each partition builds a Misra-Gries summary with ceil(1/eps) counters; summaries are added
    per movie (a sum of summaries is a summary whose error is the sum of the decrements D,
    at most eps * N). The reported count is the upper bound lower + D, which lies in
    [f, f + eps * N]; reporting movies whose upper bound reaches phi * N keeps every true heavy
    hitter and no movie below (phi - eps) * N. The merged summary holds at most
    ceil(1/eps) rows per input partition."""
    counters = int(np.ceil(1.0 / eps))
    summaries = ratings.select("movie_id").mapInPandas(
        _misra_gries_partition(counters), _SUMMARY_SCHEMA
    )
    merged = cut_lineage(summaries.groupBy("movie_id").agg(
        F.sum("lower").alias("lower"), F.sum("n_rows").alias("n_rows"),
        F.sum("decrement").alias("decrement"),
    ))
    totals = merged.where(F.col("movie_id").isNull())
    n_total = totals.select("n_rows").scalar()
    d_total = totals.select("decrement").scalar()
    return (
        merged.where(F.col("movie_id").isNotNull())
        .select("movie_id", (F.col("lower") + d_total).cast("long").alias("approx_rows"))
        .where(F.col("approx_rows") >= F.lit(phi) * n_total)
    )
