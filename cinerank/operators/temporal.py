"""Joins and sums on time: the record in force at each event, pairs of events close to each other, and what was known
before each rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import epoch_to_timestamp
from cinerank.operators.feed import unique_events

CLOSE_SECONDS = 60
DAY_SECONDS = 86_400


def as_of_join(events: DataFrame, records: DataFrame, event_time: str, record_time: str, slices: int | None = None) -> DataFrame:
    """``events`` with ``record``: of the ``records`` (as structs) not later than the event, the one with the latest
    ``record_time``; ties go to the greatest values in the records' column order. NULL where there is none.

    Time is cut into slices with about equally many events. Each slice is sorted by itself and starts with the last
    record of the slices before it, so no task sorts all events, and a slice needs no other. Events without a time
    have no record; nor do records without one count."""
    spark = events.sparkSession
    slices = slices or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / slices for i in range(1, slices)]
    bounds = sorted(set((events.select(F.percentile_approx(F.unix_micros(event_time), shares, 10 * slices)).first()[0] or [])
                        if shares else []))

    def slice_of(time: str) -> Column:
        earlier = F.filter(F.lit(bounds).cast("array<long>"), lambda bound: bound <= F.unix_micros(time))
        return F.coalesce(F.size(earlier), F.lit(0)) if bounds else F.lit(0)

    columns = [record_time, *[c for c in records.columns if c != record_time]]
    known = records.where(F.col(record_time).isNotNull()).select(
        slice_of(record_time).alias("slice"), F.col(record_time).alias("time"), F.struct(*columns).alias("record"))
    last = spark.range(len(bounds) + 1).select(F.col("id").cast("int").alias("slice")).join(
        known.groupBy("slice").agg(F.max("record").alias("record")), "slice", "left")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each slice
    carried = last.select("slice", F.lit(None).cast("timestamp").alias("time"), F.max("record").over(before).alias("record"))
    none = F.lit(None).cast(events.select(F.struct("*").alias("e")).schema["e"].dataType)
    rows = (known.unionByName(carried).withColumn("event", none).unionByName(events.select(
        slice_of(event_time).alias("slice"), F.col(event_time).alias("time"),
        F.lit(None).cast(known.schema["record"].dataType).alias("record"), F.struct("*").alias("event"))))
    # Records come before the events of the same moment.
    so_far = Window.partitionBy("slice").orderBy("time", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("record", F.max("record").over(so_far)).where(F.col("event").isNotNull())
            .select("event.*", F.when(F.col("time").isNotNull(), F.col("record")).alias("record")))


def coordinated_raters(ratings: DataFrame, feed: DataFrame, seconds: int = CLOSE_SECONDS) -> DataFrame:
    """Pairs of users who rated the same movies at most ``seconds`` apart: ``user_a``, ``user_b``, ``n_movies``, and
    ``n_same_rating`` of them with the same rating.

    Ratings meet in time buckets of that length, each with its own and the next one's. So a popular movie's ratings
    are spread over as many keys as it has busy minutes."""
    acts = (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", "movie_id", "rating", F.unix_micros(epoch_to_timestamp("timestamp")).alias("at"))
            .unionByName(unique_events(feed).where(F.col("rating").isNotNull())
                         .select("user_id", "movie_id", "rating", F.unix_micros("event_time").alias("at"))).distinct())
    width = seconds * 1_000_000
    bucket = F.floor(F.col("at") / F.lit(width))
    first = acts.select("movie_id", bucket.alias("bucket"), *[F.col(c).alias(f"{c}_1") for c in ("user_id", "rating", "at")])
    later = acts.select("movie_id", F.explode(F.array(bucket - 1, bucket)).alias("bucket"),
                        *[F.col(c).alias(f"{c}_2") for c in ("user_id", "rating", "at")])
    apart = F.col("at_2") - F.col("at_1")
    return (first.join(later, ["movie_id", "bucket"])
            .where((F.col("user_id_1") != F.col("user_id_2")) & apart.between(0, width))
            .groupBy(F.least("user_id_1", "user_id_2").alias("user_a"), F.greatest("user_id_1", "user_id_2").alias("user_b"), "movie_id")
            .agg(F.max(F.col("rating_1") == F.col("rating_2")).alias("same"))
            .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_movies"), F.count_if("same").alias("n_same_rating")))


COORDINATED_RATERS_SQL = """
WITH a AS (SELECT user_id, movie_id, rating, timestamp * 1000000 AS at FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
           UNION SELECT user_id, movie_id, rating, epoch_us(event_time) FROM rating_feed WHERE rating IS NOT NULL),
p AS (SELECT x.user_id AS user_a, y.user_id AS user_b, x.movie_id, bool_or(x.rating = y.rating) AS same
      FROM a x JOIN a y ON x.movie_id = y.movie_id AND x.user_id < y.user_id AND abs(x.at - y.at) <= 60000000
      GROUP BY ALL)
SELECT user_a, user_b, count(*) AS n_movies, count(*) FILTER (WHERE same) AS n_same_rating FROM p GROUP BY ALL
"""


def point_in_time_features(ratings: DataFrame) -> DataFrame:
    """Each complete rating with the number and mean of its user's and its movie's earlier ratings (``user_n``,
    ``user_average``, ``movie_n``, ``movie_average``). Means are NULL where there are none.

    Earlier means a smaller timestamp, so ratings of the same second don't see each other and later rows change
    nothing. A movie's ratings are summed day by day, and each day starts with the totals of the days before it: no
    task holds a popular movie's ratings."""
    rows = (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", "movie_id", "rating", "timestamp", F.floor(F.col("timestamp") / F.lit(DAY_SECONDS)).alias("day")))
    total = F.sum("rating")

    def earlier(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)

    def average(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    days = rows.groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("n"), total.alias("total"))
    before = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("movie_id", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")])
    by_movie = (rows.withColumn("n_today", F.count(F.lit(1)).over(earlier("movie_id", "day")))
                .withColumn("total_today", F.coalesce(total.over(earlier("movie_id", "day")), F.lit(0)))
                .join(carried, ["movie_id", "day"])
                .select("user_id", "movie_id", "rating", "timestamp", (F.col("n_before") + F.col("n_today")).alias("movie_n"),
                        (F.col("total_before") + F.col("total_today")).alias("movie_total")))
    return (by_movie.withColumn("user_n", F.count(F.lit(1)).over(earlier("user_id")))
            .withColumn("user_total", total.over(earlier("user_id")))
            .select("user_id", "movie_id", "rating", "timestamp", "user_n", average("user_total", "user_n").alias("user_average"),
                    "movie_n", average("movie_total", "movie_n").alias("movie_average")))


POINT_IN_TIME_FEATURES_SQL = """
SELECT user_id, movie_id, rating, timestamp, count(*) OVER u AS user_n, avg(rating) OVER u AS user_average,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_average
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
WINDOW u AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
