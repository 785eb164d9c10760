"""Movies with common fans: recommendations from the ratings alone, without a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.catalog import attach_titles

LIKED = (4, 5)


def movies_liked_together(ratings: DataFrame, movies: DataFrame, k: int = 10, min_together: int = 3) -> DataFrame:
    """For each movie, the ``k`` others with the largest overlap of fans: users who like both divided by
    users who like either. Ties go to the smaller id; pairs with fewer than ``min_together`` common fans
    don't count.

    Movies with fewer fans than that are dropped before pairing. The join by user feeds a counting
    aggregation in the same stage, so that only counts per pair of movies are shuffled; a user's part of
    it is bounded by the catalogue."""
    likes = (ratings.where(F.col("rating").isin(*LIKED) & F.col("movie_id").isNotNull())
             .select("user_id", "movie_id").distinct()
             .join(movies.select("movie_id"), "movie_id", "left_semi"))
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_together)
    likes = likes.join(fans.select("movie_id"), "movie_id", "left_semi")
    a, b = (likes.select("user_id", F.col("movie_id").alias(side)) for side in ("a", "b"))
    pairs = (a.join(b, "user_id").where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count("*").alias("n_together")).where(F.col("n_together") >= min_together))
    for side in ("a", "b"):
        pairs = pairs.join(fans.select(F.col("movie_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    either = F.col("n_a") + F.col("n_b") - F.col("n_together")
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_movie_id")),
                                  F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_movie_id"))))
    partners = pairs.select(both_ways.alias("_p"), "n_together", (F.col("n_together") / either).alias("overlap"))
    order = Window.partitionBy("movie_id").orderBy(F.col("overlap").desc(), "other_movie_id")
    best = (partners.select("_p.*", "n_together", "overlap")
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))
    return attach_titles(best, movies, "other_movie_id").select(
        "movie_id", "rank", "other_movie_id", F.col("title").alias("other_title"), "n_together", "overlap")


MOVIES_LIKED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM ratings
           WHERE rating IN (4, 5) AND movie_id IN (SELECT movie_id FROM movies)),
f AS (SELECT movie_id, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_together
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING count(*) >= 3),
o AS (SELECT p.*, n_together / (fa.n + fb.n - n_together) AS overlap
      FROM p JOIN f fa ON fa.movie_id = p.movie_id JOIN f fb ON fb.movie_id = p.other_movie_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY overlap DESC, other_movie_id) AS INT) AS rank
      FROM o)
SELECT r.movie_id, rank, other_movie_id, coalesce(m.title, 'Unknown') AS other_title, n_together, overlap
FROM r JOIN movies m ON m.movie_id = r.other_movie_id WHERE rank <= 10
"""
