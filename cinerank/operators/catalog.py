"""Per-movie analytics over the catalogue and the ratings.

Design rules used throughout:

* Aggregate the ratings by ``movie_id`` *before* joining the catalogue. The join then sees one
  row per movie instead of one per rating, and a blockbuster that holds a large share of all
  rows is folded by map-side partial aggregation instead of landing in one join task.
* Global top-n is ``orderBy(...).limit(n)`` (a bounded ``TakeOrderedAndProject``); ranks are
  numbered on the at most ``n`` surviving rows.
* Totals used in ratios are scalar subqueries, never cross joins.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables named like the
inputs; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import title_or_unknown, utc_month_from_epoch
from cinerank.sources.tables import GENRES

DEFAULT_TOP_N = 10
TOP_TIERS = (10, 20, 50, 100)


def _rank_limited(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based INT ``rank``.

    The limit runs first, so the numbering window only ever sees ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _rating_sums_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie: row count of non-NULL ratings and their sum (exact integer arithmetic)."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("rating").alias("n_ratings"),
            F.sum(F.col("rating").cast("long")).alias("sum_rating"),
        )
    )


def movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each rating with its movie's title: inner equi-join on ``movie_id``.

    Orphan ratings and unrated movies drop out; repeated ratings stay repeated. The planner
    picks the join strategy from runtime sizes (AQE), and splits a skewed blockbuster key."""
    return ratings.select("user_id", "movie_id", "rating").join(
        movies.select("movie_id", "title"), "movie_id", "inner"
    ).select("movie_id", "title", "user_id", "rating")


MOVIE_RATINGS_SQL = """
SELECT m.movie_id, m.title, r.user_id, r.rating
FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
"""


def average_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Unweighted mean of the non-NULL ratings of every rated catalogue movie.

    All rows count (repeats, re-ratings, out-of-scale values); a movie whose joined ratings
    are all NULL gets a NULL mean; movies sharing a title stay apart."""
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("average_rating"))
    )
    return movies.select("movie_id", "title").join(per_movie, "movie_id", "inner")


AVERAGE_RATINGS_SQL = """
SELECT m.movie_id, m.title, avg(r.rating) AS average_rating
FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.title
"""


def _best_rated_order() -> list[Column]:
    return [F.col("average_rating").desc_nulls_last(), F.col("movie_id").asc()]


def top_movies(movies: DataFrame, ratings: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` best mean ratings; ties by ascending id, NULL means last."""
    return (
        average_ratings(movies, ratings)
        .orderBy(*_best_rated_order())
        .limit(n)
        .select("movie_id", "title", "average_rating")
    )


TOP_MOVIES_SQL = f"""
SELECT movie_id, title, average_rating FROM ({AVERAGE_RATINGS_SQL}) a
ORDER BY average_rating DESC NULLS LAST, movie_id
LIMIT {DEFAULT_TOP_N}
"""


def top_movie_tiers(movies: DataFrame, ratings: DataFrame, tiers=TOP_TIERS) -> DataFrame:
    """The top 10, 20, 50 and 100 lists in one frame: ``(tier, rank, movie_id, title,
    average_rating)``. The mean is computed once; each list is a prefix of the next."""
    ranked = _rank_limited(average_ratings(movies, ratings), _best_rated_order(), max(tiers))
    tier_col = F.explode(F.array(*[F.lit(int(t)) for t in tiers])).alias("tier")
    return (
        ranked.select(tier_col, "rank", "movie_id", "title", "average_rating")
        .where(F.col("rank") <= F.col("tier"))
    )


TOP_MOVIE_TIERS_SQL = f"""
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY average_rating DESC NULLS LAST, movie_id) AS INT) AS rank
  FROM ({AVERAGE_RATINGS_SQL}) a
)
SELECT CAST(t.tier AS INT) AS tier, r.rank, r.movie_id, r.title, r.average_rating
FROM ranked r JOIN (VALUES (10), (20), (50), (100)) t(tier) ON r.rank <= t.tier
"""


def top_movies_min_count(movies: DataFrame, ratings: DataFrame, n: int = DEFAULT_TOP_N,
                         min_ratings: int = 20) -> DataFrame:
    """Best mean ratings among movies with at least ``min_ratings`` non-NULL ratings."""
    per_movie = _rating_sums_per_movie(ratings).where(F.col("n_ratings") >= min_ratings)
    stats = movies.select("movie_id", "title").join(per_movie, "movie_id", "inner").select(
        "movie_id", "title", "n_ratings",
        (F.col("sum_rating") / F.col("n_ratings")).alias("average_rating"),
    )
    return _rank_limited(stats, _best_rated_order(), n).select(
        "rank", "movie_id", "title", "n_ratings", "average_rating"
    )


TOP_MOVIES_MIN_COUNT_SQL = """
WITH s AS (
  SELECT m.movie_id, m.title, count(r.rating) AS n_ratings, avg(r.rating) AS average_rating
  FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
  GROUP BY m.movie_id, m.title HAVING count(r.rating) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, movie_id) AS INT) AS rank,
       movie_id, title, n_ratings, average_rating
FROM s ORDER BY average_rating DESC, movie_id LIMIT 10
"""


def list_movies(movies: DataFrame) -> DataFrame:
    """The whole catalogue as ``(movie_id, title)`` in id order (a range-partitioned sort)."""
    return movies.select("movie_id", "title").orderBy("movie_id")


LIST_MOVIES_SQL = "SELECT movie_id, title FROM movies ORDER BY movie_id"


def attach_titles(ids: DataFrame, movies: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Add ``title`` to rows keyed by movie id; 'Unknown' when the id is missing from the
    catalogue or its title is NULL."""
    cat = movies.select(F.col("movie_id").alias(id_col), F.col("title").alias("_title"))
    return ids.join(cat, id_col, "left").withColumn("title", title_or_unknown("_title")).drop(
        "_title"
    )


ATTACH_TITLES_SQL = """
SELECT f.movie_id, coalesce(m.title, 'Unknown') AS title
FROM (SELECT DISTINCT movie_id FROM rating_feed) f
LEFT JOIN movies m ON m.movie_id = f.movie_id
"""


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles held by several movie ids once case and surrounding white space are ignored."""
    key = F.lower(F.regexp_replace(F.col("title"), r"(?U)^\s+|\s+$", ""))
    return (
        movies.where(F.col("title").isNotNull())
        .select(key.alias("title_key"), "movie_id")
        .groupBy("title_key")
        .agg(F.count("*").alias("n_movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )


DUPLICATE_TITLES_SQL = """
SELECT lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS title_key,
       count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM movies WHERE title IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def unrated_catalog_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies that no ratings row mentions (NULL ratings still mention)."""
    mentioned = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return movies.select("movie_id", "title").join(mentioned, "movie_id", "left_anti")


UNRATED_CATALOG_MOVIES_SQL = """
SELECT movie_id, title FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose movie is missing from the catalogue, summarised per missing id.

    Ratings are folded per (movie, user) and then per movie, so that the join sees one row per movie."""
    per_user = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id", "user_id").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    per_movie = per_user.groupBy("movie_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_users"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ratings r
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""

# Release dates are 'dd-Mon-yyyy' with English month abbreviations.
RELEASE_DATE_PATTERN = r"^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z"


def release_year(release_date: Column | str) -> Column:
    c = F.col(release_date) if isinstance(release_date, str) else release_date
    return F.when(c.rlike(RELEASE_DATE_PATTERN), F.substring(c, 8, 4).cast("int"))


def release_year_average_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and volume of movies grouped by the year of their release date."""
    dated = movies.select("movie_id", release_year("release_date").alias("release_year")).where(
        F.col("release_year").isNotNull()
    )
    joined = dated.join(_rating_sums_per_movie(ratings), "movie_id", "left")
    return joined.groupBy("release_year").agg(
        F.count("*").alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("average_rating"),
    )


RELEASE_YEAR_AVERAGE_RATINGS_SQL = """
WITH y AS (
  SELECT movie_id, CAST(substr(release_date, 8, 4) AS INT) AS release_year FROM movies
  WHERE regexp_full_match(release_date,
        '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
)
SELECT y.release_year, count(DISTINCT y.movie_id) AS n_movies, count(r.rating) AS n_ratings,
       avg(r.rating) AS average_rating
FROM y LEFT JOIN ratings r ON r.movie_id = y.movie_id
GROUP BY y.release_year
"""


def most_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """The popularity list: movies by number of ratings rows, with their share of all rows."""
    total = ratings.select(F.count("*")).scalar()
    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count("*").alias("n_rows")
    )
    ranked = _rank_limited(counts, [F.col("n_rows").desc(), F.col("movie_id").asc()], n)
    return attach_titles(ranked, movies).select(
        "rank", "movie_id", "title", "n_rows", (F.col("n_rows") / total).alias("share")
    )


MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n_rows FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1),
t AS (SELECT * FROM c ORDER BY n_rows DESC, movie_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, t.movie_id) AS INT) AS rank, t.movie_id,
       coalesce(m.title, 'Unknown') AS title, n_rows,
       n_rows / (SELECT count(*) FROM ratings) AS share
FROM t LEFT JOIN movies m ON m.movie_id = t.movie_id
"""


def controversial_movies(movies: DataFrame, ratings: DataFrame, n: int = 10,
                         min_ratings: int = 20) -> DataFrame:
    """Movies whose ratings disagree most: highest sample standard deviation among movies
    with at least ``min_ratings`` non-NULL ratings."""
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("average_rating"),
            F.sum(F.col("rating").cast("long")).alias("_s"),
            F.sum((F.col("rating") * F.col("rating")).cast("long")).alias("_ss"),
        )
        .where(F.col("n_ratings") >= min_ratings)
        # From exact sums, so that equal spreads tie whatever the order of the rows.
        .withColumn("stddev_rating", _sample_stddev(F.col("n_ratings"), F.col("_s"), F.col("_ss")))
    )
    stats = movies.select("movie_id", "title").join(per_movie, "movie_id", "inner")
    order = [F.col("stddev_rating").desc(), F.col("movie_id").asc()]
    return _rank_limited(stats, order, n).select(
        "rank", "movie_id", "title", "n_ratings", "average_rating", "stddev_rating"
    )


CONTROVERSIAL_MOVIES_SQL = """
WITH s AS (
  SELECT m.movie_id, m.title, count(*) AS n_ratings, avg(r.rating) AS average_rating,
         sqrt(CAST(count(*) * sum(r.rating * r.rating) - sum(r.rating) * sum(r.rating) AS DOUBLE)
              / (CAST(count(*) AS DOUBLE) * (count(*) - 1))) AS stddev_rating
  FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL
  GROUP BY m.movie_id, m.title HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY stddev_rating DESC, movie_id) AS INT) AS rank,
       movie_id, title, n_ratings, average_rating, stddev_rating
FROM s ORDER BY stddev_rating DESC, movie_id LIMIT 10
"""


def _sample_stddev(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from exact count, sum and sum of squares.

    The numerator n*ss - s^2 is formed in DECIMAL(38, 0), so it is exact however large the
    group; one rounding happens in the final division."""
    num = n.cast("decimal(38,0)") * ss.cast("decimal(38,0)") - s.cast("decimal(38,0)") * s.cast(
        "decimal(38,0)"
    )
    var = num.cast("double") / (n.cast("double") * (n - F.lit(1)).cast("double"))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie: counts, raters, mean, spread, extremes and a star histogram.

    Two-level aggregation: first by (movie, user), which also makes the distinct-rater count
    a plain count, then by movie. Both levels combine map-side, so a blockbuster costs no more
    than any other movie."""
    valid = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    r = F.col("rating")
    per_pair = valid.groupBy("movie_id", "user_id").agg(
        F.count("*").alias("n"),
        F.sum(r.cast("long")).alias("s"),
        F.sum((r * r).cast("long")).alias("ss"),
        F.min(r).alias("lo"),
        F.max(r).alias("hi"),
        *[F.count_if(r == k).alias(f"c{k}") for k in range(1, 6)],
    )
    per_movie = per_pair.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_users"),
        F.sum("s").alias("s"),
        F.sum("ss").alias("ss"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"),
        *[F.sum(f"c{k}").alias(f"count_{k}") for k in range(1, 6)],
    )
    joined = movies.select("movie_id", "title").join(per_movie, "movie_id", "left")
    n = F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long")
    return joined.select(
        "movie_id",
        "title",
        n.alias("n_ratings"),
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
        (F.col("s") / F.col("n_ratings")).alias("average_rating"),
        _sample_stddev(F.col("n_ratings"), F.col("s"), F.col("ss")).alias("stddev_rating"),
        "min_rating",
        "max_rating",
        *[F.coalesce(F.col(f"count_{k}"), F.lit(0)).cast("long").alias(f"count_{k}")
          for k in range(1, 6)],
    )


MOVIE_RATING_STATS_SQL = """
WITH v AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT m.movie_id, m.title, count(v.rating) AS n_ratings, count(DISTINCT v.user_id) AS n_users,
       avg(v.rating) AS average_rating, stddev_samp(v.rating) AS stddev_rating,
       min(v.rating) AS min_rating, max(v.rating) AS max_rating,
       count(*) FILTER (WHERE v.rating = 1) AS count_1,
       count(*) FILTER (WHERE v.rating = 2) AS count_2,
       count(*) FILTER (WHERE v.rating = 3) AS count_3,
       count(*) FILTER (WHERE v.rating = 4) AS count_4,
       count(*) FILTER (WHERE v.rating = 5) AS count_5
FROM movies m LEFT JOIN v ON v.movie_id = m.movie_id
GROUP BY m.movie_id, m.title
"""


def movie_median_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Exact median of each rated catalogue movie's non-NULL ratings.

    Ratings take few distinct values, so the median is read off a per-movie histogram of
    values: count per (movie, value), running counts in value order, then the value(s) at the
    middle position(s). No movie's ratings are ever gathered into one place."""
    hist = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count("*").alias("c"))
        .join(movies.select("movie_id"), "movie_id", "left_semi")
    )
    w = Window.partitionBy("movie_id").orderBy("rating")
    cum = hist.select(
        "movie_id", "rating",
        (F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("c")).alias("before"),
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("c").over(Window.partitionBy("movie_id")).alias("n"),
    )
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    def covers(pos):
        return (F.col("before") < pos) & (pos <= F.col("upto"))
    return cum.groupBy("movie_id").agg(
        F.first("n").alias("n_ratings"),
        ((F.max(F.when(covers(lo_pos), F.col("rating")))
          + F.max(F.when(covers(hi_pos), F.col("rating")))) / 2.0).alias("median_rating"),
    )


MOVIE_MEDIAN_RATING_SQL = """
SELECT m.movie_id, count(r.rating) AS n_ratings, median(r.rating::DOUBLE) AS median_rating
FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY m.movie_id
"""


def genre_flags_to_rows(df: DataFrame, names: list[str], key_cols: list[str]) -> DataFrame:
    """Unpivot per-genre aggregate columns ``<genre>__<name>`` into one row per genre."""
    parts = []
    for g in GENRES:
        parts.append(f"'{g}'")
        parts.extend(f"`{g}__{nm}`" for nm in names)
    stack = f"stack({len(GENRES)}, {', '.join(parts)}) AS (genre, {', '.join(names)})"
    return df.selectExpr(*key_cols, stack)


def genre_average_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and volume for each of the 19 genres.

    One pass: per-movie sums are joined to the flags, then a single global aggregate forms
    three conditional sums per genre, unpivoted to 19 rows. No rating is duplicated per genre."""
    per_movie = movies.select("movie_id", *GENRES).join(
        _rating_sums_per_movie(ratings), "movie_id", "left"
    )
    aggs = []
    for g in GENRES:
        on = F.col(g) == 1
        aggs += [
            F.count_if(on).alias(f"{g}__n_movies"),
            F.coalesce(F.sum(F.when(on, F.col("n_ratings"))), F.lit(0)).cast("long").alias(
                f"{g}__n_ratings"),
            F.sum(F.when(on, F.col("sum_rating"))).alias(f"{g}__sum_rating"),
        ]
    wide = per_movie.agg(*aggs)
    rows = genre_flags_to_rows(wide, ["n_movies", "n_ratings", "sum_rating"], [])
    return rows.select(
        "genre", F.col("n_movies").cast("long").alias("n_movies"),
        F.col("n_ratings").cast("long").alias("n_ratings"),
        F.when(F.col("n_ratings") > 0, F.col("sum_rating") / F.col("n_ratings")).alias(
            "average_rating"),
    )


def _genre_union_sql(body: str) -> str:
    return "\nUNION ALL\n".join(body.format(g=g) for g in GENRES)


GENRE_AVERAGE_RATINGS_SQL = _genre_union_sql(
    "SELECT '{g}' AS genre, (SELECT count(*) FROM movies WHERE {g} = 1) AS n_movies, "
    "count(r.rating) AS n_ratings, avg(r.rating) AS average_rating "
    "FROM movies m JOIN ratings r ON r.movie_id = m.movie_id WHERE m.{g} = 1"
)


def top_movies_per_genre(movies: DataFrame, ratings: DataFrame, k: int = 5,
                         min_ratings: int = 10) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with enough ratings."""
    per_movie = _rating_sums_per_movie(ratings).where(F.col("n_ratings") >= min_ratings)
    genre_arr = F.filter(
        F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in GENRES]), lambda x: x.isNotNull()
    )
    rows = (
        movies.select("movie_id", "title", genre_arr.alias("genres"))
        .join(per_movie, "movie_id", "inner")
        .select(
            F.explode("genres").alias("genre"), "movie_id", "title", "n_ratings",
            (F.col("sum_rating") / F.col("n_ratings")).alias("average_rating"),
        )
    )
    w = Window.partitionBy("genre").orderBy(F.col("average_rating").desc(), F.col("movie_id"))
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "movie_id", "title", "n_ratings", "average_rating")
    )


TOP_MOVIES_PER_GENRE_SQL = """
WITH s AS (
  SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS average_rating
  FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 10
), g AS (
""" + _genre_union_sql(
    "SELECT '{g}' AS genre, m.movie_id, m.title, s.n_ratings, s.average_rating "
    "FROM movies m JOIN s ON s.movie_id = m.movie_id WHERE m.{g} = 1"
) + """
)
SELECT * FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, movie_id) AS INT)
         AS rank, movie_id, title, n_ratings, average_rating FROM g
) WHERE rank <= 5
"""


def rating_volume_subtotals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating volume and mean by genre, release year and month, with every subtotal and the grand total.

    A dimension that a row adds up over is NULL with its ``all_`` flag set, so an unknown year or month stays apart
    from the total. Ratings are summed by movie and month first. Each such sum then stands once for every genre of
    its movie and once for all genres together, so a movie of several genres counts once in totals over genres."""
    genres = F.filter(F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in GENRES]), lambda g: g.isNotNull())
    described = movies.select("movie_id", release_year("release_date").alias("release_year"),
                              F.array_append(genres, F.lit(None)).alias("genres"))
    sums = (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
            .groupBy("movie_id", utc_month_from_epoch("timestamp").alias("month"))
            .agg(F.count("*").alias("n"), F.sum("rating").alias("total")))
    by_genre = sums.join(described, "movie_id").select("release_year", "month", "n", "total", F.explode("genres").alias("genre"))
    year, month = F.col("release_year"), F.col("month")
    return (by_genre.groupingSets([["genre", year, month], ["genre", year], ["genre", month], ["genre"]], "genre", year, month)
            .agg(F.grouping("release_year").alias("no_year"), F.grouping("month").alias("no_month"),
                 F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("average_rating"))
            .select("genre", "release_year", "month", F.col("genre").isNull().alias("all_genres"),
                    (F.col("no_year") == 1).alias("all_years"), (F.col("no_month") == 1).alias("all_months"),
                    "n_ratings", "average_rating"))


RATING_VOLUME_SUBTOTALS_SQL = """
WITH m AS (SELECT movie_id, {genres} AS genres,
                  CASE WHEN regexp_full_match(release_date,
                         '[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
                       THEN CAST(substr(release_date, 8, 4) AS INT) END AS release_year FROM movies),
r AS (SELECT genres, release_year, rating,
             CAST(date_trunc('month', to_timestamp(timestamp) AT TIME ZONE 'UTC') AS DATE) AS month
      FROM ratings JOIN m USING (movie_id) WHERE rating IS NOT NULL),
g AS (SELECT unnest(genres) AS genre, * EXCLUDE (genres) FROM r)
SELECT genre, release_year, month, false AS all_genres, grouping(release_year) = 1 AS all_years,
       grouping(month) = 1 AS all_months, count(*) AS n_ratings, avg(rating) AS average_rating
FROM g GROUP BY genre, CUBE (release_year, month)
UNION ALL
SELECT NULL, release_year, month, true, grouping(release_year) = 1, grouping(month) = 1, count(*), avg(rating)
FROM r GROUP BY CUBE (release_year, month) HAVING count(*) > 0
""".format(genres="list_filter([" + ", ".join(f"CASE WHEN {g} = 1 THEN '{g}' END" for g in GENRES) + "], lambda g: g IS NOT NULL)")
