"""End-to-end analytics jobs: each reads a folder of tables and returns one DataFrame.

Jobs whose purpose includes publishing a table publish a new version of it under the shared
checkpoint folder (see :func:`cinerank.session.publish_table`) and return the table as read
back, so the result is what consumers of the table will see.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import affinity, approx, catalog, feed, quality, temporal, users
from cinerank import session
from cinerank.session import new_run_dir, publish_bucketed, publish_folder, publish_table
from cinerank.sources import tables
from cinerank.sources.tables import TableFolder


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# Loading ----------------------------------------------------------------------------------

def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as (movie_id, title), exactly as stored."""
    return tables.load_movies(_t(spark, folder).movies)


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """All ratings as (user_id, movie_id, rating); the timestamp is dropped."""
    return tables.load_ratings(_t(spark, folder).ratings)


def load_items(spark: SparkSession, folder: str) -> DataFrame:
    """All 24 catalogue attributes with declared types, including the 19 genre flags."""
    return tables.load_items(_t(spark, folder).movies)


def load_base_test(spark: SparkSession, folder: str) -> DataFrame:
    """Predefined base and test ratings in one frame, labelled by split."""
    t = _t(spark, folder)
    return tables.load_base_test(t.ratings_base, t.ratings_test)


# Catalogue analytics ----------------------------------------------------------------------

def movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating of a catalogue movie with the movie's title."""
    t = _t(spark, folder)
    return catalog.movie_ratings(t.movies, t.ratings)


def average_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of every rated catalogue movie."""
    t = _t(spark, folder)
    return catalog.average_ratings(t.movies, t.ratings)


def top_movies(spark: SparkSession, folder: str, n: int = catalog.DEFAULT_TOP_N) -> DataFrame:
    """The n catalogue movies with the highest mean rating (ties by id)."""
    t = _t(spark, folder)
    return catalog.top_movies(t.movies, t.ratings, n)


def top_movie_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the four tier lists as one table and returns it."""
    t = _t(spark, folder)
    return spark.read.parquet(publish_table(catalog.top_movie_tiers(t.movies, t.ratings), "top_movie_tiers", folder))


def top_movies_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated movies among those with at least 20 ratings."""
    t = _t(spark, folder)
    return catalog.top_movies_min_count(t.movies, t.ratings)


def list_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalogue as (movie_id, title) in id order."""
    return catalog.list_movies(_t(spark, folder).movies)


def attach_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles for every movie id seen in the feed."""
    t = _t(spark, folder)
    ids = t.rating_feed.select("movie_id").distinct()
    return catalog.attach_titles(ids, t.movies).select("movie_id", "title")


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several movie ids, ignoring case and surrounding spaces."""
    return catalog.duplicate_titles(_t(spark, folder).movies)


def unrated_catalog_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies that no ratings row mentions."""
    t = _t(spark, folder)
    return catalog.unrated_catalog_movies(t.movies, t.ratings)


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of movies missing from the catalogue, per missing id."""
    t = _t(spark, folder)
    return catalog.orphan_ratings(t.ratings, t.movies)


def release_year_average_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and volume per release year of the catalogue."""
    t = _t(spark, folder)
    return catalog.release_year_average_ratings(t.movies, t.ratings)


def approx_rolling_active_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate weekly and monthly active raters for every day, from stored daily sketches.

    Sketches are kept by input file. A run reads only files that are new or have changed, and leaves out the
    sketches of files that are gone."""
    file = F.col("_metadata.file_path")
    state = F.concat_ws(":", file, F.unix_millis("_metadata.file_modification_time"), F.col("_metadata.file_size"))
    ratings = _t(spark, folder).ratings.select("user_id", "timestamp", file.alias("file"), state.alias("source"))
    files = {r.source: r.file for r in ratings.select("file", "source").distinct().collect()}  # reads no column of the files
    stored = session.current_version(spark, "daily_rater_sketches", folder)
    known = spark.read.parquet(stored) if stored else None
    done = {r.source for r in known.select("source").distinct().collect()} if stored else set()
    if not stored or done != set(files):
        new = [files[source] for source in files if source not in done]
        sketches = approx.daily_rater_sketches(ratings.where(F.col("file").isin(new)))
        if stored:
            sketches = sketches.unionByName(known.where(F.col("source").isin(list(files))))
        known = spark.read.parquet(publish_table(sketches, "daily_rater_sketches", folder))
    return approx.rolling_active_raters(known)


def rating_volume_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Rating volume and mean by genre, release year and month, with all subtotals."""
    t = _t(spark, folder)
    return catalog.rating_volume_subtotals(t.movies, t.ratings)


def coordinated_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Users who rate the same movies within a minute of each other."""
    t = _t(spark, folder)
    return temporal.coordinated_raters(t.ratings, t.rating_feed)


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The popularity list: movies with the most ratings rows."""
    t = _t(spark, folder)
    return catalog.most_rated_movies(t.ratings, t.movies)


def controversial_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies whose ratings disagree most (highest spread, 20+ ratings)."""
    t = _t(spark, folder)
    return catalog.controversial_movies(t.movies, t.ratings)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue movie: counts, raters, mean, spread, extremes, star histogram."""
    t = _t(spark, folder)
    return catalog.movie_rating_stats(t.movies, t.ratings)


def movie_median_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median rating per rated catalogue movie."""
    t = _t(spark, folder)
    return catalog.movie_median_rating(t.movies, t.ratings)


def genre_average_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and volume for each of the 19 genres."""
    t = _t(spark, folder)
    return catalog.genre_average_ratings(t.movies, t.ratings)


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best-rated movies of each genre among movies with 10+ ratings."""
    t = _t(spark, folder)
    return catalog.top_movies_per_genre(t.movies, t.ratings)


def movies_liked_together(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each movie, the k others that share the largest part of its fans."""
    t = _t(spark, folder)
    return affinity.movies_liked_together(t.ratings, t.movies, k)


# User analytics ---------------------------------------------------------------------------

def user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings of every user active in the feed."""
    t = _t(spark, folder)
    return users.user_ratings(t.ratings, t.rating_feed)


def user_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per user."""
    return users.user_rating_counts(_t(spark, folder).ratings)


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every user id with at least one rating, ascending."""
    return users.distinct_users(_t(spark, folder).ratings)


def known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance status of every user id that appears in the feed."""
    t = _t(spark, folder)
    return users.known_users(t.rating_feed, t.ratings)


def user_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: volume, breadth, mean rating and time span of activity."""
    return users.user_activity_stats(_t(spark, folder).ratings)


def user_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and month: ratings count, mean, and its change since the month before."""
    return users.user_rating_trend(_t(spark, folder).ratings)


def user_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre: ratings count, mean and share."""
    t = _t(spark, folder)
    return users.user_genre_profile(t.ratings, t.movies)


def user_rating_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the per-user history table and returns it."""
    hist = users.user_rating_histories(_t(spark, folder).ratings)
    return spark.read.parquet(publish_table(hist, "user_rating_histories", folder))


def unrated_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: catalogue movies rated and the size of the unrated rest."""
    t = _t(spark, folder)
    return users.unrated_movie_counts(t.ratings, t.movies)


# Data quality -----------------------------------------------------------------------------

def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean and quarantined ratings and returns rows per outcome."""
    t = _t(spark, folder)
    classified = quality.write_validated(t.ratings, t.movies, new_run_dir(spark, "validate_ratings"))
    return quality.outcome_counts(classified)


def dedupe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the deduplicated snapshot and returns it."""
    deduped = quality.dedupe_ratings(_t(spark, folder).ratings)
    return spark.read.parquet(publish_table(deduped, "deduplicated_ratings", folder))


def check_base_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the base and test sets partition the snapshot, as counts."""
    t = _t(spark, folder)
    return quality.check_base_test_split(t.ratings, t.ratings_base, t.ratings_test)


def rating_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rating value (NULL included) and their share."""
    return quality.rating_value_histogram(_t(spark, folder).ratings)


def daily_active_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct raters and rows per UTC day."""
    return quality.daily_active_raters(_t(spark, folder).ratings)


def monthly_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users and mean rating per UTC month."""
    return quality.monthly_rating_volume(_t(spark, folder).ratings)


# Feed -------------------------------------------------------------------------------------

def feed_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events received late or with a skewed clock, with their delay."""
    return feed.feed_late_arrivals(_t(spark, folder).rating_feed)


def new_users_in_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed users with no snapshot rating and their feed activity."""
    t = _t(spark, folder)
    return feed.new_users_in_feed(t.rating_feed, t.ratings)


def trending_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies whose feed volume grew most from one week to the next."""
    t = _t(spark, folder)
    return feed.trending_movies(t.rating_feed, t.movies)


def merge_rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the merged snapshot and returns it."""
    t = _t(spark, folder)
    merged = feed.merge_rating_feed(t.ratings, t.rating_feed)
    return spark.read.parquet(publish_table(merged, "merged_ratings", folder))


PERIODS_ORDER = ["user_id", "movie_id", "valid_from"]


def rating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every rating with the time during which it held, in buckets by user, and returns the table."""
    t = _t(spark, folder)
    periods = feed.rating_periods(t.ratings, t.rating_feed)
    publish_bucketed(periods, "rating_periods", folder, "user_id", PERIODS_ORDER, t.ratings.count() + t.rating_feed.count())
    return session.read_bucketed(spark, "rating_periods", folder, "user_id", PERIODS_ORDER)


def ratings_as_of(spark: SparkSession, folder: str, moment: str) -> DataFrame:
    """The ratings that held at ``moment`` (such as ``2026-12-01 00:00:00``), from the table of ``rating_periods``. Jobs
    that group the result by user need no shuffle, unless they count distinct values of several columns."""
    periods = session.read_bucketed(spark, "rating_periods", folder, "user_id", PERIODS_ORDER)
    return feed.periods_as_of(periods, F.lit(moment).cast("timestamp"))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes each rating with what was known about its user and movie just before it, to train on, and returns it."""
    return spark.read.parquet(publish_table(temporal.point_in_time_features(_t(spark, folder).ratings),
                                            "point_in_time_features", folder))


# Approximate ------------------------------------------------------------------------------

def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++)."""
    return approx.approx_distinct_raters_per_movie(_t(spark, folder).ratings)


def approx_daily_active_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and estimated distinct raters per UTC day."""
    return approx.approx_daily_active_raters(_t(spark, folder).ratings)


def approx_movie_median_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rating per catalogue movie (GK summary)."""
    t = _t(spark, folder)
    return approx.approx_movie_median_rating(t.movies, t.ratings)


def approx_user_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of ratings per user, with the exact maximum."""
    return approx.approx_user_activity_quantiles(_t(spark, folder).ratings)


def approx_most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding 1% or more of all ratings, from one Misra-Gries pass."""
    return approx.approx_most_rated_movies(_t(spark, folder).ratings)


# Raw files --------------------------------------------------------------------------------

def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tab-separated rating lines read permissively into typed columns."""
    from cinerank.sources import delimited
    return delimited.scan_delimited(_t(spark, folder).rating_lines)


def name_and_project(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted catalogue lines as (line_id, movie_id, title); lines with a wrong field count
    are written to an errors table."""
    from cinerank.sources import delimited
    accepted, rejected = delimited.name_and_project(_t(spark, folder).movie_lines)
    rejected.write.parquet(new_run_dir(spark, "name_and_project_errors"))
    return accepted


def ingest_rating_files(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Validate incoming rating lines, quarantine bad ones, append the rest once."""
    from cinerank.sources import delimited
    state = state_dir or session.state_dir(spark, "ingest_rating_files", folder)
    return delimited.ingest_rating_files(spark, _t(spark, folder).rating_lines, state)


def ingest_movie_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Validate catalogue update lines, quarantine bad ones, upsert the rest."""
    from cinerank.sources import delimited
    t = _t(spark, folder)
    return delimited.ingest_movie_catalog(spark, t.movie_lines, t.movies,
                                          new_run_dir(spark, "ingest_movie_catalog"))


def build_tables_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """First start from raw files: publish the movies and ratings tables that their valid lines make up,
    as the folder ``built_tables`` that every other job can read, and summarise them per movie."""
    from cinerank.sources import delimited
    t = _t(spark, folder)
    movies, ratings = delimited.tables_from_lines(t.movie_lines, t.rating_lines)
    built = _t(spark, publish_folder({"movies": movies, "ratings": ratings}, "built_tables", folder))
    return delimited.summarise_per_movie(built.movies, built.ratings)


def unrated_movies(spark: SparkSession, folder: str, users: Iterable[int] | None = None) -> DataFrame:
    """For every user, or for ``users`` only, the catalogue movies they have not rated."""
    from cinerank.model.scoring import unrated_movies as _unrated
    t = _t(spark, folder)
    asked = None if users is None else spark.createDataFrame([(int(u),) for u in users], "user_id BIGINT")
    return _unrated(t.ratings, t.movies, asked)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "affinity", "approx", "catalog", "feed", "quality", "users",
    "new_run_dir", "publish_bucketed", "publish_folder", "publish_table", "session", "tables", "TableFolder", "annotations"}]
