"""Declared schemas of the service's tables and the loaders built on them.

A folder of tables holds one Parquet dataset per table, ``<folder>/<name>.parquet``. The
loaders are projections only; Catalyst prunes the scan to the columns a job uses and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 genre flag columns of the catalogue, in catalogue column order.
GENRES = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime",
    "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
    "romance", "sci_fi", "thriller", "war", "western",
]

CATALOG_TEXT_COLUMNS = ["movie_id", "title", "release_date", "video_release_date", "imdb_url"]
CATALOG_COLUMNS = CATALOG_TEXT_COLUMNS + GENRES

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("imdb_url", T.StringType()),
    ]
    + [T.StructField(g, T.IntegerType()) for g in GENRES]
)

FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("model_version", T.DoubleType()),
    T.StructField("model_dir", T.StringType()),
    T.StructField("test_rmse", T.DoubleType()),
    T.StructField("test_mae", T.DoubleType()),
    T.StructField("global_mean", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]


class TableFolder:
    """Lazy access to the tables of one folder: ``TableFolder(spark, path).ratings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def load_movies(movies: DataFrame) -> DataFrame:
    """The catalogue as (movie_id, title), exactly as stored."""
    return movies.select("movie_id", "title")


def load_ratings(ratings: DataFrame) -> DataFrame:
    """All ratings as (user_id, movie_id, rating); the timestamp is dropped."""
    return ratings.select("user_id", "movie_id", "rating")


def load_items(movies: DataFrame) -> DataFrame:
    """All 24 catalogue attributes with their declared types, in catalogue order."""
    return movies.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in MOVIES_SCHEMA.fields]
    )


def load_base_test(base: DataFrame, test: DataFrame) -> DataFrame:
    """Base and test ratings in one frame, labelled by ``split``; nothing is filtered."""
    cols = ["user_id", "movie_id", "rating", "timestamp"]
    return base.select(F.lit("base").alias("split"), *cols).unionByName(
        test.select(F.lit("test").alias("split"), *cols)
    )


LOAD_MOVIES_SQL = "SELECT movie_id, title FROM movies"
LOAD_RATINGS_SQL = "SELECT user_id, movie_id, rating FROM ratings"
LOAD_ITEMS_SQL = "SELECT " + ", ".join(f.name for f in MOVIES_SCHEMA.fields) + " FROM movies"
LOAD_BASE_TEST_SQL = """
SELECT 'base' AS split, user_id, movie_id, rating, timestamp FROM ratings_base
UNION ALL
SELECT 'test', user_id, movie_id, rating, timestamp FROM ratings_test
"""
