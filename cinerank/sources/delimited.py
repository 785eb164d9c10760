"""Delimited rating and catalogue files: reading, parsing, validation and ingestion.

Two kinds of input are supported:

* Files on storage, read with Spark's CSV reader and a declared schema
  (:func:`read_delimited`). Quoting is switched off, because a title that starts with an
  unbalanced ``"`` would otherwise swallow the rest of the row.
* Files already landed as one row per line (``line_id, file_name, line_no, line|raw``). Lines
  are split and typed with built-in string functions, so parsing stays in generated code
  and every line is judged on its own.

Ingestion jobs write append-only tables in a state folder and commit each batch with a
manifest record written last. A batch without its record is never read, so a run that
stopped half-way is simply redone, and a file already in the manifest is never ingested
again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.columns import drop_one_trailing_cr, parse_signed, parse_unsigned_long
from cinerank.session import cut_lineage
from cinerank.sources.tables import CATALOG_COLUMNS, GENRES, MOVIES_SCHEMA, RATINGS_SCHEMA


@dataclass(frozen=True)
class DelimitedFormat:
    """How one dataset is laid out on storage."""
    schema: T.StructType
    sep: str
    encoding: str = "UTF-8"
    header: bool = False


# Dataset layouts: ratings are tab-separated UTF-8, the catalogue pipe-separated Latin-1.
RATINGS_FORMAT = DelimitedFormat(RATINGS_SCHEMA, "\t", "UTF-8")
CATALOG_FORMAT = DelimitedFormat(MOVIES_SCHEMA, "|", "ISO-8859-1")


def read_delimited(spark: SparkSession, path: str, fmt: DelimitedFormat,
                   infer_types: bool = False) -> DataFrame:
    """Read headerless (or headed) delimited files into the format's named columns.

    Types come from the declared schema unless ``infer_types`` is set, in which case Spark
    infers them and the names are applied by position (a wrong column count is an error)."""
    reader = (
        spark.read.option("sep", fmt.sep)
        .option("encoding", fmt.encoding)
        .option("header", str(fmt.header).lower())
        .option("quote", "")
        .option("mode", "PERMISSIVE")
    )
    if infer_types:
        df = reader.option("inferSchema", "true").csv(path)
        return name_by_position(df, [f.name for f in fmt.schema.fields])
    return reader.schema(fmt.schema).csv(path)


def name_by_position(df: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Name columns by position and keep a subset; the column count must match."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    named = df.toDF(*names)
    return named.select(*(keep or names))


def _blank(line) -> F.Column:
    return line.rlike(r"^[ \t]*\z")


# Ratings lines ----------------------------------------------------------------------------

def _rating_fields(lines: DataFrame, text_col: str = "line") -> DataFrame:
    line = drop_one_trailing_cr(F.col(text_col))
    return (
        lines.withColumn("_line", line)
        .where(~_blank(F.col("_line")))
        .withColumn("_f", F.split(F.col("_line"), "\t", -1))
        .where(F.trim(F.get(F.col("_f"), 0)) != F.lit("user_id"))
    )


def scan_delimited(lines: DataFrame) -> DataFrame:
    """Permissive read of tab-separated rating lines: one typed row per non-blank,
    non-header line. Missing fields are NULL, extra fields are ignored, and a field that is not
    an optionally signed integer fitting its column becomes NULL; values are not range-checked."""
    f = F.col("_f")
    typed = [
        parse_signed(F.get(f, i), field.dataType.simpleString()).alias(field.name)
        for i, field in enumerate(RATINGS_SCHEMA.fields)
    ]
    return _rating_fields(lines).select("line_id", *typed)


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Strictly validated rating lines with ``reason`` NULL for valid lines, else the first
    failing check: 'field_count', 'not_integer', 'out_of_range'."""
    f = F.col("_f")
    parsed = [parse_unsigned_long(F.get(f, i)) for i in range(4)]
    all_int = parsed[0].isNotNull()
    for p in parsed[1:]:
        all_int = all_int & p.isNotNull()
    in_range = (parsed[2].between(1, 5)) & (parsed[0] >= 1) & (parsed[1] >= 1)
    reason = (
        F.when(F.size(f) != 4, F.lit("field_count"))
        .when(~all_int, F.lit("not_integer"))
        .when(~in_range, F.lit("out_of_range"))
    )
    return _rating_fields(lines).select(
        "line_id", "file_name", "line_no", "line",
        parsed[0].alias("user_id"), parsed[1].alias("movie_id"),
        F.when(parsed[2].between(1, 5), parsed[2].cast("int")).alias("rating"),
        parsed[3].alias("timestamp"),
        reason.alias("reason"),
    )


# Catalogue lines --------------------------------------------------------------------------

def _catalog_fields(lines: DataFrame) -> DataFrame:
    text = drop_one_trailing_cr(F.decode(F.col("raw"), "ISO-8859-1"))
    return (
        lines.withColumn("_line", text)
        .where(~_blank(F.col("_line")))
        .withColumn("_f", F.split(F.col("_line"), r"\|", -1))
    )


def _empty_to_null(c):
    return F.when(c != F.lit(""), c)


def name_and_project(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Name the 24 positional catalogue fields and keep ``(line_id, movie_id, title)``.

    Returns ``(accepted, rejected)``; rejected lines have a wrong field count and carry
    ``n_fields`` so they can be reported."""
    fields = _catalog_fields(lines)
    ok = F.size("_f") == len(CATALOG_COLUMNS)
    accepted = fields.where(ok).select(
        "line_id",
        parse_unsigned_long(F.get(F.col("_f"), 0)).alias("movie_id"),
        _empty_to_null(F.get(F.col("_f"), 1)).alias("title"),
    )
    rejected = fields.where(~ok).select(
        "line_id", "file_name", "line_no", F.size("_f").alias("n_fields")
    )
    return accepted, rejected


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Catalogue update lines parsed into the 24 typed columns, with ``reason`` NULL when
    valid, else 'field_count', 'bad_id' or 'bad_flag' (the first failing check)."""
    fields = _catalog_fields(lines)
    f = F.col("_f")
    movie_id = parse_unsigned_long(F.get(f, 0))
    flags_ok = F.lit(True)
    for i in range(5, 24):
        flags_ok = flags_ok & F.get(f, i).isin("0", "1")
    reason = (
        F.when(F.size(f) != 24, F.lit("field_count"))
        .when(movie_id.isNull() | (movie_id < 1), F.lit("bad_id"))
        .when(~flags_ok, F.lit("bad_flag"))
    )
    cols = [movie_id.alias("movie_id")]
    cols += [_empty_to_null(F.get(f, i)).alias(name)
             for i, name in enumerate(CATALOG_COLUMNS[1:5], 1)]
    cols += [F.when(F.get(f, i).isin("0", "1"), F.get(f, i).cast("int")).alias(g)
             for i, g in enumerate(GENRES, 5)]
    return fields.select("line_id", "file_name", "line_no", "_line", *cols, reason.alias("reason"))


def upsert_catalog(movies: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """The catalogue after applying update lines: per movie id the last valid line in
    (file_name, line_no) order wins; movies without an update stay unchanged."""
    order_key = F.struct("file_name", "line_no")
    winners = (
        valid_updates.groupBy("movie_id")
        .agg(F.max_by(F.struct(*CATALOG_COLUMNS[1:]), order_key).alias("_w"))
        .select("movie_id", "_w.*")
    )
    kept = movies.select(*CATALOG_COLUMNS).join(winners.select("movie_id"), "movie_id", "left_anti")
    return kept.unionByName(winners.select(*CATALOG_COLUMNS))


def tables_from_lines(movie_lines: DataFrame, rating_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``movies`` and ``ratings`` tables that the valid lines of catalogue and rating files make up."""
    valid = validate_catalog_lines(movie_lines).where(F.col("reason").isNull())
    winners = valid.groupBy("movie_id").agg(
        F.max_by(F.struct(*CATALOG_COLUMNS[1:]), F.struct("file_name", "line_no")).alias("_w"))
    ratings = validate_rating_lines(rating_lines).where(F.col("reason").isNull())
    return winners.select("movie_id", "_w.*"), ratings.select(*RATINGS_SCHEMA.names)


def summarise_per_movie(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title, number of ratings and mean for every movie found in either table."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("average_rating"))
    return movies.select("movie_id", "title").join(per_movie, "movie_id", "full").select(
        "movie_id", "title", F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "average_rating")


# Ingestion with a manifest ----------------------------------------------------------------

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class IngestState:
    """Append-only state folder of one ingestion target.

    ``<state>/rows/batch_id=<id>``      accepted rows of a batch
    ``<state>/quarantine/batch_id=<id>`` rejected lines with their reason
    ``<state>/manifest/``                one record per ingested file, written last
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.dir = state_dir.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(p)

    def manifest(self) -> DataFrame:
        path = f"{self.dir}/manifest"
        if self._exists(path):
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], _MANIFEST_SCHEMA)

    def committed(self, table: str) -> DataFrame | None:
        """Rows of committed batches only."""
        path = f"{self.dir}/{table}"
        if not self._exists(path):
            return None
        rows = self.spark.read.parquet(path)
        batches = self.manifest().select("batch_id").distinct()
        return rows.join(batches, "batch_id", "left_semi").drop("batch_id")

    def new_batch_id(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def write_batch(self, table: str, batch_id: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.dir}/{table}/batch_id={batch_id}")

    def commit(self, batch_id: str, files: DataFrame) -> None:
        record = files.select(
            F.lit(batch_id).alias("batch_id"), "file_name",
            F.current_timestamp().alias("committed_at"),
        )
        record.write.mode("append").parquet(f"{self.dir}/manifest")


def ingest_rating_files(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Validate rating lines of files not yet ingested, append valid rows and quarantine the
    rest, then record the files. Returns every committed valid row of the target table.

    The batch's classified lines are materialised once, so the two appends and the manifest
    come from one parse."""
    state = IngestState(spark, state_dir)
    done = state.manifest().select("file_name").distinct()
    pending = lines.join(done, "file_name", "left_anti")
    classified = cut_lineage(validate_rating_lines(pending))
    files = pending.select("file_name").distinct()
    if not classified.isEmpty() or not files.isEmpty():
        batch = state.new_batch_id()
        state.write_batch("rows", batch, classified.where(F.col("reason").isNull()).select(
            "line_id", "file_name", "line_no", "user_id", "movie_id", "rating", "timestamp"))
        state.write_batch("quarantine", batch, classified.where(F.col("reason").isNotNull()).select(
            "line_id", "file_name", "line_no", "line", "reason"))
        state.commit(batch, files)
    return state.committed("rows")


def ingest_movie_catalog(spark: SparkSession, lines: DataFrame, movies: DataFrame,
                         out_dir: str) -> DataFrame:
    """Decode and validate catalogue update lines, quarantine bad ones and upsert the rest.

    Writes ``<out>/quarantine`` and ``<out>/catalog`` and returns the new catalogue. The
    result depends only on the lines and the catalogue, so a rerun gives the same table."""
    classified = cut_lineage(validate_catalog_lines(lines))
    classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", F.col("_line").alias("line"), "reason"
    ).write.parquet(f"{out_dir}/quarantine")
    catalog = upsert_catalog(movies, classified.where(F.col("reason").isNull()))
    catalog.write.parquet(f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog").select(
        *[F.col(f.name).cast(f.dataType) for f in MOVIES_SCHEMA.fields]
    )


# Reference SQL (DuckDB) for the rating-line jobs.
_RATING_FIELDS = """
WITH l AS (SELECT line_id, file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM rating_lines),
f AS (SELECT *, string_split(t, chr(9)) AS f FROM l
      WHERE NOT regexp_full_match(t, '[ \\t]*') AND trim(f[1]) IS DISTINCT FROM 'user_id')
"""

SCAN_DELIMITED_SQL = _RATING_FIELDS + """
SELECT line_id,
  CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(trim(f[2]), '-?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movie_id,
  CASE WHEN regexp_full_match(trim(f[3]), '-?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS rating,
  CASE WHEN regexp_full_match(trim(f[4]), '-?[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS timestamp
FROM f
"""

INGEST_RATING_FILES_SQL = _RATING_FIELDS + """,
p AS (SELECT *, len(f) AS nf,
        CASE WHEN regexp_full_match(trim(f[1]), '[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS u,
        CASE WHEN regexp_full_match(trim(f[2]), '[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS m,
        CASE WHEN regexp_full_match(trim(f[3]), '[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS r,
        CASE WHEN regexp_full_match(trim(f[4]), '[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS ts
      FROM f)
SELECT line_id, file_name, line_no, u AS user_id, m AS movie_id, CAST(r AS INTEGER) AS rating, ts AS timestamp
FROM p WHERE nf = 4 AND u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL AND ts IS NOT NULL
  AND r BETWEEN 1 AND 5 AND u >= 1 AND m >= 1
"""

_LATIN1 = ("array_to_string(list_transform(range(octet_length(raw)), "
           "lambda i: chr(CAST('0x' || substr(hex(raw), 2 * i + 1, 2) AS INT))), '')")
_FLAGS_VALID = "len(list_filter(f[6:24], lambda x: x NOT IN ('0', '1'))) = 0"

BUILD_TABLES_FROM_FILES_SQL = f"""
WITH r AS ({INGEST_RATING_FILES_SQL}),
c AS (SELECT file_name, line_no, string_split(regexp_replace({_LATIN1}, '\\r$', ''), '|') AS f
      FROM movie_lines),
v AS (SELECT *, TRY_CAST(trim(f[1]) AS BIGINT) AS movie_id FROM c
      WHERE len(f) = 24 AND regexp_full_match(trim(f[1]), '[0-9]+') AND {_FLAGS_VALID}),
m AS (SELECT movie_id, nullif(f[2], '') AS title FROM v WHERE movie_id >= 1
      QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1),
a AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS average_rating FROM r GROUP BY 1)
SELECT movie_id, title, coalesce(n_ratings, 0) AS n_ratings, average_rating FROM m FULL JOIN a USING (movie_id)
"""
