"""Reading corpus tables, storing intermediate ones, and expressions that operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SENT_ROWS = 2_000_000
# A word is a run of characters other than space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation of what came
    before, and several steps can read the table without computing it again."""
    path = f"{new_run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(ids: DataFrame) -> DataFrame:
    """A stored table of ids for joining to documents: up to ``SENT_ROWS`` of them go to every executor, so that the
    texts stay where they are."""
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids


def row_key(text: str, *columns: str) -> Column:
    """What a decision about a row depends on: ``columns`` and a hash of ``text``. As a struct it also
    finds rows with NULLs in a join."""
    return F.struct(*[F.col(c).alias(f"key{k}") for k, c in enumerate(columns)], F.xxhash64(text).alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def respread(key: Column) -> Column:
    """A one-to-one image of a text or list, for joining to a table that was grouped by that key.

    Grouped rows already lie partitioned by the key, so a join on the key itself would reuse that
    layout and leave a hot key's rows in one task. A join on the image shuffles both sides, and
    adaptive execution can then split the hot partition."""
    return F.reverse(key)
