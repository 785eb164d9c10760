"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from cinerank.session import create_session

TABLES = ["ratings", "ratings_base", "ratings_test", "movies", "movie_lines", "rating_lines",
          "rating_feed", "user_requests", "model_registry", "user_factors", "movie_factors"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys, beside the scale folders."""
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="cinerank-test-ck-", dir="/tmp")
    session = create_session("local[4]", shuffle_partitions=8, checkpoint_dir=ck,
                             extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        s = v.isoformat().replace("T", " ")
        return s[:10] if s.endswith(" 00:00:00") and len(s) == 19 else s
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False):
    got = spark_df.toPandas()
    ref = duck(folder).execute(sql).df()
    assert list(got.columns) == list(ref.columns)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got.astype(object).itertuples(index=False)]
        b = [tuple(_norm(v) for v in r) for r in ref.astype(object).itertuples(index=False)]
    else:
        a, b = rows_of(got), rows_of(ref)
    assert len(a) == len(b)
    assert a == b
