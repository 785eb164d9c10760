"""The catalogue-line jobs against a plain-Python reading of the same lines: decode Latin-1,
drop one CR, skip blank lines, split on '|' without quoting, validate and upsert."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from cinerank.plans import analytics
from cinerank.sources.tables import CATALOG_COLUMNS


def _lines(folder):
    rows = pq.read_table(f"{folder}/movie_lines.parquet").to_pylist()
    out = []
    for r in rows:
        text = r["raw"].decode("iso-8859-1")
        if text.endswith("\r"):
            text = text[:-1]
        if re.fullmatch(r"[ \t]*", text):
            continue
        out.append((r["line_id"], r["file_name"], r["line_no"], text.split("|")))
    return out


def _digits(s):
    s = s.strip(" ")
    return int(s) if re.fullmatch(r"[0-9]+", s) and int(s) < 2 ** 63 else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_name_and_project(spark, request, which):
    folder = request.getfixturevalue(which)
    want = sorted((lid, _digits(f[0]), f[1] or None) for lid, _, _, f in _lines(folder) if len(f) == 24)
    got = sorted(tuple(r) for r in analytics.name_and_project(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ingest_movie_catalog(spark, request, which):
    folder = request.getfixturevalue(which)
    catalog = {r["movie_id"]: r for r in pq.read_table(f"{folder}/movies.parquet").to_pylist()}
    winners = {}
    for lid, fname, lno, f in _lines(folder):
        if len(f) != 24:
            continue
        mid = _digits(f[0])
        if mid is None or mid < 1 or any(x not in ("0", "1") for x in f[5:]):
            continue
        rec = {"movie_id": mid}
        for i, name in enumerate(CATALOG_COLUMNS[1:5], 1):
            rec[name] = f[i] or None
        for i, name in enumerate(CATALOG_COLUMNS[5:], 5):
            rec[name] = int(f[i])
        if mid not in winners or (fname, lno) > winners[mid][0]:
            winners[mid] = ((fname, lno), rec)
    for mid, (_, rec) in winners.items():
        catalog[mid] = rec
    want = sorted(tuple(r[c] for c in CATALOG_COLUMNS) for r in catalog.values())
    got = sorted(tuple(r) for r in analytics.ingest_movie_catalog(spark, folder).collect())
    assert got == want


def test_one_carriage_return_is_dropped(spark):
    from cinerank.functions.columns import drop_one_trailing_cr

    lines = ["a\r\r", "a\r", "a", "\r", "", None, "a\r\n"]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string")
    found = [r[0] for r in table.orderBy("id").select(drop_one_trailing_cr("line")).collect()]
    assert found == ["a\r", "a", "a", "", "", None, "a\r\n"]


def test_equal_spreads_tie_whatever_the_order_of_rows(spark):
    from cinerank.operators.catalog import controversial_movies

    ratings = [(m, r) for m in range(1, 13) for r in [1, 5, 3, 2, 4, 1, 5] * 5]
    ratings.sort(key=lambda x: hash((x[0] * 7919, x[1], 3)))
    movies = spark.createDataFrame([(m, f"m{m}") for m in range(1, 13)], "movie_id long, title string")
    table = spark.createDataFrame(ratings, "movie_id long, rating int").repartition(7)
    assert [r.movie_id for r in controversial_movies(movies, table).orderBy("rank").collect()] == list(range(1, 11))
