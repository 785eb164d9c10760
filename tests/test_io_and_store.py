"""Files, ingestion reruns and the model store: round trips and restart behaviour.

Raw lines below are made up for the test, including deliberately broken ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cinerank.model.factors import FactorModel, load_factor_model
from cinerank.model.store import ModelStore
from cinerank.session import new_run_dir
from cinerank.sources import delimited
from cinerank.sources.delimited import CATALOG_FORMAT, RATINGS_FORMAT, read_delimited


def test_latin1_catalogue_file_with_stray_quote(spark, tmp_path):
    flags = "|".join(["0"] * 18 + ["1"])
    lines = [f'1|Café Noir (1995)|01-Jan-1995||http://x/1|{flags}',
             f'2|"Quoted start (1996)|02-Feb-1996||http://x/2|{flags}',
             f'3|Plain (1997)|||http://x/3|{flags}']
    path = tmp_path / "u.item"
    path.write_bytes(("\n".join(lines) + "\n").encode("iso-8859-1"))
    got = read_delimited(spark, str(path), CATALOG_FORMAT).orderBy("movie_id").collect()
    assert [r.title for r in got] == ["Café Noir (1995)", '"Quoted start (1996)', "Plain (1997)"]
    assert got[2].release_date is None and got[0].western == 1


def test_ratings_file_round_trip_and_inferred_names(spark, tmp_path):
    path = tmp_path / "u.data"
    path.write_text("1\t10\t5\t881250949\n2\t20\t3\t891717742\n")
    typed = read_delimited(spark, str(path), RATINGS_FORMAT).collect()
    assert [(r.user_id, r.movie_id, r.rating, r.timestamp) for r in typed] == [
        (1, 10, 5, 881250949), (2, 20, 3, 891717742)]
    inferred = read_delimited(spark, str(path), RATINGS_FORMAT, infer_types=True)
    assert inferred.columns == ["user_id", "movie_id", "rating", "timestamp"]
    with pytest.raises(ValueError):
        delimited.name_by_position(inferred, ["a", "b"])


def _rating_lines(spark):
    rows = [
        (1, "f1", 1, "user_id\titem_id\trating\ttimestamp\r"),
        (2, "f1", 2, "7\t8\t4\t1700000000\r"),
        (3, "f1", 3, "   \t "),
        (4, "f1", 4, "7\t9\t4.5\t1700000001"),
        (5, "f1", 5, " 8 \t 9 \t 5 \t 1700000002 "),
        (6, "f2", 1, "8\t9\t6\t1700000003"),
        (7, "f2", 2, "8\t9\t3"),
        (8, "f2", 3, "0\t9\t3\t1700000004"),
        (9, "f2", 4, "7\t8\t4\t1700000000"),
    ]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")


def test_scan_delimited_is_permissive(spark):
    got = {r.line_id: r for r in delimited.scan_delimited(_rating_lines(spark)).collect()}
    assert set(got) == {2, 4, 5, 6, 7, 8, 9}
    assert got[4].rating is None and got[5].user_id == 8 and got[6].rating == 6
    assert got[7].timestamp is None


def test_rating_ingestion_quarantines_and_never_adds_a_file_twice(spark):
    lines = _rating_lines(spark)
    state = new_run_dir(spark, "test_ingest")
    first = delimited.ingest_rating_files(spark, lines, state)
    assert sorted(r.line_id for r in first.collect()) == [2, 5, 9]
    quarantine = {r.line_id: r.reason for r in spark.read.parquet(f"{state}/quarantine").collect()}
    assert quarantine == {4: "not_integer", 6: "out_of_range", 7: "field_count", 8: "out_of_range"}
    again = delimited.ingest_rating_files(spark, lines, state)
    assert again.count() == 3


def test_catalogue_ingestion_upserts_last_valid_line(spark):
    flags = "|".join(["0"] * 19)
    raw = [
        (1, "a", 1, f"5|New Title|01-Jan-2000||u|{flags}\r".encode("iso-8859-1")),
        (2, "a", 2, f"5|Newer Title|01-Jan-2000||u|{flags}".encode("iso-8859-1")),
        (3, "a", 3, f"x5|Bad|||u|{flags}".encode("iso-8859-1")),
        (4, "a", 4, "6|Short|".encode("iso-8859-1")),
        (5, "b", 1, f"7|Flag|||u|{flags[:-1]}2".encode("iso-8859-1")),
        (6, "b", 2, f"9|Gâteau|||u|{flags}".encode("iso-8859-1")),
        (7, "b", 3, b""),
    ]
    lines = spark.createDataFrame(raw, "line_id BIGINT, file_name STRING, line_no INT, raw BINARY")
    movies = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/movies.parquet").where("movie_id <= 6")
    out = new_run_dir(spark, "test_catalog")
    cat = {r.movie_id: r for r in delimited.ingest_movie_catalog(spark, lines, movies, out).collect()}
    assert cat[5].title == "Newer Title" and cat[9].title == "Gâteau" and cat[9].release_date is None
    assert set(cat) == {1, 2, 3, 4, 5, 6, 9}
    reasons = {r.line_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {3: "bad_id", 4: "field_count", 5: "bad_flag"}


def _tiny_model(spark, name="tiny", mu=3.0):
    uf = spark.createDataFrame([(1, 0.5, [1.0, 0.0])], "user_id BIGINT, bias DOUBLE, features ARRAY<FLOAT>")
    mf = spark.createDataFrame([(10, -0.5, [0.5, 0.5])], "movie_id BIGINT, bias DOUBLE, features ARRAY<FLOAT>")
    return FactorModel(name, mu, uf, mf, 2)


def test_store_round_trip_and_versioned_overwrite(spark):
    store = ModelStore(spark, new_run_dir(spark, "test_store"))
    rec = store.save(_tiny_model(spark), name="", model_dir="./models", test_rmse=0.9)
    assert rec["model_name"].startswith("SVD_Model_") and len(rec["model_name"]) == len("SVD_Model_20260101_000000")
    loaded = load_factor_model(store.registry(), store.user_factors(), store.movie_factors(), rec["model_name"])
    assert loaded.global_mean == 3.0 and loaded.record["test_rmse"] == 0.9
    store.save(_tiny_model(spark, mu=4.0), name=rec["model_name"])
    again = load_factor_model(store.registry(), store.user_factors(), store.movie_factors(), rec["model_name"])
    assert again.global_mean == 4.0 and again.user_factors.count() == 1


def test_factors_without_record_are_not_a_model(spark):
    store = ModelStore(spark, new_run_dir(spark, "test_store_partial"))
    m = _tiny_model(spark)
    m.user_factors.withColumn("model_name", F.lit("orphan")).withColumn("version", F.lit("v1")).write.partitionBy(
        "model_name", "version").parquet(f"{store.root}/user_factors")
    assert not store.is_complete("orphan")


def test_validation_writes_clean_and_quarantine_tables(spark, odd):
    from cinerank.operators import quality
    from cinerank.sources.tables import TableFolder

    t = TableFolder(spark, odd)
    out = new_run_dir(spark, "test_validate")
    counts = {r.reason: r.n_rows for r in quality.outcome_counts(
        quality.write_validated(t.ratings, t.movies, out)).collect()}
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.columns == ["user_id", "movie_id", "rating", "timestamp"]
    assert clean.count() == counts["valid"]
    assert quarantine.count() == sum(v for k, v in counts.items() if k != "valid")
    assert clean.count() + quarantine.count() == t.ratings.count()
    assert clean.where("rating < 1 OR rating > 5 OR timestamp IS NULL").count() == 0


def test_published_table_is_replaced_by_newer_complete_versions(spark):
    from cinerank.session import current_version, publish_table, published_root, read_published

    name = "test_published_" + os.urandom(4).hex()
    first = publish_table(spark.createDataFrame([(1,)], "x INT"), name)
    second = publish_table(spark.createDataFrame([(2,)], "x INT"), name)
    assert first != second and current_version(spark, name) == second
    # A version folder whose write never completed is never current.
    os.makedirs(published_root(spark, name).removeprefix("file:") + "/99999999T999999999999-unfinished")
    assert current_version(spark, name) == second
    assert [r.x for r in read_published(spark, name).collect()] == [2]
