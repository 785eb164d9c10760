"""Requests of single users: one id or many, ids nobody knows, erasure that holds on a second run."""

from __future__ import annotations

from cinerank.__main__ import main
from cinerank.operators.requests import USER_TABLES, line_user_id
from cinerank.plans import analytics, requests
from cinerank.session import current_version, read_published
from cinerank.sources.tables import TableFolder

UNKNOWN_USER = 987_654_321_987


def test_lists_do_not_depend_on_who_else_asks(spark, small):
    everyone = requests.recommend_for_users(spark, small)
    user = everyone.first().user_id
    alone = requests.recommend_for_users(spark, small, users=[user, UNKNOWN_USER], n=3).collect()
    assert sorted(alone) == sorted(everyone.where((everyone.user_id == user) & (everyone.rank <= 3)).collect())


def test_unknown_users_are_reported_as_not_found(spark, small):
    user = TableFolder(spark, small).ratings.first().user_id
    rows = requests.ratings_for_users(spark, small, users=[user, user, UNKNOWN_USER])
    assert rows.count() == TableFolder(spark, small).ratings.where(f"user_id = {user}").count()
    assert [r.user_id for r in read_published(spark, "users_not_found", small).collect()] == [UNKNOWN_USER]


def test_line_user_id(spark):
    # Ratings lines made up for the test, most of them damaged.
    lines = ["7\t1\t5\t9", " 007 \tx", "7\r", "7", "7 8\t1", "", "\t7", "+7\t1", "7\r\r", "9" * 30, "0" * 30 + "7\t"]
    got = spark.createDataFrame([(x,) for x in lines], "line STRING").select(line_user_id("line")).collect()
    assert [r[0] for r in got] == [7, 7, 7, 7, None, None, None, None, None, None, 7]


def test_erased_users_stay_erased(spark, small):
    asked = TableFolder(spark, small).user_requests.where("kind = 'erase'")
    first = {r.table_name: r for r in requests.erase_users(spark, small).collect()}
    again = requests.erase_users(spark, current_version(spark, "erased_tables", small), users=asked).collect()
    assert list(first) == USER_TABLES and sum(r.n_removed for r in first.values()) > 0
    for r in again:
        assert (r.n_users, r.n_removed, r.n_kept) == (0, 0, first[r.table_name].n_kept)


def test_built_tables_serve_other_jobs(spark, small):
    summary = analytics.build_tables_from_files(spark, small)
    built = current_version(spark, "built_tables", small)
    averages = {r.movie_id: r.average_rating for r in analytics.average_ratings(spark, built).collect()}
    expected = {r.movie_id: r.average_rating for r in summary.collect() if r.movie_id in averages}
    assert averages == expected and averages


def test_tables_of_two_folders_stay_apart(spark, small, odd):
    for folder in (small, odd):
        analytics.top_movie_tiers(spark, folder)
    for folder in (small, odd):
        best = analytics.top_movies(spark, folder).first().movie_id
        assert read_published(spark, "top_movie_tiers", folder).where("tier = 10 AND rank = 1").first().movie_id == best


def test_command_line_takes_users_and_length(spark, small, tmp_path):
    user = TableFolder(spark, small).ratings.first().user_id
    main(["recommend_for_users", small, "--users", f"{user},{UNKNOWN_USER}", "--n", "2", "--write", f"{tmp_path}/out"])
    assert [r.user_id for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [user, user]
