"""Joins on time against looking at every pair."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cinerank.operators import temporal

START = dt.datetime(2026, 12, 1)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_record_in_force(spark, slices):
    """Records before all events, at the same moment as events and as each other, and none at first."""
    rng = random.Random(slices)
    records = [(at(s), name, k) for k, (s, name) in enumerate(
        [(100, "b"), (100, "c"), (100, "a"), (5000, "a"), (5001, "x"), (9000, "z"), (None, "zz")])]
    times = [0, 99, 100, 101, 4999, 5000, 5001, 20_000, None] + [rng.randrange(12_000) for _ in range(300)]
    events = [(i, at(s)) for i, s in enumerate(times)]
    got = temporal.as_of_join(spark.createDataFrame(events, "event_id long, happened timestamp").repartition(3),
                              spark.createDataFrame(records, "made timestamp, name string, k int"), "happened", "made", slices)
    found = {r.event_id: r.record and (r.record.made, r.record.name, r.record.k) for r in got.collect()}
    known = [r for r in records if r[0]]
    assert found == {i: max((r for r in known if time and r[0] <= time), default=None) for i, time in events}


def test_no_records_and_no_events(spark):
    events = spark.createDataFrame([(1, START)], "event_id long, happened timestamp")
    records = spark.createDataFrame([(START, "a")], "made timestamp, name string")
    assert temporal.as_of_join(events, records.limit(0), "happened", "made").collect()[0].record is None
    assert temporal.as_of_join(events.limit(0), records, "happened", "made").count() == 0


def test_close_ratings_across_a_bucket_edge(spark):
    """Ratings a minute apart count, a second more doesn't, and rating twice at one moment makes one movie."""
    rows = [(1, 7, 5, 59), (2, 7, 5, 119), (3, 7, 1, 120), (1, 7, 5, 59), (1, 8, 2, 0), (2, 8, 3, 0), (2, 8, 2, 0), (4, None, 5, 0)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, timestamp long")
    feed = spark.createDataFrame([], "event_id long, user_id long, movie_id long, rating int, event_time timestamp, "
                                     "received_at timestamp, client string")
    assert {tuple(r) for r in temporal.coordinated_raters(ratings, feed).collect()} == {(1, 2, 2, 2), (2, 3, 1, 0)}
