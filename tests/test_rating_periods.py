"""Rating periods in a table bucketed by user, and the ratings as of past moments."""

from __future__ import annotations

import pytest

from cinerank import session
from cinerank.plans import analytics


@pytest.fixture(scope="module")
def periods(spark, small):
    return analytics.rating_periods(spark, small)


def test_another_session_knows_the_buckets(spark, small, periods):
    path = session.current_version(spark, "rating_periods", small)
    spark.sql(f"DROP TABLE {session._catalog_name('rating_periods', path)}")  # external: the files stay
    again = session.read_bucketed(spark, "rating_periods", small, "user_id", analytics.PERIODS_ORDER)
    assert again.schema == periods.schema
    assert "Exchange" not in again.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
