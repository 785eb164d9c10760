"""Plan-shape guards: no job pairs rows by a Cartesian product or a nested-loop join, and scans
read only the columns a job uses."""

from __future__ import annotations

import pytest

from cinerank.plans import analytics, model

JOBS = {name: getattr(analytics, name) for name in [
    "movie_ratings", "average_ratings", "top_movies", "top_movies_min_count", "list_movies",
    "attach_titles", "duplicate_titles", "unrated_catalog_movies", "orphan_ratings",
    "release_year_average_ratings", "most_rated_movies", "controversial_movies", "movie_rating_stats",
    "movie_median_rating", "genre_average_ratings", "top_movies_per_genre", "user_ratings",
    "user_rating_counts", "distinct_users", "known_users", "user_activity_stats", "user_genre_profile",
    "unrated_movie_counts", "check_base_test_split", "rating_value_histogram", "daily_active_raters",
    "monthly_rating_volume", "feed_late_arrivals", "new_users_in_feed", "trending_movies",
    "approx_distinct_raters_per_movie", "approx_daily_active_raters", "approx_movie_median_rating",
    "approx_user_activity_quantiles", "scan_delimited", "unrated_movies"]}
JOBS.update({name: getattr(model, name) for name in [
    "score_pairs", "clip_rating", "rank_predictions", "evaluate_model", "recommend",
    "recommend_after_feed", "ranking_metrics_at_k", "similar_movies", "baseline_biases",
    "baseline_predictor_rmse", "latest_complete_model", "model_store_integrity", "load_model",
    "evaluate_all_models", "cold_start_coverage"]})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_pairs(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned_and_filtered(spark, small):
    plan = _plan(analytics.average_ratings(spark, small))
    ratings_scan = [line for line in plan.splitlines() if "ratings.parquet" in line][0]
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in ratings_scan
    assert "IsNotNull(movie_id)" in ratings_scan
    plan = _plan(model.score_pairs(spark, small))
    factor_scans = [line for line in plan.splitlines() if "factors.parquet" in line]
    assert factor_scans and all("EqualTo(model_name,SVD_Model_20261201_020000)" in line for line in factor_scans)


def test_activity_multiplies_no_rows(spark, small):
    """Two distinct counts per user, without a copy of each rating for each of them."""
    assert "Expand" not in _plan(analytics.user_activity_stats(spark, small))
