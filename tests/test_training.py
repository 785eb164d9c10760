"""Training quality bars and exactness on the small tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from cinerank.plans import model as model_jobs
from cinerank.session import checkpoint_root
from cinerank.sources.tables import TableFolder


def test_regularized_biases_reach_the_ridge_minimiser(spark, small):
    got = {(r.kind, r.id): r.bias for r in model_jobs.regularized_biases(spark, small).collect()}
    df = duckdb.sql(f"SELECT user_id, movie_id, rating FROM '{small}/ratings_base.parquet' "
                    "WHERE movie_id IS NOT NULL AND rating IS NOT NULL").df()
    y = (df.rating - df.rating.mean()).to_numpy(dtype=float)
    uids, u = np.unique(df.user_id, return_inverse=True)
    mids, m = np.unique(df.movie_id, return_inverse=True)
    # Normal equations of the ridge problem, solved directly.
    a = np.zeros((len(uids) + len(mids), len(uids) + len(mids)))
    np.add.at(a, (u, u), 1.0)
    np.add.at(a, (len(uids) + m, len(uids) + m), 1.0)
    np.add.at(a, (u, len(uids) + m), 1.0)
    np.add.at(a, (len(uids) + m, u), 1.0)
    a += 10.0 * np.eye(len(a))
    b = np.zeros(len(a))
    np.add.at(b, u, y)
    np.add.at(b, len(uids) + m, y)
    x = np.linalg.solve(a, b)
    for i, uid in enumerate(uids):
        assert abs(got[("user", uid)] - x[i]) <= max(1e-9, 1e-6 * abs(x[i]))
    for j, mid in enumerate(mids):
        assert abs(got[("movie", mid)] - x[len(uids) + j]) <= max(1e-9, 1e-6 * abs(x[len(uids) + j]))


def test_save_model_copies_factors_under_a_generated_name(spark, small):
    rec = model_jobs.save_model(spark, small).first()
    t = TableFolder(spark, small)
    src = t.user_factors.where(F.col("model_name") == model_jobs.SERVING_MODEL).count()
    assert rec.model_name.startswith("SVD_Model_") and rec.model_name != model_jobs.SERVING_MODEL
    assert rec.n_user_factors == src and rec.model_dir == "./models" and rec.rank == 8
    assert model_jobs.load_model(spark, small, rec.model_name).collect() == [rec]
    assert (model_jobs.evaluate_model(spark, small, rec.model_name).first().rmse
            == pytest.approx(model_jobs.evaluate_model(spark, small).first().rmse))


def _files_left(spark, job) -> list[str]:
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "cinerank"
    return [str(f) for f in root.glob(f"{job}/*/**/*.parquet")]
