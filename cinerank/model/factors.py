"""The biased matrix-factorisation model as tables.

A model is a global mean ``mu`` plus two factor tables::

    user_factors (user_id, bias DOUBLE, features ARRAY<FLOAT>)
    movie_factors(movie_id, bias DOUBLE, features ARRAY<FLOAT>)

and estimates ``clip(mu + b_u + b_i + p_u . q_i, 1, 5)``. A user or movie without a factor
row contributes bias 0 and no dot product, so every pair gets an estimate. Features that are
NULL, hold a NULL, or differ in length from the other side's give no dot product either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.sources.tables import REGISTRY_COLUMNS


class ModelNotFound(LookupError):
    """No complete stored model of that name."""


@dataclass(frozen=True)
class FactorModel:
    name: str
    global_mean: float
    user_factors: DataFrame
    movie_factors: DataFrame
    rank: int | None = None
    record: dict = field(default_factory=dict)


def latest_records(registry: DataFrame) -> DataFrame:
    """Each model name's registry row with the latest ``created_at``."""
    w = F.max_by(F.struct(*REGISTRY_COLUMNS), F.col("created_at")).alias("_r")
    return registry.groupBy("model_name").agg(w).select("_r.*")


def latest_record(registry: DataFrame, name: str) -> DataFrame:
    return latest_records(registry.where(F.col("model_name") == name))


def factor_rows(factors: DataFrame, name: str, id_col: str) -> DataFrame:
    """The ``(id, bias, features)`` rows of model ``name``.

    Factor tables hold one row per (model, id), so this is a pruned, filtered scan with no
    shuffle; the model name filter is pushed into the Parquet reader."""
    return factors.where(F.col("model_name") == name).select(
        id_col, F.col("bias").cast("double").alias("bias"), "features")


def complete_model_names(registry: DataFrame, user_factors: DataFrame,
                         movie_factors: DataFrame) -> DataFrame:
    """Names with a registry record and rows in both factor tables."""
    names = registry.select("model_name").distinct()
    for f in (user_factors, movie_factors):
        names = names.join(f.select("model_name").distinct(), "model_name", "left_semi")
    return names


def load_factor_model(registry: DataFrame, user_factors: DataFrame, movie_factors: DataFrame,
                      name: str, require_complete: bool = True) -> FactorModel:
    """The stored model ``name``: its latest registry record, factor rows and mean.

    The record is one small row read to the driver; factor tables stay distributed."""
    rec = latest_record(registry, name).first()
    if rec is None:
        raise ModelNotFound(name)
    uf = factor_rows(user_factors, name, "user_id")
    mf = factor_rows(movie_factors, name, "movie_id")
    if require_complete and (uf.isEmpty() or mf.isEmpty()):
        raise ModelNotFound(name)
    record = rec.asDict()
    return FactorModel(name=name, global_mean=float(record["global_mean"]), user_factors=uf,
                       movie_factors=mf, rank=record.get("rank"), record=record)


# Reference SQL (DuckDB) for the model-store queries, for the serving model name.
_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC) AS rn
            FROM model_registry) WHERE rn = 1)"""

LATEST_COMPLETE_MODEL_SQL = f"""
SELECT model_name, created_at, model_version, model_dir, test_rmse, test_mae, global_mean, rank
FROM {_LATEST} r
WHERE model_name IN (SELECT model_name FROM user_factors) AND model_name IN (SELECT model_name FROM movie_factors)
ORDER BY created_at DESC, model_name DESC LIMIT 1
"""

LOAD_MODEL_SQL = f"""
SELECT r.model_name, created_at, model_version, model_dir, test_rmse, test_mae, global_mean, rank,
       u.n AS n_user_factors, m.n AS n_movie_factors
FROM {_LATEST} r
JOIN (SELECT model_name, count(*) AS n FROM user_factors GROUP BY 1) u ON u.model_name = r.model_name
JOIN (SELECT model_name, count(*) AS n FROM movie_factors GROUP BY 1) m ON m.model_name = r.model_name
WHERE r.model_name = 'SVD_Model_20261201_020000'
"""

MODEL_STORE_INTEGRITY_SQL = f"""
WITH names AS (SELECT model_name FROM model_registry UNION SELECT model_name FROM user_factors
               UNION SELECT model_name FROM movie_factors),
reg AS (SELECT model_name, count(*) AS n FROM model_registry GROUP BY 1),
rk AS (SELECT model_name, rank FROM {_LATEST}),
f AS (SELECT 'u' AS t, model_name, features FROM user_factors
      UNION ALL SELECT 'm', model_name, features FROM movie_factors),
agg AS (SELECT f.model_name, count(*) FILTER (WHERE t = 'u') AS nu, count(*) FILTER (WHERE t = 'm') AS nm,
               count(*) FILTER (WHERE features IS NULL) AS nn,
               count(*) FILTER (WHERE features IS NOT NULL AND rk.rank IS NOT NULL AND len(features) <> rk.rank) AS nb
        FROM f LEFT JOIN rk ON rk.model_name = f.model_name GROUP BY 1)
SELECT n.model_name, coalesce(reg.n, 0) AS n_records, coalesce(agg.nu, 0) AS n_user_factors,
       coalesce(agg.nm, 0) AS n_movie_factors, coalesce(agg.nn, 0) AS n_null_features,
       coalesce(agg.nb, 0) AS n_bad_length,
       coalesce(reg.n, 0) > 0 AND coalesce(agg.nu, 0) > 0 AND coalesce(agg.nm, 0) > 0 AS complete
FROM names n LEFT JOIN reg USING (model_name) LEFT JOIN agg USING (model_name)
"""
