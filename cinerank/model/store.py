"""Model store: factor tables plus a registry of metadata records, all append-only.

Layout under a store root::

    user_factors/   model_name=<name>/version=<v>/...   (user_id, bias, features)
    movie_factors/  model_name=<name>/version=<v>/...   (movie_id, bias, features)
    registry/       one metadata record per save         (registry columns + version)

A save writes both factor tables first and the registry record last; the record is the commit
marker. Readers only see factor rows of the version named by a name's latest record, so a save
that stopped before its record leaves the previous model of that name fully intact, and
re-saving a name never rewrites or removes the files of the model being served. A store can
also be layered over existing read-only tables of the same shape (``base_*``).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.model.factors import FactorModel, complete_model_names
from cinerank.sources.tables import REGISTRY_COLUMNS, REGISTRY_SCHEMA

STORED_REGISTRY_SCHEMA = T.StructType(REGISTRY_SCHEMA.fields + [T.StructField("version", T.StringType())])


def default_model_name(created_at: _dt.datetime) -> str:
    """Name given to a model saved without one: ``SVD_Model_yyyyMMdd_HHmmss``."""
    return f"SVD_Model_{created_at.strftime('%Y%m%d_%H%M%S')}"


class ModelStore:
    def __init__(self, spark: SparkSession, root: str, base_registry: DataFrame | None = None,
                 base_user_factors: DataFrame | None = None,
                 base_movie_factors: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_registry = base_registry
        self.base_user_factors = base_user_factors
        self.base_movie_factors = base_movie_factors

    # reading ---------------------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p)

    def _own_registry(self) -> DataFrame | None:
        path = f"{self.root}/registry"
        return self.spark.read.schema(STORED_REGISTRY_SCHEMA).parquet(path) if self._exists(path) else None

    def registry(self) -> DataFrame:
        """All metadata records, own and base, with the registry columns."""
        own = self._own_registry()
        parts = [d.select(*REGISTRY_COLUMNS) for d in (self.base_registry, own) if d is not None]
        if not parts:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _factors(self, table: str, id_col: str, base: DataFrame | None) -> DataFrame:
        cols = ["model_name", id_col, "bias", "features"]
        parts = []
        own = self._own_registry()
        path = f"{self.root}/{table}"
        if own is not None and self._exists(path):
            versions = own.groupBy("model_name").agg(
                F.max_by("version", "created_at").alias("version"))
            rows = self.spark.read.parquet(path).join(versions, ["model_name", "version"], "left_semi")
            parts.append(rows.select(*cols))
            if base is not None:
                base = base.join(versions.select("model_name"), "model_name", "left_anti")
        if base is not None:
            parts.insert(0, base.select(*cols))
        if not parts:
            schema = T.StructType([T.StructField("model_name", T.StringType()),
                                   T.StructField(id_col, T.LongType()),
                                   T.StructField("bias", T.DoubleType()),
                                   T.StructField("features", T.ArrayType(T.FloatType()))])
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def user_factors(self) -> DataFrame:
        return self._factors("user_factors", "user_id", self.base_user_factors)

    def movie_factors(self) -> DataFrame:
        return self._factors("movie_factors", "movie_id", self.base_movie_factors)

    def complete_names(self) -> DataFrame:
        return complete_model_names(self.registry(), self.user_factors(), self.movie_factors())

    def is_complete(self, name: str) -> bool:
        return not self.complete_names().where(F.col("model_name") == name).isEmpty()

    # writing ---------------------------------------------------------------------------
    def save(self, model: FactorModel, name: str | None = None, model_dir: str | None = None,
             model_version: float | None = None, test_rmse: float | None = None,
             test_mae: float | None = None, created_at: _dt.datetime | None = None,
             rank: int | None = None) -> dict:
        """Write factors, then the metadata record; returns the record written."""
        created_at = created_at or _dt.datetime.now(_dt.timezone.utc)
        name = name or default_model_name(created_at)
        version = f"{created_at.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        for table, df, id_col in (("user_factors", model.user_factors, "user_id"),
                                  ("movie_factors", model.movie_factors, "movie_id")):
            (df.select(id_col, F.col("bias").cast("double").alias("bias"),
                       F.col("features").cast("array<float>").alias("features"))
             .withColumn("model_name", F.lit(name)).withColumn("version", F.lit(version))
             .write.mode("append").partitionBy("model_name", "version")
             .parquet(f"{self.root}/{table}"))
        record = {
            "model_name": name, "created_at": created_at, "model_version": model_version,
            "model_dir": model_dir or self.root, "test_rmse": test_rmse, "test_mae": test_mae,
            "global_mean": float(model.global_mean),
            "rank": int(rank if rank is not None else (model.rank or 0)), "version": version,
        }
        self.spark.createDataFrame([record], STORED_REGISTRY_SCHEMA).write.mode("append").parquet(
            f"{self.root}/registry")
        return record
