"""Session construction and the shared work folder.

Jobs that write tables (cleaned snapshots, model stores, stream sinks and their progress)
write below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. Every run takes
a fresh sub-folder, so nothing written by an earlier run is ever removed or overwritten.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for anything that renders a timestamp, AQE for
# runtime join selection, partition coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

BUCKET_ROWS = 4_000_000  # in one file of a bucketed table
MAX_BUCKETS = 100_000  # Spark's own limit


def create_session(
    master: str | None = None,
    app_name: str = "cinerank",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder "
            "that every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/cinerank/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def folder_key(folder: str) -> str:
    """A short name for a folder of tables, under which what belongs to it is kept."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def state_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The lasting folder of ``job`` for the tables in ``folder``: each run finds what earlier runs left.

    It lies below ``spark.cinerank.stateDir`` if that is set, else below the checkpoint folder."""
    return f"{lasting_root(spark)}/cinerank/state/{job}/{folder_key(folder)}"


def lasting_root(spark: SparkSession) -> str:
    return (spark.conf.get("spark.cinerank.stateDir", "") or checkpoint_root(spark)).rstrip("/")


def cut_lineage(df):
    """Materialise ``df`` once into the shared checkpoint folder and return it with a fresh
    lineage. The frame is persisted first, so the checkpoint write reads the cached blocks
    instead of computing the plan a second time; the cache is released afterwards."""
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


@contextmanager
def temporary_folder(spark: SparkSession, job: str):
    """A fresh folder below the shared checkpoint folder for tables that ``job`` needs only while the block runs."""
    path = new_run_dir(spark, job)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df, path: str):
    """Write ``df`` once to ``path`` and read it back. In files by column, a table of ratings takes a fraction of the
    space of a checkpoint."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published_root(spark: SparkSession, name: str, folder: str = "") -> str:
    """Where the versions of table ``name`` lie that jobs made from the tables in ``folder``. Like the state of
    jobs, they outlast the checkpoint folder if ``spark.cinerank.stateDir`` is set."""
    return f"{lasting_root(spark)}/cinerank/published/{folder_key(folder)}/{name}"


def publish_table(df, name: str, folder: str = "") -> str:
    """Publish ``df``, made from the tables in ``folder``, as the new version of table ``name`` and return the
    version's path.

    Each version is a new folder ``<published>/<folder>/<name>/<stamp>-<id>``; the newest folder whose
    write completed (``_SUCCESS``) is the table's current content. Publishing therefore
    replaces the table for readers without removing the previous version, and a write that
    stops half-way never becomes current."""
    spark = df.sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{published_root(spark, name, folder)}/{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def publish_bucketed(df, name: str, folder: str, key: str, sort: list[str], rows: int) -> str:
    """Publish ``df`` of about ``rows`` rows like ``publish_table``, in buckets by ``key``: all rows of a key lie in one
    file, sorted by ``sort``, so that jobs that group or join by ``key`` need no shuffle (see ``read_bucketed``).

    The number of buckets follows the number of rows and ends the version's name."""
    spark = df.sparkSession
    buckets = min(MAX_BUCKETS, max(spark.sparkContext.defaultParallelism, -(-rows // BUCKET_ROWS)))
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{published_root(spark, name, folder)}/{stamp}-{uuid.uuid4().hex[:8]}-{buckets}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*sort).format("parquet").option("path", path)
     .saveAsTable(_catalog_name(name, path)))
    return path


def _catalog_name(name: str, path: str) -> str:
    return f"{name}_{path.rsplit('/', 1)[1].replace('-', '_')}"


def read_bucketed(spark: SparkSession, name: str, folder: str, key: str, sort: list[str]):
    """The current content of a table that ``publish_bucketed`` wrote, with its buckets known to the planner.

    Spark keeps a table's buckets in its catalogue only, so a session that didn't write the table enters it anew."""
    path = current_version(spark, name, folder)
    if path is None:
        raise LookupError(f"no published version of {name}")
    table = _catalog_name(name, path)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE `{table}` ({columns}) USING parquet CLUSTERED BY (`{key}`) "
                  f"SORTED BY ({', '.join(f'`{c}`' for c in sort)}) INTO {path.rsplit('-', 1)[1]} BUCKETS LOCATION '{path}'")
    return spark.table(table)


def publish_folder(tables: dict, name: str, folder: str = "") -> str:
    """Publish several tables as one version, ``<version>/<table>.parquet``, that any job can take as its
    folder. The version becomes current once the last table is written."""
    spark = next(iter(tables.values())).sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{published_root(spark, name, folder)}/{stamp}-{uuid.uuid4().hex[:8]}"
    for table, df in tables.items():
        df.write.parquet(f"{path}/{table}.parquet")
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()
    return path


def current_version(spark: SparkSession, name: str, folder: str = "") -> str | None:
    """Path of the newest complete version of published table ``name`` (None if none)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(published_root(spark, name, folder))
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
                   reverse=True)
    for v in names:
        path = f"{published_root(spark, name, folder)}/{v}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
            return path
    return None


def read_published(spark: SparkSession, name: str, folder: str = ""):
    """The current content of published table ``name``."""
    path = current_version(spark, name, folder)
    if path is None:
        raise LookupError(f"no published version of {name}")
    return spark.read.parquet(path)


class shuffle_partitions:
    """Context manager that runs a block with ``spark.sql.shuffle.partitions`` set to ``n`` and
    restores the caller's value afterwards - for iterative jobs whose every pass shuffles
    small, data-sized vectors."""

    def __init__(self, spark: SparkSession, n: int):
        self.spark, self.n, self.before = spark, n, None

    def __enter__(self):
        self.before = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.n))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.before)
        return False


@contextmanager
def tidy_shuffles(spark: SparkSession):
    """Within the block, Spark removes what a query has shuffled as soon as the query has ended, so that the disk holds
    one pass of an iterative job and not all of them."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
