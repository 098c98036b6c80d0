"""Spark session settings the jobs are written for."""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import threading
import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for instants, ANSI errors for bad casts
# (untrusted values go through try_* functions), and adaptive execution so
# that joins switch to broadcast only after the real size of a side is known
# and skewed join partitions are split at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Large keyed state (one row per account, user, word or landed record):
    # each batch uploads only the changed state, not a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tributary",
                  shuffle_partitions: int | None = None,
                  checkpoint: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint`` is used only when the cluster names no
    ``spark.checkpoint.dir`` of its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint and not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    A session on one machine may leave it unset; then it gets a temporary
    folder. On a cluster, executors couldn't see that, so the setting is
    required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-"))
    return spark.sparkContext.getCheckpointDir()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Jobs that run Python on executors (pandas state functions) pickle those
    functions by reference, so workers must import ``tributary``. A cluster
    usually ships it with ``--py-files``; this adds a zip of the installed
    package through ``SparkContext.addPyFile`` otherwise.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: ship the package with the session's artifacts instead.
        return
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tributary-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tributary"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tributary")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


_TABLES: dict[str, str] = {}


def tables_dir(spark: SparkSession) -> str:
    """This application's own folder for intermediate tables, deleted when Python ends."""
    context = spark.sparkContext
    if context.applicationId not in _TABLES:
        path = f"{checkpoint_dir(spark).rstrip('/')}/tributary-tables-{uuid.uuid4().hex}"
        _TABLES[context.applicationId] = path
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        atexit.register(_delete, files, folder)
    return _TABLES[context.applicationId]


def _delete(files, folder) -> None:
    try:
        files.delete(folder, True)
    except (Py4JError, OSError):
        pass  # the JVM has gone before


_IN_BLOCK = threading.local()


@contextmanager
def temporary_tables(spark: SparkSession):
    """Delete the tables that :func:`materialize` writes inside this block when it ends.

    For work that repeats for as long as a session lives, such as a stream's
    micro-batches. Nothing computed inside may be read lazily afterwards.
    """
    before, made = getattr(_IN_BLOCK, "made", None), []
    _IN_BLOCK.made = made
    try:
        yield
    finally:
        _IN_BLOCK.made = before
        context = spark.sparkContext
        for path in made:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            _delete(folder.getFileSystem(context._jsc.hadoopConfiguration()), folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table under the checkpoint folder and
    read back, so a lost executor costs a re-read instead of a recomputation,
    and joins know the table's real size.
    """
    path = f"{tables_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    if getattr(_IN_BLOCK, "made", None) is not None:
        _IN_BLOCK.made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
