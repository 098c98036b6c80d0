"""Materialised stores: tables kept current by a job and queried by others.

Plain Parquet has no MERGE, so a store is kept as immutable pieces plus a
commit log, all inside one folder:

``<store>/changes/batch_id=N/``
    rows changed by batch N (one row per key; a null value column can mark
    a deletion), written with overwrite so a retried batch replaces itself;
``<store>/commits/batch_id=N/``
    a one-row marker written only after batch N's changes are complete;
``<store>/snapshots/batch_id=N/`` and ``<store>/snapshot-commits/batch_id=N/``
    the whole current table as of batch N, written by :func:`compact`.

A reader takes the newest committed snapshot and, per key, the row of the
highest *committed* batch id after it, so a batch that failed half way, or
was never committed, is ignored and a batch written twice counts once.
Compacting now and then keeps a read proportional to the table plus the
batches since, however long the stream has run. Everything here is Spark
reads and writes on the shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CHANGES = "changes"
COMMITS = "commits"
SNAPSHOTS = "snapshots"
SNAPSHOT_COMMITS = "snapshot-commits"


def write_batch(changes: DataFrame, store: str, batch_id: int) -> None:
    """Write one batch of changed rows, then mark it committed."""
    changes.write.mode("overwrite").parquet(f"{store}/{CHANGES}/batch_id={batch_id}")
    spark = changes.sparkSession
    marker = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("committed_batch"),
                                   F.current_timestamp().alias("committed_at"))
    marker.coalesce(1).write.mode("overwrite").parquet(f"{store}/{COMMITS}/batch_id={batch_id}")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))


def committed_changes(spark: SparkSession, store: str, schema, after: int | None = None,
                      upto: int | None = None) -> DataFrame:
    """Change rows of committed batches (ids in ``(after, upto]``), with ``batch_id``.

    Each committed batch is read by its own path, so one whose folder is
    missing is an error, never a gap in the table.
    """
    commits = _read_or_none(spark, f"{store}/{COMMITS}")
    if commits is None:
        return _empty(spark, schema)
    done = commits.select(F.col("batch_id").cast("bigint")).distinct()
    if after is not None:
        done = done.where(F.col("batch_id") > after)
    if upto is not None:
        done = done.where(F.col("batch_id") <= upto)
    folders = [f"{store}/{CHANGES}/batch_id={batch}" for batch, in done.collect()]  # one row for each batch
    if not folders:
        return _empty(spark, schema)
    changes = spark.read.option("basePath", f"{store}/{CHANGES}").parquet(*folders)
    return changes.select(*[F.col(f.name) for f in schema.fields], F.col("batch_id").cast("bigint"))


def read_batch(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """The changed rows of one batch."""
    return spark.read.parquet(f"{store}/{CHANGES}/batch_id={batch_id}")


def latest_snapshot(spark: SparkSession, store: str) -> int | None:
    """Batch id of the newest committed snapshot, or None."""
    commits = _read_or_none(spark, f"{store}/{SNAPSHOT_COMMITS}")
    if commits is None:
        return None
    got = commits.agg(F.max(F.col("batch_id").cast("bigint")).alias("m")).first()
    return None if got is None or got["m"] is None else int(got["m"])


def current(spark: SparkSession, store: str, key: list[str], schema,
            deleted: str | None = None, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The store's current table: per key, the row of the newest committed batch.

    ``deleted`` names a column whose null marks the key as deleted. With
    ``only``, a table of keys, just their rows are looked up, and the rest of
    the store is filtered out as it is read. Reading
    starts from the newest committed snapshot, if any. The newest row is
    picked with ``max`` over (batch_id, row), which Spark combines on the map
    side, so a frequently changed key is cheap.
    """
    snap = latest_snapshot(spark, store)
    if upto is not None and snap is not None and snap > upto:
        snap = None
    rows = committed_changes(spark, store, schema, after=snap, upto=upto)
    if snap is not None:
        base = spark.read.schema(schema).parquet(f"{store}/{SNAPSHOTS}/batch_id={snap}")
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(snap).cast("bigint")))
    if only is not None:
        rows = rows.join(only.select(*key).distinct(), key, "left_semi")
    value_cols = [f.name for f in schema.fields if f.name not in key]
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in value_cols])).alias("__w")
    out = rows.groupBy(*key).agg(newest).select(*key, *[F.col(f"__w.{c}").alias(c) for c in value_cols])
    if deleted:
        out = out.where(F.col(deleted).isNotNull())
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact(spark: SparkSession, store: str, key: list[str], schema, target: str | None = None,
            deleted: str | None = None) -> DataFrame:
    """Write the store's current table as a snapshot of its newest committed
    batch (and to ``target`` when given); return the compacted table.

    Batches committed while compaction runs are left for the next one. A
    compaction that fails before its marker is written is ignored."""
    upto = latest_committed_batch(spark, store)
    if upto is None:
        empty = spark.createDataFrame([], schema)
        if target:
            empty.write.mode("overwrite").parquet(target)
        return empty
    table_path = f"{store}/{SNAPSHOTS}/batch_id={upto}"
    current(spark, store, key, schema, deleted, upto=upto).write.mode("overwrite").parquet(table_path)
    marker = spark.range(1).select(F.lit(upto).cast("bigint").alias("snapshot_batch"),
                                   F.current_timestamp().alias("committed_at"))
    marker.coalesce(1).write.mode("overwrite").parquet(f"{store}/{SNAPSHOT_COMMITS}/batch_id={upto}")
    compacted = spark.read.schema(schema).parquet(table_path)
    if target:
        compacted.write.mode("overwrite").parquet(target)
        return spark.read.schema(schema).parquet(target)
    return compacted


def latest_committed_batch(spark: SparkSession, store: str) -> int | None:
    """Highest committed batch id, or None for an empty store."""
    commits = _read_or_none(spark, f"{store}/{COMMITS}")
    if commits is None:
        return None
    got = commits.agg(F.max(F.col("batch_id").cast("bigint")).alias("m")).first()
    return None if got is None or got["m"] is None else int(got["m"])


# Versioned tables ---------------------------------------------------------------
#
# A table rewritten by batch merges is kept as ``<table>/v=N/<part>/`` folders
# plus ``<table>/commits/version=N/``. Version N becomes current only when its
# commit marker exists, so a merge that fails half way leaves the previous
# version in force, and rerunning it rewrites the same version.

def latest_version(spark: SparkSession, table: str, at_most: int | None = None) -> int:
    """Highest committed version of a versioned table (0 when there is none),
    optionally no higher than ``at_most``."""
    commits = _read_or_none(spark, f"{table}/{COMMITS}")
    if commits is None:
        return 0
    if at_most is not None:
        commits = commits.where(F.col("version") <= at_most)
    got = commits.agg(F.max("version").alias("v")).first()
    return int(got["v"] or 0)


def read_version(spark: SparkSession, table: str, version: int, part: str) -> DataFrame | None:
    """One part of a committed version, or None for version 0, before any commit.

    A committed part that is missing is an error, never an empty table."""
    if version <= 0:
        return None
    return spark.read.parquet( f"{table}/v={version}/{part}")


def write_version_part(df: DataFrame, table: str, version: int, part: str) -> None:
    """Write one part of a version that is not committed yet."""
    df.write.mode("overwrite").parquet(f"{table}/v={version}/{part}")


def commit_version(spark: SparkSession, table: str, version: int) -> None:
    """Make ``version`` the current one."""
    spark.range(1).select(F.current_timestamp().alias("committed_at")).write.mode("overwrite").parquet(
        f"{table}/{COMMITS}/version={version}")
