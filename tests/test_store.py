"""A materialised store reads only committed batches, newest batch first."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tributary.sources import store

SCHEMA = "key string, n bigint"


def test_only_committed_batches_count(spark, tmp_path):
    s = str(tmp_path / "store")
    store.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), s, 0)
    store.write_batch(spark.createDataFrame([("a", 2)], SCHEMA), s, 1)
    store.write_batch(spark.createDataFrame([("a", 2)], SCHEMA), s, 1)     # a retried batch
    # a batch whose changes landed but whose commit never did
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(f"{s}/changes/batch_id=2")
    schema = spark.createDataFrame([], SCHEMA).schema
    got = sorted(tuple(r) for r in store.current(spark, s, ["key"], schema).collect())
    assert got == [("a", 2), ("b", 1)]
    assert store.latest_committed_batch(spark, s) == 1
    compacted = store.compact(spark, s, ["key"], schema, target=str(tmp_path / "compacted"))
    assert sorted(tuple(r) for r in compacted.collect()) == got
    # reads now start from the snapshot and add later batches on top
    store.write_batch(spark.createDataFrame([("b", 5), ("c", 1)], SCHEMA), s, 3)
    after = sorted(tuple(r) for r in store.current(spark, s, ["key"], schema).collect())
    assert after == [("a", 2), ("b", 5), ("c", 1)]
    assert store.latest_snapshot(spark, s) == 1


def test_a_lost_committed_batch_is_an_error(spark, tmp_path):
    s = str(tmp_path / "store")
    for batch, row in enumerate([("a", 1), ("b", 1)]):
        store.write_batch(spark.createDataFrame([row], SCHEMA), s, batch)
    (tmp_path / "store/changes/batch_id=0").rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.current(spark, s, ["key"], spark.createDataFrame([], SCHEMA).schema)


def test_snapshot_keeps_deletions(spark, tmp_path):
    s = str(tmp_path / "users")
    schema_ddl = "key string, value string"
    schema = spark.createDataFrame([], schema_ddl).schema
    store.write_batch(spark.createDataFrame([("a", "x"), ("b", "y")], schema_ddl), s, 0)
    store.write_batch(spark.createDataFrame([("a", None)], schema_ddl), s, 1)
    store.compact(spark, s, ["key"], schema, deleted="value")
    store.write_batch(spark.createDataFrame([("a", "again")], schema_ddl), s, 2)
    got = sorted(tuple(r) for r in store.current(spark, s, ["key"], schema, deleted="value").collect())
    assert got == [("a", "again"), ("b", "y")]


def test_deleted_rows_drop_out(spark, tmp_path):
    s = str(tmp_path / "users")
    schema_ddl = "key string, value string"
    store.write_batch(spark.createDataFrame([("a", "x"), ("b", "y")], schema_ddl), s, 0)
    store.write_batch(spark.createDataFrame([("a", None)], schema_ddl), s, 1)
    schema = spark.createDataFrame([], schema_ddl).schema
    got = store.current(spark, s, ["key"], schema, deleted="value").where(F.col("key").isNotNull())
    assert [tuple(r) for r in got.collect()] == [("b", "y")]


def test_empty_store_reads_empty(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    assert store.current(spark, str(tmp_path / "none"), ["key"], schema).count() == 0
