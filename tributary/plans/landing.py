"""Checks on landed record logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.records import read_records


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per log partition: ``partition, rows, records, redelivered,
    min_offset, max_offset, missing, min_timestamp, max_timestamp``.

    ``records`` counts distinct offsets and ``missing`` the offsets inside
    the range that never landed, so a complete landing has ``missing = 0``.
    Distinct offsets are counted per (partition, offset) group first, which
    spreads a busy partition over many tasks."""
    per_offset = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("__copies"), F.min("timestamp").alias("__tmin"), F.max("timestamp").alias("__tmax"))
    per_partition = per_offset.groupBy("partition").agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("__tmin").alias("min_timestamp"),
        F.max("__tmax").alias("max_timestamp"))
    return per_partition.select(
        "partition", "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "min_timestamp", "max_timestamp")


# The log checked when no other is named.
DEFAULT_TOPIC = "bank_transactions"


def partition_offsets_job(spark, folder, topic: str = DEFAULT_TOPIC):
    """Run :func:`partition_offsets` over the tables in ``folder``."""
    return partition_offsets(read_records(spark, folder, topic))


PARTITION_OFFSETS_SQL = """
SELECT partition, count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS records,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM bank_transactions GROUP BY partition
"""
