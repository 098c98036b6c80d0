"""Repeatable transaction logs of any size, for load tests and demos.

Each row id gives one transaction: the account cycles through ``names``, the
amount is a seeded hash of the id in 0..99, and the time advances 100 ms
per row from ``start``. The same arguments give the same rows on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.codec import instant_text

# Account names the demo transactions cycle through.
DEFAULT_NAMES = ["john", "stephane", "alice"]


def _transactions(ids: DataFrame, names: list[str], seed: int, start: str, partitions: int) -> DataFrame:
    name = F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("id") % len(names) + 1).cast("int"))
    amount = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(100))
    time = F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + F.col("id") * 100_000)
    value = F.to_json(F.struct(name.alias("name"), amount.alias("amount"), instant_text(time).alias("time")))
    return ids.select(name.alias("key"), value.alias("value"),
                      F.pmod(F.xxhash64(name), F.lit(partitions)).cast("int").alias("partition"),
                      F.col("id").alias("offset"), time.alias("timestamp"))


def generate_transactions(spark: SparkSession, rows: int, names: list[str] | None = None, seed: int = 42,
                          start: str = "2026-02-01T00:00:00Z", partitions: int = 8,
                          slices: int | None = None) -> DataFrame:
    """A record frame of ``rows`` transactions, generated in parallel."""
    ids = spark.range(0, rows, 1, slices) if slices else spark.range(rows)
    return _transactions(ids, names or DEFAULT_NAMES, seed, start, partitions)


def generate_transaction_stream(spark: SparkSession, rows_per_batch: int, names: list[str] | None = None,
                                seed: int = 42, start: str = "2026-02-01T00:00:00Z",
                                partitions: int = 8) -> DataFrame:
    """An endless stream of the same transactions, ``rows_per_batch`` per micro-batch."""
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
             .select(F.col("value").alias("id")))
    return _transactions(ticks, names or DEFAULT_NAMES, seed, start, partitions)
