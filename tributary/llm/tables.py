"""Small helpers around the document tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import ship_package

BATCH_ROWS = 1000
# Bytes of one text that are split into words at a time.
PIECE_BYTES = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at a time to Python, as whole texts may be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def texts(documents: DataFrame) -> DataFrame:
    """Only doc_id (long) and text (string), whatever else the table holds."""
    small_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))


def free_name(frame: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that ``frame`` doesn't use."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded_sample(rows: DataFrame, key: str, most_rows: int) -> DataFrame:
    """At most ``most_rows`` rows, the same ones in every run: lowest hashes first."""
    order: Column = F.xxhash64(F.col(key))
    return rows.orderBy(order, F.col(key)).limit(most_rows)


def pieces(text: bytes, separator: re.Pattern[bytes], most_bytes: int = PIECE_BYTES) -> Iterator[bytes]:
    """The text in parts of about ``most_bytes``, each cut where a separator stands.

    No word is cut, so one without separators may be longer.
    """
    start = 0
    while len(text) - start > most_bytes and (cut := separator.search(text, start + most_bytes)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
