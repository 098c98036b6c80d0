"""The record frame shared by every log: scans, landing and encoding.

Every topic lands as rows of ``key, value, partition, offset, timestamp``, the
column names of Spark's Kafka source, so a folder of landed files and a live
topic are read the same way. ``(partition, offset)`` names one record; a file
sink may land the same record twice, and such copies are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tributary.session import materialize

RECORD_SCHEMA = StructType([
    StructField("key", StringType(), True),
    StructField("value", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# The order in which a log's records were appended: by log time, then by
# partition and offset, which break ties and keep copies together.
LOG_ORDER = ["timestamp", "partition", "offset"]

RECORD_ID = ["partition", "offset"]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of log ``name`` with the fixed record schema (replay)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A log landed as one large unsplittable file (a single Parquet row group)
    is read by one or two tasks, which then do all of the decoding and
    tokenising alone. Jobs that do costly per-row work before their first
    shuffle call this: such a scan is redistributed round-robin first, while
    a scan of many files already has enough splits and is left as it is.
    Streaming inputs are left alone.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Without a local SparkContext (Spark Connect) the split count is not visible.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def read_record_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan a folder of landed record files as a stream, oldest file first.

    Files in sub-folders are found too, so a lander may write one folder per
    batch. ``glob`` keeps only matching file names (for a folder that holds
    several topics). With no saved position the stream starts at the first
    file.
    """
    reader = (spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: keep one row per ``(partition, offset)``.

    Copies are equal in every column, and so is anything computed from them,
    so a plain ``distinct`` over a projection that keeps ``partition`` and
    ``offset`` removes exactly the copies. It runs as a hash aggregate with
    map-side combining. Callers should project away the columns they do not
    need first, so the shuffle that brings copies together moves as few
    bytes as possible.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return df.distinct()


def repeated_records(df: DataFrame) -> DataFrame:
    """``partition, offset, copies`` of the records that were delivered more than once.

    Found from the two id columns alone, and kept as a table, so that a join
    knows its size: while that is small, the records needn't be shuffled. The
    filter is repeated on the table, as Spark makes Bloom filters only of
    filtered tables.
    """
    return materialize(df.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")).where("copies > 1")


def distinct_long_records(df: DataFrame) -> DataFrame:
    """:func:`distinct_records` for records with long values.

    Only records that were delivered more than once are shuffled. While their
    ids are few enough to broadcast, all others stay where they are.
    """
    repeated = repeated_records(df)
    return df.join(repeated, RECORD_ID, "left_anti").unionByName(df.join(repeated, RECORD_ID, "left_semi").distinct())


def write_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write keyed records (``key``, ``value`` and any extra columns) to a folder."""
    df.write.mode(mode).parquet(path)


def decode_records(raw: DataFrame, key_format: str = "string", value_format: str = "string") -> DataFrame:
    """Turn a raw log (binary or text ``key``/``value``, as a broker source
    delivers them) into the record frame with typed keys and values.

    ``string`` reads UTF-8 text; ``long`` reads exactly 8 big-endian bytes as
    a signed 64-bit number (anything else gives null, never an error). Other
    columns pass through.
    """
    def decode(col: str, fmt: str) -> Column:
        c = F.col(col)
        if fmt == "string":
            return c.cast("string")
        if fmt == "long":
            as_bytes = c.cast("binary")
            return F.when(F.octet_length(as_bytes) == 8,
                          F.conv(F.hex(as_bytes), 16, -10).try_cast("bigint"))
        raise ValueError(f"unknown format {fmt!r}")
    return raw.withColumn("key", decode("key", key_format)).withColumn("value", decode("value", value_format))


def encode_records(df: DataFrame, key: Column, value: Column, value_format: str = "string") -> DataFrame:
    """Turn a table into keyed output records (``key``, ``value``).

    ``value_format`` is ``string`` (text), ``json`` (``value`` must be a
    struct; written as compact JSON) or ``long`` (8 big-endian bytes).
    """
    if value_format == "string":
        v = value.cast("string")
    elif value_format == "json":
        v = F.to_json(value)
    elif value_format == "long":
        v = F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))
    else:
        raise ValueError(f"unknown format {value_format!r}")
    return df.select(key.cast("string").alias("key"), v.alias("value"))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write re-keyed records to an intermediate log folder and read them back.

    Only needed when other jobs consume the intermediate log; inside one job
    the shuffle of the next keyed operator does the re-keying."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
