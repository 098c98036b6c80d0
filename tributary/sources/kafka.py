"""Broker topics as record frames (needs Spark's Kafka connector on the classpath).

The jobs read folders of landed files with the same schema; these two
functions are where a live topic plugs in instead. Keys and values arrive as
bytes and are decoded with :func:`~tributary.sources.records.decode_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.records import RECORD_COLUMNS, decode_records


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest", key_format: str = "string",
               value_format: str = "string") -> DataFrame:
    """A topic as a record frame, from the earliest offset when there is no
    saved position (a stream's checkpoint keeps its position)."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return decode_records(raw, key_format, value_format).select(*RECORD_COLUMNS)


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Append keyed records (``key``, ``value``) to a topic. A stream needs a
    checkpoint folder; the broker sink is at-least-once, so consumers drop
    duplicates by key and content where that matters."""
    out = records.select(F.col("key").cast("string").alias("key"), F.col("value").alias("value"))
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
