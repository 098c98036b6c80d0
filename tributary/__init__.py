"""tributary: keyed event streams and changelog tables on Spark.

The library turns raw record logs (key, value, partition, offset, timestamp)
into tables and running results with plain DataFrame operators: decoding and
quarantining records, keeping the latest value per key, running aggregates
whose counts can fall when a row changes group, enriching events from a lookup
table, and materialising queryable stores. The same jobs run over batch
DataFrames and Structured Streaming.
"""

from tributary.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
