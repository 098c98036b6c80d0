"""Starting streaming queries with a chosen trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tributary.sources.kept import Table, apply_batch


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = "available_now",
          name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder.

    ``trigger`` is ``available_now`` (process what has landed, then stop),
    ``once``, a processing-time interval such as ``"30 seconds"``, or None
    for Spark's default (as fast as possible).
    """
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    elif trigger == "once":
        w = w.trigger(once=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


def keep_tables(records: DataFrame, folder: str, checkpoint: str, tables: dict[str, Table],
                trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """Keep tables in ``folder`` current from a stream of records (see :mod:`tributary.sources.kept`)."""
    def write(batch: DataFrame, number: int) -> None:
        apply_batch(batch, folder, tables, number, compact_every)

    return start(records.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``available_now`` query to finish and surface its error."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
