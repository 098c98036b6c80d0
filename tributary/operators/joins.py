"""Enriching a stream of events from a keyed lookup table.

:func:`enrich` looks each event up in the table's *current* state (many events
to one table row). :func:`enrich_as_of` replays history: each event sees the
table as it stood at the event's place in log order, so a later update never
revises an earlier result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import DEFAULT_ROWS_PER_SLICE, Running, running


def measured_bytes(table: DataFrame, columns: list[str]) -> int:
    """Exact payload size of ``columns`` of ``table`` in bytes (one small job).

    Run it on a materialised table (checkpointed or cached) so that the
    measurement does not recompute its lineage.
    """
    size = F.sum(sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in columns),
                     F.lit(0)) + F.lit(16))
    got = table.agg(size.alias("b")).first()
    return int(got["b"] or 0)


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def session_broadcast_limit(spark) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1 turns broadcasts off)."""
    import re

    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not m or m.group(2) not in _UNITS:
        return 10 << 20
    return int(m.group(1)) * _UNITS[m.group(2)]


def broadcast_if_small(table: DataFrame, columns: list[str], max_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast of ``table`` only when its measured size is at most
    ``max_bytes`` (by default the session's broadcast threshold); otherwise
    leave the choice to the planner (a shuffle join, which adaptive execution
    may still turn into a broadcast or split when skewed).
    """
    limit = session_broadcast_limit(table.sparkSession) if max_bytes is None else max_bytes
    if limit > 0 and measured_bytes(table, columns) <= limit:
        return F.broadcast(table)
    return table


def dimension_table(changes: DataFrame, broadcast_limit: int | None = None, key: str = "key",
                    value: str = "value") -> DataFrame:
    """Load a changelog as a lookup table, in full, before events are joined to it.

    The current table (newest value per key, tombstones applied) is computed
    once and its lineage cut (:func:`~tributary.session.materialize`); it is
    then broadcast only if its measured size is within ``broadcast_limit``
    bytes (by default the session's broadcast threshold).
    """
    from tributary.operators.tables import latest_by_key
    from tributary.session import materialize

    table = materialize(latest_by_key(changes, key=key, value=value).select(key, value))
    return broadcast_if_small(table, [key, value], broadcast_limit)


def enrich(events: DataFrame, table: DataFrame, event_key: Column, how: str = "inner",
           table_key: str = "key", table_value: str = "value", found: str = "__found") -> DataFrame:
    """Join each event to the table row whose key equals ``event_key``.

    ``how`` is ``inner`` (misses dropped) or ``left`` (misses kept with a
    null table value). Adds ``table_value`` under the name ``user_value`` and
    a boolean ``found`` column; every event column is kept.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    t = table.select(F.col(table_key).alias("__tkey"), F.col(table_value).alias("user_value"),
                     F.lit(True).alias(found))
    joined = events.join(t, event_key == F.col("__tkey"), how)
    return joined.withColumn(found, F.coalesce(F.col(found), F.lit(False))).drop("__tkey")


def enrich_as_of(events: DataFrame, updates: DataFrame, key: str, order: list[str],
                 value: str = "value", event_rank: int = 1, update_rank: int = 0,
                 out: str = "user_value", found: str = "__found",
                 rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """For every event, the newest table update of its key at or before it.

    ``events`` and ``updates`` share the column ``key`` and the ``order``
    columns; ``updates`` also has ``value``, where null is a tombstone. The
    two logs are merged in order; on equal order values the side with the
    lower rank goes first (by default the update, so an update at the same
    instant counts as earlier). Every event row is returned with ``out`` (the
    value, null after a tombstone or before any update) and ``found`` (a
    non-null value was in force). Events with a null key get nothing.

    The newest update is carried along each key with :func:`running`, which
    spreads a hot key over many tasks instead of one window partition.
    """
    ev_cols = events.columns
    marked_events = events.select(
        *[F.col(c) for c in ev_cols], F.lit(event_rank).alias("__side"),
        F.lit(None).cast("struct<present:boolean,v:string>").alias("__upd"))
    marked_updates = updates.select(
        F.col(key), *[F.col(c) for c in order if c != key], F.lit(update_rank).alias("__side"),
        F.struct(F.col(value).isNotNull().alias("present"), F.col(value).cast("string").alias("v")).alias("__upd"))
    for c in ev_cols:
        if c not in marked_updates.columns:
            marked_updates = marked_updates.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    merged = marked_events.unionByName(marked_updates.select(*marked_events.columns))
    merged = merged.where(F.col(key).isNotNull())
    full_order = [*order, "__side"]
    scanned = running(merged, [key], full_order, {"__state": Running("last", F.col("__upd"))},
                      rows_per_slice=rows_per_slice)
    result = scanned.where(F.col("__side") == F.lit(event_rank))
    present = F.coalesce(F.col("__state.present"), F.lit(False))
    return (result.withColumn(found, present)
                  .withColumn(out, F.when(present, F.col("__state.v")))
                  .select(*ev_cols, out, found))
