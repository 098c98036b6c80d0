"""Changelog tables: the latest value per key, as of now or as of a time.

A changelog holds upserts; a null value (tombstone) deletes its key. The
current table keeps, per key, the newest record in log order, and drops the
key when that record is a tombstone. The newest record is found with ``max``
over a struct that sorts in log order, so Spark pre-aggregates on the map
side and a key with millions of updates never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import DEFAULT_ROWS_PER_SLICE, Running, running
from tributary.sources.records import LOG_ORDER


def latest_by_key(df: DataFrame, key: str = "key", value: str = "value",
                  order: list[str] | None = None, keep: list[str] | None = None,
                  keep_tombstones: bool = False) -> DataFrame:
    """One row per non-null key with its newest record in ``order``.

    Output columns: ``key``, ``value`` and the ``order`` columns of the
    winning record, plus ``keep``. Tombstoned keys are dropped unless
    ``keep_tombstones``. Equal order values are redelivered copies, so which
    copy wins does not matter.
    """
    order = order or LOG_ORDER
    keep = [c for c in (keep or []) if c not in order and c not in (key, value)]
    newest = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"),
                            *[F.col(c) for c in keep])).alias("__w")
    table = df.where(F.col(key).isNotNull()).groupBy(key).agg(newest)
    out = table.select(key, F.col("__w.__v").alias(value),
                       *[F.col(f"__w.{c}").alias(c) for c in order + keep])
    if not keep_tombstones:
        out = out.where(F.col(value).isNotNull())
    return out


def table_as_of(df: DataFrame, as_of, time_col: str = "timestamp", **kwargs) -> DataFrame:
    """The table as it stood at ``as_of``: :func:`latest_by_key` over earlier records."""
    return latest_by_key(df.where(F.col(time_col) <= F.lit(as_of).cast("timestamp")), **kwargs)


def table_history(df: DataFrame, key: str = "key", value: str = "value", time: str = "timestamp",
                  order: list[str] | None = None, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Every value a key had, with the time span in which it was current.

    Returns ``key, value, valid_from, valid_to``; ``valid_to`` is exclusive and
    null while the value is current. Of several records at one instant only
    the last in ``order`` was ever seen. A record that repeats the value starts
    no new span, and a tombstone ends one. At any instant, the spans around it
    hold what :func:`table_as_of` returns.

    The value before and the change after each record are carried along with
    :func:`~tributary.operators.scan.running`, so a key that changes all the
    time is spread over many tasks.
    """
    ties = [c for c in (order or LOG_ORDER) if c != time]
    last = F.max(F.struct(*ties, F.col(value).alias("v"))).getField("v")
    seen = df.where(F.col(key).isNotNull()).groupBy(key, F.col(time).alias("valid_from")).agg(last.alias(value))
    # Wrapped in a struct, so that a tombstone counts as a record.
    seen = running(seen, [key], ["valid_from"], {"before": Running("last", F.struct(F.col(value).alias("v")))},
                   rows_per_slice, inclusive=False)
    changes = seen.where(~F.col("before.v").eqNullSafe(F.col(value))).select(
        key, value, "valid_from", (-F.unix_micros("valid_from")).alias("backwards"))
    spans = running(changes, [key], ["backwards"], {"valid_to": Running("last", F.col("valid_from"))},
                    rows_per_slice, inclusive=False)
    return spans.where(F.col(value).isNotNull()).select(key, value, "valid_from", "valid_to")


def lookup(requests: DataFrame, table: DataFrame, request_key: str | Column,
           table_key: str = "key", found: str = "found") -> DataFrame:
    """Answer point lookups: every request row, with the table row whose key
    equals the request key exactly, or nulls. ``found`` flags a hit.

    A null request key is never found. The join strategy is Catalyst's: a
    broadcast once adaptive execution has measured the smaller side, else a
    shuffle join.
    """
    rk = F.col(request_key) if isinstance(request_key, str) else request_key
    marked = table.withColumn("__hit", F.lit(True))
    renamed = marked.withColumnRenamed(table_key, "__table_key")
    joined = requests.join(renamed, rk == F.col("__table_key"), "left")
    return joined.withColumn(found, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit", "__table_key")
