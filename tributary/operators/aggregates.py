"""Keyed aggregates over streams and over changing tables.

Stream aggregates only add rows, so ``groupBy().agg()`` with map-side partial
aggregation does them. A table aggregate must also *retract*: when a row moves
from one group to another, the old group's count falls. :func:`regroup_deltas`
turns each update into signed changes and :func:`count_table` sums them, so
a group whose last member left stays listed with 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """All-time number of records per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count))


def aggregate_by_key(df: DataFrame, aggregates: dict[str, Column], key: str = "key") -> DataFrame:
    """Fold each key's records with associative aggregate columns (count, sum, max...)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()])


def regroup_deltas(df: DataFrame, previous: str, current: str, group: str = "group",
                   delta: str = "delta", seq: str = "seq") -> DataFrame:
    """Signed changes to groups from a table's updates.

    Each input row is one update whose row moved from group ``previous``
    (null for a new row) to ``current``. It gives ``(previous, -1, seq 0)``
    when there was a previous group, then ``(current, +1)`` with seq 1 after a
    retraction, else seq 0 — also when the group did not change.
    """
    had = F.col(previous).isNotNull()
    changes = F.array(
        F.when(had, F.struct(F.col(previous).alias(group), F.lit(-1).alias(delta), F.lit(0).alias(seq))),
        F.struct(F.col(current).alias(group), F.lit(1).alias(delta),
                 F.when(had, F.lit(1)).otherwise(F.lit(0)).alias(seq)))
    others = [c for c in df.columns if c not in (previous, current)]
    return (df.select(*others, F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("__c"))
              .select(*others, "__c.*"))


def count_table(deltas: DataFrame, group: str = "group", delta: str = "delta",
                count: str = "count") -> DataFrame:
    """Live members per group: the sum of signed deltas. Emptied groups stay at 0."""
    return deltas.groupBy(group).agg(F.sum(delta).cast("bigint").alias(count))


def count_current(table: DataFrame, group: str, universe: DataFrame, count: str = "count") -> DataFrame:
    """Count a current table's rows per ``group``, listing every group in
    ``universe`` (one column named ``group``) and 0 for the empty ones.

    The batch shortcut for :func:`count_table`: once the table is final, the
    count of its rows per group equals the sum of all deltas. Null groups are
    matched null-safely.
    """
    counts = table.groupBy(group).agg(F.count(F.lit(1)).alias(count))
    u = universe.select(F.col(group).alias("__g")).distinct()
    joined = u.join(counts, u["__g"].eqNullSafe(counts[group]), "left")
    return joined.select(F.col("__g").alias(group), F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count))
