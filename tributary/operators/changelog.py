"""A table's updates as a changelog: one row per input record.

A running count per key, in log order, is the update stream a keyed count
emits when nothing is cached: after each record, the key's new count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running


def running_counts(events: DataFrame, key: str, order: list[str], count: str = "count",
                   **slicing) -> DataFrame:
    """Every event with ``count``: how many events of its key came up to and
    including it in ``order``. The key's last row carries its total.
    ``slicing`` passes further options to :func:`running`."""
    return running(events, [key], order, {count: Running("sum", F.lit(1))}, **slicing).withColumn(
        count, F.col(count).cast("bigint"))
