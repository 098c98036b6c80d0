"""Record operators beyond plain ``where``, ``withColumn`` and ``select``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flat_map_values(df: DataFrame, values: Column, value: str = "value",
                    position: str = "position") -> DataFrame:
    """Emit one record per element of the array ``values``, in array order.

    ``position`` is the 0-based index, which extends log order inside one
    record. A null or empty array emits nothing.
    """
    return df.select(*[c for c in df.columns if c != value],
                     F.posexplode(values).alias(position, value))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row, as a fence for filters.

    Catalyst pushes a filter below the projection that computes its columns
    and inlines their expressions; for costly ones (parsing JSON) each
    reference is then evaluated again. Passing the rows through a one-element
    ``inline`` keeps later filters above this point, so the costly columns are
    computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
