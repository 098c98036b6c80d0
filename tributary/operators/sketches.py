"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01, out: str = "distinct") -> DataFrame:
    """Estimated number of distinct values (HyperLogLog++; ``rsd`` is the
    relative standard deviation). Each task keeps a fixed-size register array
    and only those arrays are shuffled."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10_000,
                     q_col: str = "q", value_col: str | None = None) -> DataFrame:
    """Approximate quantiles of ``column``: one row per q with a value that
    occurs in the data and whose rank is within ``n / accuracy`` of ``q * n``
    (Greenwald-Khanna summaries merged across tasks)."""
    value_col = value_col or column
    summary = df.agg(F.percentile_approx(column, qs, accuracy).alias("__v"))
    return summary.select(F.posexplode("__v").alias("__i", value_col)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("__i") + 1).alias(q_col),
        F.col(value_col).cast(df.schema[column].dataType).alias(value_col))


def heavy_hitters(counts: DataFrame, count: str, phi: float) -> DataFrame:
    """Items whose count reaches ``phi`` of the total, from per-item counts.

    The counts come from a map-side combined aggregation, so no task holds
    more than its share of distinct items. They are computed once; the total
    is a single number read back by the driver and applied as a literal
    threshold, so no join is needed.
    """
    from tributary.session import materialize

    kept = materialize(counts)
    total = kept.agg(F.sum(count)).first()[0] or 0
    return kept.where(F.col(count) >= F.lit(phi * total))
