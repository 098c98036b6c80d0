"""Running aggregates along a key's records in log order, spread over many tasks.

A plain window ``partitionBy(key).orderBy(order)`` sends every record of a key
to one task; with one account or word holding a third of all rows that task
holds a third of the data. Here all rows are range-partitioned by key and order
into *slices* with about equal numbers of rows. A busy key spreads over as many
slices as its rows need, whatever its times look like, and small keys share one.

1. Summarise every (key, slice): sum, max, or newest non-null value.
2. Run a small window over the summaries to get what each slice inherits from
   the slices before it.
3. Run a window over (key, slice) only, then join that carry onto its rows. The
   join reuses the window's partitioning and order, so the rows cross the
   network once and are sorted once, without what they inherit.

Sums, maxima and "newest value" are associative, so the result equals a
single running window over the whole key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import materialize

SLICE = "__slice"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``max`` or ``last``.

    ``last`` is the newest non-null value of ``expr`` in the frame.
    """
    kind: str
    expr: Column


DEFAULT_ROWS_PER_SLICE = 1_000_000


def cut_into_slices(df: DataFrame, keys: list[str], order: list[str],
                    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE, distinct: bool = False) -> DataFrame:
    """The rows with their slice number, which never falls along a key's order.

    A slice has about ``rows_per_slice`` rows, or fewer if there would be fewer
    slices than cores. Both steps are written tables: the range bounds come from
    a sample of the rows, which must not be computed anew for it. With
    ``distinct``, equal rows are one; they lie in the same slice, so that takes
    no further shuffle.
    """
    df = materialize(df)
    slices = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_slice))
    dealt = df.repartitionByRange(slices, *keys, *order)
    return materialize((dealt.distinct() if distinct else dealt).withColumn(SLICE, F.spark_partition_id()))


def _slice_summary(kind: str, expr: Column, order: Column) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "last":
        return F.max(F.when(expr.isNotNull(), F.struct(order.alias("o"), expr.alias("v"))))
    raise ValueError(f"unknown running aggregate {kind!r}")


def _within_slice(kind: str, expr: Column) -> Column:
    """The aggregate for a window in log order, where the newest value is simply the last."""
    if kind == "last":
        return F.last(expr, ignorenulls=True)
    return F.sum(expr) if kind == "sum" else F.max(expr)


def _combine(kind: str, column: Column, window) -> Column:
    if kind == "sum":
        return F.sum(column).over(window)
    return F.max(column).over(window)


def _continued(kind: str, opening: Column, carried: Column, order: list[str], rows: DataFrame) -> Column:
    """What a slice inherits from the slices before it and from an earlier scan."""
    if kind == "sum":
        return F.when(opening.isNull(), carried).otherwise(opening + F.coalesce(carried, F.lit(0)))
    if kind == "max":
        return F.greatest(opening, carried)
    # An opening value is older than all rows, and null sorts first.
    oldest = F.struct(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in order])
    return F.coalesce(carried, F.when(opening.isNotNull(), F.struct(oldest.alias("o"), opening.alias("v"))))


def running(df: DataFrame, keys: list[str], order: list[str], aggregates: dict[str, Running],
            rows_per_slice: int = DEFAULT_ROWS_PER_SLICE, inclusive: bool = True,
            opening: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``keys`` must not be null. ``order`` must be a total order within a key.
    With ``inclusive`` the frame ends at the current row, else just before it.
    Running sums start at 0; a max or last over an empty frame is null.

    ``opening`` continues an earlier scan: it has one row for each key seen
    there, with the value that each aggregate ended with, under its name. It
    is joined to the slices' summaries, never to the rows. With ``distinct``,
    rows that are equal in every column count once, and only one is returned.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    rows = cut_into_slices(df, keys, order, rows_per_slice, distinct)
    summaries = rows.groupBy(*keys, SLICE).agg(
        *[_slice_summary(a.kind, a.expr, order_struct).alias(name) for name, a in aggregates.items()])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(
        *keys, SLICE,
        *[_combine(a.kind, F.col(name), before).alias(f"__carry_{name}") for name, a in aggregates.items()])
    if opening is not None:
        carry = carry.join(opening.select(*keys, *[F.col(n).alias(f"__open_{n}") for n in aggregates]), keys, "left").select(
            *keys, SLICE, *[_continued(a.kind, F.col(f"__open_{n}"), F.col(f"__carry_{n}"), order, rows).alias(f"__carry_{n}")
                            for n, a in aggregates.items()])
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    own = {f"__own_{name}": _within_slice(a.kind, a.expr).over(within) for name, a in aggregates.items()}
    out = rows.withColumns(own).join(carry, on=[*keys, SLICE], how="inner")
    for name, a in aggregates.items():
        carried, here = F.col(f"__carry_{name}"), F.col(f"__own_{name}")
        if a.kind == "sum":
            value = F.coalesce(carried, F.lit(0)) + F.coalesce(here, F.lit(0))
        elif a.kind == "max":
            value = F.greatest(carried, here)
        else:
            value = F.coalesce(here, carried.getField("v"))
        out = out.withColumn(name, value)
    return out.drop(SLICE, *own, *[f"__carry_{n}" for n in aggregates])
