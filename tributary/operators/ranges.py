"""Which offsets of a log have been taken, as a small table of ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets of a log partition are grouped in blocks of this many, so one busy
# partition's ranges are spread over many tasks.
OFFSET_BLOCK = 1 << 20

RANGES = "partition int, block bigint, lo bigint, hi bigint"


def offset_block(offset: Column) -> Column:
    """The block that an offset belongs to."""
    return F.floor(offset / F.lit(OFFSET_BLOCK)).cast("bigint")


def merge_intervals(points: DataFrame) -> DataFrame:
    """Merge (partition, block, lo, hi) offset ranges into disjoint maximal ranges.

    Within each (partition, block), ranges sorted by ``lo`` start a new run
    when they neither overlap nor touch the ranges before them (a windowed
    running maximum); each run becomes one range."""
    w = Window.partitionBy("partition", "block").orderBy("lo", "hi")
    before = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = points.withColumn("__new", F.when(before.isNull() | (F.col("lo") > before + 1), 1).otherwise(0))
    runs = starts.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("partition", "block", "__run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")) \
               .drop("__run")


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offsets lie in none of the ranges."""
    taken = ((records["partition"] == ranges["partition"]) & (offset_block(records["offset"]) == ranges["block"])
             & records["offset"].between(ranges["lo"], ranges["hi"]))
    return records.join(ranges, taken, "left_anti")


def with_offsets_of(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges grown by the records' offsets."""
    points = records.select("partition", offset_block(F.col("offset")).alias("block"), F.col("offset").alias("lo"),
                            F.col("offset").alias("hi"))
    return merge_intervals(ranges.unionByName(points))
