"""The sliced running aggregate equals one plain running window per key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators.scan import SLICE, Running, cut_into_slices, running


def rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one hot key holds about a third of the rows
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(12)}"
        value = None if rnd.random() < 0.1 else rnd.randrange(-50, 50)
        out.append((key, i, value))
    rnd.shuffle(out)
    return out


def test_running_matches_brute_force(spark):
    for seed, slicing in [(1, {"rows_per_slice": 5}), (2, {"rows_per_slice": 40}), (3, {})]:
        df = spark.createDataFrame(rows(seed), "key string, pos long, v long")
        aggs = {"s": Running("sum", F.col("v")), "m": Running("max", F.col("v")),
                "l": Running("last", F.col("v"))}
        for inclusive in (True, False):
            got = running(df, ["key"], ["pos"], aggs, inclusive=inclusive, **slicing)
            end = Window.currentRow if inclusive else -1
            w = Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, end)
            expected = df.select(
                "key", "pos", "v",
                F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"),
                F.max("v").over(w).alias("m"),
                F.last("v", ignorenulls=True).over(w).alias("l"))
            g = sorted(tuple(r) for r in got.select("key", "pos", "v", "s", "m", "l").collect())
            e = sorted(tuple(r) for r in expected.collect())
            assert g == e, (seed, slicing, inclusive)


def test_a_scan_continues_from_where_another_ended(spark):
    df = spark.createDataFrame(rows(4), "key string, pos long, v long")
    aggs = {"s": Running("sum", F.col("v")), "m": Running("max", F.col("v")), "l": Running("last", F.col("v"))}
    whole = running(df, ["key"], ["pos"], aggs)
    early = whole.where("pos < 150")
    opening = early.groupBy("key").agg(*[F.max_by(name, "pos").alias(name) for name in aggs])
    for inclusive in (True, False):
        late = running(df.where("pos >= 150"), ["key"], ["pos"], aggs, 30, inclusive, opening)
        expected = running(df, ["key"], ["pos"], aggs, inclusive=inclusive).where("pos >= 150")
        assert sorted(map(str, late.collect())) == sorted(map(str, expected.collect()))


def test_a_hot_key_is_cut_evenly_despite_bursts_and_outliers(spark):
    # One key; nine in ten rows at one instant, and one row far in the future.
    log = [("hot", 5 if i % 10 else i, i) for i in range(20_000)] + [("hot", 10**12, 0)]
    df = spark.createDataFrame(log, "key string, t long, i long")
    slices = cut_into_slices(df, ["key"], ["t", "i"], rows_per_slice=500).groupBy(SLICE).agg(
        F.count("*").alias("n"), F.min(F.struct("t", "i")).alias("first"), F.max(F.struct("t", "i")).alias("last"))
    found = slices.orderBy(SLICE).collect()
    assert max(r.n for r in found) <= 1500
    assert all(a["last"] < b["first"] for a, b in zip(found, found[1:]))


def test_rows_are_sorted_before_they_get_what_they_inherit(spark):
    df = spark.createDataFrame(rows(5), "key string, pos long, v long")
    scanned = running(df, ["key"], ["pos"], {"l": Running("last", F.col("v"))})
    plan = scanned._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[:plan.index("Join")]


def test_running_over_no_rows_is_empty(spark):
    df = spark.createDataFrame([], "key string, pos long, v long")
    assert running(df, ["key"], ["pos"], {"s": Running("sum", F.col("v"))}).collect() == []
