"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

_LINK = "a long, b long"


def _forest(batches):
    """Replace the links of one task by links from each node to the lowest one it reaches in them."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    rows = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes that links (a, b) connect to a lower one: doc_id, and component_id, the lowest it reaches.

    The lowest node of a component and unlinked nodes aren't listed. Links are
    first thinned out within each task. Then two steps alternate until nothing
    changes: every node sends its larger neighbours to its lowest neighbour,
    then the smaller ones. Each step is a minimum by node, joined back to the
    links; both are written tables, so a node with very many links is split
    over tasks, and a lost executor costs one step at most.
    """
    links = materialize(links.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(_forest, _LINK))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")))
        larger = both.join(lowest, F.col("a") == F.col("node")).where("b > a").select(
            F.col("b").alias("a"), F.least("low", "a").alias("b"))
        larger = materialize(larger.distinct())
        lowest = materialize(larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")))
        smaller = larger.join(lowest, F.col("a") == F.col("node")).where("b > low").select("b", F.col("low"))
        links = materialize(smaller.union(lowest).toDF("a", "b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if now == before:
            return links.toDF("doc_id", "component_id")
        before = now
