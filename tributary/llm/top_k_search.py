"""Exact top-k search by inner product, over an impact-ordered index.

Vectors are quantised to whole numbers. A posting is a vector's value in one
dimension, its impact the size of that value. The index of a block of vectors
holds posting segments by falling impact, cut so that the first few hold most of
the vectors' length. Segments are scored for many queries at once. After each,
a vector's score can't exceed what it has gathered plus the query's length times
the length of the vector's postings to come. Vectors that this bound puts below
the k-th best score so far are out; that is proven, so none is lost. Once few
possible members remain, or no segments, those are scored exactly.

The index is made in blocks of bounded size. A block is searched for a group of
queries in one task, which carries each query's best scores along from one part
of the block to the next. Each query's best of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import read_table

K, SCALE = 20, 64
BLOCK_VECTORS, GROUP_QUERIES = 32_768, 4096
# Vectors and queries that are scored at a time; the first vectors of a block are scored exactly.
PART_VECTORS, PART_QUERIES, FIRST_VECTORS = 4096, 512, 1024
# Shares of the vectors' squared length at which segments end, and of all pairs that are few enough to score.
SEGMENTS, FEW = (0.8, 0.97, 1.0), 0.002
# Pairs that are scored exactly at a time.
PAIRS = 100_000


class ImpactIndex:
    """Posting segments of a block of whole-number vectors, for exact top-k queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        impact = np.abs(self.vectors).astype(np.float64)
        falling = np.sort(impact, axis=None)[::-1]
        reached = np.cumsum(falling ** 2)
        self.lengths = np.sqrt((impact ** 2).sum(1))
        self.segments, above = [], np.inf
        for share in SEGMENTS:
            # Postings of equal impact are in one segment.
            level = falling[min(np.searchsorted(reached, share * reached[-1]), len(falling) - 1)] if share < 1 else 0.0
            part = np.where((impact >= level) & (impact < above), self.vectors, 0).astype(np.float32)
            to_come = np.sqrt((np.where(impact < level, impact, 0) ** 2).sum(1))
            self.segments.append((part, to_come))
            above = level

    def _scores(self, rows: np.ndarray, queries: np.ndarray, formula: str) -> np.ndarray:
        """Exact inner products; those beyond 64 bits become the nearest whole number within."""
        largest = np.abs(rows).max(initial=0).item() * np.abs(queries).max(initial=0).item() * rows.shape[1]
        if largest < 1 << 53:  # whole numbers that doubles hold exactly
            return np.einsum(formula, rows.astype(float), queries.astype(float), optimize=True).astype(np.int64)
        if largest < 1 << 63:
            return np.einsum(formula, rows, queries)
        exact = np.einsum(formula, rows.astype(object), queries.astype(object))
        return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)

    def _possible(self, queries: np.ndarray, lengths: np.ndarray, least: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Queries and rows of a part whose scores may be above ``least``."""
        # Single precision may be off by this share of both lengths.
        doubt = (queries.shape[1] + 10) * 2.0 ** -23
        gathered = np.zeros((len(queries), len(self.ids[part])), np.float32)
        for segment, to_come in self.segments:
            gathered += queries @ segment[part].T
            room = (to_come[part] + doubt * self.lengths[part]).astype(np.float32) * np.float32(1 + 1e-6)
            possible = gathered + lengths[:, None] * room > least[:, None]
            if np.count_nonzero(possible) <= FEW * possible.size:
                break
        return np.nonzero(possible)

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the query, id and score of each query's k best vectors, without the one with its ``own`` id."""
        found = [self._search(queries[i:i + PART_QUERIES].astype(np.int64), k, own[i:i + PART_QUERIES])
                 for i in range(0, len(queries), PART_QUERIES)]
        return (np.concatenate([f[0] + i * PART_QUERIES for i, f in enumerate(found)]),
                *(np.concatenate([f[j] for f in found]) for j in (1, 2)))

    def _search(self, queries, k, own):
        n, m = len(self.ids), len(queries)
        single, lengths = queries.astype(np.float32), np.sqrt((queries.astype(float) ** 2).sum(1)).astype(np.float32) * np.float32(1 + 1e-6)

        def best(query, row, score):
            """The k best for each query, ties to the earlier row, which has the smaller id."""
            order = np.lexsort((row, -score, query))
            query, row, score = query[order], row[order], score[order]
            keep = np.arange(len(query)) - np.searchsorted(query, query) < k
            return query[keep], row[keep], score[keep]

        first = self._scores(self.vectors[:max(FIRST_VECTORS, k + 1)], queries, "nd,md->mn")
        others = self.ids[None, :first.shape[1]] != own[:, None]
        if first.shape[1] > k + 1:
            bar = np.partition(np.where(others, first, -(1 << 63)), -k, axis=1)[:, -k]
            others &= first >= bar[:, None]
        query, row = np.nonzero(others)
        kept = best(query, row, first[query, row])
        for start in range(first.shape[1], n, PART_VECTORS):
            # Rows from here on have larger ids, so they must beat the k-th best score; every query has k by now.
            least = kept[2].reshape(m, k)[:, -1]
            part = slice(start, start + PART_VECTORS)
            query, row = self._possible(single, lengths, np.nextafter(least.astype(np.float32), np.float32(-np.inf)), part)
            row += start
            for i in range(0, len(query), PAIRS):
                q, r = query[i:i + PAIRS], row[i:i + PAIRS]
                score = self._scores(self.vectors[r], queries[q], "nd,nd->n")
                above = (score > least[q]) & (self.ids[r] != own[q])
                kept = best(*(np.concatenate([old, new[above]]) for old, new in zip(kept, (q, r, score))))
        query, row, score = kept
        return query, self.ids[row], score


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down.

    Rows without vec_id, without a vector or with a component that is null or
    not finite are left out.
    """
    number = F.col("embedding").cast("array<double>")
    fine = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(number, lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    Both tables have vec_id and vector (array of long), as :func:`quantised`
    returns; a query's own vec_id isn't among its results. Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id, and fewer than
    k rows where there are fewer vectors. Vectors are only compared with ones of
    their own length. Rows that repeat a vec_id count once.
    """
    vectors, queries = vectors.dropDuplicates(["vec_id"]), queries.dropDuplicates(["vec_id"])
    blocks, groups = (max(1, -(-t.count() // most)) for t, most in ((vectors, BLOCK_VECTORS), (queries, GROUP_QUERIES)))
    place, size = F.xxhash64("vec_id"), F.size("vector").alias("size")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = vectors.select("vec_id", "vector", size, F.lit(False).alias("query"),
                           F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"))
    asked = queries.select("vec_id", "vector", size, F.lit(True).alias("query"), every(blocks).alias("block"),
                           F.pmod(place, F.lit(groups)).cast("int").alias("group"))

    def search(table: pa.Table) -> pa.Table:
        ids, is_query = table["vec_id"].to_numpy(), table["query"].to_numpy()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asked = ids[is_query]
        if is_query.all() or not len(asked) or not matrix.shape[1]:
            return pa.table({name: np.zeros(0, np.int64) for name in ("query_id", "vec_id", "score")})
        query, found, scores = ImpactIndex(ids[~is_query], matrix[~is_query]).search(matrix[is_query], k, asked)
        return pa.table({"query_id": asked[query], "vec_id": found, "score": scores})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (index.unionByName(asked).groupBy("block", "group", "size")
            .applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_k_job(spark: SparkSession, folder: str, one_in: int = 20) -> DataFrame:
    """The 20 best vectors of the folder for every one whose vec_id is divisible by ``one_in``."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % one_in == 0), vectors)
