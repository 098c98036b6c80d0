"""Keep documents that look like good text, by importance resampling.

Two bag-of-n-grams models over hashed word 1-grams and 2-grams are counted: one
of documents labelled good (the target), one of all documents (the raw text).
The log ratio of the probabilities that they give a document is its importance
weight. Adding Gumbel noise to the log weights and taking the k highest keys
draws k documents without replacement, in proportion to their weights. Here k
follows from labelled documents that the models haven't seen: the draw ends where
going further would take more junk than good documents, one of which counts as
much as ``good_worth`` junk ones. A few wrong labels hardly move that point.

The noise comes from a hash of doc_id, so a task that runs again decides alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tributary.llm import spans
from tributary.llm.tables import bounded_sample, free_name, read_table, texts
from tributary.session import materialize

BUCKET_BITS = 14
LABELLED_ROWS = 20_000
GOOD_WORTH = 20


def _buckets(column: pa.Array):
    """(first row, row of each n-gram, bucket of each n-gram) for runs of rows."""
    shift = np.uint64(64 - BUCKET_BITS)
    for first, end, data, bounds in spans.blocks(column):
        data = spans.lower_ascii(data)
        starts, ends, words = spans.split(data, bounds, spans.WHITE_SPACE)
        single = spans.hash_runs(data, starts, ends)
        row = np.repeat(np.arange(end - first), np.diff(words))
        left = np.flatnonzero(row[:-1] == row[1:])
        pairs = spans.hash_runs(single, left, left + 2)
        yield first, np.concatenate([row, row[left]]), (np.concatenate([single, pairs]) >> shift).astype(np.int64)


def ngram_counts(documents: DataFrame) -> np.ndarray:
    """Occurrences of each n-gram bucket over all documents."""
    def count(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, bucket in _buckets(batch["text"]):
                total += np.bincount(bucket, minlength=len(total))
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    counts = np.zeros(1 << BUCKET_BITS)
    rows = texts(documents).select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # at most 2 ** BUCKET_BITS rows
        counts[bucket] = n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability of each bucket, one count added to each."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def with_keys(documents: DataFrame, ratios: np.ndarray, weight: str, key: str) -> DataFrame:
    """The documents with two more columns: log importance weight, and that plus Gumbel noise."""
    text = documents.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(ratios)
    draw = free_name(documents, "draw")

    def weigh(batches):
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for first, row, bucket in _buckets(batch.column(text).cast(pa.string())):
                sums = np.bincount(row, shared.value[bucket])
                weights[first:first + len(sums)] = sums
            noise = -np.log(-np.log(batch.column(batch.num_columns - 1).to_numpy()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weights), pa.array(weights + noise)],
                                             [*batch.schema.names[:-1], weight, key])

    # A number in (0, 1) from 52 bits of the hash.
    share = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), F.lit("draw")), 12) + 0.5) / 2.0 ** 52
    schema = StructType([*documents.schema.fields, StructField(weight, DoubleType()), StructField(key, DoubleType())])
    return documents.withColumn(draw, share).mapInArrow(weigh, schema)


def lowest_drawn(good: np.ndarray, junk: np.ndarray, good_worth: float = GOOD_WORTH) -> float:
    """The key at which a draw should end, given the keys of good and of junk documents."""
    good, junk = np.sort(good), np.sort(junk)
    # A draw ends right above a junk document, or takes everything.
    lost = np.concatenate([[0], np.searchsorted(good, junk, "right")]) * good_worth
    taken = np.concatenate([[len(junk)], len(junk) - np.searchsorted(junk, junk, "right")])
    best = int(np.argmin(lost + taken))
    return float(np.nextafter(junk[best - 1], np.inf)) if best else float("-inf")


def resampling_keys(documents: DataFrame, labels: DataFrame, weight: str = "log_weight", key: str = "key",
                    labelled_rows: int = LABELLED_ROWS, good_worth: float = GOOD_WORTH) -> tuple[DataFrame, float]:
    """Documents with their weight and key, and the lowest key that is drawn.

    The target model is fitted on at most ``labelled_rows`` documents with
    ``quality`` 1 in labels (doc_id, quality); the raw model on all documents.
    Every fifth of those, and of as many with ``quality`` 0, tells how far to
    draw. If either kind is missing, nothing tells good from bad and everything
    is drawn.
    A null or wordless text has weight 0. Repeated rows get equal keys.
    """
    def labelled(quality: int) -> DataFrame:
        rows = labels.where(F.col("quality") == quality).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        chosen = bounded_sample(rows, "doc_id", labelled_rows)
        return materialize(texts(documents).join(F.broadcast(chosen), "doc_id", "left_semi"))

    unseen = F.pmod(F.xxhash64("doc_id", F.lit("unseen")), F.lit(5)) == 0
    good, junk = labelled(1), labelled(0)
    ratios = log_ratios(ngram_counts(good.where(~unseen)), ngram_counts(documents))

    def keys(rows: DataFrame) -> np.ndarray:
        found = with_keys(rows.where(unseen), ratios, "weight", "key").select("key")
        return np.array([row.key for row in found.collect()])  # a fifth of labelled_rows

    good, junk = keys(good), keys(junk)
    if len(good) and len(junk):
        lowest = lowest_drawn(good, junk, good_worth)
    else:
        ratios, lowest = np.zeros_like(ratios), float("-inf")
    return with_keys(documents, ratios, weight, key), lowest


def importance_report(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """doc_id, log_weight, key and kept (drawn or not) for every document; see :func:`resampling_keys`."""
    weighed, lowest = resampling_keys(texts(documents), labels, **options)
    return weighed.select("doc_id", "log_weight", "key", (F.col("key") >= lowest).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The drawn documents, with their columns as they are."""
    weight, key = free_name(documents, "log_weight"), free_name(documents, "resampling_key")
    weighed, lowest = resampling_keys(documents, labels, weight, key, **options)
    return weighed.where(F.col(key) >= lowest).select(*documents.columns)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight and decision for every document of the folder."""
    return importance_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
