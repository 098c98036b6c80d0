"""Draw the documents that most resemble a target collection, by importance resampling.

Features are runs of neighbouring words, hashed into buckets by their CRC. Two
histograms, of the target collection and of all documents, give each bucket a
gain: how much likelier its features are in the target. A document's weight is
the mean gain of its features. Gumbel noise, fixed by doc_id and a seed, is
added to the weights, and the highest sums are drawn: a sample without
replacement that prefers heavy documents.

Words come from the pre-tokeniser of the tokenizers library, a regular
expression that needs no training. It returns byte offsets; neighbouring
offset pairs make up the features. Every text is split only once: its buckets
are kept in a table, from which both the histogram and the weights are summed.
"""

from __future__ import annotations

import hashlib
import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from tributary.llm.tables import pieces, read_table, texts
from tributary.operators.scan import Running, running
from tributary.session import materialize

BUCKETS, LONGEST_RUN = 10_000, 2
LEAST_WORDS, DRAWN_PERCENT, SEED = 20, 25, 7

# Words are runs of ASCII letters and digits and of all characters outside ASCII.
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_runs(text: bytes, splitter: Split, separator: re.Pattern[bytes], longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC of each run of 1 to ``longest`` words joined by one space.

    ``text`` is UTF-8 with lower-case ASCII letters.
    """
    n_words, found, before = 0, [], []
    for piece in pieces(text, separator):
        split = PreTokenizedString(piece.decode())
        splitter.pre_tokenize(split)
        offsets = split.get_splits(offset_referential="original", offset_type="byte")
        words = [piece[start:end] for _, (start, end), _ in offsets]
        n_words += len(words)
        new = len(before)  # runs that end before here were found in the piece before
        words = before + words
        sums = [crc32(word) for word in words]
        found += sums[new:]
        for more in range(1, longest):
            sums = [crc32(b" " + word, start) for start, word in zip(sums, words[more:])]
            found += sums[max(new - more, 0):]
        before = words[max(len(words) - longest + 1, 0):]
    return n_words, found


def hashed_features(documents: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> DataFrame:
    """doc_id, n_words and the bucket of every feature, repeats included; a null text has none."""
    def hash_words(batches):
        splitter, separator = Split(Regex(_NOT_WORD), "removed"), re.compile(_NOT_WORD.encode())
        for batch in batches:
            counts, found = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                n_words, sums = word_runs((text or b"").lower(), splitter, separator, longest_run)
                counts.append(n_words)
                found.append((np.array(sums, np.int64) % buckets).astype(np.int32))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), lists],
                                             ["doc_id", "n_words", "buckets"])

    return texts(documents).mapInArrow(hash_words, "doc_id long, n_words long, buckets array<int>")


def histogram(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features in each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    sums = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in sums.collect():  # one row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target and raw probability, rounded down; one is added to each count."""
    buckets, in_target, in_raw = len(raw), float(target.sum()), float(raw.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_raw + buckets) / ((s + 1) * (in_target + buckets))))
                     for t, s in zip(target.astype(float).tolist(), raw.astype(float).tolist())], np.int64)


def gumbel_noise(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variable, rounded down; always the same for a document and seed."""
    draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))


def weigh(features: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight (mean gain, 0 without features) and score (weight plus noise)."""
    def add_up(batches):
        for batch in batches:
            lists = batch["buckets"]
            sizes = np.diff(lists.offsets.to_numpy())
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            scores = [None if doc_id is None else weight + gumbel_noise(doc_id, seed)
                      for doc_id, weight in zip(batch["doc_id"].to_pylist(), weights.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(sizes, pa.int64()), pa.array(weights), pa.array(scores, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    return features.mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> DataFrame:
    """Every document with its weight, score and place in the draw.

    ``documents`` needs doc_id and text, ``target`` only text. Returns doc_id,
    n_words, n_features, weight, score and rank. Of the documents with ``least_words`` words or
    more, ``percent`` in a hundred are drawn, highest score first, ties to the
    smaller doc_id; rank counts them from 1 and is null for all others. Rows
    without doc_id are counted in the histogram but have no score and are
    never drawn. Repeated rows are drawn one by one, with equal scores. With an
    empty target, all buckets are smoothed alike and rare words weigh more.
    """
    features = materialize(hashed_features(documents, buckets, longest_run))
    wanted = hashed_features(target.select(F.lit(None).alias("doc_id"), "text"), buckets, longest_run)
    gains = bucket_gains(histogram(wanted, buckets), histogram(features, buckets))
    scored = weigh(features, gains, seed)
    takes_part = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    # Those that take part come first in this order, so that a row's number among all rows is its rank.
    ordered = scored.withColumns({"left_out": ~takes_part, "down": -F.coalesce("score", F.lit(0)),
                                  "id": F.coalesce("doc_id", F.lit(0))})
    placed = materialize(running(ordered, [], ["left_out", "down", "id"], {"place": Running("sum", F.lit(1))}))
    drawn = percent * placed.where("not left_out").count() // 100
    rank = F.when(~F.col("left_out") & (F.col("place") <= drawn), F.col("place")).cast("long")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def target_resampling_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the folder's documents, drawn for their likeness to its benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
