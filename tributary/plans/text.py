"""Word counts over lines of text.

A line is lower-cased (Unicode default mapping, no locale) and split on the
single space U+0020 the way the JVM's ``String.split`` does: trailing empty
tokens are dropped, an empty line is one empty token, a line of spaces gives
none, and two adjacent spaces give an empty token between them. Tabs, line
breaks and punctuation stay inside tokens. Redelivered copies of a record
(same partition and offset) count once; a producer retry at another offset
counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.functions.codec import long_to_bytes, utc_date
from tributary.functions.text import split_like_java
from tributary.operators.aggregates import count_by_key
from tributary.operators.records import evaluate_once, flat_map_values
from tributary.operators.changelog import running_counts
from tributary.operators.scan import DEFAULT_ROWS_PER_SLICE
from tributary.operators.sketches import approx_distinct, heavy_hitters
from tributary.session import materialize
from tributary.sources.records import (RECORD_ID, distinct_long_records, distinct_records, read_records,
                                       read_table, repeated_records, spread)

TEXT_LINES = "text_lines"


def line_words(text) -> F.Column:
    """The tokens of one line, in order."""
    return split_like_java(F.lower(text), " ")


def split_lines(records: DataFrame) -> DataFrame:
    """One row per token of each line in ``value``: ``position`` and ``word``, with the other columns.

    The line itself is left out: with each of its tokens, a long line would
    take memory by the square of its length. The fence keeps Catalyst from
    splitting each line again in a filter."""
    split = evaluate_once(records.withColumn("value", line_words(F.col("value"))))
    return flat_map_values(split, F.col("value"), value="word", position="position").drop("value")


def tokens(lines: DataFrame, keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """One row per token occurrence: ``partition, offset, position, word``
    (plus ``keep`` columns). Null lines give nothing. Copies of redelivered
    records are dropped before their lines are split."""
    keep = keep or []
    records = lines.where(F.col("value").isNotNull()).select(*RECORD_ID, *keep, "value")
    found = split_lines(distinct_long_records(records) if dedupe else records)
    return found.select(*RECORD_ID, *keep, F.col("position").cast("int"), "word")


def word_count(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``word, count``: occurrences of every token over all lines, or for each value of the columns ``by``.

    All lines are counted first, whatever their ids, so that only partial counts
    are shuffled. Then the surplus copies of redelivered records are taken off:
    of a word's n occurrences in records with c copies each, n / c were real.
    Only those few records are joined to their ids. For that, Spark filters
    large inputs by a Bloom filter of the ids before it shuffles any line."""
    by = by or []
    records = lines.where(F.col("value").isNotNull()).select(*RECORD_ID, *by, "value")
    # One column that tells records apart, as each column gets a Bloom filter of its own.
    record = F.xxhash64(*RECORD_ID)
    repeated = records.withColumn("record", record).join(
        repeated_records(records).withColumn("record", record), ["record", *RECORD_ID]).select(*by, "value", "copies")
    # Every line with copies = 1, and the redelivered ones once more; the fence lets one plan split them all.
    both = evaluate_once(records.select(*by, "value", F.lit(1).cast("bigint").alias("copies")).unionByName(repeated))
    counts = split_lines(both).groupBy(*by, "word", "copies").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "n", F.expr("if(copies = 1, n, n div copies - n)"))
    return counts.groupBy(*by, "word").agg(F.sum("n").alias("count"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """``partition, offset, position, word`` for every token occurrence."""
    return tokens(lines)


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: ``rank, word, count``, ties broken by
    the word in code point order. Each task keeps its own top ``k`` and only
    those are merged."""
    top = word_count(lines).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int"))
    return ranked.select("rank", "word", "count")


def trending_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each UTC day whose share of all words rose most since the day before:
    ``day, rank, word, count, previous_count, rise``.

    Days that follow a day without words are left out. Ties go to the word
    that is first by code point. All days' shares have the same two totals
    below them, so a day's words are ranked by exact whole numbers. Spark cuts
    each task's words to the first ``k`` of a day before it brings the day
    together, for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    daily = materialize(word_count(lines.withColumn("day", utc_date("timestamp")), by=["day"]))
    totals = daily.groupBy("day").agg(F.sum("count").alias("total"))
    # One row for each day, written so that the join knows how small it is.
    totals = materialize(totals.unionByName(totals.select(F.date_add("day", 1).alias("day"), F.col("total").alias("previous_total")),
                                            allowMissingColumns=True)
                         .groupBy("day").agg(F.max("total").alias("total"), F.max("previous_total").alias("previous_total"))
                         .where("total is not null and previous_total is not null"))
    earlier = Window.partitionBy("word").orderBy("day")
    previous = F.when(F.lag("day").over(earlier) == F.date_sub("day", 1), F.lag("count").over(earlier)).otherwise(0)
    # Numerator of the rise over total * previous_total. No product of two 64-bit numbers exceeds 38 digits.
    gain = F.expr("cast(count as decimal(19)) * cast(previous_total as decimal(19))"
                  " - cast(previous_count as decimal(19)) * cast(total as decimal(19))")
    risen = daily.withColumn("previous_count", previous).join(totals, "day").withColumn("gain", gain).where("gain > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "word"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "day", "rank", "word", "count", "previous_count",
        F.expr("cast(gain as double) / (cast(total as double) * cast(previous_total as double))").alias("rise"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``distinct_words``: estimated number of distinct tokens. Copies of a
    record do not change the distinct set, so no de-duplication shuffle is
    needed; each task only ships a fixed-size sketch."""
    return approx_distinct(tokens(spread(lines), dedupe=False), "word", rsd=rsd, out="distinct_words")


def approx_top_words(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """``word, est_count`` for every token whose share of all tokens reaches
    ``phi``. The counts are exact (map-side combined), which is within any
    error bound an estimate could promise."""
    hits = heavy_hitters(word_count(lines), "count", phi)
    return hits.select("word", F.col("count").alias("est_count"))


def encode_word_counts(lines: DataFrame) -> DataFrame:
    """Output records of the counts: ``key`` the word, ``value`` the count as
    8 big-endian bytes."""
    return word_count(lines).select(F.col("word").alias("key"), long_to_bytes(F.col("count")).alias("value"))


def document_word_count(documents: DataFrame, text: str = "text") -> DataFrame:
    """Word count over a table of documents, each text taken as one line.
    Every row counts, whatever its id."""
    texts = spread(documents.where(F.col(text).isNotNull()).select(text))
    words = texts.select(F.explode(line_words(F.col(text))).alias("word"))
    return count_by_key(words, key="word", count="count")


def text_line_rejects(lines: DataFrame) -> DataFrame:
    """Records the word count cannot read (a null line), one row per record."""
    bad = lines.where(F.col("value").isNull()).select("partition", "offset", "key", "timestamp")
    return distinct_records(bad).withColumn("reason", F.lit("null value"))


def word_count_changelog(lines: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                         opening: DataFrame | None = None) -> DataFrame:
    """One update per token occurrence, in log order: ``partition, offset,
    position, word, count`` where count is the word's running total.

    A very frequent word's occurrences are cut into slices so it is
    counted by many tasks (see :mod:`~tributary.operators.scan`). The scan
    also brings redelivered copies together, so no text is shuffled. Counts
    continue from ``opening`` (``word, count``), if given.
    """
    toks = tokens(lines, keep=["timestamp"], dedupe=False)
    out = running_counts(toks, "word", ["timestamp", "partition", "offset", "position"],
                         rows_per_slice=rows_per_slice, opening=opening, distinct=True)
    return out.select("partition", "offset", "position", "word", "count")


# Jobs over a folder of tables -------------------------------------------------

def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of :func:`word_count` over the tables in ``folder``."""
    return materialize(word_count(read_records(spark, folder, TEXT_LINES)))


def line_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`line_tokens` over the tables in ``folder``."""
    return line_tokens(read_records(spark, folder, TEXT_LINES))


def top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`top_words` over the tables in ``folder``."""
    return top_words(read_records(spark, folder, TEXT_LINES))


def trending_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`trending_words` over the tables in ``folder``."""
    return trending_words(read_records(spark, folder, TEXT_LINES))


def approx_distinct_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`approx_distinct_words` over the tables in ``folder``."""
    return approx_distinct_words(read_records(spark, folder, TEXT_LINES))


def approx_top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`approx_top_words` over the tables in ``folder``."""
    return approx_top_words(read_records(spark, folder, TEXT_LINES))


def encode_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of :func:`encode_word_counts` over the tables in ``folder``."""
    return materialize(encode_word_counts(read_records(spark, folder, TEXT_LINES)))


def document_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`document_word_count` over the tables in ``folder``."""
    return document_word_count(read_table(spark, folder, "documents"))


def text_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of :func:`text_line_rejects` over the tables in ``folder``."""
    return materialize(text_line_rejects(read_records(spark, folder, TEXT_LINES)))


def word_count_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`word_count_changelog` over the tables in ``folder``."""
    return word_count_changelog(read_records(spark, folder, TEXT_LINES))


# The same results in SQL over tables registered under their names ------------

# Tokens of each distinct record: lower-case, then split on spaces with
# trailing empty tokens dropped.
TOKENS_SQL = """
WITH recs AS (
  SELECT DISTINCT partition, "offset", value FROM text_lines WHERE value IS NOT NULL
)
SELECT partition, "offset",
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(lower(value), ' '), ' ') END AS words
FROM recs
"""

WORD_COUNT_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT w AS word, count(*)::BIGINT AS count FROM toks, unnest(words) AS u(w) GROUP BY w
"""

LINE_TOKENS_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT partition, "offset", (g.i - 1)::INTEGER AS position, words[g.i] AS word
FROM toks, generate_series(1, len(words)) AS g(i)
"""

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100
"""

TRENDING_WORDS_SQL = f"""
WITH daily AS (
  SELECT day, word, count(*) AS count
  FROM (SELECT CAST(r."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, unnest(t.words) AS word
        FROM ({TOKENS_SQL}) t JOIN (SELECT DISTINCT partition, "offset", "timestamp" FROM text_lines) r
          USING (partition, "offset"))
  GROUP BY ALL
),
totals AS (SELECT day, sum(count) AS total FROM daily GROUP BY day),
rises AS (
  SELECT d.day, d.word, d.count, coalesce(p.count, 0) AS previous_count,
         d.count::HUGEINT * b.total::HUGEINT - coalesce(p.count, 0)::HUGEINT * a.total::HUGEINT AS gain, a.total, b.total AS previous_total
  FROM daily d JOIN totals a ON a.day = d.day JOIN totals b ON b.day = d.day - 1
  LEFT JOIN daily p ON p.day = d.day - 1 AND p.word = d.word
)
SELECT day, (row_number() OVER best)::INTEGER AS rank, word, count, previous_count,
       gain::DOUBLE / (total::DOUBLE * previous_total::DOUBLE) AS rise
FROM rises WHERE gain > 0
WINDOW best AS (PARTITION BY day ORDER BY gain DESC, word) QUALIFY row_number() OVER best <= 10
"""

DOCUMENT_WORD_COUNT_SQL = """
WITH toks AS (
  SELECT CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lower(text), ' '), ' ') END AS words
  FROM documents WHERE text IS NOT NULL
)
SELECT w AS word, count(*)::BIGINT AS count FROM toks, unnest(words) AS u(w) GROUP BY w
"""

TEXT_LINE_REJECTS_SQL = """
SELECT DISTINCT partition, "offset", key, "timestamp", 'null value' AS reason
FROM text_lines WHERE value IS NULL
"""

WORD_COUNT_CHANGELOG_SQL = f"""
WITH toks AS (
  SELECT t.partition, t."offset", r."timestamp", (g.i - 1)::INTEGER AS position, t.words[g.i] AS word
  FROM ({TOKENS_SQL}) t
  JOIN (SELECT DISTINCT partition, "offset", "timestamp" FROM text_lines) r
    ON r.partition = t.partition AND r."offset" = t."offset",
  generate_series(1, len(t.words)) AS g(i)
)
SELECT partition, "offset", position, word,
       count(*) OVER (PARTITION BY word ORDER BY "timestamp", partition, "offset", position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM toks
"""

ENCODE_WORD_COUNTS_SQL = f"""
SELECT word AS key, unhex(lpad(printf('%x', count), 16, '0')) AS value FROM ({WORD_COUNT_SQL})
"""
