"""Live changelogs: streams that write one update for every event, once and for all.

Each micro-batch runs the same sliced scan as the batch changelogs, over its own
records only, and continues from the last value that earlier batches left for
each key. So a busy key is spread over many tasks, and updates are never revised.

Files must arrive in log order for the updates to equal those of the batch jobs;
rows inside a file may lie in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.tables import latest_by_key
from tributary.plans import bank, colours, text
from tributary.sources.kept import Batch, Table, read_kept
from tributary.sources.records import LOG_ORDER, read_record_stream
from tributary.streaming.runner import keep_tables, start

# Words -------------------------------------------------------------------------

WORD_TABLES = {
    "updates": Table("partition int, offset bigint, position int, word string, count bigint", None,
                     lambda batch: text.word_count_changelog(batch.fresh, opening=batch.before(
                         "counts", text.tokens(batch.fresh, dedupe=False)))),
    "counts": Table("word string, count bigint", "word",
                    lambda batch: batch.written("updates").groupBy("word").agg(F.max("count").alias("count"))),
}


def word_count_changelog_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                                glob: str | None = None, max_files: int | None = None,
                                trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """One update for each occurrence of a word: its count so far, this one included."""
    return keep_tables(read_record_stream(spark, source, glob, max_files), folder, checkpoint, WORD_TABLES, trigger, compact_every)


def word_updates(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, position, word, count`` of every occurrence so far."""
    return read_kept(spark, folder, "updates", WORD_TABLES["updates"])


# Balances ----------------------------------------------------------------------

BALANCE_TABLES = {
    "updates": Table("partition int, offset bigint, key string, count bigint, balance bigint, time timestamp", None,
                     lambda batch: bank.bank_balance_changelog(batch.fresh, opening=batch.before(
                         "balances", batch.fresh.where("key is not null")))),
    # The count rises with every transaction, so the highest one is the newest.
    "balances": Table("key string, count bigint, balance bigint, time timestamp", "key",
                      lambda batch: batch.written("updates").groupBy("key").agg(
                          F.max(F.struct("count", "balance", "time")).alias("newest")).select("key", "newest.*")),
}


def bank_balance_changelog_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                                  glob: str | None = None, max_files: int | None = None,
                                  trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """One update for each valid transaction: the account's state right after it.

    Within a micro-batch an account's transactions apply in log order, and
    batches in the order of their files, so its last update is its balance.
    """
    return keep_tables(read_record_stream(spark, source, glob, max_files), folder, checkpoint, BALANCE_TABLES, trigger, compact_every)


def balance_updates(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, key, count, balance, time`` after every transaction so far."""
    return read_kept(spark, folder, "updates", BALANCE_TABLES["updates"])


# Favourite colours ---------------------------------------------------------------

def stage_votes(spark: SparkSession, source: str, log: str, checkpoint: str,
                glob: str | None = None, max_files: int | None = None,
                trigger: str | None = "available_now") -> StreamingQuery:
    """Write the kept votes to an intermediate log: records whose key is the user and value the colour.

    The file sink lists its finished batches in the folder, and a stream that
    reads the folder goes by that list: it never sees half a batch.
    """
    votes = colours.parse_votes(read_record_stream(spark, source, glob, max_files)).where(F.col("colour").isNotNull())
    rows = votes.select(F.col("user").alias("key"), F.col("colour").alias("value"), "partition", "offset", "timestamp")
    return start(rows.writeStream.format("parquet").option("path", log).outputMode("append"), checkpoint, trigger)


def staged_votes(log: DataFrame) -> DataFrame:
    """Votes from the records of the intermediate log, each once."""
    return log.select("partition", "offset", "timestamp", F.col("key").alias("user"), F.col("value").alias("colour")).distinct()


def _count_votes(batch: Batch) -> DataFrame:
    votes = staged_votes(batch.fresh)
    return colours.count_votes(votes, keep_timestamp=True, users=batch.before("users", votes), counts=batch.before("counts"))


COLOUR_TABLES = {
    "updates": Table("partition int, offset bigint, seq int, colour string, count bigint, timestamp timestamp", None, _count_votes),
    "users": Table("user string, colour string", "user",
                   lambda batch: latest_by_key(staged_votes(batch.fresh), key="user", value="colour").select("user", "colour")),
    "counts": Table("colour string, count bigint", "colour",
                    lambda batch: batch.written("updates").groupBy("colour").agg(
                        F.max(F.struct(*LOG_ORDER, "seq", "count")).getField("count").alias("count"))),
}


def favourite_colour_changelog_stream(spark: SparkSession, log: str, folder: str, checkpoint: str,
                                      trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """Colour counts after every vote, counted from the log that :func:`stage_votes` writes.

    The log is read as the changelog of a table of users: a vote takes its user
    out of the old colour, then adds them to the new one, each an update.
    """
    return keep_tables(read_record_stream(spark, log), folder, checkpoint, COLOUR_TABLES, trigger, compact_every)


def colour_updates(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, seq, colour, count`` after every change so far."""
    return read_kept(spark, folder, "updates", COLOUR_TABLES["updates"]).drop("timestamp")
