"""The streaming jobs: landing, word count, balances, user table, colours and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tributary.operators import ranges
from tributary.operators.aggregates import count_table, regroup_deltas
from tributary.operators.joins import enrich
from tributary.operators.records import evaluate_once
from tributary.operators.tables import latest_by_key
from tributary.plans.bank import BALANCE_TABLES, decode_transaction_values, read_balance_table
from tributary.plans.enrichment import joined_value, purchases
from tributary.plans.text import line_words
from tributary.plans.users import USER_TABLES, read_user_table
from tributary.sources import store
from tributary.sources.kept import Batch, Table, read_kept
from tributary.sources.records import RECORD_COLUMNS, RECORD_ID, read_record_stream
from tributary.streaming.changelogs import staged_votes
from tributary.streaming.runner import keep_tables, start

WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def _source(spark: SparkSession, folder: str, glob: str | None, max_files: int | None) -> DataFrame:
    return read_record_stream(spark, folder, glob=glob, max_files_per_trigger=max_files)


# Landing -----------------------------------------------------------------------

def land_records(spark: SparkSession, source: str, target: str, checkpoint: str,
                 glob: str | None = None, max_files: int | None = None,
                 trigger: str | None = "available_now") -> StreamingQuery:
    """Land a topic's record files into a clean table at ``target``, one row
    per (partition, offset), exactly as read. Copies of a record already
    landed, in the same or a later file, are dropped with a de-duplication
    state keyed by (partition, offset); the file sink's own log makes each
    batch's output appear exactly once."""
    landed = _source(spark, source, glob, max_files).dropDuplicates(RECORD_ID)
    return start(landed.writeStream.format("parquet").option("path", target).outputMode("append"),
                 checkpoint, trigger)


def land_records_by_offset_index(spark: SparkSession, source: str, target: str, index: str, checkpoint: str,
                                 glob: str | None = None, max_files: int | None = None,
                                 trigger: str | None = "available_now") -> StreamingQuery:
    """Land a topic like :func:`land_records`, keeping a compact offset index
    instead of one state row per record.

    The index holds, per log partition and offset block, the ranges of
    offsets already landed; with offsets rising along a partition that is
    usually one range per block, whatever the number of records. Each
    micro-batch drops its own copies, drops rows whose offset lies in a
    landed range (a join on partition and block with a range condition),
    writes the rest under ``target``/batch_id=N, and commits a new index
    version. A replayed batch reads the index as it was before that batch,
    so it lands the same rows again over its own folder.
    """
    raw = _source(spark, source, glob, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        before = store.latest_version(s, index, at_most=batch_id)
        landed = store.read_version(s, index, before, "intervals")
        if landed is None:
            landed = s.createDataFrame([], ranges.RANGES)
        fresh = ranges.outside(batch.dropDuplicates(RECORD_ID), landed).persist()
        try:
            fresh.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
            store.write_version_part(ranges.with_offsets_of(landed, fresh), index, batch_id + 1, "intervals")
            store.commit_version(s, index, batch_id + 1)
        finally:
            fresh.unpersist()

    return start(raw.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def landed_records(spark: SparkSession, target: str) -> DataFrame:
    """Everything :func:`land_records_by_offset_index` has landed."""
    return spark.read.parquet(target).select(*RECORD_COLUMNS)


# Word count --------------------------------------------------------------------

def word_count_stream(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                      glob: str | None = None, max_files: int | None = None,
                      trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """Running word count. Each micro-batch writes the (word, count) rows it
    changed to the store; :func:`word_counts` reads the current table."""
    lines = (_source(spark, source, glob, max_files)
             .where(F.col("value").isNotNull())
             .select("partition", "offset", "value")
             .dropDuplicates(RECORD_ID))
    counts = (lines.select(F.explode(line_words(F.col("value"))).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def write(batch: DataFrame, number: int) -> None:
        store.write_batch(batch, store_dir, number)
        if compact_every and number % compact_every == compact_every - 1:
            store.compact(batch.sparkSession, store_dir, ["word"], WORD_COUNT_SCHEMA)

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def word_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The word count store's current table."""
    return store.current(spark, store_dir, ["word"], WORD_COUNT_SCHEMA)


def checkpointed_word_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``word, count`` as a stopped word-count stream saved them in its checkpoint.

    For when its store is lost. Reading leaves the checkpoint as it is, and the
    stream can go on from it.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where("operatorName = 'stateStoreSave'").first()
    state = spark.read.format("statestore").option("operatorId", counting.operatorId).load(checkpoint)
    return state.select("key.word", "value.count")


# Bank balance ------------------------------------------------------------------

def bank_balance_stream(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                        glob: str | None = None, max_files: int | None = None,
                        trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """Running balances kept as a store (:func:`balances`), with every changed balance also
    written as an output record per micro-batch (:func:`~tributary.plans.bank.balance_records`).

    Late transactions are never dropped. Nothing is kept for each record or
    in Spark's state: a batch looks up the accounts it changes.
    """
    return keep_tables(_source(spark, source, glob, max_files), store_dir, checkpoint, BALANCE_TABLES, trigger, compact_every)


def quarantine_transactions(spark: SparkSession, source: str, target: str, checkpoint: str,
                            glob: str | None = None, max_files: int | None = None,
                            trigger: str | None = "available_now") -> StreamingQuery:
    """Append the records the balance cannot use, with a reason, to ``target``
    (one row per record, copies dropped)."""
    decoded = decode_transaction_values(
        _source(spark, source, glob, max_files).select("partition", "offset", "key", "value", "timestamp"))
    checked = evaluate_once(decoded.select("partition", "offset", "key", "value", "timestamp", "reason", "valid"))
    bad = checked.where(~F.col("valid")).drop("valid").dropDuplicates(RECORD_ID)
    return start(bad.writeStream.format("parquet").option("path", target).outputMode("append"),
                 checkpoint, trigger)


def balances(spark: SparkSession, store_dir: str) -> DataFrame:
    """The balance store's current table."""
    return read_balance_table(spark, store_dir)


# User table --------------------------------------------------------------------

def user_table_stream(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                      glob: str | None = None, max_files: int | None = None,
                      trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """Maintain the user table from its change stream. A copy or an older record
    that arrives late never replaces a newer one, and tombstones delete."""
    return keep_tables(_source(spark, source, glob, max_files), store_dir, checkpoint, USER_TABLES, trigger, compact_every)


def user_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The user table store's current table, deletions applied."""
    return read_user_table(spark, store_dir)


# Favourite colours ---------------------------------------------------------------

def _newest_votes(batch: Batch) -> DataFrame:
    """Each voter's newest vote, of this batch or of those before."""
    votes = staged_votes(batch.fresh)
    return latest_by_key(votes.unionByName(batch.before("users", votes)), key="user", value="colour")


def _colour_changes(batch: Batch) -> DataFrame:
    """Counts of the colours that a batch names, and of those that its voters left."""
    votes = staged_votes(batch.fresh)
    now = batch.written("users")
    old = batch.before("users", votes).select("user", F.col("colour").alias("old"))
    # A vote that is older than its user's newest one only keeps its colour listed.
    named = votes.select("colour", F.lit(0).alias("delta"))
    moved = regroup_deltas(now.select("user", "colour").join(old, "user", "left"), "old", "colour", group="colour")
    before = batch.before("counts").withColumnRenamed("count", "delta")
    return count_table(before.unionByName(named).unionByName(moved.select("colour", "delta")), group="colour")


FAVOURITE_TABLES = {
    "users": Table("user string, colour string, timestamp timestamp, partition int, offset bigint", "user", _newest_votes),
    "counts": Table("colour string, count bigint", "colour", _colour_changes),
}


def favourite_colour_stream(spark: SparkSession, log: str, store_dir: str, checkpoint: str,
                            trigger: str | None = "available_now", compact_every: int | None = None) -> StreamingQuery:
    """Favourite colour counts that fall when users switch, in any order of arrival.

    Reads the log of kept votes that :func:`~tributary.streaming.changelogs.stage_votes`
    writes. A colour whose last user left stays at 0.
    """
    return keep_tables(read_record_stream(spark, log), store_dir, checkpoint, FAVOURITE_TABLES, trigger, compact_every)


def colour_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The colour count store's current table."""
    return read_kept(spark, store_dir, "counts", FAVOURITE_TABLES["counts"])


# Purchase enrichment -------------------------------------------------------------

INNER, LEFT = "inner-join-output", "left-join-output"


def _enrichment_tables(user_store: str) -> dict[str, Table]:
    def users_read(batch: Batch) -> DataFrame:
        """Which batch of the user table this one sees; when it runs again, the same."""
        seen = store.committed_changes(batch.spark, f"{batch.folder}/users-read", StructType.fromDDL("upto bigint"),
                                       after=batch.number - 1, upto=batch.number).first()
        upto = seen.upto if seen else store.latest_committed_batch(batch.spark, f"{user_store}/users")
        return batch.spark.createDataFrame([(upto,)], "upto bigint")

    def joined(batch: Batch) -> DataFrame:
        bought = purchases(batch.fresh)
        upto = batch.written("users-read").first().upto
        # Before the user table's first batch, nobody is known.
        table = store.current(batch.spark, f"{user_store}/users", ["key"], StructType.fromDDL(USER_TABLES["users"].schema),
                              deleted="value", upto=-1 if upto is None else upto, only=bought)
        rows = enrich(bought, table.select("key", "value"), F.col("key"), how="left", found="found")
        return rows.select("partition", "offset", "key", joined_value(F.col("value"), F.col("user_value")).alias("value"), "found")

    columns = "partition int, offset bigint, key string, value string"
    return {"users-read": Table("upto bigint", None, users_read),
            LEFT: Table(f"{columns}, found boolean", None, joined),
            INNER: Table(columns, None, lambda batch: batch.written(LEFT).where("found").drop("found"))}


def enrich_purchases_stream(spark: SparkSession, source: str, user_store: str, output: str,
                            checkpoint: str, glob: str | None = None, max_files: int | None = None,
                            trigger: str | None = "available_now") -> StreamingQuery:
    """Enrich arriving purchases against the user table store, which another
    job keeps changing. Every micro-batch looks its buyers up in the store as it
    stands, joins once with left semantics and writes both outputs. It notes
    which batch of the store it read, so that a batch that runs again after
    users have changed gives the same rows."""
    return keep_tables(_source(spark, source, glob, max_files), output, checkpoint, _enrichment_tables(user_store), trigger)


def enriched_purchases(spark: SparkSession, output: str) -> DataFrame:
    """Everything the enrichment stream wrote: ``output, partition, offset, key, value``."""
    tables = _enrichment_tables("")
    inner, left = (read_kept(spark, output, name, tables[name]).select(
        F.lit(name).alias("output"), "partition", "offset", "key", "value") for name in (INNER, LEFT))
    return inner.unionByName(left)
