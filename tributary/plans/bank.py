"""Account balances from a log of JSON transactions.

A transaction record is keyed by account; its value is JSON such as
``{"name":"Ann Lee","amount":40,"time":"2026-02-01T14:31:13.786Z"}``. A record
is *valid* when the value is a JSON object with members ``amount`` and
``time`` and ``time`` is text holding a UTC instant ending in ``Z``. The
amount is read leniently (see :func:`~tributary.functions.codec.coerce_int`).
Per account the balance keeps the number of valid transactions, their summed
amount (64-bit, never wrapping) and the newest transaction time, truncated to
milliseconds and never before the epoch. Late transactions still count but
never move the time back. Redelivered copies (same partition and offset)
count once; producer retries at other offsets count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.functions.codec import (coerce_int, epoch, instant_text, parse_utc_instant,
                                       truncate_to_millis, utc_date)
from tributary.functions.json import json_member, json_text_member, parse_json_object
from tributary.operators.records import evaluate_once
from tributary.operators.scan import DEFAULT_ROWS_PER_SLICE, Running, running
from tributary.operators.sketches import approx_quantiles
from tributary.session import materialize
from tributary.sources.kept import Batch, Table, apply_batch, read_kept
from tributary.sources.records import LOG_ORDER, distinct_records, read_records, read_table, spread

BANK_TRANSACTIONS = "bank_transactions"

BALANCE_COLUMNS = ["key", "count", "balance", "time"]

# Reject reasons, in the order the checks run.
NULL_VALUE = "null value"
BAD_JSON = "bad JSON"
MISSING_AMOUNT = "missing amount"
MISSING_TIME = "missing time"
BAD_TIME = "bad time"


def decode_transaction_values(records: DataFrame) -> DataFrame:
    """Add ``name, amount, time, valid, reason`` decoded from ``value``.

    ``amount`` and ``time`` are null for invalid records; ``time`` is
    truncated to milliseconds but not clamped. ``reason`` names the first
    failing check: null value, bad JSON (unparseable, empty or not an
    object), missing amount, missing time, bad time.
    """
    parsed = records.withColumn("__obj", parse_json_object(F.col("value")))
    obj = F.col("__obj")
    amount_member = json_member(obj, "amount")
    time_member = json_member(obj, "time")
    # No other JSON value than text reads as an instant.
    instant = parse_utc_instant(F.try_variant_get(time_member, "$", "string"))
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(obj.isNull(), F.lit(BAD_JSON))
              .when(amount_member.isNull(), F.lit(MISSING_AMOUNT))
              .when(time_member.isNull(), F.lit(MISSING_TIME))
              .when(instant.isNull(), F.lit(BAD_TIME)))
    decoded = parsed.select(
        *records.columns,
        json_text_member(obj, "name").alias("name"),
        coerce_int(amount_member).alias("__amount"),
        truncate_to_millis(instant).alias("__time"),
        reason.alias("reason"))
    valid = F.col("reason").isNull()
    return decoded.select(
        *records.columns, "name",
        F.when(valid, F.col("__amount")).alias("amount"),
        F.when(valid, F.col("__time")).alias("time"),
        valid.alias("valid"), "reason")


def decode_transactions(records: DataFrame) -> DataFrame:
    """One row per distinct record, null keys included: ``partition, offset,
    key, timestamp, name, amount, time, valid, reason``."""
    decoded = decode_transaction_values(spread(records.select("partition", "offset", "key", "timestamp", "value")))
    return distinct_records(decoded.drop("value")).select(
        "partition", "offset", "key", "timestamp", "name", "amount", "time", "valid", "reason")


def transaction_rejects(records: DataFrame) -> DataFrame:
    """Records the balance cannot use: ``partition, offset, key, value,
    timestamp, reason``. A null key alone is not a reject."""
    decoded = decode_transaction_values(spread(records.select("partition", "offset", "key", "value", "timestamp")))
    checked = evaluate_once(decoded.select("partition", "offset", "key", "value", "timestamp", "reason", "valid"))
    return distinct_records(checked.where(~F.col("valid")).drop("valid"))


def valid_transactions(records: DataFrame, keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Distinct valid records with a key: ``partition, offset, key, amount,
    time`` (plus ``keep``). With ``dedupe`` off, redelivered copies stay. Decoding happens before the de-duplication
    shuffle, so only these narrow columns cross the network."""
    keep = keep or []
    decoded = decode_transaction_values(
        spread(records.where(F.col("key").isNotNull()).select("partition", "offset", "key", *keep, "value")))
    narrow = evaluate_once(decoded.select("partition", "offset", "key", *keep, "amount", "time", "valid"))
    valid = narrow.where(F.col("valid")).drop("valid")
    return distinct_records(valid) if dedupe else valid


def fold_balances(transactions: DataFrame) -> DataFrame:
    """``key, count, balance, time`` from decoded transactions. ``time`` is
    the newest transaction time, never before the epoch. The aggregation is
    combined on the map side, so a hot account reaches the final reducer as
    one partial row per task."""
    folded = transactions.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("bigint").alias("balance"),
        F.max("time").alias("time"))
    return folded.select("key", "count", "balance", F.greatest(F.col("time"), epoch()).alias("time"))


def bank_balance(records: DataFrame) -> DataFrame:
    """Per account: ``key, count, balance, time``."""
    return fold_balances(valid_transactions(records))


def encode_balance_value(count, balance, time) -> F.Column:
    """JSON text ``{"count":..,"balance":..,"time":".."}`` of one balance."""
    return F.to_json(F.struct(count.cast("bigint").alias("count"), balance.cast("bigint").alias("balance"),
                              instant_text(time).alias("time")))


def encode_balances(balances: DataFrame) -> DataFrame:
    """Output records of balances: ``key`` and the JSON ``value``."""
    return balances.select("key", encode_balance_value(F.col("count"), F.col("balance"), F.col("time")).alias("value"))


def balance_as_of(records: DataFrame, as_of) -> DataFrame:
    """Balances over the records logged at or before ``as_of`` (log time)."""
    return bank_balance(records.where(F.col("timestamp") <= F.lit(as_of).cast("timestamp")))


def bank_balance_changelog(records: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                           keep_timestamp: bool = False, opening: DataFrame | None = None) -> DataFrame:
    """The account's state after every valid transaction, in log order:
    ``partition, offset, key, count, balance, time`` (and the record's
    ``timestamp`` with ``keep_timestamp``). Accounts continue from the
    balances in ``opening``, if given."""
    tx = valid_transactions(records, keep=["timestamp"], dedupe=False)
    if opening is not None:
        opening = opening.withColumnRenamed("time", "max_time")
    out = running(tx, ["key"], ["timestamp", "partition", "offset"], {
        "count": Running("sum", F.lit(1)),
        "balance": Running("sum", F.col("amount")),
        "max_time": Running("max", F.col("time")),
    }, rows_per_slice=rows_per_slice, opening=opening, distinct=True)
    return out.select("partition", "offset", "key", F.col("count").cast("bigint"),
                      F.col("balance").cast("bigint"), F.greatest(F.col("max_time"), epoch()).alias("time"),
                      *(["timestamp"] if keep_timestamp else []))


def account_statements(records: DataFrame) -> DataFrame:
    """Daily statements: ``key, day, transactions, opening, paid_in, paid_out, closing``.

    A transaction is booked on the UTC day of its log time. Days without any
    give no row. Only daily sums are ordered, one row per account and day, so
    a busy account's records are never sorted.
    """
    amount = F.col("amount")
    daily = valid_transactions(records, keep=["timestamp"]).groupBy("key", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.greatest(amount, F.lit(0))).alias("paid_in"),
        F.sum(F.least(amount, F.lit(0))).alias("paid_out"))
    closing = F.sum(F.col("paid_in") + F.col("paid_out")).over(Window.partitionBy("key").orderBy("day"))
    return daily.withColumn("closing", closing).select(
        "key", "day", "transactions", (F.col("closing") - F.col("paid_in") - F.col("paid_out")).alias("opening"),
        "paid_in", "paid_out", "closing")


def overdraft_periods(records: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Every time an account was below zero: ``partition, offset, key, started_at, ended_at, transactions, lowest_balance``.

    A period is named by the record that began it. ``ended_at`` is the log
    time of the record that brought the account back to zero or above, null
    while none has; that record isn't among the period's ``transactions``.

    A record's amount tells the balance before it, so both ends of a period
    show without looking at neighbouring records. Only records in or at the
    end of a period are scanned again, to number the periods.
    """
    tx = valid_transactions(records, keep=["timestamp"], dedupe=False).drop("time")
    states = running(tx, ["key"], LOG_ORDER, {"balance": Running("sum", F.col("amount"))},
                     rows_per_slice=rows_per_slice, distinct=True).withColumn("before", F.expr("balance - amount"))
    begins = F.when(F.col("before") >= 0, 1).otherwise(0)
    below = running(states.where("balance < 0 or before < 0"), ["key"], LOG_ORDER, {"period": Running("sum", begins)},
                    rows_per_slice=rows_per_slice)
    periods = below.groupBy("key", "period").agg(
        F.min(F.struct(*LOG_ORDER)).alias("first"), F.max(F.expr("case when balance >= 0 then timestamp end")).alias("ended_at"),
        F.count_if(F.col("balance") < 0).alias("transactions"), F.min("balance").alias("lowest_balance"))
    return periods.select("first.partition", "first.offset", "key", F.col("first.timestamp").alias("started_at"), "ended_at",
                          "transactions", "lowest_balance")


def late_transactions(records: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Valid transactions older than the newest time already seen for their
    account: ``partition, offset, key, time, max_time_before, lag_ms``."""
    tx = valid_transactions(records, keep=["timestamp"], dedupe=False)
    out = running(tx, ["key"], ["timestamp", "partition", "offset"],
                  {"max_time_before": Running("max", F.col("time"))}, rows_per_slice=rows_per_slice,
                  inclusive=False, distinct=True)
    late = out.where(F.col("time") < F.col("max_time_before"))
    return late.select("partition", "offset", "key", "time", "max_time_before",
                       (F.unix_millis("max_time_before") - F.unix_millis("time")).alias("lag_ms"))


def repeated_transactions(records: DataFrame) -> DataFrame:
    """Key and value sent more than once at different offsets: ``key, value,
    copies, first_timestamp, last_timestamp``. Values are compared exactly.

    Records are first grouped on (key, SHA-256 of value), which moves only
    narrow rows; the text of the few repeated groups is then fetched and
    grouped exactly, so equal digests of different texts cannot merge.
    """
    base = records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", "key", "value", "timestamp", F.sha2(F.col("value"), 256).alias("__digest"))
    ids = distinct_records(base.select("partition", "offset", "key", "__digest"))
    repeated_digests = (ids.groupBy("key", "__digest").agg(F.count(F.lit(1)).alias("__n"))
                           .where(F.col("__n") >= 2).select("key", "__digest"))
    candidates = distinct_records(base.join(repeated_digests, ["key", "__digest"], "left_semi")
                                      .select("partition", "offset", "key", "value", "timestamp"))
    grouped = candidates.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return grouped.where(F.col("copies") >= 2)


def top_balances(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest balance: ``rank, key, balance,
    count`` (ties by count, then key). Each task keeps its own top ``k``."""
    order = [F.col("balance").desc(), F.col("count").desc(), F.col("key").asc()]
    top = bank_balance(records).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key", "balance", "count")


BALANCE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_balance_quantiles(records: DataFrame, qs: list[float] | None = None) -> DataFrame:
    """Approximate quantiles of the per-account balances: ``q, balance``."""
    return approx_quantiles(bank_balance(records), "balance", qs or BALANCE_QUANTILES,
                            accuracy=10_000, q_col="q", value_col="balance")


def overdrawn_accounts(records: DataFrame) -> DataFrame:
    """Balances below zero."""
    return bank_balance(records).where(F.col("balance") < 0)


def enrich_balances(records: DataFrame, users: DataFrame) -> DataFrame:
    """Every balance with the account holder's current profile value (or
    null): ``key, count, balance, time, user_info``. ``users`` is the
    current user table (``key, value``)."""
    profiles = users.select(F.col("key").alias("__ukey"), F.col("value").alias("user_info"))
    balances = bank_balance(records)
    joined = balances.join(profiles, balances["key"] == profiles["__ukey"], "left")
    return joined.select("key", "count", "balance", "time", "user_info")


def event_balances(events: DataFrame) -> DataFrame:
    """Balances over the shared events table: each row with a user, a time
    and props holding member ``k`` is a transaction of ``k`` for the user.
    Every row counts; ``ts`` (no zone) is read as UTC."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    tx = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
                .select(F.col("user_id").cast("string").alias("key"), micros.alias("__us"),
                        F.col("props"))
                .withColumn("__obj", parse_json_object(F.col("props")))
                .where(json_member(F.col("__obj"), "k").isNotNull())
                .select("key", coerce_int(json_member(F.col("__obj"), "k")).alias("amount"),
                        truncate_to_millis(F.timestamp_micros("__us")).alias("time")))
    return fold_balances(tx)


# Incremental upsert ------------------------------------------------------------

def _changed_balances(batch: Batch) -> DataFrame:
    """Balances with a batch's transactions added: counts and amounts add, the time takes the later value."""
    new = materialize(fold_balances(valid_transactions(batch.fresh)))
    return batch.before("balances", new).unionByName(new).groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("balance").alias("balance"), F.max("time").alias("time"))


BALANCE_TABLES = {
    "balances": Table("key string, count bigint, balance bigint, time timestamp", "key", _changed_balances),
    # Every changed balance as an output record.
    "records": Table("key string, value string", None, lambda batch: encode_balances(batch.written("balances"))),
}


def read_balance_table(spark: SparkSession, table: str) -> DataFrame:
    """The current balances of a table kept by :func:`merge_balances` or a stream (empty before any batch)."""
    return read_kept(spark, table, "balances", BALANCE_TABLES["balances"])


def balance_records(spark: SparkSession, table: str) -> DataFrame:
    """Every output record written so far: one for each balance that a batch changed."""
    return read_kept(spark, table, "records", BALANCE_TABLES["records"])


def merge_balances(spark: SparkSession, table: str, new_records: DataFrame, compact_every: int | None = 20) -> DataFrame:
    """Upsert newly arrived transaction records into the balance table at ``table``.

    Only the accounts with new records are looked up and written. The table
    keeps the ranges of offsets merged so far. Records in those are skipped,
    so a rerun on the same input changes nothing, while a record that lands
    late, below others already merged, still counts.
    """
    apply_batch(new_records, table, BALANCE_TABLES, compact_every=compact_every)
    return read_balance_table(spark, table)


# Jobs over a folder of tables -------------------------------------------------

def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, folder, BANK_TRANSACTIONS)


def bank_balance_job(spark, folder):
    """Write the result of :func:`bank_balance` over the tables in ``folder``."""
    return materialize(bank_balance(_tx(spark, folder)))


def decode_transactions_job(spark, folder):
    """Write the result of :func:`decode_transactions` over the tables in ``folder``."""
    return materialize(decode_transactions(_tx(spark, folder)))


def transaction_rejects_job(spark, folder):
    """Write the result of :func:`transaction_rejects` over the tables in ``folder``."""
    return materialize(transaction_rejects(_tx(spark, folder)))


def encode_balances_job(spark, folder):
    """Write the result of :func:`encode_balances` over the tables in ``folder``."""
    return materialize(encode_balances(bank_balance(_tx(spark, folder))))


# Audit instant used when no other is given: midway through the two logged weeks.
DEFAULT_AS_OF = "2026-02-08T00:00:00Z"


def balance_as_of_job(spark, folder, as_of: str = DEFAULT_AS_OF):
    """Run :func:`balance_as_of` over the tables in ``folder``."""
    return balance_as_of(_tx(spark, folder), as_of)


def bank_balance_changelog_job(spark, folder):
    """Run :func:`bank_balance_changelog` over the tables in ``folder``."""
    return bank_balance_changelog(_tx(spark, folder))


def account_statements_job(spark, folder):
    """Run :func:`account_statements` over the tables in ``folder``."""
    return account_statements(_tx(spark, folder))


def overdraft_periods_job(spark, folder):
    """Run :func:`overdraft_periods` over the tables in ``folder``."""
    return overdraft_periods(_tx(spark, folder))


def late_transactions_job(spark, folder):
    """Run :func:`late_transactions` over the tables in ``folder``."""
    return late_transactions(_tx(spark, folder))


def repeated_transactions_job(spark, folder):
    """Run :func:`repeated_transactions` over the tables in ``folder``."""
    return repeated_transactions(_tx(spark, folder))


def top_balances_job(spark, folder):
    """Run :func:`top_balances` over the tables in ``folder``."""
    return top_balances(_tx(spark, folder))


def approx_balance_quantiles_job(spark, folder):
    """Run :func:`approx_balance_quantiles` over the tables in ``folder``."""
    return approx_balance_quantiles(_tx(spark, folder))


def overdrawn_accounts_job(spark, folder):
    """Run :func:`overdrawn_accounts` over the tables in ``folder``."""
    return overdrawn_accounts(_tx(spark, folder))


def enrich_balances_job(spark, folder):
    """Run :func:`enrich_balances` over the tables in ``folder``."""
    from tributary.plans.users import user_table_snapshot
    users = user_table_snapshot(read_records(spark, folder, "user_profiles"))
    return enrich_balances(_tx(spark, folder), users)


def event_balances_job(spark, folder):
    """Run :func:`event_balances` over the tables in ``folder``."""
    return event_balances(read_table(spark, folder, "events"))


# The same results in SQL over tables registered under their names ------------

# Decoded transactions: one row per distinct record with the lenient amount,
# the millisecond time and the first failing check.
DECODED_TRANSACTIONS_SQL = r"""
WITH recs AS (SELECT DISTINCT * FROM bank_transactions),
p AS (
  SELECT *,
         CASE WHEN value IS NULL THEN NULL
              WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM recs
),
m AS (
  SELECT *,
         CASE WHEN j IS NOT NULL THEN json_type(j, '$.amount') END AS amt_type,
         CASE WHEN j IS NOT NULL THEN json_type(j, '$.time') END AS tt,
         CASE WHEN j IS NOT NULL AND json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN j IS NOT NULL AND json_type(j, '$.time') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.time'),
                                         '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
              THEN try_cast(json_extract_string(j, '$.time') AS TIMESTAMPTZ) END AS t
  FROM p
),
d AS (
  SELECT partition, "offset", key, value, "timestamp", name,
         CASE WHEN value IS NULL THEN 'null value'
              WHEN j IS NULL THEN 'bad JSON'
              WHEN amt_type IS NULL THEN 'missing amount'
              WHEN tt IS NULL THEN 'missing time'
              WHEN t IS NULL THEN 'bad time' END AS reason,
         CASE WHEN amt_type IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.amount') AS BIGINT)
              WHEN amt_type = 'DOUBLE' THEN try_cast(trunc(json_extract(j, '$.amount')::DOUBLE) AS BIGINT)
              WHEN amt_type = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.amount')::BOOLEAN THEN 1 ELSE 0 END
              WHEN amt_type = 'VARCHAR' THEN coalesce(
                   CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.amount')), '[+-]?[0-9]+')
                        THEN try_cast(trim(json_extract_string(j, '$.amount')) AS BIGINT)
                        ELSE try_cast(trunc(try_cast(json_extract_string(j, '$.amount') AS DOUBLE)) AS BIGINT) END, 0)
              ELSE 0 END AS amount0,
         date_trunc('millisecond', t) AS time0
  FROM m
)
SELECT partition, "offset", key, value, "timestamp", name,
       CASE WHEN reason IS NULL THEN amount0 END AS amount,
       CASE WHEN reason IS NULL THEN time0 END AS time,
       reason IS NULL AS valid, reason
FROM d
"""

DECODE_TRANSACTIONS_SQL = f"""
SELECT partition, "offset", key, "timestamp", name, amount, time, valid, reason
FROM ({DECODED_TRANSACTIONS_SQL})
"""

TRANSACTION_REJECTS_SQL = f"""
SELECT partition, "offset", key, value, "timestamp", reason
FROM ({DECODED_TRANSACTIONS_SQL}) WHERE NOT valid
"""

BANK_BALANCE_SQL = f"""
SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM ({DECODED_TRANSACTIONS_SQL}) WHERE valid AND key IS NOT NULL GROUP BY key
"""

OVERDRAWN_ACCOUNTS_SQL = f"SELECT * FROM ({BANK_BALANCE_SQL}) WHERE balance < 0"

TOP_BALANCES_SQL = f"""
SELECT (row_number() OVER (ORDER BY balance DESC, count DESC, key ASC))::INTEGER AS rank, key, balance, count
FROM ({BANK_BALANCE_SQL}) ORDER BY balance DESC, count DESC, key ASC LIMIT 20
"""

BALANCE_AS_OF_SQL = BANK_BALANCE_SQL.replace(
    "WHERE valid AND key IS NOT NULL",
    "WHERE valid AND key IS NOT NULL AND \"timestamp\" <= TIMESTAMPTZ '2026-02-08 00:00:00+00'")

BANK_BALANCE_CHANGELOG_SQL = f"""
SELECT partition, "offset", key,
       count(*) OVER w::BIGINT AS count,
       sum(amount) OVER w::BIGINT AS balance,
       greatest(max(time) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM ({DECODED_TRANSACTIONS_SQL}) WHERE valid AND key IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY "timestamp", partition, "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH daily AS (
  SELECT key, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS transactions,
         coalesce(sum(amount) FILTER (amount > 0), 0) AS paid_in, coalesce(sum(amount) FILTER (amount < 0), 0) AS paid_out
  FROM ({DECODED_TRANSACTIONS_SQL}) WHERE valid AND key IS NOT NULL GROUP BY ALL
)
SELECT key, day, transactions, paid_in::BIGINT AS paid_in, paid_out::BIGINT AS paid_out,
       coalesce(sum(paid_in + paid_out) OVER (PARTITION BY key ORDER BY day
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS opening,
       (sum(paid_in + paid_out) OVER (PARTITION BY key ORDER BY day))::BIGINT AS closing
FROM daily
"""

OVERDRAFT_PERIODS_SQL = f"""
WITH states AS (
  SELECT *, sum(amount) OVER w AS balance
  FROM ({DECODED_TRANSACTIONS_SQL}) WHERE valid AND key IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY "timestamp", partition, "offset")
),
runs AS (
  SELECT *, count(*) FILTER (balance >= 0) OVER (PARTITION BY key ORDER BY "timestamp", partition, "offset") AS run,
         min("timestamp") FILTER (balance >= 0) OVER (PARTITION BY key ORDER BY "timestamp", partition, "offset"
                                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS back
  FROM states
)
SELECT arg_min(partition, ("timestamp", partition, "offset")) AS partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS "offset", key, min("timestamp") AS started_at,
       min(back) AS ended_at, count(*)::BIGINT AS transactions, min(balance)::BIGINT AS lowest_balance
FROM runs WHERE balance < 0 GROUP BY key, run
"""

BALANCE_CHANGELOG_WITH_TIMESTAMP_SQL = f"""
SELECT partition, "offset", key, "timestamp",
       count(*) OVER w::BIGINT AS count,
       sum(amount) OVER w::BIGINT AS balance,
       greatest(max(time) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM ({DECODED_TRANSACTIONS_SQL}) WHERE valid AND key IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY "timestamp", partition, "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT partition, "offset", key, time,
         max(time) OVER (PARTITION BY key ORDER BY "timestamp", partition, "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_time_before
  FROM ({DECODED_TRANSACTIONS_SQL}) WHERE valid AND key IS NOT NULL
)
SELECT partition, "offset", key, time, max_time_before,
       (epoch_ms(max_time_before) - epoch_ms(time))::BIGINT AS lag_ms
FROM r WHERE time < max_time_before
"""

REPEATED_TRANSACTIONS_SQL = """
SELECT key, value, count(*)::BIGINT AS copies, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM (SELECT DISTINCT partition, "offset", key, value, "timestamp" FROM bank_transactions
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key, value HAVING count(*) >= 2
"""

ENCODE_BALANCES_SQL = f"""
SELECT key, '{{"count":' || count || ',"balance":' || balance || ',"time":"'
       || strftime(time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_ms(time) % 1000 = 0 THEN '' ELSE '.' || lpad((((epoch_ms(time) % 1000) + 1000) % 1000)::VARCHAR, 3, '0') END
       || 'Z"}}' AS value
FROM ({BANK_BALANCE_SQL})
"""

ENRICH_BALANCES_SQL = f"""
WITH u AS (
  SELECT key, value FROM (SELECT DISTINCT * FROM user_profiles WHERE key IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
     AND value IS NOT NULL
)
SELECT b.key, b.count, b.balance, b.time, u.value AS user_info
FROM ({BANK_BALANCE_SQL}) b LEFT JOIN u ON u.key = b.key
"""

EVENT_BALANCES_SQL = r"""
WITH e AS (
  SELECT user_id::VARCHAR AS key, ts, props::JSON AS j
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND props IS NOT NULL
    AND json_valid(props) AND json_type(props) = 'OBJECT' AND json_exists(props, '$.k')
),
a AS (
  SELECT key, ts,
         CASE WHEN json_type(j, '$.k') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.k') AS BIGINT)
              WHEN json_type(j, '$.k') = 'DOUBLE' THEN try_cast(trunc(json_extract(j, '$.k')::DOUBLE) AS BIGINT)
              WHEN json_type(j, '$.k') = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.k')::BOOLEAN THEN 1 ELSE 0 END
              WHEN json_type(j, '$.k') = 'VARCHAR' THEN coalesce(
                   CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.k')), '[+-]?[0-9]+')
                        THEN try_cast(trim(json_extract_string(j, '$.k')) AS BIGINT)
                        ELSE try_cast(trunc(try_cast(json_extract_string(j, '$.k') AS DOUBLE)) AS BIGINT) END, 0)
              ELSE 0 END AS amount
  FROM e
)
SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance,
       greatest(max(date_trunc('millisecond', ts)), TIMESTAMP '1970-01-01 00:00:00') AT TIME ZONE 'UTC' AS time
FROM a GROUP BY key
"""
