"""Point lookups against the materialised tables.

A request names a store (``user-profiles``, ``account-balances`` or
``colour-counts``) and a key. Each store is read whole, as of all of its
input, and requests are answered with one left join per store, never one
query per key. Keys match exactly; a null key is never found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.tables import lookup
from tributary.plans.bank import bank_balance, encode_balance_value
from tributary.plans.colours import favourite_colour_counts
from tributary.plans.users import user_table_snapshot
from tributary.sources.records import read_records, read_table

USER_STORE = "user-profiles"
BALANCE_STORE = "account-balances"
COLOUR_STORE = "colour-counts"


def _requests(requests: DataFrame, store: str) -> DataFrame:
    return requests.where(F.col("store") == store).select("request_id", "key")


def asked_for(records: DataFrame, requests: DataFrame, store: str) -> DataFrame:
    """The log records whose key some request to ``store`` names, so that no others are decoded and folded."""
    return records.join(_requests(requests, store).select("key"), "key", "left_semi")


def lookup_user_info(requests: DataFrame, users: DataFrame) -> DataFrame:
    """``request_id, key, found, value`` for user-profile requests."""
    got = lookup(_requests(requests, USER_STORE), users.select(F.col("key").alias("__k"), F.col("value")),
                 F.col("key"), table_key="__k")
    return got.select("request_id", "key", "found", "value")


def lookup_balance(requests: DataFrame, balances: DataFrame) -> DataFrame:
    """``request_id, key, found, count, balance, time`` for balance requests."""
    got = lookup(_requests(requests, BALANCE_STORE),
                 balances.select(F.col("key").alias("__k"), "count", "balance", "time"),
                 F.col("key"), table_key="__k")
    return got.select("request_id", "key", "found", "count", "balance", "time")


def lookup_colour_count(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """``request_id, key, found, count`` for colour-count requests."""
    got = lookup(_requests(requests, COLOUR_STORE), counts.select(F.col("colour").alias("__k"), "count"),
                 F.col("key"), table_key="__k")
    return got.select("request_id", "key", "found", "count")


def serve_lookups(requests: DataFrame, users: DataFrame, balances: DataFrame, counts: DataFrame) -> DataFrame:
    """Every request in one pass: ``request_id, store, key, found, value``.

    The three stores are brought to one (store, key, value) shape and
    unioned, so all requests are answered by a single left join on
    (store, key); requests naming an unknown store find nothing."""
    stores = (users.select(F.lit(USER_STORE).alias("__store"), F.col("key").alias("__k"), F.col("value").alias("__v"))
              .unionByName(balances.select(F.lit(BALANCE_STORE).alias("__store"), F.col("key").alias("__k"),
                                           encode_balance_value(F.col("count"), F.col("balance"), F.col("time"))
                                           .alias("__v")))
              .unionByName(counts.select(F.lit(COLOUR_STORE).alias("__store"), F.col("colour").alias("__k"),
                                         F.col("count").cast("string").alias("__v")))
              .withColumn("__hit", F.lit(True)))
    joined = requests.join(stores, (requests["store"] == stores["__store"]) & (requests["key"] == stores["__k"]),
                           "left")
    found = F.coalesce(F.col("__hit"), F.lit(False))
    return joined.select("request_id", "store", "key", found.alias("found"),
                         F.when(found, F.col("__v")).alias("value"))


def lookups_as_requested(requests: DataFrame, user_changes: DataFrame, transactions: DataFrame,
                         votes: DataFrame) -> DataFrame:
    """Every request answered from its store *as it stood at* ``requested_at``:
    ``request_id, store, key, found, value``.

    Each store's history is a changelog keyed by (store, key): user records
    (a tombstone makes the key absent), the balance after every transaction
    (its JSON value) and the colour count after every change (as decimal
    text). Only users and accounts that some request names are followed; a
    colour's count needs all votes. One as-of scan over the requests and all
    three changelogs picks, per request, the newest entry logged at or before
    the request; an entry logged at the same instant counts as earlier.
    Unknown stores and null keys find nothing.
    """
    from tributary.operators.joins import enrich_as_of
    from tributary.plans.bank import bank_balance_changelog
    from tributary.plans.colours import favourite_colour_changelog
    from tributary.sources.records import distinct_records

    def entries(df: DataFrame, store: str, key, value, seq) -> DataFrame:
        return df.select(F.struct(F.lit(store).alias("store"), key.alias("key")).alias("__sk"),
                         "timestamp", F.lit(0).alias("__rank"), "partition", "offset", seq.cast("int").alias("seq"),
                         value.cast("string").alias("value"))

    users = distinct_records(asked_for(user_changes, requests, USER_STORE)
                             .select("key", "value", "timestamp", "partition", "offset"))
    balances = bank_balance_changelog(asked_for(transactions, requests, BALANCE_STORE), keep_timestamp=True)
    counts = favourite_colour_changelog(votes, keep_timestamp=True)
    history = (entries(users, USER_STORE, F.col("key"), F.col("value"), F.lit(0))
               .unionByName(entries(balances, BALANCE_STORE, F.col("key"),
                                    encode_balance_value(F.col("count"), F.col("balance"), F.col("time")), F.lit(0)))
               .unionByName(entries(counts, COLOUR_STORE, F.col("colour"), F.col("count"), F.col("seq"))))
    asks = requests.where(F.col("key").isNotNull()).select(
        "request_id", F.struct(F.col("store"), F.col("key")).alias("__sk"), F.col("requested_at").alias("timestamp"),
        F.lit(1).alias("__rank"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("int").alias("seq"))
    # Entries logged at the request's instant count as earlier: rank 0 before 1.
    order = ["timestamp", "__rank", "partition", "offset", "seq"]
    answered = enrich_as_of(asks, history, "__sk", order, value="value", event_rank=1, update_rank=0,
                            found="found")
    got = answered.select("request_id", "found", F.col("user_value").alias("__value"))
    joined = requests.join(got, "request_id", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    return joined.select("request_id", "store", "key", found.alias("found"), F.when(found, F.col("__value")).alias("value"))


# Jobs over a folder of tables -------------------------------------------------

def _req(spark, folder):
    return read_table(spark, folder, "key_lookups")


def _users(spark, folder):
    return user_table_snapshot(asked_for(read_records(spark, folder, "user_profiles"), _req(spark, folder), USER_STORE))


def _balances(spark, folder):
    return bank_balance(asked_for(read_records(spark, folder, "bank_transactions"), _req(spark, folder), BALANCE_STORE))


def lookup_user_info_job(spark, folder):
    """Run :func:`lookup_user_info` over the tables in ``folder``."""
    return lookup_user_info(_req(spark, folder), _users(spark, folder))


def lookup_balance_job(spark, folder):
    """Run :func:`lookup_balance` over the tables in ``folder``."""
    return lookup_balance(_req(spark, folder), _balances(spark, folder))


def lookup_colour_count_job(spark, folder):
    """Run :func:`lookup_colour_count` over the tables in ``folder``."""
    return lookup_colour_count(_req(spark, folder), favourite_colour_counts(read_records(spark, folder, "colour_votes")))


def lookups_as_requested_job(spark, folder):
    """Run :func:`lookups_as_requested` over the tables in ``folder``."""
    return lookups_as_requested(_req(spark, folder), read_records(spark, folder, "user_profiles"),
                                read_records(spark, folder, "bank_transactions"),
                                read_records(spark, folder, "colour_votes"))


def serve_lookups_job(spark, folder):
    """Run :func:`serve_lookups` over the tables in ``folder``."""
    return serve_lookups(_req(spark, folder), _users(spark, folder), _balances(spark, folder),
                         favourite_colour_counts(read_records(spark, folder, "colour_votes")))


# The same results in SQL over tables registered under their names ------------

def _store_lookup_sql(store: str, table_sql: str, cols: str) -> str:
    return f"""
SELECT r.request_id, r.key, t.key IS NOT NULL AS found, {cols}
FROM (SELECT * FROM key_lookups WHERE store = '{store}') r
LEFT JOIN ({table_sql}) t ON t.key = r.key
"""


def lookup_sql() -> dict[str, str]:
    """SQL of the lookup results, keyed by result name."""
    from tributary.plans.bank import BALANCE_CHANGELOG_WITH_TIMESTAMP_SQL, BANK_BALANCE_SQL, ENCODE_BALANCES_SQL
    from tributary.plans.colours import COLOUR_CHANGELOG_WITH_TIMESTAMP_SQL, FAVOURITE_COLOUR_COUNTS_SQL
    from tributary.plans.users import USER_TABLE_SNAPSHOT_SQL
    colour_table = f"SELECT colour AS key, count FROM ({FAVOURITE_COLOUR_COUNTS_SQL})"
    serve = f"""
WITH s AS (
  SELECT 'user-profiles' AS store, key, value FROM ({USER_TABLE_SNAPSHOT_SQL})
  UNION ALL SELECT 'account-balances', key, value FROM ({ENCODE_BALANCES_SQL})
  UNION ALL SELECT 'colour-counts', colour, count::VARCHAR FROM ({FAVOURITE_COLOUR_COUNTS_SQL})
)
SELECT r.request_id, r.store, r.key, s.key IS NOT NULL AS found, s.value
FROM key_lookups r LEFT JOIN s ON s.store = r.store AND s.key = r.key
"""
    as_requested = f"""
WITH u AS (SELECT DISTINCT key, value, "timestamp", partition, "offset" FROM user_profiles WHERE key IS NOT NULL),
b AS (
  SELECT key, "timestamp", partition, "offset",
         '{{"count":' || count || ',"balance":' || balance || ',"time":"'
         || strftime(time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_ms(time) % 1000 = 0 THEN '' ELSE '.' || lpad((((epoch_ms(time) % 1000) + 1000) % 1000)::VARCHAR, 3, '0') END
         || 'Z"}}' AS value
  FROM ({BALANCE_CHANGELOG_WITH_TIMESTAMP_SQL})
),
c AS ({COLOUR_CHANGELOG_WITH_TIMESTAMP_SQL}),
h AS (
  SELECT 'user-profiles' AS store, key, "timestamp", partition, "offset", 0 AS seq, value FROM u
  UNION ALL SELECT 'account-balances', key, "timestamp", partition, "offset", 0, value FROM b
  UNION ALL SELECT 'colour-counts', colour, "timestamp", partition, "offset", seq, count::VARCHAR FROM c
),
a AS (
  SELECT r.request_id, r.store, r.key,
         (SELECT struct_pack(v := h.value) FROM h
          WHERE h.store = r.store AND h.key = r.key AND h."timestamp" <= r.requested_at
          ORDER BY h."timestamp" DESC, h.partition DESC, h."offset" DESC, h.seq DESC LIMIT 1) AS hit
  FROM key_lookups r
)
SELECT request_id, store, key, coalesce(hit.v IS NOT NULL, false) AS found, hit.v AS value FROM a
"""
    return {
        "lookups_as_requested": as_requested,
        "lookup_user_info": _store_lookup_sql("user-profiles", USER_TABLE_SNAPSHOT_SQL, "t.value"),
        "lookup_balance": _store_lookup_sql("account-balances", BANK_BALANCE_SQL, "t.count, t.balance, t.time"),
        "lookup_colour_count": _store_lookup_sql("colour-counts", colour_table, "t.count"),
        "serve_lookups": serve,
    }
