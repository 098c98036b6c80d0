"""The user table: a changelog of profiles where the newest record per key wins.

Records are distinct by (partition, offset) and ordered by log order
(timestamp, partition, offset). A null value is a tombstone that deletes
the user; an empty value is a present (empty) profile. Keys are exact text:
keys differing in case or spaces are different users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.json import json_text_member, parse_json_object
from tributary.operators.aggregates import count_current
from tributary.operators.tables import latest_by_key, table_as_of, table_history
from tributary.session import materialize
from tributary.sources.kept import Batch, Table, apply_batch, read_kept
from tributary.sources.records import LOG_ORDER, read_records

USER_PROFILES = "user_profiles"

SNAPSHOT_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def user_table_snapshot(changes: DataFrame) -> DataFrame:
    """One row per present user: ``key, value, partition, offset,
    timestamp`` of the newest record."""
    return latest_by_key(changes, order=LOG_ORDER).select(*SNAPSHOT_COLUMNS)


def user_table_as_of(changes: DataFrame, as_of) -> DataFrame:
    """The user table as it stood at ``as_of`` (log time)."""
    return table_as_of(changes, as_of, order=LOG_ORDER).select(*SNAPSHOT_COLUMNS)


def user_profile_history(changes: DataFrame) -> DataFrame:
    """Every profile each user had: ``key, value, valid_from, valid_to``, null while it is current."""
    return table_history(changes)


def profile_tier(value) -> F.Column:
    """The ``tier`` member of a JSON object profile when it is text, else null."""
    return json_text_member(parse_json_object(value), "tier")


def live_users_per_tier(changes: DataFrame) -> DataFrame:
    """``tier, users``: present users per tier of their current profile. Every
    tier ever written (and the null tier, for profiles without one) is
    listed, with 0 once no present user has it."""
    keyed = changes.where(F.col("key").isNotNull())
    current = user_table_snapshot(keyed).select(profile_tier(F.col("value")).alias("tier"))
    universe = keyed.where(F.col("value").isNotNull()).select(profile_tier(F.col("value")).alias("tier"))
    return count_current(current, "tier", universe, count="users")


def deleted_users(changes: DataFrame) -> DataFrame:
    """Users whose newest record is a tombstone: ``key, deleted_at,
    last_value`` (the newest non-null value before, or null)."""
    keyed = changes.where(F.col("key").isNotNull())
    order = F.struct(*[F.col(c) for c in LOG_ORDER])
    per_key = keyed.groupBy("key").agg(
        F.max(F.struct(order.alias("o"), F.col("value").alias("v"))).alias("newest"),
        F.max(F.when(F.col("value").isNotNull(), F.struct(order.alias("o"), F.col("value").alias("v"))))
         .alias("newest_value"))
    return per_key.where(F.col("newest.v").isNull()).select(
        "key", F.col("newest.o.timestamp").alias("deleted_at"), F.col("newest_value.v").alias("last_value"))


# Incremental upsert ------------------------------------------------------------

def _changed_users(batch: Batch) -> DataFrame:
    """Users whose newest record is in this batch; an older one that arrives late loses against the table."""
    new = batch.fresh.where("key is not null").select(*SNAPSHOT_COLUMNS)
    both = new.unionByName(batch.before("users", new))
    return latest_by_key(both, order=LOG_ORDER, keep_tombstones=True).select(*SNAPSHOT_COLUMNS)


# Deleted users stay as tombstones, so that a late, older record can't bring them back.
USER_TABLES = {
    "users": Table("key string, value string, partition int, offset bigint, timestamp timestamp", "key", _changed_users,
                   deleted="value"),
}


def read_user_table(spark: SparkSession, table: str) -> DataFrame:
    """The present users of a table kept by :func:`merge_user_table` (empty before any batch)."""
    return read_kept(spark, table, "users", USER_TABLES["users"])


def merge_user_table(spark: SparkSession, table: str, new_changes: DataFrame, compact_every: int | None = 20) -> DataFrame:
    """Merge newly arrived user changes into the user table at ``table``.

    Per key the newest new record wins if it is newer in log order than the
    row in the table: a value updates or inserts, a tombstone deletes. Only
    users with new records are looked up and written. A rerun on the same input
    changes nothing.
    """
    apply_batch(new_changes, table, USER_TABLES, compact_every=compact_every)
    return read_user_table(spark, table)


# Jobs over a folder of tables -------------------------------------------------

def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, folder, USER_PROFILES)


def user_table_snapshot_job(spark, folder):
    """Write the result of :func:`user_table_snapshot` over the tables in ``folder``."""
    return materialize(user_table_snapshot(_changes(spark, folder)))


# Instant used when no other is given: midway through the two logged weeks.
DEFAULT_AS_OF = "2026-02-08T00:00:00Z"


def user_table_as_of_job(spark, folder, as_of: str = DEFAULT_AS_OF):
    """Run :func:`user_table_as_of` over the tables in ``folder``."""
    return user_table_as_of(_changes(spark, folder), as_of)


def user_profile_history_job(spark, folder):
    """Run :func:`user_profile_history` over the tables in ``folder``."""
    return user_profile_history(_changes(spark, folder))


def live_users_per_tier_job(spark, folder):
    """Write the result of :func:`live_users_per_tier` over the tables in ``folder``."""
    return materialize(live_users_per_tier(_changes(spark, folder)))


def deleted_users_job(spark, folder):
    """Run :func:`deleted_users` over the tables in ``folder``."""
    return deleted_users(_changes(spark, folder))


# The same results in SQL over tables registered under their names ------------

USER_TABLE_SNAPSHOT_SQL = """
SELECT key, value, partition, "offset", "timestamp"
FROM (SELECT DISTINCT * FROM user_profiles WHERE key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
   AND value IS NOT NULL
"""

USER_TABLE_AS_OF_SQL = """
SELECT key, value, partition, "offset", "timestamp"
FROM (SELECT DISTINCT * FROM user_profiles
      WHERE key IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-02-08 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
   AND value IS NOT NULL
"""

USER_PROFILE_HISTORY_SQL = """
WITH seen AS (
  SELECT key, "timestamp", value FROM user_profiles WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, "timestamp" ORDER BY partition DESC, "offset" DESC) = 1
),
changes AS (
  SELECT * FROM seen
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY key ORDER BY "timestamp")
),
spans AS (
  SELECT key, value, "timestamp" AS valid_from,
         lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") AS valid_to
  FROM changes
)
SELECT * FROM spans WHERE value IS NOT NULL
"""

DELETED_USERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM user_profiles WHERE key IS NOT NULL),
newest AS (
  SELECT key, value, "timestamp" FROM r
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
),
last_value AS (
  SELECT key, value FROM r WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
)
SELECT n.key, n."timestamp" AS deleted_at, l.value AS last_value
FROM newest n LEFT JOIN last_value l ON l.key = n.key
WHERE n.value IS NULL
"""

LIVE_USERS_PER_TIER_SQL = f"""
WITH tiers AS (
  SELECT DISTINCT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                        AND json_type(value, '$.tier') = 'VARCHAR'
                       THEN json_extract_string(value, '$.tier') END AS tier
  FROM user_profiles WHERE key IS NOT NULL AND value IS NOT NULL
),
cur AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
               AND json_type(value, '$.tier') = 'VARCHAR'
              THEN json_extract_string(value, '$.tier') END AS tier
  FROM ({USER_TABLE_SNAPSHOT_SQL})
)
SELECT t.tier, (SELECT count(*) FROM cur WHERE cur.tier IS NOT DISTINCT FROM t.tier)::BIGINT AS users
FROM tiers t
"""
