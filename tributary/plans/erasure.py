"""Erasing deleted users from every topic that holds something about them.

A tombstone deletes a user from the user table, but the log still has their
old profiles, and other topics their transactions, purchases and votes. Here
each topic is written anew without those records. Keys are compared exactly.
A user who was deleted and came back is no deleted user and loses nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.joins import broadcast_if_small
from tributary.operators.tables import latest_by_key
from tributary.plans.bank import BANK_TRANSACTIONS
from tributary.plans.colours import COLOUR_VOTES, parse_votes
from tributary.plans.enrichment import USER_PURCHASES
from tributary.plans.users import DELETED_USERS_SQL, USER_PROFILES
from tributary.session import materialize, tables_dir
from tributary.sources.records import distinct_long_records, read_records, table_path, write_records


def erased_users(profiles: DataFrame) -> DataFrame:
    """Deleted users with the place of the tombstone that deleted them: ``user, last_partition, last_offset``.

    The list is written once, and sent to every task only if its measured size is small."""
    newest = latest_by_key(profiles, keep_tombstones=True).where(F.col("value").isNull())
    erased = materialize(newest.select(F.col("key").alias("user"), F.col("partition").alias("last_partition"),
                                       F.col("offset").alias("last_offset")))
    return broadcast_if_small(erased, ["user"])


def without_users(records: DataFrame, erased: DataFrame, owner: str = "key") -> DataFrame:
    """The records whose ``owner`` isn't erased. Those without an owner stay."""
    return records.join(erased, F.col(owner) == F.col("user"), "left_anti")


def profiles_without_users(profiles: DataFrame, erased: DataFrame) -> DataFrame:
    """The profile log without erased users, but for the last tombstone of each:
    without it, a later run or a late record would know nothing of the deletion."""
    is_last = (F.col("partition") == F.col("last_partition")) & (F.col("offset") == F.col("last_offset"))
    return profiles.join(erased, (F.col("key") == F.col("user")) & ~is_last, "left_anti")


def votes_without_users(votes: DataFrame, erased: DataFrame) -> DataFrame:
    """The votes that name no erased user. Votes for unknown colours name their user too."""
    named = parse_votes(votes).withColumnRenamed("user", "voter")
    return without_users(named, erased, "voter").select(*votes.columns)


def erase_deleted_users(spark: SparkSession, folder: str, target: str) -> dict[str, str]:
    """Write the four user topics in ``folder`` to new tables in ``target``, without the records of deleted users.

    Returns each topic's new path. Redelivered copies are dropped. ``folder``
    isn't changed; delete its tables once the new ones are in use. A run over
    the result removes nothing more.
    """
    profiles = read_records(spark, folder, USER_PROFILES)
    erased = erased_users(profiles)
    remaining = {
        USER_PROFILES: profiles_without_users(profiles, erased),
        BANK_TRANSACTIONS: without_users(read_records(spark, folder, BANK_TRANSACTIONS), erased),
        USER_PURCHASES: without_users(read_records(spark, folder, USER_PURCHASES), erased),
        COLOUR_VOTES: votes_without_users(read_records(spark, folder, COLOUR_VOTES), erased),
    }
    for topic, records in remaining.items():
        write_records(distinct_long_records(records), table_path(target, topic), mode="error")
    return {topic: table_path(target, topic) for topic in remaining}


def erase_deleted_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`erase_deleted_users` over ``folder`` into new tables, and return all that they hold, with its ``topic``."""
    target = f"{tables_dir(spark)}/{uuid.uuid4().hex}"
    topics = [read_records(spark, target, topic).withColumn("topic", F.lit(topic))
              for topic in erase_deleted_users(spark, folder, target)]
    return reduce(DataFrame.unionByName, topics).select("topic", "partition", "offset", "key", "value", "timestamp")


ERASE_DELETED_USERS_SQL = f"""
WITH gone AS (SELECT key FROM ({DELETED_USERS_SQL})),
last AS (
  SELECT partition, "offset" FROM user_profiles WHERE key IN (FROM gone)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
),
records AS (
  SELECT 'user_profiles' AS topic, *, key AS owner FROM user_profiles WHERE (partition, "offset") NOT IN (FROM last)
  UNION ALL BY NAME SELECT 'user_profiles' AS topic, *, NULL AS owner FROM user_profiles WHERE (partition, "offset") IN (FROM last)
  UNION ALL BY NAME SELECT 'bank_transactions' AS topic, *, key AS owner FROM bank_transactions
  UNION ALL BY NAME SELECT 'user_purchases' AS topic, *, key AS owner FROM user_purchases
  UNION ALL BY NAME SELECT 'colour_votes' AS topic, *,
    CASE WHEN contains(value, ',') AND rtrim(value, ',') <> '' THEN string_split(value, ',')[1] END AS owner FROM colour_votes
)
SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM records
WHERE owner IS NULL OR owner NOT IN (FROM gone)
"""
