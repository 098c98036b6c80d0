"""Users over all topics: one row for each, and the misspelt keys among them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.bank import BANK_BALANCE_SQL, BANK_TRANSACTIONS, valid_transactions
from tributary.plans.colours import COLOUR_VOTES, USER_COLOUR_TABLE_SQL, parse_votes
from tributary.plans.enrichment import PURCHASES_PER_USER_SQL, USER_PURCHASES, purchases
from tributary.plans.users import USER_PROFILES, USER_TABLE_SNAPSHOT_SQL
from tributary.session import materialize
from tributary.sources.records import LOG_ORDER, read_records


def gather_users(profiles: DataFrame, transactions: DataFrame, purchase_records: DataFrame, votes: DataFrame) -> DataFrame:
    """``key, known, user_info, transactions, balance, purchases, last_purchase, colour`` for every key of any topic.

    A key is ``known`` if the profiles name it, even if only to delete it. What a topic doesn't know about a user is null, never 0. The topics are
    stacked, each filling its own columns, and folded by one aggregate that
    combines rows before they are shuffled. So no joins are needed, and a busy
    user reaches the final step as one row from each task. Only transactions
    and purchases are shuffled once more before, to drop redelivered copies.
    """
    def newest(value: str):
        return F.struct(*LOG_ORDER, F.col(value).alias("v"))

    kept_votes = parse_votes(votes.select(*LOG_ORDER, "value")).where(F.col("colour").isNotNull())
    topics = [
        profiles.where(F.col("key").isNotNull()).select("key", newest("value").alias("profile")),
        valid_transactions(transactions).select("key", "amount"),
        purchases(purchase_records, keep=["timestamp"]).select("key", F.lit(1).alias("purchase"), F.col("timestamp").alias("bought")),
        kept_votes.select(F.col("user").alias("key"), newest("colour").alias("vote")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), topics)
    return rows.groupBy("key").agg(
        F.max("profile").isNotNull().alias("known"), F.max("profile").getField("v").alias("user_info"),
        F.nullif(F.count("amount"), F.lit(0)).alias("transactions"), F.sum("amount").alias("balance"),
        F.nullif(F.count("purchase"), F.lit(0)).alias("purchases"), F.max("bought").alias("last_purchase"),
        F.max("vote").getField("v").alias("colour"))


def user_overview(profiles: DataFrame, transactions: DataFrame, purchase_records: DataFrame, votes: DataFrame) -> DataFrame:
    """``key, user_info, transactions, balance, purchases, last_purchase, colour`` for every user of any topic."""
    users = gather_users(profiles, transactions, purchase_records, votes).drop("known")
    # A deleted user that no other topic knows has nothing left.
    return users.where(F.coalesce("user_info", "colour").isNotNull() | F.coalesce("transactions", "purchases").isNotNull())


def misspelt_users(profiles: DataFrame, transactions: DataFrame, purchase_records: DataFrame, votes: DataFrame) -> DataFrame:
    """Money, purchases and votes booked under a misspelt key: ``key, user, transactions, balance, purchases, colour``.

    Keys are alike if they differ only in upper and lower case and in spaces
    around them. A key is misspelt if no profile record ever had it and just
    one present user's key is alike: that ``user`` is whom it belongs to. Keys
    like those of several users are left for people to decide.
    """
    # Long profiles aren't needed, only whether there is one.
    profiles = profiles.withColumn("value", F.when(F.col("value").isNotNull(), ""))
    users = materialize(gather_users(profiles, transactions, purchase_records, votes)
                        .withColumn("form", F.trim(F.lower("key"))))
    present = users.where(F.col("user_info").isNotNull()).groupBy("form").agg(
        F.count(F.lit(1)).alias("users"), F.min("key").alias("user")).where("users = 1")
    return users.where(~F.col("known")).join(present, "form").select(
        "key", "user", "transactions", "balance", "purchases", "colour")


# Jobs over a folder of tables -------------------------------------------------

def _topics(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_records(spark, folder, topic) for topic in (USER_PROFILES, BANK_TRANSACTIONS, USER_PURCHASES, COLOUR_VOTES)]


def user_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`user_overview` over the tables in ``folder``."""
    return user_overview(*_topics(spark, folder))


def misspelt_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`misspelt_users` over the tables in ``folder``."""
    return misspelt_users(*_topics(spark, folder))


# The same results in SQL over tables registered under their names ------------


USER_OVERVIEW_SQL = f"""
SELECT coalesce(u.key, b.key, p.key, c.user) AS key, u.value AS user_info, b.count AS transactions, b.balance,
       p.purchases, p.last_timestamp AS last_purchase, c.colour
FROM ({USER_TABLE_SNAPSHOT_SQL}) u
FULL JOIN ({BANK_BALANCE_SQL}) b ON b.key = u.key
FULL JOIN ({PURCHASES_PER_USER_SQL}) p ON p.key = coalesce(u.key, b.key)
FULL JOIN ({USER_COLOUR_TABLE_SQL}) c ON c.user = coalesce(u.key, b.key, p.key)
"""

MISSPELT_USERS_SQL = f"""
WITH present AS (
  SELECT trim(lower(key), ' ') AS form, min(key) AS user FROM ({USER_TABLE_SNAPSHOT_SQL}) GROUP BY 1 HAVING count(*) = 1
)
SELECT o.key, p.user, o.transactions, o.balance, o.purchases, o.colour
FROM ({USER_OVERVIEW_SQL}) o JOIN present p ON p.form = trim(lower(o.key), ' ')
WHERE o.key NOT IN (SELECT key FROM user_profiles WHERE key IS NOT NULL)
"""
