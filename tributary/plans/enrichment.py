"""Purchase enrichment: each purchase joined with its user's profile.

Purchases are distinct user_purchases records (partition, offset) with a
non-null key and value; producer retries at other offsets are separate
purchases. The output value is exactly ``Purchase=<purchase>,UserInfo=<user>``,
with ``UserInfo=null`` for a left-join miss. Keys match exactly (case and
spaces matter).

Two readings of "the user's profile" are offered: the current user table
(every purchase sees the final table, loaded in full first), and the table
*as of* each purchase's log time, where a later change never revises a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.codec import utc_date
from tributary.operators.joins import dimension_table, enrich, enrich_as_of
from tributary.operators.scan import DEFAULT_ROWS_PER_SLICE
from tributary.plans.users import profile_tier
from tributary.session import materialize
from tributary.sources.records import distinct_records, read_records, read_table

USER_PURCHASES = "user_purchases"
USER_PROFILES = "user_profiles"

# Largest user table, in bytes of keys and values, that is copied to every
# task: None means the session's spark.sql.autoBroadcastJoinThreshold.
DEFAULT_BROADCAST_LIMIT = None


def purchases(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct purchase records with a key and a value."""
    cols = ["partition", "offset", "key", "value", *(keep or [])]
    return distinct_records(records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(*cols))


def joined_value(purchase: Column, user: Column) -> Column:
    """``Purchase=<purchase>,UserInfo=<user>``, the text ``null`` for a miss."""
    return F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo="), F.coalesce(user, F.lit("null")))


def load_user_table(user_changes: DataFrame, broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The current user table, loaded in full before any purchase is
    processed (see :func:`~tributary.operators.joins.dimension_table`): its
    lineage is cut, and it is broadcast only when its measured size is within
    ``broadcast_limit`` bytes."""
    return dimension_table(user_changes, broadcast_limit)


def enrich_with_table(purchase_rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """``partition, offset, key, value`` of purchases joined to a loaded user table."""
    joined = enrich(purchase_rows, table, F.col("key"), how=how)
    return joined.select("partition", "offset", "key",
                         joined_value(F.col("value"), F.col("user_value")).alias("value"))


def enrich_purchases(purchase_records: DataFrame, user_changes: DataFrame, how: str,
                     broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Purchases joined with the current user table (``how`` inner or left)."""
    table = load_user_table(user_changes, broadcast_limit)
    return enrich_with_table(purchases(purchase_records), table, how)


def purchase_enrichment(purchase_records: DataFrame, user_changes: DataFrame,
                        broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Both outputs from one read of the purchases: ``output, partition,
    offset, key, value`` with output ``inner-join-output`` or
    ``left-join-output``. The left join runs once; the inner rows are the
    left rows whose user was found."""
    table = load_user_table(user_changes, broadcast_limit)
    left = enrich(purchases(purchase_records), table, F.col("key"), how="left", found="found")
    rows = left.select("partition", "offset", "key",
                       joined_value(F.col("value"), F.col("user_value")).alias("value"), "found")
    tagged = rows.select(F.explode(F.when(F.col("found"), F.array(F.lit("inner-join-output"), F.lit("left-join-output")))
                                   .otherwise(F.array(F.lit("left-join-output")))).alias("output"),
                         "partition", "offset", "key", "value")
    return tagged


def write_enrichment_outputs(enriched: DataFrame, inner_path: str, left_path: str) -> None:
    """Write the two outputs of :func:`purchase_enrichment` as record folders.
    The enriched rows are computed once (persisted) and split by output."""
    enriched = enriched.persist()
    try:
        enriched.where(F.col("output") == "inner-join-output").drop("output").write.mode("overwrite").parquet(inner_path)
        enriched.where(F.col("output") == "left-join-output").drop("output").write.mode("overwrite").parquet(left_path)
    finally:
        enriched.unpersist()


def enrich_purchases_as_of(purchase_records: DataFrame, user_changes: DataFrame, how: str,
                           rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Purchases joined with the user record in force at each purchase's log
    time. A user record with an equal timestamp counts as earlier; among
    records at the same timestamp the highest (partition, offset) wins."""
    p = purchases(purchase_records, keep=["timestamp"]).select(
        "key", "timestamp", F.col("partition").alias("p_partition"), F.col("offset").alias("p_offset"),
        F.col("value").alias("purchase"))
    u = distinct_records(user_changes.where(F.col("key").isNotNull())
                         .select("key", "value", "timestamp", "partition", "offset"))
    updates = u.select("key", "timestamp", F.col("partition").alias("u_partition"),
                       F.col("offset").alias("u_offset"), "value")
    events = p.withColumn("u_partition", F.lit(None).cast("int")).withColumn("u_offset", F.lit(None).cast("bigint"))
    upd = updates.withColumn("p_partition", F.lit(None).cast("int")).withColumn("p_offset", F.lit(None).cast("bigint"))
    order = ["timestamp", "__rank", "u_partition", "u_offset"]
    events = events.withColumn("__rank", F.lit(1))
    upd = upd.withColumn("__rank", F.lit(0))
    got = enrich_as_of(events, upd, "key", order, value="value", rows_per_slice=rows_per_slice)
    if how == "inner":
        got = got.where(F.col("__found"))
    return got.select(F.col("p_partition").alias("partition"), F.col("p_offset").alias("offset"), "key",
                      joined_value(F.col("purchase"), F.col("user_value")).alias("value"))


# Decimal digits of a purchase's total: at most 12 before the point, 2 after it.
TOTAL_PATTERN = r"\A[0-9]{1,12}\.[0-9]{2}\z"


def purchase_total(purchase: Column) -> Column:
    """The ``total=`` part of a purchase such as ``order=7;qty=1;total=9.50``, null unless it is an amount."""
    text = F.regexp_extract(purchase, "(?:^|;)total=([^;]*)", 1)
    return F.when(text.rlike(TOTAL_PATTERN), text.cast("decimal(14,2)"))


def sales_per_tier(purchase_records: DataFrame, user_changes: DataFrame,
                   rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """``tier, purchases, revenue`` by the tier that each buyer had when buying (null for none).

    A purchase sent again, with equal key and value, counts once, at its first
    log time. Only keys, digests and totals are shuffled to find those, never
    the purchase texts; likewise, only tiers of the profiles.
    """
    totals = purchase_records.where(F.col("key").isNotNull()).select(
        "key", F.unhex(F.sha2("value", 256)).alias("digest"), purchase_total(F.col("value")).alias("total"), "timestamp")
    once = totals.where(F.col("total").isNotNull()).groupBy("key", "digest", "total").agg(F.min("timestamp").alias("timestamp"))
    tiers = user_changes.where(F.col("key").isNotNull()).select(
        "key", "timestamp", "partition", "offset", profile_tier(F.col("value")).alias("value"))
    # The latest record at the purchase's own instant still counts.
    events = once.withColumns({"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("bigint"), "late": F.lit(1)})
    order = ["timestamp", "late", "partition", "offset", "digest"]
    updates = tiers.withColumns({"late": F.lit(0), "digest": F.lit(None).cast("binary")})
    bought = enrich_as_of(events, updates, "key", order, rows_per_slice=rows_per_slice, out="tier")
    return bought.groupBy("tier").agg(F.count(F.lit(1)).alias("purchases"),
                                      F.sum("total").cast("decimal(38,2)").alias("revenue"))


def unmatched_purchases(purchase_records: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Purchases whose key has no present user: ``partition, offset, key,
    value, timestamp, deleted`` (true when the user's newest record is a
    tombstone, false when the key never had a record)."""
    from tributary.operators.tables import latest_by_key
    newest = latest_by_key(user_changes, keep_tombstones=True).select(
        F.col("key").alias("__ukey"), F.col("value").isNull().alias("deleted"))
    p = purchases(purchase_records, keep=["timestamp"])
    joined = p.join(newest, p["key"] == newest["__ukey"], "left")
    missing = joined.where(F.col("__ukey").isNull() | F.col("deleted"))
    return missing.select("partition", "offset", "key", "value", "timestamp",
                          F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"))


def purchases_per_user(purchase_records: DataFrame) -> DataFrame:
    """``key, purchases, first_timestamp, last_timestamp`` per purchase key."""
    p = purchases(purchase_records.select("partition", "offset", "key", "value", "timestamp"),
                  keep=["timestamp"]).select("key", "timestamp")
    return p.groupBy("key").agg(F.count(F.lit(1)).alias("purchases"),
                                F.min("timestamp").alias("first_timestamp"),
                                F.max("timestamp").alias("last_timestamp"))


def user_retention(user_changes: DataFrame, purchase_records: DataFrame) -> DataFrame:
    """``joined, days_after, users, buyers``: how many of a day's new users bought something so many days later.

    A user joins on the UTC day of their first profile; later changes, even a
    deletion and a new start, don't move it. ``users`` is everyone who joined
    that day. Days on which none of them bought give no row. Both logs shrink
    to one row for each user, or user and day, before they are shuffled.
    """
    named = F.col("key").isNotNull() & F.col("value").isNotNull()
    users = materialize(user_changes.where(named).groupBy("key").agg(F.min("timestamp").alias("first"))
                        .select("key", utc_date("first").alias("joined")))
    bought = purchase_records.where(named).select("key", utc_date("timestamp").alias("day")).distinct()
    buyers = bought.join(users, "key").where("day >= joined").groupBy(
        "joined", F.date_diff("day", "joined").alias("days_after")).agg(F.count(F.lit(1)).alias("buyers"))
    sizes = users.groupBy("joined").agg(F.count(F.lit(1)).alias("users"))
    return buyers.join(sizes, "joined").select("joined", "days_after", "users", "buyers")


def order_enrichment(orders: DataFrame, customers: DataFrame, how: str,
                     excluded_segment: str = "BUILDING") -> DataFrame:
    """Purchase enrichment over the shared orders and customer tables:
    ``o_orderkey, key, value``. Users are customers with a name and a segment
    other than ``excluded_segment``."""
    users = customers.where(F.col("c_name").isNotNull() & F.col("c_mktsegment").isNotNull()
                            & (F.col("c_mktsegment") != excluded_segment)).select(
        F.col("c_custkey").alias("__ckey"), F.col("c_name").alias("user_value"))
    o = orders.where(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey")
    joined = o.join(users, o["o_custkey"] == users["__ckey"], how)
    return joined.select("o_orderkey", F.col("o_custkey").cast("string").alias("key"),
                         joined_value(F.col("o_orderkey").cast("string"), F.col("user_value")).alias("value"))


def event_enrich_as_of(events: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """As-of enrichment inside the shared events table: every purchase event
    gets its user's info from the newest table update with a smaller
    event_id ('signup' sets props, null props or 'error' deletes). On equal
    event_ids a deletion wins, else the greatest props. ``event_id, info``."""
    rows = events.where(F.col("user_id").isNotNull())
    buys = rows.where(F.col("event_type") == "purchase").select(
        "user_id", "event_id", F.lit(0).alias("__kind"), F.lit(None).cast("int").alias("__deletes"),
        F.lit(None).cast("string").alias("__props"))
    info = F.when(F.col("event_type") == "signup", F.col("props"))
    # Among updates sharing an event_id the winner comes last in this order:
    # props ascending, then the deletions.
    updates = rows.where(F.col("event_type").isin("signup", "error")).select(
        "user_id", "event_id", F.lit(1).alias("__kind"), info.isNull().cast("int").alias("__deletes"),
        info.alias("__props"), info.alias("value"))
    order = ["event_id", "__kind", "__deletes", "__props"]
    got = enrich_as_of(buys, updates, "user_id", order, value="value", event_rank=0, update_rank=1,
                       rows_per_slice=rows_per_slice)
    return got.select("event_id", F.col("user_value").alias("info"))


# Jobs over a folder of tables -------------------------------------------------

def _purchases(spark, folder):
    return read_records(spark, folder, USER_PURCHASES)


def _users(spark, folder):
    return read_records(spark, folder, USER_PROFILES)


def enrich_purchases_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of :func:`enrich_purchases` with inner-join semantics over the tables in ``folder``."""
    return materialize(enrich_purchases(_purchases(spark, folder), _users(spark, folder), "inner"))


def enrich_purchases_left_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of :func:`enrich_purchases` with left-join semantics over the tables in ``folder``."""
    return materialize(enrich_purchases(_purchases(spark, folder), _users(spark, folder), "left"))


def purchase_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of :func:`purchase_enrichment` over the tables in ``folder``."""
    return materialize(purchase_enrichment(_purchases(spark, folder), _users(spark, folder)))


def enrich_purchases_as_of_inner_job(spark, folder):
    """Run :func:`enrich_purchases_as_of`, dropping misses, over the tables in ``folder``."""
    return enrich_purchases_as_of(_purchases(spark, folder), _users(spark, folder), "inner")


def enrich_purchases_as_of_left_job(spark, folder):
    """Run :func:`enrich_purchases_as_of`, keeping misses, over the tables in ``folder``."""
    return enrich_purchases_as_of(_purchases(spark, folder), _users(spark, folder), "left")


def unmatched_purchases_job(spark, folder):
    """Run :func:`unmatched_purchases` over the tables in ``folder``."""
    return unmatched_purchases(_purchases(spark, folder), _users(spark, folder))


def sales_per_tier_job(spark, folder):
    """Run :func:`sales_per_tier` over the tables in ``folder``."""
    return sales_per_tier(_purchases(spark, folder), _users(spark, folder))


def purchases_per_user_job(spark, folder):
    """Run :func:`purchases_per_user` over the tables in ``folder``."""
    return purchases_per_user(_purchases(spark, folder))


def user_retention_job(spark, folder):
    """Run :func:`user_retention` over the tables in ``folder``."""
    return user_retention(_users(spark, folder), _purchases(spark, folder))


def order_enrichment_inner_job(spark, folder):
    """Run :func:`order_enrichment` with inner-join semantics over the tables in ``folder``."""
    return order_enrichment(read_table(spark, folder, "orders"), read_table(spark, folder, "customer"), "inner")


def order_enrichment_left_job(spark, folder):
    """Run :func:`order_enrichment` with left-join semantics over the tables in ``folder``."""
    return order_enrichment(read_table(spark, folder, "orders"), read_table(spark, folder, "customer"), "left")


def event_enrich_as_of_job(spark, folder):
    """Run :func:`event_enrich_as_of` over the tables in ``folder``."""
    return event_enrich_as_of(read_table(spark, folder, "events"))


# The same results in SQL over tables registered under their names ------------

PURCHASES_SQL = """
SELECT DISTINCT partition, "offset", key, value, "timestamp" FROM user_purchases
WHERE key IS NOT NULL AND value IS NOT NULL
"""

CURRENT_USERS_SQL = """
SELECT key, value FROM (SELECT DISTINCT * FROM user_profiles WHERE key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
   AND value IS NOT NULL
"""

ENRICH_PURCHASES_LEFT_SQL = f"""
SELECT p.partition, p."offset", p.key,
       'Purchase=' || p.value || ',UserInfo=' || coalesce(u.value, 'null') AS value
FROM ({PURCHASES_SQL}) p LEFT JOIN ({CURRENT_USERS_SQL}) u ON u.key = p.key
"""

ENRICH_PURCHASES_INNER_SQL = f"""
SELECT p.partition, p."offset", p.key, 'Purchase=' || p.value || ',UserInfo=' || u.value AS value
FROM ({PURCHASES_SQL}) p JOIN ({CURRENT_USERS_SQL}) u ON u.key = p.key
"""

PURCHASE_ENRICHMENT_SQL = f"""
SELECT 'inner-join-output' AS output, * FROM ({ENRICH_PURCHASES_INNER_SQL})
UNION ALL
SELECT 'left-join-output' AS output, * FROM ({ENRICH_PURCHASES_LEFT_SQL})
"""

ENRICH_PURCHASES_AS_OF_LEFT_SQL = f"""
WITH u AS (SELECT DISTINCT key, value, "timestamp", partition, "offset" FROM user_profiles WHERE key IS NOT NULL),
m AS (
  SELECT p.partition, p."offset", p.key, p.value AS purchase,
         (SELECT u.value FROM u WHERE u.key = p.key AND u."timestamp" <= p."timestamp"
          ORDER BY u."timestamp" DESC, u.partition DESC, u."offset" DESC LIMIT 1) AS info,
         EXISTS (SELECT 1 FROM u WHERE u.key = p.key AND u."timestamp" <= p."timestamp") AS any_record
  FROM ({PURCHASES_SQL}) p
)
SELECT partition, "offset", key, 'Purchase=' || purchase || ',UserInfo=' || coalesce(info, 'null') AS value
FROM m
"""

ENRICH_PURCHASES_AS_OF_INNER_SQL = f"""
WITH u AS (SELECT DISTINCT key, value, "timestamp", partition, "offset" FROM user_profiles WHERE key IS NOT NULL),
m AS (
  SELECT p.partition, p."offset", p.key, p.value AS purchase,
         (SELECT u.value FROM u WHERE u.key = p.key AND u."timestamp" <= p."timestamp"
          ORDER BY u."timestamp" DESC, u.partition DESC, u."offset" DESC LIMIT 1) AS info
  FROM ({PURCHASES_SQL}) p
)
SELECT partition, "offset", key, 'Purchase=' || purchase || ',UserInfo=' || info AS value
FROM m WHERE info IS NOT NULL
"""

SALES_PER_TIER_SQL = f"""
WITH parts AS (
  SELECT *, list_filter(string_split(value, ';'), lambda p: starts_with(p, 'total='))[1] AS part FROM ({PURCHASES_SQL})
),
once AS (
  SELECT key, "timestamp", CAST(substr(part, 7) AS DECIMAL(14, 2)) AS total FROM parts
  WHERE regexp_full_match(part, 'total=[0-9]{{1,12}}\\.[0-9]{{2}}')
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", partition, "offset") = 1
),
bought AS (
  SELECT total, (SELECT value FROM user_profiles u WHERE u.key = once.key AND u."timestamp" <= once."timestamp"
                 ORDER BY u."timestamp" DESC, u.partition DESC, u."offset" DESC LIMIT 1) AS profile
  FROM once
)
SELECT CASE WHEN json_valid(profile) AND json_type(profile) = 'OBJECT' AND json_type(profile, '$.tier') = 'VARCHAR'
            THEN json_extract_string(profile, '$.tier') END AS tier,
       count(*)::BIGINT AS purchases, sum(total)::DECIMAL(38, 2) AS revenue
FROM bought GROUP BY 1
"""

UNMATCHED_PURCHASES_SQL = f"""
WITH newest AS (
  SELECT key, value FROM (SELECT DISTINCT * FROM user_profiles WHERE key IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
)
SELECT p.partition, p."offset", p.key, p.value, p."timestamp", n.key IS NOT NULL AS deleted
FROM ({PURCHASES_SQL}) p LEFT JOIN newest n ON n.key = p.key
WHERE n.key IS NULL OR n.value IS NULL
"""

PURCHASES_PER_USER_SQL = f"""
SELECT key, count(*)::BIGINT AS purchases, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM ({PURCHASES_SQL}) GROUP BY key
"""

USER_RETENTION_SQL = f"""
WITH users AS (
  SELECT key, CAST(min("timestamp") AT TIME ZONE 'UTC' AS DATE) AS joined
  FROM user_profiles WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
)
SELECT u.joined, (CAST(p."timestamp" AT TIME ZONE 'UTC' AS DATE) - u.joined)::INTEGER AS days_after,
       (SELECT count(*) FROM users v WHERE v.joined = u.joined)::BIGINT AS users, count(DISTINCT u.key)::BIGINT AS buyers
FROM users u JOIN ({PURCHASES_SQL}) p ON p.key = u.key
WHERE CAST(p."timestamp" AT TIME ZONE 'UTC' AS DATE) >= u.joined GROUP BY 1, 2
"""

ORDER_ENRICHMENT_LEFT_SQL = """
SELECT o_orderkey, o_custkey::VARCHAR AS key,
       'Purchase=' || o_orderkey::VARCHAR || ',UserInfo=' || coalesce(c.c_name, 'null') AS value
FROM orders o
LEFT JOIN (SELECT * FROM customer WHERE c_name IS NOT NULL AND c_mktsegment <> 'BUILDING') c
  ON o.o_custkey = c.c_custkey
WHERE o_custkey IS NOT NULL
"""

ORDER_ENRICHMENT_INNER_SQL = """
SELECT o_orderkey, o_custkey::VARCHAR AS key,
       'Purchase=' || o_orderkey::VARCHAR || ',UserInfo=' || c.c_name AS value
FROM orders o
JOIN (SELECT * FROM customer WHERE c_name IS NOT NULL AND c_mktsegment <> 'BUILDING') c
  ON o.o_custkey = c.c_custkey
"""

EVENT_ENRICH_AS_OF_SQL = """
WITH u AS (
  SELECT user_id, event_id, CASE WHEN event_type = 'signup' THEN props END AS info,
         CASE WHEN event_type = 'signup' AND props IS NOT NULL THEN 0 ELSE 1 END AS is_delete
  FROM events WHERE user_id IS NOT NULL AND event_type IN ('signup', 'error')
)
SELECT p.event_id,
       (SELECT u.info FROM u WHERE u.user_id = p.user_id AND u.event_id < p.event_id
        ORDER BY u.event_id DESC, u.is_delete DESC, u.info DESC LIMIT 1) AS info
FROM events p WHERE p.user_id IS NOT NULL AND p.event_type = 'purchase'
"""
