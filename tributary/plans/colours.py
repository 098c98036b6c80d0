"""Favourite colours: users per colour from each user's latest valid vote.

A vote's value is ``user,colour``. It is parsed only when it is non-null and
holds a comma: split on ``,`` with trailing empty fields dropped (a value of
only commas has no field left and is rejected). The user is the first field
exactly as written, the colour the last field lower-cased, and the vote is
*kept* only when the colour is red, green or blue. Other votes never change
or remove a user's choice. Votes are distinct by (partition, offset) and
ordered by (timestamp, partition, offset).

Counting is a table aggregate: when a user switches colour the old colour's
count falls, and a colour whose last user left stays listed with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.codec import long_to_bytes
from tributary.functions.text import split_like_java
from tributary.operators.aggregates import count_current, regroup_deltas
from tributary.operators.scan import DEFAULT_ROWS_PER_SLICE, Running, running
from tributary.operators.tables import latest_by_key
from tributary.session import materialize
from tributary.sources.records import LOG_ORDER, distinct_records, read_records, read_table

COLOUR_VOTES = "colour_votes"

# The colours a vote may name.
COLOURS = ["red", "green", "blue"]


def parse_votes(votes: DataFrame) -> DataFrame:
    """Add ``fields`` (null unless the value holds a comma), ``user`` and
    ``colour`` (null unless the vote is kept)."""
    has_comma = F.col("value").isNotNull() & F.col("value").contains(",")
    fields = F.when(has_comma, split_like_java(F.col("value"), ","))
    parsed = votes.withColumn("fields", fields)
    colour = F.lower(F.try_element_at(F.col("fields"), F.lit(-1)))
    user = F.try_element_at(F.col("fields"), F.lit(1))
    kept = F.size(F.col("fields")) > 0
    return (parsed.withColumn("user", F.when(kept, user))
                  .withColumn("colour", F.when(kept & colour.isin(*COLOURS), colour)))


def colour_vote_stream(votes: DataFrame) -> DataFrame:
    """Kept votes re-keyed by user: ``partition, offset, timestamp, user,
    colour`` — the intermediate user,colour log."""
    narrow = parse_votes(votes.select("partition", "offset", "timestamp", "value"))
    kept = narrow.where(F.col("colour").isNotNull()).select("partition", "offset", "timestamp", "user", "colour")
    return distinct_records(kept)


def colour_vote_rejects(votes: DataFrame) -> DataFrame:
    """Votes that cannot be parsed: a null value, or a value with a comma but
    no field left after splitting (``,`` or ``,,,``)."""
    parsed = parse_votes(votes.select("partition", "offset", "key", "value", "timestamp"))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
               .when(F.col("fields").isNotNull() & (F.size("fields") == 0), F.lit("no fields")))
    bad = parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return distinct_records(bad.select("partition", "offset", "key", "value", "timestamp", "reason"))


def user_colour_table(votes: DataFrame) -> DataFrame:
    """Each user's current colour: ``user, colour, partition, offset,
    timestamp`` of their newest kept vote."""
    kept = parse_votes(votes.select("partition", "offset", "timestamp", "value")).where(F.col("colour").isNotNull())
    table = latest_by_key(kept, key="user", value="colour", order=LOG_ORDER)
    return table.select("user", "colour", "partition", "offset", "timestamp")


def favourite_colour_counts(votes: DataFrame) -> DataFrame:
    """``colour, count``: users whose current colour it is, for every colour
    named by a kept vote (0 when none now). The kept votes are written to an
    intermediate table first, so that the raw log is read once."""
    kept = parse_votes(votes.select("partition", "offset", "timestamp", "value")).where(F.col("colour").isNotNull())
    kept = materialize(kept.select("user", "colour", *LOG_ORDER))
    table = latest_by_key(kept, key="user", value="colour", order=LOG_ORDER)
    universe = kept.select("colour")
    return count_current(table.select("colour"), "colour", universe, count="count")


def favourite_colour_counts_as_of(votes: DataFrame, as_of) -> DataFrame:
    """The counts as they stood at ``as_of`` (log time)."""
    return favourite_colour_counts(votes.where(F.col("timestamp") <= F.lit(as_of).cast("timestamp")))


def _previous_colours(kept: DataFrame, rows_per_slice: int, users: DataFrame | None = None) -> DataFrame:
    """Kept votes with ``previous``: the user's colour before the vote. ``users`` has those before all votes."""
    if users is not None:
        users = users.withColumnRenamed("colour", "previous")
    return running(kept, ["user"], LOG_ORDER, {"previous": Running("last", F.col("colour"))},
                   rows_per_slice=rows_per_slice, inclusive=False, opening=users)


def colour_count_deltas(votes: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Signed changes per kept vote: ``partition, offset, seq, user, colour,
    delta`` — (old colour, -1, seq 0) when the user had one, then (new
    colour, +1) with seq 1 after a retraction, else seq 0."""
    prev = _previous_colours(colour_vote_stream(votes), rows_per_slice)
    deltas = regroup_deltas(prev.select("partition", "offset", "timestamp", "user", "previous", "colour"),
                            previous="previous", current="colour", group="colour")
    return deltas.select("partition", "offset", F.col("seq").cast("int"), "user", "colour",
                         F.col("delta").cast("int"))


def favourite_colour_changelog(votes: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                               keep_timestamp: bool = False) -> DataFrame:
    """The per-vote change stream of the counts: ``partition, offset, seq,
    colour, count`` — the count after each signed change, in log order (and
    the vote's ``timestamp`` with ``keep_timestamp``).

    There are only three colours, so a plain window per colour would run on
    three tasks; slices of about ``rows_per_slice`` changes spread them over
    many."""
    return count_votes(colour_vote_stream(votes), rows_per_slice, keep_timestamp)


def count_votes(kept: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE, keep_timestamp: bool = False,
                users: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """:func:`favourite_colour_changelog` from votes that are parsed already.

    It continues from the colours that ``users`` (``user, colour``) had and the
    ``counts`` (``colour, count``) before these votes, if given."""
    prev = _previous_colours(kept, rows_per_slice, users)
    deltas = regroup_deltas(prev.select("partition", "offset", "timestamp", "user", "previous", "colour"),
                            previous="previous", current="colour", group="colour")
    out = running(deltas, ["colour"], [*LOG_ORDER, "seq"], {"count": Running("sum", F.col("delta"))},
                  rows_per_slice=rows_per_slice, opening=counts)
    return out.select("partition", "offset", F.col("seq").cast("int"), "colour", F.col("count").cast("bigint"),
                      *(["timestamp"] if keep_timestamp else []))


def colour_transitions(votes: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """``from_colour, to_colour, changes, users``: how often users moved
    between colours (repeats of the same colour included)."""
    prev = _previous_colours(colour_vote_stream(votes), rows_per_slice).where(F.col("previous").isNotNull())
    return prev.groupBy(F.col("previous").alias("from_colour"), F.col("colour").alias("to_colour")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("user").alias("users"))


def encode_colour_counts(votes: DataFrame) -> DataFrame:
    """Output records of the counts: ``key`` the colour, ``value`` the count
    as 8 big-endian bytes (zero counts included)."""
    return favourite_colour_counts(votes).select(F.col("colour").alias("key"),
                                                 long_to_bytes(F.col("count")).alias("value"))


# Votes on the shared events table: each event type names a colour.
EVENT_COLOURS = {"click": "red", "view": "green", "purchase": "blue"}


def event_colour_counts(events: DataFrame) -> DataFrame:
    """Favourite colour counts over the shared events table: click is red,
    view green, purchase blue; other types are ignored. A user's colour is
    that of the newest vote by (event_id, ts), the alphabetically last
    colour winning exact ties."""
    mapping = F.create_map(*[x for kv in EVENT_COLOURS.items() for x in map(F.lit, kv)])
    votes = (events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
                   .select(F.col("user_id").cast("string").alias("user"), "event_id", "ts",
                           F.try_element_at(mapping, F.col("event_type")).alias("colour"))
                   .where(F.col("colour").isNotNull()))
    current = votes.groupBy("user").agg(F.max(F.struct("event_id", "ts", "colour")).alias("w"))
    return count_current(current.select(F.col("w.colour").alias("colour")), "colour",
                         votes.select("colour"), count="count")


# Jobs over a folder of tables -------------------------------------------------

def _votes(spark, folder):
    return read_records(spark, folder, COLOUR_VOTES)


def favourite_colour_counts_job(spark, folder):
    """Write the result of :func:`favourite_colour_counts` over the tables in ``folder``."""
    return materialize(favourite_colour_counts(_votes(spark, folder)))


def colour_vote_stream_job(spark, folder):
    """Write the result of :func:`colour_vote_stream` over the tables in ``folder``."""
    return materialize(colour_vote_stream(_votes(spark, folder)))


def user_colour_table_job(spark, folder):
    """Run :func:`user_colour_table` over the tables in ``folder``."""
    return user_colour_table(_votes(spark, folder))


def colour_count_deltas_job(spark, folder):
    """Run :func:`colour_count_deltas` over the tables in ``folder``."""
    return colour_count_deltas(_votes(spark, folder))


def favourite_colour_changelog_job(spark, folder):
    """Run :func:`favourite_colour_changelog` over the tables in ``folder``."""
    return favourite_colour_changelog(_votes(spark, folder))


def colour_vote_rejects_job(spark, folder):
    """Write the result of :func:`colour_vote_rejects` over the tables in ``folder``."""
    return materialize(colour_vote_rejects(_votes(spark, folder)))


def colour_transitions_job(spark, folder):
    """Run :func:`colour_transitions` over the tables in ``folder``."""
    return colour_transitions(_votes(spark, folder))


# Instant used when no other is given: midway through the two logged weeks.
DEFAULT_AS_OF = "2026-02-08T00:00:00Z"


def favourite_colour_counts_as_of_job(spark, folder, as_of: str = DEFAULT_AS_OF):
    """Run :func:`favourite_colour_counts_as_of` over the tables in ``folder``."""
    return favourite_colour_counts_as_of(_votes(spark, folder), as_of)


def encode_colour_counts_job(spark, folder):
    """Write the result of :func:`encode_colour_counts` over the tables in ``folder``."""
    return materialize(encode_colour_counts(_votes(spark, folder)))


def event_colour_counts_job(spark, folder):
    """Run :func:`event_colour_counts` over the tables in ``folder``."""
    return event_colour_counts(read_table(spark, folder, "events"))


# The same results in SQL over tables registered under their names ------------

# Kept votes: distinct records whose value parses to a user and an allowed colour.
KEPT_VOTES_SQL = """
WITH recs AS (SELECT DISTINCT partition, "offset", "timestamp", value FROM colour_votes
              WHERE value IS NOT NULL AND contains(value, ',')),
f AS (SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ','), ',') END AS fields FROM recs)
SELECT partition, "offset", "timestamp", fields[1] AS "user", lower(fields[-1]) AS colour
FROM f WHERE len(fields) > 0 AND lower(fields[-1]) IN ('red', 'green', 'blue')
"""

COLOUR_VOTE_STREAM_SQL = KEPT_VOTES_SQL

USER_COLOUR_TABLE_SQL = f"""
SELECT "user", colour, partition, "offset", "timestamp" FROM ({KEPT_VOTES_SQL})
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
"""

FAVOURITE_COLOUR_COUNTS_SQL = f"""
SELECT c.colour, count(u."user")::BIGINT AS count
FROM (SELECT DISTINCT colour FROM ({KEPT_VOTES_SQL})) c
LEFT JOIN ({USER_COLOUR_TABLE_SQL}) u ON u.colour = c.colour
GROUP BY c.colour
"""

FAVOURITE_COLOUR_COUNTS_AS_OF_SQL = FAVOURITE_COLOUR_COUNTS_SQL.replace(
    "WHERE value IS NOT NULL AND contains(value, ',')",
    "WHERE value IS NOT NULL AND contains(value, ',') AND \"timestamp\" <= TIMESTAMPTZ '2026-02-08 00:00:00+00'")

PREVIOUS_COLOURS_SQL = f"""
SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY "timestamp", partition, "offset") AS previous
FROM ({KEPT_VOTES_SQL})
"""

COLOUR_COUNT_DELTAS_SQL = f"""
SELECT partition, "offset", 0 AS seq, "user", previous AS colour, -1 AS delta
FROM ({PREVIOUS_COLOURS_SQL}) WHERE previous IS NOT NULL
UNION ALL
SELECT partition, "offset", CASE WHEN previous IS NULL THEN 0 ELSE 1 END AS seq, "user", colour, 1 AS delta
FROM ({PREVIOUS_COLOURS_SQL})
"""

FAVOURITE_COLOUR_CHANGELOG_SQL = f"""
WITH d AS (
  SELECT p."timestamp", p.partition, p."offset", 0 AS seq, p.previous AS colour, -1 AS delta
  FROM ({PREVIOUS_COLOURS_SQL}) p WHERE p.previous IS NOT NULL
  UNION ALL
  SELECT p."timestamp", p.partition, p."offset", CASE WHEN p.previous IS NULL THEN 0 ELSE 1 END, p.colour, 1
  FROM ({PREVIOUS_COLOURS_SQL}) p
)
SELECT partition, "offset", seq::INTEGER AS seq, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY "timestamp", partition, "offset", seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM d
"""

COLOUR_CHANGELOG_WITH_TIMESTAMP_SQL = f"""
WITH d AS (
  SELECT p."timestamp", p.partition, p."offset", 0 AS seq, p.previous AS colour, -1 AS delta
  FROM ({PREVIOUS_COLOURS_SQL}) p WHERE p.previous IS NOT NULL
  UNION ALL
  SELECT p."timestamp", p.partition, p."offset", CASE WHEN p.previous IS NULL THEN 0 ELSE 1 END, p.colour, 1
  FROM ({PREVIOUS_COLOURS_SQL}) p
)
SELECT partition, "offset", "timestamp", seq, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY "timestamp", partition, "offset", seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM d
"""

COLOUR_TRANSITIONS_SQL = f"""
SELECT previous AS from_colour, colour AS to_colour, count(*)::BIGINT AS changes,
       count(DISTINCT "user")::BIGINT AS users
FROM ({PREVIOUS_COLOURS_SQL}) WHERE previous IS NOT NULL GROUP BY 1, 2
"""

COLOUR_VOTE_REJECTS_SQL = """
SELECT DISTINCT partition, "offset", key, value, "timestamp",
       CASE WHEN value IS NULL THEN 'null value' ELSE 'no fields' END AS reason
FROM colour_votes
WHERE value IS NULL OR (contains(value, ',') AND rtrim(value, ',') = '')
"""

EVENT_COLOUR_COUNTS_SQL = """
WITH v AS (
  SELECT user_id::VARCHAR AS u, event_id, ts,
         CASE event_type WHEN 'click' THEN 'red' WHEN 'view' THEN 'green' WHEN 'purchase' THEN 'blue' END AS colour
  FROM events WHERE user_id IS NOT NULL AND event_type IN ('click', 'view', 'purchase')
),
cur AS (
  SELECT u, colour FROM v
  QUALIFY row_number() OVER (PARTITION BY u ORDER BY event_id DESC, ts DESC NULLS LAST, colour DESC) = 1
)
SELECT c.colour, count(cur.u)::BIGINT AS count
FROM (SELECT DISTINCT colour FROM v) c LEFT JOIN cur ON cur.colour = c.colour
GROUP BY c.colour
"""

ENCODE_COLOUR_COUNTS_SQL = f"""
SELECT colour AS key, unhex(lpad(printf('%x', count), 16, '0')) AS value FROM ({FAVOURITE_COLOUR_COUNTS_SQL})
"""
