"""Erasing deleted users, misspelt keys, overdrafts, retention and trending words on small made-up logs."""

import json
from datetime import date, datetime

import pytest

from conftest import at
from tributary.plans import bank, enrichment, erasure, overview, text, users
from tributary.sources.records import read_records, table_path


def paid(amount):
    """A transaction value of the given amount."""
    return json.dumps({"name": "Ann", "amount": amount, "time": "2026-02-01T00:00:00Z"})


# Made-up users: ann was deleted, bob came back, cat never had a profile value.
PROFILES = [
    ("ann", "Ann", 0, 0, at(0)), ("ann", "Ann Lee", 0, 1, at(1)), ("ann", None, 0, 2, at(2)), ("ann", None, 0, 3, at(3)),
    ("ann", None, 0, 3, at(3)), ("bob", "Bob", 0, 4, at(0)), ("bob", None, 0, 5, at(1)), ("bob", "Bob", 0, 6, at(2)),
    ("cat", None, 0, 7, at(0)), (None, "x", 0, 8, at(0)), ("Dan", "Dan", 0, 9, at(0)), ("DAN", "Dan", 0, 10, at(0)),
]
TRANSACTIONS = [("ann", paid(1), 0, 0, at(0)), ("Ann", paid(2), 0, 1, at(0)), (" BOB ", paid(3), 0, 2, at(0)),
                (" BOB ", paid(3), 0, 2, at(0)), (None, paid(4), 0, 3, at(0)), ("dan", paid(5), 0, 4, at(0))]
PURCHASES = [("bob", "p", 0, 0, at(0)), ("cat", "p", 0, 1, at(0)), ("Bob", "p", 0, 2, at(0)), (" BOB ", "p", 0, 3, at(0))]
VOTES = [(None, "ann,red", 0, 0, at(0)), (None, "ann,mauve", 0, 1, at(0)), (None, "ann", 0, 2, at(0)), (None, None, 0, 3, at(0)),
         (None, ",,", 0, 4, at(0)), ("ann", "bob,red", 0, 5, at(0)), (None, "BOB,blue", 0, 6, at(0))]
TOPICS = {"user_profiles": PROFILES, "bank_transactions": TRANSACTIONS, "user_purchases": PURCHASES, "colour_votes": VOTES}


def test_erasure_removes_deleted_users_everywhere_and_only_once(spark, records, tmp_path):
    source, once, twice = (str(tmp_path / name) for name in ("source", "once", "twice"))
    for topic, rows in TOPICS.items():
        records(rows).write.parquet(table_path(source, topic))
    erasure.erase_deleted_users(spark, source, once)
    erasure.erase_deleted_users(spark, once, twice)

    def offsets(folder):
        return {topic: sorted(r.offset for r in read_records(spark, folder, topic).collect()) for topic in TOPICS}

    assert offsets(once) == {"user_profiles": [3, 4, 5, 6, 7, 8, 9, 10], "bank_transactions": [1, 2, 3, 4],
                             "user_purchases": [0, 2, 3], "colour_votes": [2, 3, 4, 5, 6]}
    assert offsets(twice) == offsets(once)
    tables = [users.user_table_snapshot(read_records(spark, folder, "user_profiles")) for folder in (source, once)]
    assert sorted(tables[0].collect()) == sorted(tables[1].collect())


def test_erasure_never_overwrites_tables(spark, records, tmp_path):
    for topic, rows in TOPICS.items():
        records(rows).write.parquet(table_path(str(tmp_path), topic))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        erasure.erase_deleted_users(spark, str(tmp_path), str(tmp_path))


def test_misspelt_keys_lead_to_the_one_user_like_them(records):
    got = overview.misspelt_users(*(records(TOPICS[t]) for t in
                                    ("user_profiles", "bank_transactions", "user_purchases", "colour_votes")))
    # "Ann" is like a deleted user only, and "dan" is like two users.
    assert sorted(map(tuple, got.collect())) == [
        (" BOB ", "bob", 1, 3, 1, None), ("BOB", "bob", None, None, None, "blue"), ("Bob", "bob", None, None, 1, None)]


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 1])
def test_overdrafts_begin_and_end_with_the_records_that_cross_zero(records, rows_per_slice):
    amounts = [5, -6, -4, 0, 5, -1, 1, 0, -2]  # balances: 5, -1, -5, -5, 0, -1, 0, 0, -2
    rows = [("a", paid(amount), 0, i, at(i)) for i, amount in enumerate(amounts)]
    got = bank.overdraft_periods(records(rows + rows[1:3] + [("b", paid(1), 1, 0, at(0))]), rows_per_slice)
    second = datetime(2026, 2, 1).replace
    assert sorted(map(tuple, got.collect())) == [
        (0, 1, "a", second(second=1), second(second=4), 3, -5), (0, 5, "a", second(second=5), second(second=6), 1, -1),
        (0, 8, "a", second(second=8), None, 1, -2)]


def test_retention_counts_buyers_among_those_who_joined_that_day(records):
    changes = records([("a", "A", 0, 0, "2026-02-01T23:59:59"), ("a", None, 0, 1, "2026-02-02T00:00:00"),
                       ("a", "A", 0, 2, "2026-02-03T00:00:00"), ("b", "B", 0, 3, "2026-02-01T00:00:00"),
                       ("c", None, 0, 4, "2026-02-01T00:00:00"), ("d", "D", 0, 5, "2026-02-05T00:00:00")])
    bought = records([("a", "p", 0, 0, "2026-02-03T00:00:00"), ("a", "q", 0, 1, "2026-02-03T09:00:00"),
                      ("b", "p", 0, 2, "2026-02-01T00:00:00"), ("b", "p", 0, 3, "2026-02-03T00:00:00"),
                      ("b", None, 0, 4, "2026-02-04T00:00:00"), ("c", "p", 0, 5, "2026-02-03T00:00:00"),
                      ("d", "p", 0, 6, "2026-02-04T23:59:59")])
    got = sorted(map(tuple, enrichment.user_retention(changes, bought).collect()))
    assert got == [(date(2026, 2, 1), 0, 2, 1), (date(2026, 2, 1), 2, 2, 2)]


def test_trending_words_follow_their_share_not_their_count(records):
    lines = records([(None, "a a b c", 0, 0, "2026-02-01T10:00:00"), (None, "A b b B b d e C", 0, 1, "2026-02-02T10:00:00"),
                     (None, "A b b B b d e C", 0, 1, "2026-02-02T10:00:00"), (None, "z", 0, 2, "2026-02-04T10:00:00"),
                     (None, None, 0, 3, "2026-02-03T10:00:00")])
    got = list(map(tuple, text.trending_words(lines, k=2).orderBy("day", "rank").collect()))
    assert got == [(date(2026, 2, 2), 1, "b", 4, 1, 0.25), (date(2026, 2, 2), 2, "d", 1, 0, 0.125)]
