"""Purchase enrichment against the current table and as of each purchase."""

import random
from datetime import datetime, timezone

import pytest

from conftest import at
from tributary.operators.tables import latest_by_key
from tributary.plans import enrichment, lookups, users

# (order, side, key, value): the enrichment walk-through, with made-up users and purchases.
STEPS = [
    (0, "table", "u1", "Ann"), (1, "stream", "u1", "book"), (2, "stream", "u2", "pen"),
    (3, "table", "u2", "Bob"), (4, "table", "u1", "Anna"), (5, "stream", "u1", "lamp"),
    (6, "table", "u1", None), (7, "stream", "u1", "mug"), (8, "stream", None, "hat"),
    (9, "stream", "u2", None),
]


def logs(records):
    table = records([(k, v, 0, i, at(i)) for i, side, k, v in STEPS if side == "table"])
    stream = records([(k, v, 1, i, at(i)) for i, side, k, v in STEPS if side == "stream"])
    return stream, table


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 1])
def test_as_of_enrichment_never_back_fills(spark, records, rows_per_slice):
    stream, table = logs(records)
    left = {r.offset: r.value
            for r in enrichment.enrich_purchases_as_of(stream, table, "left", rows_per_slice).collect()}
    assert left == {1: "Purchase=book,UserInfo=Ann", 2: "Purchase=pen,UserInfo=null",
                    5: "Purchase=lamp,UserInfo=Anna", 7: "Purchase=mug,UserInfo=null"}
    inner = {r.offset: r.value for r in enrichment.enrich_purchases_as_of(stream, table, "inner").collect()}
    assert inner == {1: "Purchase=book,UserInfo=Ann", 5: "Purchase=lamp,UserInfo=Anna"}


def test_current_table_enrichment(spark, records):
    stream, table = logs(records)
    left = {r.offset: r.value for r in enrichment.enrich_purchases(stream, table, "left").collect()}
    assert left == {1: "Purchase=book,UserInfo=null", 2: "Purchase=pen,UserInfo=Bob",
                    5: "Purchase=lamp,UserInfo=null", 7: "Purchase=mug,UserInfo=null"}
    both = enrichment.purchase_enrichment(stream, table).collect()
    assert sorted((r.output, r.offset) for r in both) == [
        ("inner-join-output", 2), ("left-join-output", 1), ("left-join-output", 2),
        ("left-join-output", 5), ("left-join-output", 7)]
    unmatched = {r.offset: r.deleted for r in enrichment.unmatched_purchases(stream, table).collect()}
    assert unmatched == {1: True, 5: True, 7: True}


def test_user_table_and_lookups(spark, records):
    _, table = logs(records)
    snapshot = users.user_table_snapshot(table)
    assert [(r.key, r.value) for r in snapshot.collect()] == [("u2", "Bob")]
    requests = spark.createDataFrame(
        [(1, "user-profiles", "u1"), (2, "user-profiles", "u2"), (3, "user-profiles", None),
         (4, "session-cache", "u2"), (5, "user-profiles", "U2")], "request_id long, store string, key string")
    got = {r.request_id: (r.found, r.value) for r in lookups.lookup_user_info(requests, snapshot).collect()}
    assert got == {1: (False, None), 2: (True, "Bob"), 3: (False, None), 5: (False, None)}
    empty = spark.createDataFrame([], "key string, count bigint, balance bigint, time timestamp")
    counts = spark.createDataFrame([("red", 0)], "colour string, count bigint")
    served = {r.request_id: (r.found, r.value) for r in lookups.serve_lookups(requests, snapshot, empty, counts).collect()}
    assert served[2] == (True, "Bob") and served[4] == (False, None)
    deleted = {r.key: r.last_value for r in users.deleted_users(table).collect()}
    assert deleted == {"u1": "Anna"}


def test_tombstone_then_recreation(spark, records):
    log = records([("u", "a", 0, 0, at(0)), ("u", None, 0, 1, at(1)), ("u", "", 0, 2, at(2)),
                   ("U", "x", 0, 3, at(3)), (None, "y", 0, 4, at(4))])
    got = {r.key: r.value for r in latest_by_key(log).collect()}
    assert got == {"u": "", "U": "x"}


def test_tiers_fall_to_zero(spark, records):
    log = records([("a", '{"tier":"gold"}', 0, 0, at(0)), ("b", '{"tier":"Gold"}', 0, 1, at(1)),
                   ("a", '{"tier":"silver"}', 0, 2, at(2)), ("c", "Mira / gold", 0, 3, at(3)),
                   ("b", None, 0, 4, at(4))])
    got = {r.tier: r.users for r in users.live_users_per_tier(log).collect()}
    assert got == {"gold": 0, "Gold": 0, "silver": 1, None: 1}


def test_history_agrees_with_the_table_at_every_instant(spark, records):
    rng = random.Random(2)
    log = records([(rng.choice(["u1", "u2", "U1", None]), rng.choice([None, "", "x", "y"]), rng.randrange(2), i, at(i // 3))
                   for i in range(90)])
    history = users.user_profile_history(log).collect()
    for i in range(31):
        now = datetime.fromisoformat(at(i)).replace(tzinfo=timezone.utc).timestamp()
        spans = sorted((r.key, r.value) for r in history if r.valid_from.timestamp() <= now and (
            r.valid_to is None or r.valid_to.timestamp() > now))
        table = users.user_table_as_of(log, f"{at(i)}Z")
        assert spans == sorted((r.key, r.value) for r in table.collect())
    assert all(a.value != b.value for a in history for b in history if a.key == b.key and a.valid_to == b.valid_from)


def test_a_purchase_sells_once_to_the_tier_of_its_time(spark, records):
    profiles = records([("u", '{"tier":"gold"}', 0, 0, at(1)), ("u", '{"tier":"silver"}', 0, 1, at(5)), ("v", "plain text", 0, 2, at(0))])
    sales = records([("u", "qty=1;total=1.50;total=9.99", 0, 0, at(4)), ("u", "qty=1;total=1.50;total=9.99", 0, 1, at(8)),
                     ("u", "total=2.00", 0, 2, at(5)), ("u", "total=3.00", 0, 3, at(0)), ("v", "total=4.00", 0, 4, at(3)),
                     ("u", "total=5.0", 0, 5, at(3)), ("u", "subtotal=6.00", 0, 6, at(3)), (None, "total=7.00", 0, 7, at(3))])
    got = {r.tier: (r.purchases, str(r.revenue)) for r in enrichment.sales_per_tier(sales, profiles).collect()}
    assert got == {"gold": (1, "1.50"), "silver": (1, "2.00"), None: (2, "7.00")}


def test_merge_user_table_applies_deletes_and_reruns(spark, records, tmp_path):
    rows = [("a", "1", 0, 0, at(0)), ("b", "2", 0, 1, at(1)), ("a", None, 0, 2, at(2)), ("c", "3", 0, 3, at(3))]
    table = str(tmp_path / "users")
    users.merge_user_table(spark, table, records(rows[:2]))
    users.merge_user_table(spark, table, records(rows[2:]))
    got = users.merge_user_table(spark, table, records(rows[2:]))
    assert sorted((r.key, r.value) for r in got.collect()) == [("b", "2"), ("c", "3")]


def test_event_enrichment_tie_rules(spark):
    events = spark.createDataFrame([
        (1, 7, "signup", '{"k": 1}'), (1, 7, "signup", '{"k": 2}'), (2, 7, "purchase", None),
        (3, 7, "signup", '{"k": 3}'), (3, 7, "error", None), (4, 7, "purchase", None),
        (4, 7, "signup", '{"k": 9}'), (5, 8, "purchase", None), (5, 8, "purchase", None),
    ], "event_id long, user_id long, event_type string, props string")
    got = sorted((r.event_id, r.info) for r in enrichment.event_enrich_as_of(events).collect())
    assert got == [(2, '{"k": 2}'), (4, None), (5, None), (5, None)]


def test_both_outputs_are_written_from_one_pass(spark, records, tmp_path):
    stream, table = logs(records)
    inner, left = str(tmp_path / "inner"), str(tmp_path / "left")
    enrichment.write_enrichment_outputs(enrichment.purchase_enrichment(stream, table), inner, left)
    assert sorted(r.offset for r in spark.read.parquet(inner).collect()) == [2]
    assert sorted(r.offset for r in spark.read.parquet(left).collect()) == [1, 2, 5, 7]


def test_broadcast_limit_follows_the_session(spark, records):
    from tributary.operators.joins import dimension_table

    _, table = logs(records)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = dimension_table(table)._jdf.queryExecution().logical().toString()
        assert "broadcast" not in plan.lower()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
        plan = dimension_table(table)._jdf.queryExecution().logical().toString()
        assert "broadcast" in plan.lower()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lookups_see_each_store_as_it_stood(spark, records):
    from datetime import datetime

    # made-up users, transactions and votes for the test
    users_log = records([("u1", "Ann", 0, 0, at(0)), ("u1", None, 0, 1, at(10))])
    tx_log = records([("u1", '{"amount":5,"time":"2026-02-01T00:00:01Z"}', 0, 0, at(1)),
                      ("u1", '{"amount":2,"time":"2026-02-01T00:00:03Z"}', 0, 1, at(3))])
    votes_log = records([(None, "ann,red", 0, 0, at(2)), (None, "ann,blue", 0, 1, at(4))])

    def when(i):
        return datetime.fromisoformat(at(i))

    requests = spark.createDataFrame([
        (1, "user-profiles", "u1", when(5)), (2, "user-profiles", "u1", when(10)),
        (3, "account-balances", "u1", when(2)), (4, "account-balances", "u1", when(0)),
        (5, "colour-counts", "red", when(3)), (6, "colour-counts", "red", when(4)),
        (7, "colour-counts", "blue", when(3)), (8, "session-cache", "u1", when(9)), (9, "user-profiles", None, when(9)),
    ], "request_id long, store string, key string, requested_at timestamp")
    got = {r.request_id: (r.found, r.value)
           for r in lookups.lookups_as_requested(requests, users_log, tx_log, votes_log).collect()}
    assert got == {1: (True, "Ann"), 2: (False, None),
                   3: (True, '{"count":1,"balance":5,"time":"2026-02-01T00:00:01Z"}'), 4: (False, None),
                   5: (True, "1"), 6: (True, "0"), 7: (False, None), 8: (False, None), 9: (False, None)}
