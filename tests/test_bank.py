"""Decoding transactions, balances, their changelog and the incremental merge."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import at
from tributary.plans import bank


def tx(amount, time, name="Ann"):
    """A transaction value with the given JSON amount."""
    return '{"name":"%s","amount":%s,"time":"%s"}' % (name, json.dumps(amount), time)


# Made-up amounts for the test, one per coercion rule.
COERCION = [
    (12.9, 12), ("12", 12), ("12.9", 12), (-12.9, -12), ("-7.9", -7), (True, 1), (False, 0),
    ("x", 0), (None, 0), ([1], 0), ({"a": 1}, 0), (3000000000, 3000000000), (40, 40),
]


@pytest.mark.parametrize("amount,expected", COERCION)
def test_amount_is_read_leniently(spark, records, amount, expected):
    rows = records([("u", tx(amount, "2026-02-01T00:00:00Z"), 0, 0, at(0))])
    got = bank.decode_transactions(rows).first()
    assert got.valid and got.amount == expected


# Made-up, deliberately broken transaction values for the test.
REJECTS = [
    (None, "null value"),
    ("", "bad JSON"),
    ('{"amount":1', "bad JSON"),
    ("[1]", "bad JSON"),
    ('"text"', "bad JSON"),
    ('{"time":"2026-02-01T00:00:00Z"}', "missing amount"),
    ('{"amount":1}', "missing time"),
    ('{"amount":1,"time":"2017-07-19T05:24:52"}', "bad time"),
    ('{"amount":1,"time":12}', "bad time"),
    ('{"amount":1,"time":"2026-02-30T00:00:00Z"}', "bad time"),
]


@pytest.mark.parametrize("value,reason", REJECTS)
def test_reject_reasons(spark, records, value, reason):
    rows = records([("u", value, 0, 0, at(0)), ("u", value, 0, 0, at(0))])
    got = bank.transaction_rejects(rows).collect()
    assert [(r.offset, r.reason, r.value) for r in got] == [(0, reason, value)]
    assert bank.bank_balance(rows).count() == 0


def test_balances_follow_the_fold(spark, records):
    # made-up accounts and transactions for the test
    log = records([
        ("john", tx(46, "2024-01-01T00:00:10Z"), 0, 0, at(0)),
        ("alice", tx(0, "2024-01-01T00:00:11.120999Z"), 0, 1, at(1)),
        ("john", tx(99, "2024-01-01T00:00:05Z"), 0, 2, at(2)),      # late: counts, time stays
        ("john", tx(99, "2024-01-01T00:00:05Z"), 0, 2, at(2)),      # redelivered copy
        ("john", tx(-45, "2024-01-01T00:00:20.500Z"), 0, 3, at(3)),
        ("old", tx(7, "1969-12-31T23:59:59Z"), 0, 4, at(4)),
        (None, tx(5, "2024-01-01T00:00:00Z"), 0, 5, at(5)),         # no key: skipped
        ("John ", tx(1, "2024-01-01T00:00:00Z"), 0, 6, at(6)),      # a different key
    ])
    got = {r.key: (r["count"], r.balance, r.time) for r in bank.bank_balance(log).collect()}
    assert got == {
        "john": (3, 100, datetime(2024, 1, 1, 0, 0, 20, 500000)),
        "alice": (1, 0, datetime(2024, 1, 1, 0, 0, 11, 120000)),
        "old": (1, 7, datetime(1970, 1, 1)),
        "John ": (1, 1, datetime(2024, 1, 1)),
    }
    for rows_per_slice in (1_000_000, 1):
        steps = bank.bank_balance_changelog(log, rows_per_slice).where(F.col("key") == "john").orderBy("offset")
        assert [(r["count"], r.balance, r.time.second) for r in steps.collect()] == [
            (1, 46, 10), (2, 145, 10), (3, 100, 20)]
        late = bank.late_transactions(log, rows_per_slice).collect()
        assert [(r.key, r.offset, r.lag_ms) for r in late] == [("john", 2, 5000)]
    encoded = {r.key: r.value for r in bank.encode_balances(bank.bank_balance(log)).collect()}
    assert encoded["john"] == '{"count":3,"balance":100,"time":"2024-01-01T00:00:20.500Z"}'
    assert encoded["alice"] == '{"count":1,"balance":0,"time":"2024-01-01T00:00:11.120Z"}'
    assert encoded["old"] == '{"count":1,"balance":7,"time":"1970-01-01T00:00:00Z"}'


def test_repeated_transactions_are_retries_not_copies(spark, records):
    v = tx(5, "2026-02-01T00:00:00Z")
    log = records([("u", v, 0, 0, at(0)), ("u", v, 0, 0, at(0)), ("u", v, 1, 9, at(3)), ("w", v, 0, 1, at(1))])
    got = [(r.key, r.copies) for r in bank.repeated_transactions(log).collect()]
    assert got == [("u", 2)]


def test_top_and_overdrawn(spark, records):
    log = records([(k, tx(a, "2026-02-01T00:00:00Z"), 0, i, at(i))
                   for i, (k, a) in enumerate([("a", 5), ("b", 5), ("b", 0), ("c", -3), ("d", 9)])])
    top = [(r["rank"], r.key) for r in bank.top_balances(log, k=3).orderBy("rank").collect()]
    assert top == [(1, "d"), (2, "b"), (3, "a")]
    assert [r.key for r in bank.overdrawn_accounts(log).collect()] == ["c"]


def test_merge_upserts_once_and_reruns_change_nothing(spark, records, tmp_path):
    rows = [("a", tx(1, "2026-02-01T00:00:00Z"), 0, 0, at(0)), ("b", tx(2, "2026-02-01T00:00:01Z"), 1, 0, at(1)),
            ("a", tx(3, "2026-02-01T00:00:02Z"), 0, 1, at(2)), ("c", tx(4, "2026-02-01T00:00:03Z"), 1, 1, at(3))]
    table = str(tmp_path / "balances")
    bank.merge_balances(spark, table, records(rows[:2]))
    bank.merge_balances(spark, table, records(rows[2:]))
    again = bank.merge_balances(spark, table, records(rows[2:]))
    expected = sorted(map(tuple, bank.bank_balance(records(rows)).collect()))
    assert sorted(map(tuple, again.collect())) == expected


def test_merge_counts_records_that_land_late(spark, records, tmp_path):
    rows = [("a", tx(amount, "2026-02-01T00:00:00Z"), 0, offset, at(offset)) for amount, offset in ((1, 5), (10, 2))]
    table = str(tmp_path / "balances")
    bank.merge_balances(spark, table, records(rows[:1]))
    for _ in range(2):
        merged = bank.merge_balances(spark, table, records(rows[1:])).first()
        assert (merged["count"], merged["balance"]) == (2, 11)


def test_merge_writes_only_changed_accounts(spark, records, tmp_path):
    table = str(tmp_path / "balances")
    first = [(f"a{i}", tx(1, "2026-02-01T00:00:00Z"), 0, i, at(i)) for i in range(50)]
    bank.merge_balances(spark, table, records(first))
    more = [("a7", tx(5, "2026-02-01T00:00:00Z"), 0, 50, at(50)), ("new", tx(2, "2026-02-01T00:00:00Z"), 0, 51, at(51)),
            ("a8", "{bad", 0, 52, at(52))]
    for _ in range(2):
        bank.merge_balances(spark, table, records(more))
    written = spark.read.parquet(f"{table}/balances/changes")
    assert {r.batch_id: r["count"] for r in written.groupBy("batch_id").count().collect()} == {0: 50, 1: 2}


def test_merge_fails_if_committed_balances_are_missing(spark, records, tmp_path):
    row = ("a", tx(100, "2026-02-01T00:00:00Z"), 0, 0, at(0))
    bank.merge_balances(spark, str(tmp_path / "balances"), records([row]))
    (tmp_path / "balances/balances/changes/batch_id=0").rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        bank.merge_balances(spark, str(tmp_path / "balances"), records([row]))


# Values that are made up to be broken.
@pytest.mark.parametrize("value", [
    '{"amount":1,"time":"2026-02-01T00:00:00Z"}garbage',
    '{"amount":1,"time":"2026-02-01T00:00:00Z"}{"x":1}',
    '{"amount":1,"time":"2026-02-01T00:00:00Z"},{"x":1}',
    '{"amount":1,"time":"2026-02-01T00:00:00Z"}]{}',
    '{"amount":1,"amount":2,"time":"2026-02-01T00:00:00Z"}',
])
def test_only_one_whole_object_is_good_json(spark, records, value):
    assert bank.decode_transactions(records([("a", value, 0, 0, at(0))])).first()["reason"] == bank.BAD_JSON


def test_a_time_ends_with_its_z(spark, records):
    value = json.dumps({"amount": 1, "time": "2026-02-01T00:00:00Z\n"})
    assert bank.decode_transactions(records([("a", value, 0, 0, at(0))])).first()["reason"] == bank.BAD_TIME


@pytest.mark.parametrize(("amount", "expected"), [
    ("12d", 0), ("12f", 0), ("9007199254740993.5", 9007199254740993), (99999999999999999999, 0), ("-40.9", -40),
    ("12.9999999999", 12), ("-0.9999999999", 0), (9223372036854775808, 0), ("9223372036854775808", 0), ("1.29e1", 12), (" +7 ", 7), (".5", 0)])
def test_amounts_are_exact_or_nothing(spark, records, amount, expected):
    value = json.dumps({"amount": amount, "time": "2026-02-01T00:00:00Z"})
    assert bank.decode_transactions(records([("a", value, 0, 0, at(0))])).first()["amount"] == expected


def test_statements_carry_over_and_end_at_the_balance(spark, data_dir):
    log = bank.read_records(spark, f"{data_dir}/sf0.001", "bank_transactions")
    rows = sorted(bank.account_statements(log).collect(), key=lambda r: (r.key, r.day))
    for before, row in zip([None, *rows], rows):
        assert row.opening == (before.closing if before and before.key == row.key else 0)
        assert row.closing == row.opening + row.paid_in + row.paid_out
    last = {r.key: r.closing for r in rows}
    assert last == {r.key: r.balance for r in bank.bank_balance(log).collect()}


def test_balance_as_of_the_last_record_is_the_balance(spark, data_dir):
    log = bank.read_records(spark, f"{data_dir}/sf0.001", "bank_transactions")
    last = log.agg(F.max("timestamp")).first()[0]
    assert sorted(map(tuple, bank.balance_as_of(log, last).collect())) == \
        sorted(map(tuple, bank.bank_balance(log).collect()))


def test_approximate_quantiles_are_balances_near_their_rank(spark, data_dir):
    log = bank.read_records(spark, f"{data_dir}/sf0.01", "bank_transactions")
    balances = sorted(r.balance for r in bank.bank_balance(log).collect())
    n = len(balances)
    for r in bank.approx_balance_quantiles(log).collect():
        ranks = [i + 1 for i, b in enumerate(balances) if b == r.balance]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def lenient_int(v):
    """Brute-force model of the lenient amount rule."""
    import math

    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return math.trunc(v)
    if isinstance(v, str):
        try:
            return int(v)
        except ValueError:
            try:
                return math.trunc(float(v))
            except ValueError:
                return 0
    return 0


def test_amounts_agree_with_the_model_on_random_values(spark, records):
    import random

    rnd = random.Random(3)
    makers = [lambda: rnd.randrange(-600, 100), lambda: round(rnd.uniform(-600, 100), rnd.randrange(1, 4)),
              lambda: str(rnd.randrange(-600, 100)), lambda: f"{rnd.uniform(-600, 100):.1f}",
              lambda: rnd.choice([True, False]), lambda: None, lambda: [rnd.randrange(9)], lambda: "n/a",
              lambda: {"v": 1}, lambda: rnd.randrange(2**31, 2**40)]
    amounts = [rnd.choice(makers)() for _ in range(300)]
    log = records([("u", tx(a, "2026-02-01T00:00:00Z"), 0, i, at(0)) for i, a in enumerate(amounts)])
    got = {r.offset: r.amount for r in bank.decode_transactions(log).collect()}
    assert all(got[i] == lenient_int(a) for i, a in enumerate(amounts))


def test_sliced_changelog_equals_one_window_on_skewed_data(spark, data_dir):
    """The busiest account holds about a tenth of the rows; cutting every
    account into slices of 200 rows must not change a single state."""
    log = bank.read_records(spark, f"{data_dir}/sf0.01", "bank_transactions")
    sliced = bank.bank_balance_changelog(log, rows_per_slice=200)
    whole = bank.bank_balance_changelog(log, rows_per_slice=10**9)
    assert sliced.exceptAll(whole).count() == 0 and whole.exceptAll(sliced).count() == 0
    assert sliced.count() == whole.count()
