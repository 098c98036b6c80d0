"""Record codecs, staging and generated transaction logs."""

from pyspark.sql import functions as F

from conftest import at
from tributary.plans import bank
from tributary.sources.generate import generate_transactions
from tributary.sources.records import decode_records, encode_records, stage


def test_long_values_round_trip(spark):
    counts = spark.createDataFrame([("a", 0), ("b", 258), ("c", -1), ("d", 2**62)], "word string, n bigint")
    records = encode_records(counts, F.col("word"), F.col("n"), "long")
    back = decode_records(records, value_format="long")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())


def test_long_decoding_rejects_wrong_lengths(spark):
    raw = spark.createDataFrame([(b"k", bytes(7)), (b"k", None), (b"\x00" * 8, bytes([0] * 7 + [5]))],
                                "key binary, value binary")
    got = [tuple(r) for r in decode_records(raw, value_format="long").collect()]
    assert got == [("k", None), ("k", None), ("\x00" * 8, 5)]


def test_json_records(spark):
    df = spark.createDataFrame([("a", 1, 2)], "k string, x bigint, y bigint")
    got = encode_records(df, F.col("k"), F.struct("x", "y"), "json").first()
    assert (got.key, got.value) == ("a", '{"x":1,"y":2}')


def test_stage_round_trip(spark, records, tmp_path):
    df = records([("u", "red", 0, 0, at(0))])
    assert stage(df, str(tmp_path / "log")).collect() == df.collect()


def test_generated_transactions_are_repeatable_and_valid(spark):
    a = generate_transactions(spark, 1000, slices=4)
    b = generate_transactions(spark, 1000, slices=2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    balances = {r.key: r["count"] for r in bank.bank_balance(a).collect()}
    assert balances == {"john": 334, "stephane": 333, "alice": 333}
    amounts = bank.decode_transactions(a).agg(F.min("amount"), F.max("amount"), F.min(F.col("valid").cast("int"))).first()
    assert 0 <= amounts[0] and amounts[1] <= 99 and amounts[2] == 1
