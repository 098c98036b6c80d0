"""Tokens, word counts and the per-occurrence changelog."""

import time

import pytest
from pyspark.sql import functions as F

from conftest import at
from tributary.functions.text import split_like_java
from tributary.plans import text
from tributary.session import materialize

SPLITS = [
    ("a  b", " ", ["a", "", "b"]),
    (" a", " ", ["", "a"]),
    ("a  ", " ", ["a"]),
    ("", " ", [""]),
    ("  ", " ", []),
    ("a \n", " ", ["a", "\n"]),
    ("a\tb", " ", ["a\tb"]),
    (",red", ",", ["", "red"]),
    ("red,", ",", ["red"]),
    ("a,red,,", ",", ["a", "red"]),
    (",", ",", []),
    (",,,", ",", []),
]


@pytest.mark.parametrize("value,delim,expected", SPLITS)
def test_split_drops_only_trailing_empty_fields(spark, value, delim, expected):
    got = spark.createDataFrame([(value,)], "v string").select(split_like_java(F.col("v"), delim)).first()[0]
    assert got == expected


def test_a_line_of_many_inner_spaces_is_split_quickly(spark):
    line = "a" + " " * 60_000 + "b"
    started = time.monotonic()
    got = spark.createDataFrame([(line,)], "v string").select(F.size(split_like_java(F.col("v"), " "))).first()[0]
    assert got == 60_001
    assert time.monotonic() - started < 20


def test_split_of_null_is_null(spark):
    got = spark.createDataFrame([(None,)], "v string").select(split_like_java(F.col("v"), " ")).first()[0]
    assert got is None


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 1])
def test_counts_carry_over_between_records(spark, records, rows_per_slice):
    lines = records([(None, "testing Kafka Streams", 0, 0, at(0)), (None, "testing Kafka again", 0, 1, at(1))])
    rows = text.word_count_changelog(lines, rows_per_slice).orderBy("offset", "position").collect()
    assert [(r.word, r["count"]) for r in rows] == [
        ("testing", 1), ("kafka", 1), ("streams", 1), ("testing", 2), ("kafka", 2), ("again", 1)]


def test_words_become_lower_case_with_one_update_per_occurrence(spark, records):
    lines = records([(None, "KAFKA kafka Kafka", 0, 0, at(0))])
    rows = text.word_count_changelog(lines).orderBy("position").collect()
    assert [(r.word, r["count"]) for r in rows] == [("kafka", 1), ("kafka", 2), ("kafka", 3)]


def test_word_count_rules_on_odd_lines(spark, records):
    # made-up lines for the test, including deliberately messy ones
    lines = records([
        (None, "a  b", 0, 0, at(0)),
        (None, "a  b", 0, 0, at(0)),          # redelivered copy: counts once
        (None, "a  b", 0, 5, at(5)),          # producer retry: counts again
        (None, "", 1, 0, at(1)),              # one empty token
        (None, "   ", 1, 1, at(2)),           # no tokens
        (None, None, 1, 2, at(3)),            # nothing, and a reject
        ("feed-1", "Ünïcode ΟΔΟΣ\tx\r\n", 1, 3, at(4)),
    ])
    got = {r.word: r["count"] for r in text.word_count(lines).collect()}
    # Unicode default case mapping, final sigma included, as Python's str.lower.
    assert got == {"a": 2, "": 3, "b": 2, "ünïcode": 1, "ΟΔΟΣ\tx\r\n".lower(): 1}
    rejects = text.text_line_rejects(lines).collect()
    assert [(r.partition, r.offset, r.reason) for r in rejects] == [(1, 2, "null value")]


def test_word_count_law_sum_equals_tokens(spark, data_dir):
    lines = text.read_records(spark, f"{data_dir}/sf0.001", "text_lines")
    counts = text.word_count(lines).agg(F.sum("count")).first()[0]
    assert counts == text.line_tokens(lines).count()


def test_tokens_of_a_redelivered_line_do_not_carry_the_line(spark, records):
    line = (None, "b a  b", 0, 0, at(0))
    lines = records([line, line, (None, "c", 0, 1, at(1))])
    assert text.split_lines(lines.select("offset", "value")).columns == ["offset", "position", "word"]
    assert sorted((r.offset, r.position, r.word) for r in text.line_tokens(lines).collect()) == [
        (0, 0, "b"), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 0, "c")]


def test_top_words_ranks_and_breaks_ties_by_word(spark, records):
    lines = records([(None, "b a c a b d", 0, 0, at(0))])
    rows = text.top_words(lines, k=3).orderBy("rank").collect()
    assert [(r["rank"], r.word, r["count"]) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_encoded_counts_are_eight_big_endian_bytes(spark, records):
    lines = records([(None, " ".join(["x"] * 258), 0, 0, at(0))])
    row = text.encode_word_counts(lines).first()
    assert row.key == "x" and bytes(row.value) == bytes([0, 0, 0, 0, 0, 0, 1, 2])


def test_approximate_words_stay_within_bounds(spark, data_dir):
    lines = text.read_records(spark, f"{data_dir}/sf0.01", "text_lines")
    exact = text.word_count(lines)
    n_words = exact.count()
    est = text.approx_distinct_words(lines).first()[0]
    assert abs(est - n_words) <= 0.05 * n_words
    total = exact.agg(F.sum("count")).first()[0]
    hits = {r.word: r.est_count for r in text.approx_top_words(lines, phi=0.001).collect()}
    truth = {r.word: r["count"] for r in exact.collect()}
    assert all(w in hits for w, c in truth.items() if c >= 0.001 * total)
    assert all(truth[w] >= 0.0005 * total and abs(c - truth[w]) <= 0.0005 * total for w, c in hits.items())


def java_split(text: str, delim: str) -> list[str]:
    """The JVM's String.split(delim) with no limit: a brute-force model."""
    if delim not in text:
        return [text]
    parts = text.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_agrees_with_the_model_on_random_text(spark):
    import random

    rnd = random.Random(7)
    alphabet = ["a", "b", " ", ",", "\n", "\t", "é", "  "]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: (r.space, r.comma) for r in df.select(
        "i", split_like_java(F.col("v"), " ").alias("space"), split_like_java(F.col("v"), ",").alias("comma")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (java_split(t, " "), java_split(t, ",")), repr(t)


def test_counting_shuffles_no_line_but_repeated_ones(spark, records):
    rows = [(None, f"common w{i % 7}", 0, i, at(i)) for i in range(200)]
    rows += rows[3:5] + rows[3:4]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1b"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        counts = text.word_count(materialize(records(rows)))
        plan = counts._jdf.queryExecution().executedPlan().toString()
        got = {r.word: r["count"] for r in counts.collect()}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "might_contain" in plan
    assert got["common"] == 200 and got["w3"] == 29
