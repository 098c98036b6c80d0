"""Favourite colours: parsing, retractions, changelog and transitions."""

import pytest
from pyspark.sql import functions as F

from conftest import at
from tributary.plans import colours

# The retraction walk-through (made-up votes for the test): offset, value.
VOTES = [
    (0, "ann,blue"), (1, "bob,Green"), (2, "nocomma"), (3, "ann,RED"), (4, "cy,yellow"),
    (5, "bob,purple"), (6, "cy,x,red"), (7, "ann,red"), (8, "dee, red"),
]


def votes(records, extra=()):
    rows = [(None, v, 0, o, at(o)) for o, v in VOTES] + list(extra)
    return records(rows)


def test_counts_fall_and_emptied_colours_stay(spark, records):
    got = {r.colour: r["count"] for r in colours.favourite_colour_counts(votes(records)).collect()}
    assert got == {"blue": 0, "green": 1, "red": 2}


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 1])
def test_changelog_retracts_then_adds(spark, records, rows_per_slice):
    log = colours.favourite_colour_changelog(votes(records), rows_per_slice=rows_per_slice)
    rows = log.orderBy("offset", "seq").collect()
    assert [(r.offset, r.seq, r.colour, r["count"]) for r in rows] == [
        (0, 0, "blue", 1), (1, 0, "green", 1), (3, 0, "blue", 0), (3, 1, "red", 1),
        (6, 0, "red", 2), (7, 0, "red", 1), (7, 1, "red", 2)]


def test_deltas_sum_to_the_counts(spark, records):
    deltas = colours.colour_count_deltas(votes(records))
    summed = {r.colour: r.s for r in deltas.groupBy("colour").agg(F.sum("delta").alias("s")).collect()}
    assert summed == {"blue": 0, "green": 1, "red": 2}


def test_user_table_and_vote_log(spark, records):
    table = {r.user: (r.colour, r.offset) for r in colours.user_colour_table(votes(records)).collect()}
    assert table == {"ann": ("red", 7), "bob": ("green", 1), "cy": ("red", 6)}
    log = [(r.offset, r.user, r.colour) for r in colours.colour_vote_stream(votes(records)).orderBy("offset").collect()]
    assert log == [(0, "ann", "blue"), (1, "bob", "green"), (3, "ann", "red"), (6, "cy", "red"), (7, "ann", "red")]


def test_odd_votes(spark, records):
    # made-up, deliberately malformed votes for the test
    odd = [(None, ",red", 1, 0, at(20)), (None, "red,", 1, 1, at(21)), (None, ",", 1, 2, at(22)),
           (None, ",,,", 1, 3, at(23)), (None, None, 1, 4, at(24)), (None, "", 1, 5, at(25)),
           (None, " ann,blue", 1, 6, at(26)), (None, "u,red\n", 1, 7, at(27)), (None, "Ann,blue", 1, 8, at(28)),
           (None, "Ann,blue", 1, 8, at(28))]
    table = {r.user: r.colour for r in colours.user_colour_table(records(odd)).collect()}
    assert table == {"": "red", "red": "red", " ann": "blue", "Ann": "blue"}
    rejects = sorted((r.offset, r.reason) for r in colours.colour_vote_rejects(records(odd)).collect())
    assert rejects == [(2, "no fields"), (3, "no fields"), (4, "null value")]


def test_transitions_count_repeats(spark, records):
    got = {(r.from_colour, r.to_colour): (r.changes, r.users)
           for r in colours.colour_transitions(votes(records)).collect()}
    assert got == {("blue", "red"): (1, 1), ("red", "red"): (1, 1)}


def test_counts_as_of_before_and_after(spark, records):
    v = votes(records)
    assert colours.favourite_colour_counts_as_of(v, "2026-01-31 00:00:00").count() == 0
    got = {r.colour: r["count"] for r in colours.favourite_colour_counts_as_of(v, at(3).replace("T", " ")).collect()}
    assert got == {"blue": 0, "green": 1, "red": 1}


def test_encoded_zero_count(spark, records):
    enc = {r.key: bytes(r.value) for r in colours.encode_colour_counts(votes(records)).collect()}
    assert enc["blue"] == bytes(8) and enc["red"] == bytes([0] * 7 + [2])


def test_sliced_colour_changelog_equals_one_window(spark, data_dir):
    """Three colours carry every change; slicing them finely must not change a count."""
    v = colours.read_records(spark, f"{data_dir}/sf0.01", "colour_votes")
    sliced = colours.favourite_colour_changelog(v, rows_per_slice=100)
    whole = colours.favourite_colour_changelog(v, rows_per_slice=10**9)
    assert sliced.exceptAll(whole).count() == 0 and whole.exceptAll(sliced).count() == 0
