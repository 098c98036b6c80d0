"""Streaming jobs: micro-batch splits, restarts and parity with the batch jobs."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import at, undo_last_commit
from tributary.operators import ranges
from tributary.plans import bank, colours, text, users
from tributary.streaming import changelogs, jobs
from tributary.streaming.runner import run_to_end


@pytest.fixture
def land(records):
    """Land lists of rows as separate files (one micro-batch each with max_files=1)."""
    def write(folder, pieces, start=0):
        for i, rows in enumerate(pieces, start):
            records(rows).coalesce(1).write.parquet(f"{folder}/piece-{i:03d}")
    return write


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        run_to_end(q)


def count_colours(spark, src, base):
    """Stage one file of votes after the other, and count after each run."""
    run(changelogs.stage_votes(spark, src, f"{base}/votes", f"{base}/ck-votes", max_files=1))
    run(jobs.favourite_colour_stream(spark, f"{base}/votes", f"{base}/store", f"{base}/ck"))


def test_word_count_stream_survives_restart_and_copies(spark, records, land, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path)
    pieces = [[(None, "a b a", 0, 0, at(0)), (None, "B", 0, 1, at(1))],
              [(None, "a b a", 0, 0, at(0)), (None, "c  c", 1, 0, at(2))],   # a copy arrives again
              [(None, None, 1, 1, at(3)), (None, "", 1, 2, at(4)), (None, "a b a", 1, 3, at(5))]]
    land(src, pieces[:2])
    run(jobs.word_count_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    land(src, pieces[2:], start=2)
    run(jobs.word_count_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    got = sorted(tuple(r) for r in jobs.word_counts(spark, f"{base}/store").collect())
    batch = sorted(tuple(r) for r in text.word_count(records([r for p in pieces for r in p])).collect())
    assert got == batch == [("", 2), ("a", 4), ("b", 3), ("c", 2)]
    saved = jobs.checkpointed_word_counts(spark, f"{base}/ck")
    assert saved.dtypes == [("word", "string"), ("count", "bigint")]
    assert sorted(map(tuple, saved.collect())) == got
    # The stream can go on after its checkpoint was read.
    land(src, [[(None, "c", 1, 4, at(6))]], start=3)
    run(jobs.word_count_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    assert sorted(map(tuple, jobs.checkpointed_word_counts(spark, f"{base}/ck").collect())) == [("", 2), ("a", 4), ("b", 3), ("c", 3)]


def test_colour_counts_fall_across_batches(spark, records, land, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path)
    votes = ["ann,blue", "bob,Green", "nocomma", "ann,RED", "cy,yellow", "bob,purple", "cy,x,red", "ann,red",
             "dee, red"]
    pieces = [[(None, v, 0, i, at(i))] for i, v in enumerate(votes)]
    # an older vote by ann arrives last and must not replace her newer one
    pieces.append([(None, "ann,green", 1, 0, at(2))])
    land(src, pieces[:4])
    count_colours(spark, src, base)
    mid = {r.colour: r["count"] for r in jobs.colour_counts(spark, f"{base}/store").collect()}
    assert mid == {"blue": 0, "green": 1, "red": 1}
    land(src, pieces[4:], start=4)
    count_colours(spark, src, base)
    got = {r.colour: r["count"] for r in jobs.colour_counts(spark, f"{base}/store").collect()}
    everything = records([r for p in pieces for r in p])
    assert got == {r.colour: r["count"] for r in colours.favourite_colour_counts(everything).collect()}
    assert got == {"blue": 0, "green": 1, "red": 2}
    staged = changelogs.staged_votes(spark.read.parquet(f"{base}/votes"))
    assert staged.count() == colours.colour_vote_stream(everything).count()


def test_user_table_stream_applies_tombstones_in_log_order(spark, records, land, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path)
    pieces = [[("u1", "Ann", 0, 0, at(0)), ("u2", "Bob", 0, 1, at(1))],
              [("u1", None, 0, 2, at(2)), (None, "x", 0, 3, at(3))],
              [("u2", "Old", 1, 0, at(0)), ("u3", "", 1, 1, at(4)), ("u1", None, 0, 2, at(2))]]
    land(src, pieces)
    run(jobs.user_table_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1, compact_every=2))
    got = sorted((r.key, r.value) for r in jobs.user_table(spark, f"{base}/store").collect())
    batch = sorted((r.key, r.value) for r in users.user_table_snapshot(records([r for p in pieces for r in p])).collect())
    assert got == batch == [("u2", "Bob"), ("u3", "")]


def tx(amount, time):
    return json.dumps({"name": "n", "amount": amount, "time": time})


def test_bank_balance_stream_store_and_records_agree(spark, records, land, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path)
    # made-up transactions for the test; "{bad" is deliberately broken JSON
    pieces = [[("a", tx(10, "2026-02-01T00:00:05Z"), 0, 0, at(0)), ("b", "{bad", 0, 1, at(1))],
              [("a", tx(5, "2026-02-01T00:00:01Z"), 0, 2, at(2)), ("a", tx(10, "2026-02-01T00:00:05Z"), 0, 0, at(0))],
              [("b", tx("7.5", "2026-02-01T00:00:09.250Z"), 1, 0, at(3))]]
    land(src, pieces[:1])
    run(jobs.bank_balance_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    land(src, pieces[1:], start=1)
    run(jobs.bank_balance_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    run(jobs.quarantine_transactions(spark, src, f"{base}/rejects", f"{base}/rck", max_files=1))
    got = sorted(tuple(r) for r in jobs.balances(spark, f"{base}/store").collect())
    everything = records([r for p in pieces for r in p])
    assert got == sorted(tuple(r) for r in bank.bank_balance(everything).collect())
    assert [(r[0], r[1], r[2]) for r in got] == [("a", 2, 15), ("b", 1, 7)]
    out = bank.balance_records(spark, f"{base}/store")
    assert out.count() == 3
    last = {r.key: r.value for r in out.groupBy("key").agg(F.max("value").alias("value")).collect()}
    assert last["b"] == '{"count":1,"balance":7,"time":"2026-02-01T00:00:09.250Z"}'
    assert spark.read.parquet(f"{base}/rejects").select("offset", "reason").collect()[0] == (1, "bad JSON")


def test_land_records_keeps_one_copy(spark, records, land, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path)
    pieces = [[("k", "v", 0, 0, at(0)), (None, None, 0, 1, at(1))],
              [("k", "v", 0, 0, at(0)), ("k", "v", 0, 2, at(2))]]
    land(src, pieces[:1])
    run(jobs.land_records(spark, src, f"{base}/landed", f"{base}/ck", max_files=1))
    land(src, pieces[1:], start=1)
    run(jobs.land_records(spark, src, f"{base}/landed", f"{base}/ck", max_files=1))
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{base}/landed").collect())
    assert got == [(0, 0), (0, 1), (0, 2)]


def test_enrichment_stream_sees_table_updates(spark, records, land, tmp_path):
    base = str(tmp_path)
    users_src, buys_src = f"{base}/users-src", f"{base}/buys-src"
    land(users_src, [[("u1", "Ann", 0, 0, at(0))]])
    land(buys_src, [[("u1", "book", 0, 0, at(1)), ("u2", "pen", 0, 1, at(2))]])
    run(jobs.user_table_stream(spark, users_src, f"{base}/users", f"{base}/uck"))
    run(jobs.enrich_purchases_stream(spark, buys_src, f"{base}/users", f"{base}/out", f"{base}/ck"))
    land(users_src, [[("u2", "Bob", 0, 1, at(3))]], start=1)
    land(buys_src, [[("u2", "lamp", 0, 2, at(4)), ("u2", "pen", 0, 1, at(2))]], start=1)
    run(jobs.user_table_stream(spark, users_src, f"{base}/users", f"{base}/uck"))
    run(jobs.enrich_purchases_stream(spark, buys_src, f"{base}/users", f"{base}/out", f"{base}/ck"))
    got = sorted((r.output, r.offset, r.value) for r in jobs.enriched_purchases(spark, f"{base}/out").collect())
    assert got == [
        ("inner-join-output", 0, "Purchase=book,UserInfo=Ann"),
        ("inner-join-output", 2, "Purchase=lamp,UserInfo=Bob"),
        ("left-join-output", 0, "Purchase=book,UserInfo=Ann"),
        ("left-join-output", 1, "Purchase=pen,UserInfo=null"),
        ("left-join-output", 2, "Purchase=lamp,UserInfo=Bob"),
    ]


def test_a_replayed_enrichment_reads_the_users_it_read_before(spark, records, land, tmp_path):
    base = str(tmp_path)
    land(f"{base}/users-src", [[("u1", "Ann", 0, 0, at(0))]])
    land(f"{base}/buys-src", [[("u1", "book", 0, 0, at(1)), ("u2", "pen", 0, 1, at(2))]])

    def enrich():
        run(jobs.enrich_purchases_stream(spark, f"{base}/buys-src", f"{base}/users", f"{base}/out", f"{base}/ck"))
        return sorted(map(tuple, jobs.enriched_purchases(spark, f"{base}/out").collect()))

    run(jobs.user_table_stream(spark, f"{base}/users-src", f"{base}/users", f"{base}/uck"))
    before = enrich()
    land(f"{base}/users-src", [[("u1", "Anna", 0, 1, at(3)), ("u2", "Bob", 0, 2, at(3))]], start=1)
    run(jobs.user_table_stream(spark, f"{base}/users-src", f"{base}/users", f"{base}/uck"))
    undo_last_commit(f"{base}/ck")
    assert enrich() == before


def test_a_replayed_batch_does_not_change_the_store(spark, records, land, tmp_path):
    """Drop the last commit from the checkpoint, as a crash after the sink
    wrote but before Spark recorded the batch would; the batch runs again
    under the same id and overwrites its own folder."""
    src, base = str(tmp_path / "src"), str(tmp_path)
    pieces = [[(None, "x y", 0, 0, at(0))], [(None, "y z", 0, 1, at(1))]]
    land(src, pieces)
    run(jobs.word_count_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    before = sorted(tuple(r) for r in jobs.word_counts(spark, f"{base}/store").collect())
    undo_last_commit(f"{base}/ck")
    run(jobs.word_count_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    after = sorted(tuple(r) for r in jobs.word_counts(spark, f"{base}/store").collect())
    assert before == after == [("x", 1), ("y", 2), ("z", 1)]


@pytest.mark.parametrize("seed", [3, 11])
def test_colour_counts_do_not_depend_on_split_or_arrival_order(spark, records, land, tmp_path, seed):
    import random

    rnd = random.Random(seed)
    users_ = ["ann", "bob", "cy", "Dee", " ed"]
    choices = ["red", "GREEN", "blue", "Blue", "yellow", "re d", ""]
    rows = [(None, f"{rnd.choice(users_)},{rnd.choice(choices)}", rnd.randrange(3), i, at(i)) for i in range(40)]
    rows += [rows[5], rows[17]]                                       # redelivered copies
    rnd.shuffle(rows)
    cuts = sorted(rnd.sample(range(1, len(rows)), 3))
    pieces = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    src, base = str(tmp_path / "src"), str(tmp_path)
    land(src, pieces[:2])
    count_colours(spark, src, base)
    land(src, pieces[2:], start=2)
    count_colours(spark, src, base)
    got = {r.colour: r["count"] for r in jobs.colour_counts(spark, f"{base}/store").collect()}
    expected = {r.colour: r["count"] for r in colours.favourite_colour_counts(records(rows)).collect()}
    assert got == expected


def test_user_table_does_not_depend_on_arrival_order(spark, records, land, tmp_path):
    import random

    rnd = random.Random(5)
    rows = [(rnd.choice(["u1", "u2", "U1", "u3 ", None]), rnd.choice(["a", "", None, '{"tier":"gold"}']),
             rnd.randrange(2), i, at(i // 2)) for i in range(40)]
    rnd.shuffle(rows)
    pieces = [rows[i:i + 10] for i in range(0, 40, 10)]
    src, base = str(tmp_path / "src"), str(tmp_path)
    land(src, pieces)
    run(jobs.user_table_stream(spark, src, f"{base}/store", f"{base}/ck", max_files=1))
    got = sorted(tuple(r) for r in jobs.user_table(spark, f"{base}/store").collect())
    expected = sorted(tuple(r) for r in users.user_table_snapshot(records(rows)).collect())
    assert got == expected


def test_per_record_balance_stream_matches_the_batch_changelog(spark, records, land, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path)
    pieces = [[("a", tx(10, "2026-02-01T00:00:05Z"), 0, 0, at(0)), ("b", "{bad", 0, 1, at(1)),
               ("a", tx(-3, "2026-02-01T00:00:02Z"), 1, 0, at(1))],
              [("a", tx(5, "2026-02-01T00:00:09Z"), 0, 2, at(2)), ("a", tx(10, "2026-02-01T00:00:05Z"), 0, 0, at(0)),
               ("b", tx(1, "1969-12-31T23:00:00Z"), 1, 1, at(3))]]
    land(src, pieces)
    run(changelogs.bank_balance_changelog_stream(spark, src, f"{base}/out", f"{base}/ck", max_files=1))
    got = sorted(tuple(r) for r in changelogs.balance_updates(spark, f"{base}/out").collect())
    everything = records([r for p in pieces for r in p])
    expected = sorted(tuple(r) for r in bank.bank_balance_changelog(everything).collect())
    assert got == expected


def test_offset_index_landing_keeps_one_copy_and_survives_replay(spark, records, land, tmp_path):
    import os

    src, base = str(tmp_path / "src"), str(tmp_path)
    pieces = [[("k", "v", 0, 0, at(0)), (None, None, 0, 1, at(1)), ("k", "w", 1, 0, at(1))],
              [("k", "v", 0, 0, at(0)), ("k", "v", 0, 2, at(2)), ("k", "x", 0, 5, at(3))],
              [("k", "w", 1, 0, at(1)), ("k", "y", 0, 3, at(4)), ("k", "y", 0, 3, at(4))]]
    args = (spark, src, f"{base}/landed", f"{base}/index", f"{base}/ck")
    land(src, pieces[:2])
    run(jobs.land_records_by_offset_index(*args, max_files=1))
    land(src, pieces[2:], start=2)
    run(jobs.land_records_by_offset_index(*args, max_files=1))
    commits = sorted(int(n) for n in os.listdir(f"{base}/ck/commits") if n.isdigit())
    for name in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        if os.path.exists(f"{base}/ck/commits/{name}"):
            os.remove(f"{base}/ck/commits/{name}")
    run(jobs.land_records_by_offset_index(*args, max_files=1))
    got = sorted((r.partition, r.offset) for r in jobs.landed_records(spark, f"{base}/landed").collect())
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 5), (1, 0)]
    ranges = sorted(tuple(r) for r in spark.read.parquet(f"{base}/index/v={commits[-1] + 1}/intervals").collect())
    assert ranges == [(0, 0, 0, 3), (0, 0, 5, 5), (1, 0, 0, 0)]


def test_merge_intervals_joins_touching_ranges(spark):
    pts = spark.createDataFrame([(0, 0, 5, 9), (0, 0, 1, 3), (0, 0, 4, 4), (0, 0, 11, 12), (0, 1, 0, 0),
                                 (0, 0, 7, 8)], "partition int, block bigint, lo bigint, hi bigint")
    got = sorted(tuple(r) for r in ranges.merge_intervals(pts).select("partition", "block", "lo", "hi").collect())
    assert got == [(0, 0, 1, 9), (0, 0, 11, 12), (0, 1, 0, 0)]
