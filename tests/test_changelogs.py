"""Live changelogs equal the batch changelogs for any split, across stops and replays."""

import json
import os
import random

from conftest import at, undo_last_commit
from tributary.plans import bank, colours, text
from tributary.session import tables_dir
from tributary.streaming import changelogs
from tributary.streaming.runner import run_to_end


def logs(seed: int) -> list[tuple]:
    """Made-up records in log order: lines, votes and transactions in one, with some broken values."""
    rng = random.Random(seed)
    users, words = ["ann", "bob", "cy", "", "Dee"], ["a", "A", "b", "", "c,"]
    rows = []
    for i in range(60):
        value = rng.choice([
            None, " ".join(rng.choices(words, k=rng.randint(0, 6))),
            f"{rng.choice(users)},{rng.choice(['red', 'Red', 'blue', 'green', 'pink'])}",
            json.dumps({"name": "n", "amount": rng.randint(-50, 50), "time": f"2026-02-01T00:00:{rng.randint(10, 59)}Z"})])
        rows.append((rng.choice(["u1", "u2", None]), value, rng.randrange(2), i, at(i // 2)))
    return sorted(rows, key=lambda r: (r[4], r[2], r[3]))


def test_updates_equal_the_batch_changelogs(spark, records, tmp_path):
    seed = 1
    rng, rows, base = random.Random(seed), logs(seed), str(tmp_path)
    cuts = [0, *sorted(rng.sample(range(1, len(rows)), 3)), len(rows)]
    log = f"{base}/votes"

    def word(**options):
        return [changelogs.word_count_changelog_stream(spark, f"{base}/src", f"{base}/words", f"{base}/ck-words", **options)]

    def balance(**options):
        return [changelogs.bank_balance_changelog_stream(spark, f"{base}/src", f"{base}/balances", f"{base}/ck-balances", **options)]

    def colour(**options):
        run_to_end(changelogs.stage_votes(spark, f"{base}/src", log, f"{base}/ck-log", **options))
        return [changelogs.favourite_colour_changelog_stream(spark, log, f"{base}/colours", f"{base}/ck-colours", compact_every=2)]

    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = rows[start:end] + rng.sample(rows[:end], 4)  # records delivered again
        rng.shuffle(part)
        records(part).coalesce(1).write.parquet(f"{base}/src/{i}")
        if i == 0:
            continue  # the first run finds two files
        for stream in (word, balance, colour):
            for query in stream(max_files=1):
                run_to_end(query)
    for name, stream in (("words", word), ("balances", balance), ("colours", colour)):
        undo_last_commit(f"{base}/ck-{name}")
        for query in stream():
            run_to_end(query)

    def same(got, expected):
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        assert got.dtypes == expected.dtypes

    everything = records(rows)
    same(changelogs.word_updates(spark, f"{base}/words"), text.word_count_changelog(everything))
    same(changelogs.balance_updates(spark, f"{base}/balances"), bank.bank_balance_changelog(everything))
    same(changelogs.colour_updates(spark, f"{base}/colours"), colours.favourite_colour_changelog(everything))


def test_streams_leave_no_intermediate_tables(spark, records, tmp_path):
    before = set(os.listdir(tables_dir(spark).removeprefix("file:"))) if os.path.isdir(tables_dir(spark).removeprefix("file:")) else set()
    records(logs(3)).coalesce(1).write.parquet(f"{tmp_path}/src/0")
    run_to_end(changelogs.word_count_changelog_stream(spark, f"{tmp_path}/src", f"{tmp_path}/words", f"{tmp_path}/ck"))
    assert set(os.listdir(tables_dir(spark).removeprefix("file:"))) <= before
