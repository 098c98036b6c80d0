"""Benchmark passages, licences, quality and toxicity."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import decontamination, license_scan, quality, toxicity


def test_benchmark_windows_are_found_like_by_plain_search(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate((20, 13, 14, 5, 1, 0))]
    rows = [(i, " ".join(rng.choices(words, k=40)) + ", " + rng.choice(items)[1].upper() + "! x") for i in range(80)]
    benchmark = documents(items).withColumnRenamed("doc_id", "item_id")
    for part_bytes in (4_000_000, 60):
        got = {r.doc_id: r for r in decontamination.benchmark_hits(documents(rows), benchmark, part_bytes=part_bytes).collect()}
        for doc_id, text in rows:
            found = re.findall("[a-z0-9]+", text.lower())
            hit, names = set(), set()
            for item, passage in items:
                pattern = passage.split()
                n = min(13, len(pattern))
                for i in range(len(pattern) - n + 1 if n else 0):
                    for j in range(len(found) - n + 1):
                        if found[j:j + n] == pattern[i:i + n]:
                            hit.update(range(j, j + n))
                            names.add(str(item))
            spans = {i for span in got[doc_id].hits for i in range(span.start, span.end)}
            assert (spans, got[doc_id].items) == (hit, sorted(names))


def test_licence_phrases_and_templates(documents):
    rows = [(1, "Released under the MIT License. mit_license"), (2, "Licensed under CC BY-NC 4.0."), (3, "all lefts reserved"),
            (4, "the GNU General\nPublic License, version 3."), (5, "All rights reserved."), (6, "submit license")]
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in license_scan.license_report(documents(rows)).collect()}
    assert got[1] == (2, 3, 5, "mit", "mit")
    assert got[2] == (1, 2, 2, "cc-by", "cc-by,cc-by-nc")
    assert got[3] == (0, None, None, "", "")
    assert got[4][:4] == (1, 1, 1, "gpl")
    assert got[5] == (0, None, None, "", "all-rights-reserved")
    assert got[6][0] == 0


def test_repeated_rows_dont_add_up_to_a_licence(documents):
    # Half of the notice's rarest words stand in each of the first two rows; the others make all its words equally rare.
    others = "in source binary forms with or without modification are permitted provided that the following conditions met"
    rows = [(1, "redistribution and use"), (1, "redistribution and use"), (2, others), (3, others)]
    assert {r.labels for r in license_scan.license_report(documents(rows)).collect()} == {""}


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return (spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def test_good_documents_are_drawn_and_junk_is_not(labelled):
    documents, labels = labelled
    train = F.col("doc_id") % 2 == 0
    report = quality.importance_report(documents, labels.where(train)).join(labels.where(~train), "doc_id")
    shares = dict(report.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert shares[1] > 0.99
    assert shares[0] < 0.1


def test_a_few_wrong_labels_hardly_change_what_is_drawn(labelled):
    documents, labels = labelled

    def kept(labels):
        return {r.doc_id for r in quality.importance_report(documents, labels).where("kept").collect()}

    # One label in a hundred is turned around for this test.
    wrong = F.pmod(F.xxhash64("doc_id", F.lit("wrong")), F.lit(100)) == 0
    right = kept(labels)
    changed = kept(labels.withColumn("quality", F.when(wrong, 1 - F.col("quality")).otherwise(F.col("quality"))))
    assert len(right ^ changed) < 0.03 * len(right)


def test_a_draw_ends_where_junk_outweighs_good_documents():
    rng = np.random.default_rng(1)
    for _ in range(200):
        good, junk = (rng.integers(0, 12, rng.integers(1, 15)).astype(float) for _ in range(2))

        def cost(lowest):
            return 3 * (good < lowest).sum() + (junk >= lowest).sum()
        assert cost(quality.lowest_drawn(good, junk, 3)) == min(map(cost, np.arange(-0.5, 13)))


def test_held_out_toxic_documents_score_high(labelled):
    documents, labels = labelled
    train = F.col("doc_id") % 4 != 0
    scored = toxicity.toxicity_scores(documents, *toxicity.fit(documents, labels.where(train)))
    shares = dict(scored.join(labels.where(~train), "doc_id").groupBy("toxic").agg(
        F.avg((F.col("score") >= 0.5).cast("int"))).collect())
    assert shares[1] > 0.75
    assert shares[0] < 0.02


def test_disguised_words_are_restored():
    # A made-up text gives the character model; the insults are invented disguises.
    text = b"you are an idiot and a stupid loser with a clown on top of the scum " * 200
    symbols = np.concatenate([np.zeros(3, np.uint32), toxicity._SYMBOLS[np.frombuffer(text, np.uint8)]])
    runs = symbols[:-3] << 15 | symbols[1:-2] << 10 | symbols[2:-1] << 5 | symbols[3:]
    restorer = toxicity.Restorer(toxicity.log_probabilities(np.bincount(runs, minlength=1 << 20).astype(float)))
    assert restorer.restore("You 1d10t, a $tupid stuuupid l0ser") == "you idiot, a stupid stupid loser"
    assert restorer.restore("s c u m on top") == "scum on top"
    assert restorer.restore("nothing to see in 2024") == "nothing to see in 2024"


def test_disguises_are_found_in_linear_time_wherever_they_stand():
    def found(text):
        return [m[0] for m in toxicity._DISGUISED.finditer(text)]

    assert found("an 1d10t, l0ser26x; s.c.u.m _aaa1@1b") == ["1d10t", "l0ser26x", "s.c.u.m", "_aaa1", "@1b"]
    for unbroken in ("ab" * 500_000, "0" * 1_000_000, "4b2" * 300_000, "a_" * 500_000):
        start = time.process_time()
        found(unbroken)
        assert time.process_time() - start < 5


def test_odd_rows(documents, odd):
    labels = documents([(4, ""), (7, "")]).select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert quality.keep_good(odd, labels).columns == odd.columns
    assert quality.importance_report(odd, labels.limit(0)).where("kept").count() == odd.count()
    assert toxicity.toxicity_scores(odd, *toxicity.fit(odd, labels)).where("score between 0 and 1").count() == odd.count()
    assert license_scan.license_report(odd).count() == odd.count()
    benchmark = documents([(1, None), (2, ""), (None, "one")]).withColumnRenamed("doc_id", "item_id")
    report = {r.doc_id: r for r in decontamination.contamination_report(odd, benchmark).collect()}
    assert [i for i, r in report.items() if r.contaminated] == [4]
    assert decontamination.without_contaminated(odd, benchmark).count() == odd.count() - 1
    nothing = documents([])
    assert license_scan.license_report(nothing).count() == 0
    assert quality.keep_good(nothing, labels).count() == 0
    assert toxicity.toxicity_scores(nothing, *toxicity.fit(nothing, labels)).count() == 0
    assert decontamination.contamination_report(nothing, benchmark.limit(0)).count() == 0
