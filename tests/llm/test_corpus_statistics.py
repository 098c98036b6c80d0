"""Resampling towards a target, vocabulary divergence and SimHash groups, against plain versions."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tributary.llm import simhash, source_divergence, target_resampling
from tributary.llm.tables import pieces


def lower(text):
    return (text or "").encode().lower().decode()


def made_up_texts(seed: int, size: int) -> list[str | None]:
    """Made-up texts of few different words, with odd separators, some null or empty."""
    rng = random.Random(seed)
    words = ["Ab", "cd", "EF", "gé", "日本", "h1", "22", "x"] + [f"w{i}" for i in range(30)]
    made = [None, "", " \n", "Ab", "-,-"]
    while len(made) < size:
        made.append("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ", ", "\x00", "\x85 "])
                            for _ in range(rng.randint(1, 60))))
    return made


def test_pieces_cut_no_word():
    text = b"one two  three\tfour" * 50
    for most in (1, 7, 100, 10_000):
        parts = list(pieces(text, re.compile(rb"\s"), most))
        assert b"".join(parts) == text
        assert [w for part in parts for w in part.split()] == text.split()
    assert list(pieces(b"unbroken", re.compile(rb"\s"), 3)) == [b"unbroken"]


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_draw_follows_gains_and_noise(documents):
    rows, wanted = list(enumerate(made_up_texts(1, 120))), made_up_texts(2, 12)
    raw, target = (Counter(b for text in texts for b in plain_features(text)[1]) for texts in ([t for _, t in rows], wanted))
    in_raw, in_target = sum(raw.values()), sum(target.values())
    expected, takes_part = {}, []
    for doc_id, text in rows:
        n_words, found = plain_features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (in_raw + 10_000) / ((raw[b] + 1) * (in_target + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))
        expected[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            takes_part.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(takes_part)[:25 * len(takes_part) // 100], 1):
        expected[doc_id][3] = rank
    got = target_resampling.resample(documents(rows), documents(list(enumerate(wanted))))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == expected
    assert sum(row[3] is not None for row in expected.values()) > 10


def test_runs_continue_over_pieces(monkeypatch):
    text = lower(" ".join(made_up_texts(3, 40)[5:])).encode()
    splitter = target_resampling.Split(target_resampling.Regex(target_resampling._NOT_WORD), "removed")
    separator = re.compile(target_resampling._NOT_WORD.encode())
    for longest in (1, 2, 3):
        whole = target_resampling.word_runs(text, splitter, separator, longest)
        for most in (1, 10, 100):
            monkeypatch.setattr(target_resampling, "pieces", lambda t, s: pieces(t, s, most))
            n_words, found = target_resampling.word_runs(text, splitter, separator, longest)
            assert (n_words, sorted(found)) == (whole[0], sorted(whole[1]))
        monkeypatch.undo()


def plain_divergence(rows, least_documents, top_terms):
    held, used, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = lower(text), lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        held[lang].update(set(terms))
        used[lang, source].update(terms)
        groups.add((lang, source))
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in held[lang].items() if n >= least_documents]
        sources = sorted(s for name, s in groups if name == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

        own = {s: shares(used[lang, s]) for s in sources}
        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if used[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells", [2_000_000, 12])
def test_divergences_are_those_of_plain_counts(spark, monkeypatch, cells):
    rng = random.Random(4)
    rows = [(text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "z", None])) for text in made_up_texts(5, 300)]
    rows += [("rare words only", "xx", "a"), (None, "xx", "b")]
    monkeypatch.setattr(source_divergence, "CELLS_HELD", cells)
    table = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).repartition(5)
    got = source_divergence.source_divergence(table, least_documents=9, top_terms=7).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_divergence(rows, 9, 7)


def test_stripes_may_be_written_early(spark):
    rows = [(text, "en", str(i % 3)) for i, text in enumerate(made_up_texts(6, 100)) if text is not None]
    table = spark.createDataFrame(rows, "text string, lang string, source string")

    def merged(counts_held):
        stripes = source_divergence.term_stripes(table, counts_held)
        return {(r.term, r.documents, tuple(sorted(zip(r.sources, r.counts))))
                for r in source_divergence.merged_stripes(stripes, 2).collect()}
    assert merged(5) == merged(500_000)


def test_shares_are_exact_for_large_counts():
    import numpy as np
    counts, totals = [3, 10 ** 15 - 7, 123_456_789_012_345], [7, 10 ** 15, 9 * 10 ** 15]
    assert source_divergence.billionths(np.array(counts), np.array(totals)).tolist() == [
        1 + 10 ** 9 * c // t for c, t in zip(counts, totals)]


def plain_fingerprint(text, size):
    words = lower(text).encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def lowest_reachable(prints, bits=2):
    group = {i: i for i in prints}
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= bits]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprints_are_majority_votes(documents):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(400)]
    rows = list(enumerate(made_up_texts(8, 40)))
    for i in range(40, 90):  # near copies: a word or two differ
        words = list(base)
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = "other"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r for r in simhash.fingerprint_groups(documents(rows), shingle_words=3).collect()}
    prints = {doc_id: plain_fingerprint(text, 3) for doc_id, text in rows}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == lowest_reachable(prints)


def test_close_fingerprints_are_linked_like_by_all_pairs(spark):
    rng = random.Random(9)
    prints = {}
    for start in [0, 2 ** 63, *(rng.getrandbits(64) for _ in range(20))]:
        value = start
        for _ in range(25):  # chains whose neighbours differ in up to four bits
            prints.setdefault(value, rng.getrandbits(40))
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    rows = [(doc_id, value - (value >> 63 << 64)) for value, doc_id in prints.items()]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    links = simhash.close_fingerprints(simhash.shared_byte_lists(table)).collect()
    by_id = {doc_id: value for value, doc_id in prints.items()}
    assert all((by_id[a] ^ by_id[b]).bit_count() <= 2 for a, b in links)
    groups = {r.doc_id: r.component_id for r in simhash.connected_components(
        simhash.close_fingerprints(simhash.shared_byte_lists(table))).collect()}
    assert {i: groups.get(i, i) for i in by_id} == lowest_reachable(by_id)


def test_odd_rows(documents, odd):
    named = odd.withColumns({"lang": F.lit(None).cast("string"), "source": F.col("doc_id").cast("string")})
    drawn = target_resampling.resample(odd, odd)
    assert drawn.count() == odd.count()
    assert [r.doc_id for r in drawn.where("rank is not null").collect()] == []
    assert {r.doc_id: r.n_features for r in drawn.collect()} | {None: 9, 1: 0, 2: 0, 3: 0, 4: 1, 6: 99_999} == {
        r.doc_id: r.n_features for r in drawn.collect()}
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.fingerprint_groups(odd).collect()}
    assert [groups[i, 0] for i in (1, 2, 3)] == [1, 1, 1]
    assert source_divergence.source_divergence(named, least_documents=1).where("part = 'term'").count() > 0
    assert target_resampling.resample(documents([]), documents([])).count() == 0
    assert target_resampling.resample(odd, documents([])).count() == odd.count()
    assert simhash.fingerprint_groups(documents([])).count() == 0
    assert source_divergence.source_divergence(named.limit(0)).count() == 0
