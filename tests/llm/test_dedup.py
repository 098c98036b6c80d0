"""Removal of repeated words and lines, and near-duplicate groups, against plain versions."""

import itertools
import random
import re

import numpy as np
import pytest

from tributary.llm import line_dedup, near_dedup, spans, substring_dedup

WHITE = r"[^\x20\x09-\x0D]+"


def corpus(seed: int, size: int = 60) -> list[tuple[int, str]]:
    """Made-up texts with copies, near copies, shared passages and loops."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=30))
    texts = []
    for _ in range(size):
        kind = rng.random()
        text = rng.choices(words, k=rng.randint(0, 120))
        if texts and kind < 0.3:
            text = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
        elif kind < 0.5:
            text.insert(len(text) // 2, passage)
        elif kind < 0.6:
            text = text[:3] * 20
        texts.append(" ".join(text))
    return list(enumerate(texts))


def test_repeated_windows_lose_their_words(documents):
    rows = corpus(1)
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = re.findall(WHITE, text)
        kept = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                kept[i:i + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = " ".join(itertools.compress(words, kept))
    got = {r.doc_id: r.kept for r in substring_dedup.without_repeats(documents(rows)).collect()}
    assert got == expected
    assert any(len(expected[i].split()) < len(text.split()) for i, text in rows)


def test_windows_that_share_a_hash_are_told_apart(monkeypatch):
    hash_runs = spans.hash_runs
    monkeypatch.setattr(spans, "hash_runs", lambda *a: hash_runs(*a) % np.uint64(50))
    rng = random.Random(5)
    texts = [rng.choices([f"w{i}" for i in range(12)], k=rng.randint(3, 40)) for _ in range(40)]
    seen, expected = set(), set()
    for n, words in enumerate(texts):
        for i in range(len(words) - 2):
            if tuple(words[i:i + 3]) in seen:
                expected.update((n, j) for j in range(i, i + 3))
            seen.add(tuple(words[i:i + 3]))
    runs = substring_dedup.repeats_in_bucket("\n".join(map(" ".join, texts)).encode(), np.arange(40), np.zeros(40, np.int64), 3)
    assert {(n, i) for n, start, end in zip(*runs, strict=True) for i in range(start, end)} == expected
    assert 0 < len(expected) < sum(map(len, texts))


@pytest.mark.parametrize("percent", [50, 80])
def test_groups_are_those_of_all_pairs(documents, percent):
    rows = corpus(2, 90)
    sets = {}
    for doc_id, text in rows:
        words = re.findall(WHITE, text.lower())
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = dict.fromkeys(sets)
    for i in group:
        group[i] = i
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    got = near_dedup.near_duplicates(documents(rows), shingle_words=4, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert len(set(group.values())) < len(group)


def test_pairs_need_enough_collisions(documents):
    """Any two texts share at most one of their four passages, yet through others all of them meet."""
    rows = [(i, " ".join(f"p{(i + step) % 30}_{j}" for step in (0, 5, 11, 18) for j in range(30))) for i in range(30)]
    rows.append((30, rows[7][1] + " end"))
    signed = near_dedup.signatures(documents(rows))
    matches = near_dedup.least_matches(80)
    met = near_dedup.connected_components(near_dedup.meeting_documents(signed, matches))
    assert met.count() > 5
    assert [tuple(r) for r in near_dedup.colliding_links(signed, met, matches).distinct().collect()] in ([(30, 7)], [(7, 30)])
    assert [near_dedup.least_matches(p) for p in (10, 50, 80, 100)] == [1, 3, 13, 32]


def test_links_of_all_cells_connect_what_similar_pairs_do():
    rng = np.random.default_rng(4)
    for chance in (0.02, 0.1, 0.9):
        linked = rng.random((24, 24)) < chance
        linked |= linked.T
        block = rng.permutation(np.repeat(np.arange(4), 6))
        found, n = np.eye(24, dtype=bool), 0
        for row, column in itertools.combinations_with_replacement(range(4), 2):
            ids = rng.permutation(np.flatnonzero((block == row) | (block == column)))
            links = near_dedup.cell_links(ids, block[ids], linked[np.ix_(ids, ids)])
            found[links["a"].to_numpy(), links["b"].to_numpy()] = True
            n += len(links)
        assert (near_dedup.lowest_linked(found | found.T) == near_dedup.lowest_linked(linked)).all()
    assert n < 24 + 2 * 6


def test_a_large_family_is_compared_in_cells(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 4)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(["x" * (i % 7 + 1) if j == 3 * i % 200 else w for j, w in enumerate(base)])) for i in range(150)]
    got = near_dedup.near_duplicates(documents(rows)).collect()
    assert {r.component_id for r in got} == {0}


def test_later_runs_of_lines_go(documents):
    a, b, c, short = (" ".join(f"{x}{i}" for i in range(12)) for x in "abc"), None, None, "all rights reserved"
    a, b, c = a
    rows = [(1, f"own one\n{a}\n{b}\n{short}"), (2, f"own two\n{a}\n\n{b}\nmore\n{short}"), (3, f"{c}\n{a}"), (4, f"{b}\n{c}\n{b}")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert got[1] == rows[0][1]
    assert got[2] == f"own two\nmore\n{short}"
    assert got[3].startswith(c)
    long = " ".join(f"d{i}" for i in range(60))
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(
        documents([(1, f"x\n{long}"), (2, f"{long}\ny"), (3, f"z\n{long}\n{long}")])).collect()}
    assert got == {1: f"x\n{long}", 2: "y", 3: "z"}


def test_every_repeated_run_of_lines_goes_whatever_followed_its_passage_before(documents):
    rng = random.Random(3)
    lines = [" ".join(f"{x}{i}" for i in range(rng.choice((3, 8, 12, 25)))) for x in "abcdefgh"]
    rows = [(i, "\n".join(rng.choices([*lines, ""], k=rng.randint(1, 7)) + [f"own {i}"])) for i in range(150)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        full = [(n, line) for n, line in enumerate(text.split("\n")) if line]
        gone = set()
        for a, b in itertools.combinations(range(len(full) + 1), 2):
            run = tuple(line for _, line in full[a:b])
            if sum(len(line.split()) for line in run) >= 20:
                if run in seen:
                    gone.update(range(full[a][0], full[b - 1][0] + 1))
                seen.add(run)
        expected[doc_id] = gone
    found = {i: set() for i in expected}
    for r in line_dedup.repeated_lines(documents(rows), passage_words=20).collect():
        found[r.doc_id].update(range(r.start, r.end))
    assert found == expected

    x, y, z = (" ".join(f"{c}{i}" for i in range(12)) for c in "xyz")
    for first, second in ((y, z), (z, y)):
        rows = [(1, f"{x}\n{first}"), (2, f"{x}\n{second}\ntwo"), (3, f"{x}\n{second}\nthree")]
        got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
        assert got == {1: rows[0][1], 2: f"{second}\ntwo", 3: "three"}


def test_odd_rows(documents, odd):
    kept = substring_dedup.without_repeats(odd).collect()
    assert len(kept) == odd.count()
    assert {r.kept for r in kept if r.doc_id == 5} == {"twice the same row"}
    assert [r.n_removed for r in kept if r.doc_id == 6] == [49_999]
    groups = near_dedup.near_duplicates(odd).collect()
    assert all(r.kept for r in groups)
    assert sorted(r.n_shingles for r in groups if r.doc_id in (1, 2, 3, 4, 6)) == [0, 0, 0, 1, 1]
    lines = line_dedup.without_repeated_lines(odd.drop("n_lines"))
    assert sorted(map(str, lines.select("doc_id", "text").collect())) == sorted(map(str, odd.select("doc_id", "text").collect()))
    assert near_dedup.one_of_each(odd).columns == odd.columns
    for operator in (substring_dedup.without_repeats, near_dedup.near_duplicates, line_dedup.without_repeated_lines):
        assert operator(documents([])).count() == 0
