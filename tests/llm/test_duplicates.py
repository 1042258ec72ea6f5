"""Duplicate operators against brute force. All texts and vectors are made up for the tests."""

import random

import numpy as np
import pytest

from slotwise.llm.components import components
from slotwise.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from slotwise.llm.near_duplicates import drop_near_duplicates, near_duplicates
from slotwise.llm.vector_duplicates import _blocks, vector_duplicates


def smallest_reachable(ids, linked):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 200), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    want = smallest_reachable({i for p in links for i in p}, links)
    assert got == {i: c for i, c in want.items() if i != c}


def test_exact_duplicates_split_late_and_keep_the_largest_id(spark, docs):
    long = "a" * 5000
    rows = [(1, "x"), (2, "x"), (3, None), (4, ""), (5, long), (6, long[:-1] + "b"), (7, long), (8, "X"), (None, "x"), (9, "é" * 40), (10, "é" * 40)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs(rows)).collect()}
    assert got == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (7, 2, False), 6: (6, 1, True),
        7: (7, 2, True), 8: (8, 1, True), None: (None, 1, True), 9: (10, 2, False), 10: (10, 2, True),
    }
    kept = drop_exact_duplicates(docs(rows))
    assert kept.columns == docs(rows).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 6, 7, 8, 10]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_brute_force(spark, docs, words):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, " \n"), (2, "one"), (3, "ONE"), (4, "a b"), (None, "one")]
    for base in range(6):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([12, 80, 150]))]
        for copy in range(12):
            edited = [w if rng.random() > 0.02 else rng.choice(vocabulary) for w in text]
            rows.append((10 + base * 20 + copy, " ".join(edited)))

    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    got = near_duplicates(docs(rows), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    kept = {r.doc_id for r in drop_near_duplicates(docs(rows), words).collect()}
    assert kept == {i for i in sets if want[i] == i} | {None}


@pytest.mark.parametrize("block", [300, 500_000])
def test_many_unlinked_groups_in_shared_buckets(spark, docs, block):
    """Variants of one text, too far from each other to be linked, with near copies of each, in one task or many."""
    rng = random.Random(8)
    text, rows = [f"w{i}" for i in range(120)], []
    for variant in range(110):
        changed = [w if rng.random() > 0.1 else f"v{rng.randrange(10**6)}" for w in text]
        rows += [(len(rows) + i, " ".join(w if rng.random() > 0.02 else f"c{rng.randrange(10**6)}" for w in changed)) for i in range(3)]
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    assert len(set(want.values())) > 50
    assert {r.doc_id: r.component_id for r in near_duplicates(docs(rows), words=2, block=block).collect()} == want


def test_vector_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    vectors = [base[i % 30] + 0.12 * rng.standard_normal(16) for i in range(300)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, rows[7][1]), (401, rows[7][1]), (402, None), (403, [0.0] * 16), (404, [float("nan")] * 16), (405, [None] * 16), (406, []), (407, [1.0])]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 402}
    linked = [(a, b) for a in usable for b in usable if a < b and usable[a] @ usable[b] >= 0.9]
    want = smallest_reachable([i for i, _ in rows], linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert got == {i: (sum(i in p for p in linked), want[i], want[i] == i) for i, _ in rows}


def test_vector_links_count_at_both_ends_and_for_every_length(spark):
    rng = np.random.default_rng(5)
    rows = []
    for length, groups, size in ((12, 400, 8), (7, 60, 5), (3, 1, 2)):
        base = rng.standard_normal((groups, length))
        spread = rng.uniform(0.05, 0.35, groups)
        rows += [(len(rows) + i, (base[i % groups] + spread[i % groups] * rng.standard_normal(length)).tolist()) for i in range(groups * size)]
    rows += [(9000, [1.0]), (9001, [2.0]), (9002, [-1.0])]
    want = {}
    for length in {len(v) for _, v in rows}:
        ids = [i for i, v in rows if len(v) == length]
        x = np.array([v for _, v in rows if len(v) == length])
        x /= np.linalg.norm(x, axis=1)[:, None]
        near = x @ x.T >= 0.9
        least = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)))])
        want |= {i: (int(n) - 1, least[i]) for i, n in zip(ids, near.sum(1))}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), recall=1.0).collect()}
    assert got == want


def test_large_cells_are_spread_over_blocks():
    first, spread = _blocks(np.array([0, 5000, 3000, 3000, 20_000, 0, 1, 8192]))
    assert spread.tolist() == [0, 1, 1, 1, 3, 0, 1, 1]
    assert first[[1, 2, 3, 4, 6, 7]].tolist() == [0, 0, 1, 2, 5, 6]


def test_empty_tables(spark, docs):
    assert exact_duplicates(docs([])).count() == near_duplicates(docs([])).count() == 0
    assert vector_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
