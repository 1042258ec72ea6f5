"""Repeated passages against comparing all of them. All texts are made up for the tests."""

import hashlib
import random

import pytest

from slotwise.llm import repeated_passages as module
from slotwise.llm.repeated_passages import repeated_passages


def by_hand(rows, size):
    seen, answers = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - size + 1 if doc is not None else 0):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        answers.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return answers


def made_up(rng, n):
    vocabulary = [f"w{i}" for i in range(40)] + ["é本"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [text(n) for n in (19, 20, 21, 60, 200)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a " * 500), (None, "a " * 30), (None, "b")]
    for i in range(n):
        parts = [text(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "edited"
            parts += [passage, text(rng.randint(0, 30))]
        rows.append((rng.randrange(1 << 40), rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(-5 - i, rows[20][1]) for i in range(5)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("tree, suffixes, text", [(10_000, 50_000, 1 << 22), (5, 50, 3000), (1, 1, 1)])
def test_equals_comparing_all_passages(spark, docs, monkeypatch, tree, suffixes, text):
    # small limits, so that prefixes are made longer and little is looked at together
    monkeypatch.setattr(module, "TREE", tree)
    monkeypatch.setattr(module, "SUFFIXES", suffixes)
    monkeypatch.setattr(module, "TEXT", text)
    rows = made_up(random.Random(tree), 150)
    found = repeated_passages(docs(rows).repartition(6), 20).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted((tuple(r) for r in found), key=key) == sorted(by_hand(rows, 20), key=key)


def test_repeated_rows_and_empty_tables(spark, docs):
    text = " ".join(f"w{i}" for i in range(30))
    found = repeated_passages(docs([(4, text), (4, text), (5, text + " end")])).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in found) == [(4, 0, text), (4, 0, text), (5, 30, "end")]
    assert repeated_passages(docs([])).count() == 0
