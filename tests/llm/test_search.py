"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re

import pytest

from slotwise.llm.search import search, word_counts

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, items, k):
    found = {i: words(t) for i, t in docs if i is not None and words(t)}
    n_docs, n_words = len(found), sum(map(len, found.values()))
    best = {}
    for item, terms in items.items():
        scores = []
        for doc, own in found.items():
            length = 100 - 50 + 50 * len(own) * n_docs // n_words
            score = 0
            for term in terms & set(own):
                holding = sum(term in set(other) for other in found.values())
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1))) * (10**9 * own.count(term) // (1000 * own.count(term) + 20 * length))
            scores += [(-score, doc)] if score else []
        best[item] = [(place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return {item: found for item, found in best.items() if found}


@pytest.mark.parametrize("block_words", [1, 1000])
def test_search_equals_scoring_every_document(spark, docs, block_words):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "Straße", "x-y", "THE", "the"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    rows = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(9)] + [(2000, None), (2001, ""), (2002, "..."), (None, text(20)), (2003, "THE the,The\x7fthe\x00w1")]
    asked = [(i, text(12)) for i in range(6)] + [(6, "nowhere"), (7, None), (8, "the É"), (8, "w3 w3"), (None, "w5"), (3, "w9")]
    items = {}
    for item, wanted in asked:
        items.setdefault(item, set()).update(words(wanted))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        found = search(docs(rows), spark.createDataFrame(asked, "item_id bigint, text string").selectExpr("1 AS score", "*"), 10, block_words).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {}
    for r in sorted(found, key=lambda r: r.rank):
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert got == every_score(rows, items, 10)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr("slotwise.llm.search.CHUNK", 7)
    text = "Some words, é本 and-more " * 50
    assert {w.decode(): n for w, n in word_counts(text.encode()).items()} == {w: words(text).count(w) for w in words(text)}


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(docs([]), items).count() == search(docs([(1, "a")]), items.limit(0)).count() == 0
    assert search(docs([(1, "...")]), items).columns == ["item_id", "rank", "doc_id", "score"]
