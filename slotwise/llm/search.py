"""Ranked search for words, by reading lists of documents in order of their weight."""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import saved

#: Distinct words of the items that are searched for together; more items take further passes.
BLOCK_WORDS = 200_000
#: Bytes of a text that are cut into words at once.
CHUNK = 1 << 20

#: Lower-cases A-Z and makes every other ASCII character that is no digit or letter a space.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_counts(text: bytes) -> Counter:
    """How often each word occurs in a UTF-8 text. Words are runs of digits, letters and non-ASCII characters."""
    folded, counts, start = text.translate(_FOLD), Counter(), 0
    while start < len(folded):
        end = folded.find(b" ", start + CHUNK)
        end = len(folded) if end < 0 else end
        counts.update(folded[start:end].split())
        start = end
    return counts


def _blocks(items: DataFrame, words: int):
    """The items as ([id], [numbers of its words], {word: number}), some at a time."""
    ids, terms, numbers = [], [], {}
    for item, text in items.orderBy(items.columns[0]).toLocalIterator():
        found = word_counts(bytes(text or b""))
        if not ids or ids[-1] != item:
            if len(numbers) >= words:
                yield ids, terms, numbers
                ids, terms, numbers = [], [], {}
            ids.append(item)
            terms.append(set())
        terms[-1].update(numbers.setdefault(w, len(numbers)) for w in found)
    if ids:
        yield ids, terms, numbers


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Which of the numbered words each document holds, and how often. Documents without words are left out."""
    schema = "doc_id bigint, size bigint, terms array<int>, counts array<int>"
    types = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def index(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = word_counts(text.as_buffer().to_pybytes()) if text.is_valid else None
                if counts:
                    known = {numbers[w]: n for w, n in counts.items() if w in numbers}
                    rows.append((doc, counts.total(), list(known), list(known.values())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return saved(docs.mapInArrow(index, schema), "word-lists")


def top_scores(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (numbers and total weights) that may be among the `k` heaviest, none lighter than `bar`.

    `lists` holds the documents of each word with their weights, heaviest first. They are
    read from the top. What was read of a document is the least it can weigh; with the next unread
    weight of every other list it is the most. Once no unread document can reach the k-th best,
    the rest of the lists only settles those that still can.
    """
    least = np.zeros(n_docs, np.int64)
    read = [0] * len(lists)
    ahead = [int(weights[0]) for _, weights in lists]
    while True:
        kth = np.partition(least, -k)[-k] if n_docs > k else 0
        bar = max(bar, int(kth), 1)
        if sum(ahead) < bar:
            break
        level = max(ahead) // 2
        for i, (docs, weights) in enumerate(lists):
            if ahead[i] and ahead[i] >= level:
                end = len(weights) - int(np.searchsorted(weights[::-1], max(level, 1)))
                least[docs[read[i] : end]] += weights[read[i] : end]
                read[i], ahead[i] = end, int(weights[end]) if end < len(weights) else 0
    most = least + sum(ahead)
    for (docs, _), end, weight in zip(lists, read, ahead):
        most[docs[:end]] -= weight
    possible = most >= bar
    for (docs, weights), end in zip(lists, read):
        rest = possible[docs[end:]]
        least[docs[end:][rest]] += weights[end:][rest]
    found = np.flatnonzero(possible & (least >= bar))
    return found, least[found]


def _best(index: DataFrame, terms: list[np.ndarray], word_weights: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The `k` best documents for every item within each task: item (its number), doc_id, score."""
    types = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches):
        best = {}
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            # Python's integers, since these products can exceed 64 bits
            lengths = np.array([50 + 50 * size * n_docs // n_words for size in sizes], np.int64)
            words, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            docs = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            weights = word_weights[words] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths[docs]))
            order = np.lexsort((-weights, words))
            docs, weights = docs[order], weights[order]
            starts = np.searchsorted(words[order], np.arange(len(word_weights) + 1))
            for item, numbers in enumerate(terms):
                lists = [(docs[a:b], weights[a:b]) for a, b in zip(starts[numbers], starts[numbers + 1]) if a < b]
                if lists:
                    old_ids, old_scores = best.get(item, (ids[:0], ids[:0]))
                    found, scores = top_scores(lists, len(ids), k, int(old_scores[-1]) if len(old_scores) == k else 1)
                    found, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
                    first = np.lexsort((found, -scores))[:k]
                    best[item] = found[first], scores[first]
        for item, (found, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item, np.int32)), pa.array(found), pa.array(scores)], schema=types)

    return index.mapInArrow(search, "item int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 50, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The `k` documents that fit each item best: item_id, rank, doc_id, score.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. A document
    scores for every distinct word of the item that it holds: more for rare words, for repeated ones, and
    the shorter it is. Equal scores go by ascending doc_id, and documents that score nothing are left out.

    The documents are indexed where they are read. For every batch of them, each word's
    documents are sorted by weight and read from the top until the best `k`, their order and
    their scores are certain. Only those leave a task. Items are handled in blocks of
    about `block_words` distinct words, with a pass over the documents for each.

    A null text has no words, and an item without words has no result. Documents without a
    doc_id can't be named and take no part. Rows that share a doc_id are documents of
    their own; rows that share an item_id, null included, are one item with the words of all.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    queries = items.select("item_id", F.col("text").cast("binary"))
    item_type = queries.schema["item_id"].dataType
    spark = docs.sparkSession
    found = [spark.createDataFrame([], f"item_id {item_type.simpleString()}, doc_id bigint, score bigint")]
    for ids, terms, numbers in _blocks(queries, block_words):
        index = _index(texts, numbers)
        n_docs, n_words = index.agg(F.count("*"), F.sum("size")).first()
        weights = np.zeros(len(numbers), np.int64)
        for word, holding in index.select(F.explode("terms").alias("word")).groupBy("word").count().toLocalIterator():
            weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
        best = _best(index, [np.array(sorted(t), np.int64) for t in terms], weights, n_docs, n_words, k)
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_type.simpleString()}")
        found.append(best.join(names, "item").select("item_id", "doc_id", "score"))
    order = [F.desc("score"), F.asc("doc_id")]
    # parts of an item first, so that no task gets the finds of all others
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    near = reduce(DataFrame.unionByName, found).withColumn("place", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order)))
    ranked = near.where(F.col("place") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
