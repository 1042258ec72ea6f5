"""Passages that documents repeat from earlier ones, found in suffix trees of words."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import saved

#: Words of the prefix that decides which tree a suffix belongs to.
PREFIX = 5
#: Suffixes of one tree. A prefix that more of them share is made longer.
TREE = 10_000
#: Bytes of text that are cut into words at once, and suffixes whose trees are built at once.
TEXT, SUFFIXES = 4 << 20, 50_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(29)


def _sequences(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every `size` codes in a row."""
    found = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        found = found * _ODD + codes[i : i + len(found)]
    return _mixed(found)


def _least(codes: np.ndarray, size: int) -> np.ndarray:
    """The least of every `size` codes in a row."""
    span = 1
    while span < size:
        step = min(span, size - span)
        codes = np.minimum(codes[: max(len(codes) - step, 0)], codes[step:])
        span += step
    return codes


class Windows:
    """All windows of `size` words in some texts, in order.

    Every window has an anchor: the least of its sequences of five words, by a code. Equal
    windows have equal anchors, and neighbours mostly share one.
    """

    def __init__(self, texts: list[bytes], size: int):
        self.text = b"\n".join(texts)
        data = np.frombuffer(self.text, np.uint8)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        limits = np.cumsum([len(t) + 1 for t in texts])
        row = np.searchsorted(limits, self.starts, "right")
        first = np.searchsorted(self.starts, limits - np.array([len(t) + 1 for t in texts]))
        lengths = self.ends - self.starts
        codes = np.zeros(len(lengths), np.uint64)
        if len(codes):
            powers = np.cumprod(np.full(lengths.max(), _ODD))
            letters = np.flatnonzero(inside[1:-1])
            places = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            codes = _mixed(np.add.reduceat((data[letters] + np.uint64(1)) * powers[places], np.cumsum(lengths) - lengths))
        prefixes, span = _sequences(codes, PREFIX), size - PREFIX + 1
        anchors = _least(prefixes, span)
        self.at = np.flatnonzero(row[: len(anchors)] == row[size - 1 :][: len(anchors)])
        # a sequence is an anchor if it is the least one in any window that holds it
        used = np.zeros(len(anchors) + 2 * span - 2, np.uint64)
        used[self.at + span - 1] = anchors[self.at]
        begin = np.flatnonzero(~_least(~used, span)[: len(prefixes)] == prefixes)
        #: For every place where an anchor begins: its text and the anchor.
        self.anchor_row, self.anchors = row[begin], prefixes[begin].view(np.int64)
        #: For every window: its text, its first word's number there, its anchor, and a code of its own.
        self.row = row[self.at]
        self.place = self.at - first[self.row]
        self.anchor = anchors[self.at].view(np.int64)
        self.code = _sequences(codes, size)[self.at].view(np.int64)
        self.size = size

    def runs(self, chosen: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of neighbouring `chosen` windows with equal keys: the first one's number and their count."""
        at = np.flatnonzero(chosen)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(self.at[at]) != 1) | (np.diff(self.row[at]) != 0) | (np.diff(keys[at]) != 0)
        starts = np.flatnonzero(new)
        return at[starts], np.diff(np.append(starts, len(at)))

    def words(self, first: np.ndarray, count: np.ndarray) -> list[bytes]:
        """The text of each run of windows."""
        begin, end = self.starts[self.at[first]], self.ends[self.at[first] + count + self.size - 2]
        return [self.text[a:b] for a, b in zip(begin.tolist(), end.tolist())]


def _some(batches, most: int):
    """Rows of the batches as columns, about `most` bytes of text (the second column) at a time."""
    for batch in batches:
        lengths = np.fromiter((x.as_buffer().size if x.is_valid else 0 for x in batch.column(1)), np.int64, len(batch))
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // most)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(a, b - a)


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """Every anchor, how often it occurs, and in which documents."""

    def find(batches):
        for batch in _some(batches, TEXT):
            windows = Windows(batch.column(1).to_pylist(), size)
            anchor, doc = windows.anchors, batch.column(0).to_numpy()[windows.anchor_row]
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            starts = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
            once = np.ones(len(doc), bool)
            once[1:] = (np.diff(doc) != 0) | (np.diff(anchor) != 0)
            offsets = np.append(0, np.cumsum(once))[np.append(starts, len(doc))]
            times = np.diff(np.append(starts, len(doc)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[starts]), pa.array(times), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(doc[once]))], ["anchor", "times", "docs"]
            )

    return docs.mapInArrow(find, "anchor bigint, times bigint, docs array<bigint>")


def _suffixes(docs: DataFrame, size: int) -> DataFrame:
    """The suffixes at shared anchors with all words their windows reach, by the tree they belong to.

    Windows that begin earlier among the same documents are known to be repeats. They come without words.
    """

    def cut(batches):
        for batch in _some(batches, TEXT):
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            order = order[np.diff(ids[order], prepend=~ids[order][:1]) != 0]
            ids, texts = ids[order], batch.column(1).take(pa.array(order)).to_pylist()
            windows = Windows(texts, size)
            shared = np.isin(windows.anchor, batch.column(2).flatten().to_numpy())
            at = np.flatnonzero(shared)
            repeated = np.zeros(len(shared), bool)
            repeated[at] = True
            repeated[at[np.unique(windows.code[at], return_index=True)[1]]] = False
            # too many suffixes begin with this prefix, so the whole window becomes the prefix
            longer = np.isin(windows.anchor, batch.column(3).flatten().to_numpy())
            key = np.where(longer, windows.code, windows.anchor)
            first, count = windows.runs(shared & ~repeated, key)
            known, known_count = windows.runs(repeated, np.zeros(len(key), np.int64))
            for first, count, key, words in (
                (first, count, key[first], windows.words(first, count)),
                (known, known_count, windows.code[known], [None] * len(known)),
            ):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(ids[windows.row[first]]), pa.array(windows.place[first]), pa.array(count), pa.array(words, pa.binary())],
                    ["tree", "doc_id", "start", "windows", "words"],
                )

    return docs.mapInArrow(cut, "tree bigint, doc_id bigint, start bigint, windows bigint, words binary")


def nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """The node of the suffix tree at `depth` words that each suffix passes, as a number.

    `words` holds the numbers of the words in a row. Nodes of twice the depth are pairs of nodes, so
    the tree is built from the root in steps of doubled depth.
    """

    def below(upper, lower, step):
        lower = lower[step:]
        return pd.factorize(upper[: len(lower)] * (lower.max(initial=0) + 1) + lower)[0]

    found, reached, span = None, 0, 1
    while True:
        if depth & span:
            found = words if found is None else below(found, words, reached)
            reached += span
        if reached == depth:
            return found
        words, span = below(words, words, span), 2 * span


def _repeats(table: pd.DataFrame, size: int) -> pd.DataFrame:
    """Windows that begin earlier in the same trees, as runs: doc_id, start, windows."""
    counts = table["windows"].to_numpy() + size - 1
    words = pd.factorize(np.array(b" ".join(table["words"]).split(), object))[0]
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = np.flatnonzero(place <= np.repeat(counts, counts) - size)
    node = nodes(words, size)[inside]
    row = np.repeat(np.arange(len(table)), counts)[inside]
    doc, start = table["doc_id"].to_numpy()[row], table["start"].to_numpy()[row] + place[inside]
    order = np.lexsort((start, doc, node))
    node, doc, start = node[order], doc[order], start[order]
    # the first leaf below each node stays
    first = np.maximum.accumulate(np.where(np.diff(node, prepend=-1) != 0, np.arange(len(node)), 0))
    later = (doc != doc[first]) | (start != start[first])
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero((np.diff(doc, prepend=~doc[:1]) != 0) | (np.diff(start, prepend=-1) != 1))
    return pd.DataFrame({"doc_id": doc[new], "start": start[new], "windows": np.diff(np.append(new, len(doc)))})


def _searched(suffixes: DataFrame, size: int) -> DataFrame:
    """All repeated windows, from suffixes that are sorted by tree."""

    def search(tables):
        waiting = []
        for table in tables:
            known = table["words"].isna()
            yield table.loc[known, ["doc_id", "start", "windows"]]
            waiting.append(table[~known])
            if sum(map(len, waiting)) >= SUFFIXES:
                whole = pd.concat(waiting)
                last = whole["tree"] == whole["tree"].iloc[-1]
                waiting = [whole[last]]
                if not last.all():
                    yield _repeats(whole[~last], size)
        if sum(map(len, waiting)):
            yield _repeats(pd.concat(waiting), size)

    return suffixes.mapInPandas(search, "doc_id bigint, start bigint, windows bigint")


def repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """`docs` without passages that begin earlier: doc_id, n_words, n_removed, kept_sha256, kept_text.

    Words are separated by ASCII white space. A word is removed if `size` words in a row that
    hold it also begin earlier, in a document with a smaller doc_id or further up in the same one.
    `kept_text` holds the other words, with one space between them.

    Passages are found in suffix trees. Suffixes begin at anchors, of which every `size` words hold one, and
    carry the words before it, so that a tree settles all windows around its anchors. Their first words
    decide the tree, so trees are built apart from each other. Prefixes that occur once are left out,
    and one that very many suffixes share is made longer. Below each node at a depth of
    `size` words, the first passage stays and all others are repeats.

    A null text has no words. Rows without a doc_id have no place in the order, so they are
    kept whole and not compared. Rows that repeat a doc_id should repeat its text; they all get the
    same answer. Other columns are ignored.
    """
    if size < PREFIX:
        raise ValueError(f"passages of fewer than {PREFIX} words can't be found")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # both joins with the texts read the same shuffle of them
    named = texts.where("doc_id is not null")
    anchors = _anchors(named, size).repartition("anchor")
    shared = anchors.groupBy("anchor").agg(F.sum("times").alias("suffixes")).where("suffixes > 1")
    longer = F.when(F.col("suffixes") > TREE, F.col("anchor")).alias("longer")
    marks = saved(anchors.join(shared, "anchor").select(F.explode("docs").alias("doc_id"), "anchor", longer), "anchors")
    marked = named.join(marks.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"), F.collect_list("longer").alias("longer")), "doc_id")
    suffixes = _suffixes(marked, size).repartition("tree").sortWithinPartitions("tree")
    repeats = _searched(suffixes, size).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    found = named.join(repeats, "doc_id", "left")
    unnamed = texts.where("doc_id is null").select("*", *[F.lit(None).cast("array<bigint>").alias(c) for c in ("starts", "windows")])

    def keep(batches):
        for batch in batches:
            rows = []
            for text, starts, windows in zip(*(batch.column(i) for i in (1, 2, 3))):
                words = text.as_py().split()
                kept = words
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + windows.values.to_numpy() + size - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return found.unionByName(unnamed).mapInArrow(keep, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")
