"""Near duplicates by MinHash with one permutation.

1. *Sketch.* The shingles of a text are hashed once. The hash range is cut into bins and
   each keeps its smallest hash. An empty bin borrows from the first full one in an order
   of its own that is the same for all documents (optimal densification), so that
   two sketches agree in a bin as often as the sets overlap.
2. *Bands.* Runs of bins are hashed to buckets. Documents with equal sets are represented
   by one of them.
3. *Stars.* In every bucket one document, the hub, is compared with the others, rather
   than all with each other. The hub is the one that shares most buckets, which in a group
   of edited copies is the text they stem from.
4. *Check.* A link holds only if the full shingle sets are similar enough.

Documents that are linked with their hub are connected already. Each of the others may still be
similar to any document that was compared with the same hub. How far two such
documents are apart follows from their edits, the shingles in which each differs from
the hub. So no further texts are read for it, and no link within a bucket is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import part_of, saved
from slotwise.llm.components import components

#: At a similarity of 0.8 a pair shares a band with probability 1 - (1 - 0.8**6)**48, all but 5 in 10 million.
BANDS, ROWS = 48, 6
#: Shingles or edits of one hub's documents that a task compares at once. Larger groups are dealt over more tasks.
BLOCK = 500_000
_SEED = 20240229


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables(bins: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(_SEED)
    odd = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return {
        "byte": rng.integers(0, 2**64, 256, dtype=np.uint64),
        "place": odd(256),
        "word": odd(64),
        "column": odd(bins),
        "turn": rng.permuted(np.tile(np.arange(bins, dtype=np.int32), (bins, 1)), axis=1),
    }


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of the word shingles of a whole text.

    A-Z become lower case; words are runs of anything but ASCII white space. A text with
    fewer words than a shingle has one shingle of all its words; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    t = _tables(BANDS * ROWS)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(found), np.uint8)
    offset = np.arange(len(data)) - np.repeat(starts, sizes)
    # each 256 bytes of a very long word count under another factor
    value = t["byte"][data] * t["place"][offset & 255] * (np.uint64(2) * (offset >> 8).astype(np.uint64) + np.uint64(1))
    hashes = _mixed(np.add.reduceat(_mixed(value), starts) + sizes.astype(np.uint64))
    n = min(words, len(found))
    total = np.full(len(found) - n + 1, n, np.uint64)
    for k in range(n):
        total = _mixed(total * t["word"][k % 64] + hashes[k : len(found) - n + 1 + k])
    return np.unique(total)


def sketch(hashes: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """The bucket of each band for a non-empty set of sorted hashes."""
    bins = bands * rows
    t = _tables(bins)
    # the upper half of a hash picks the bin, so the first of each bin is its smallest
    full, first = np.unique(((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32), return_index=True)
    full = full.astype(np.int64)
    lowest = hashes[first]
    taken = np.full(bins, -1)
    taken[full] = np.arange(len(full))
    empty = np.flatnonzero(taken < 0)
    if len(empty):
        taken[empty] = t["turn"][empty][:, full].argmin(1)
    values = _mixed(lowest[taken] * t["column"])
    band = np.add.reduce(values.reshape(bands, rows), 1) + np.arange(bands, dtype=np.uint64)
    return _mixed(band).view(np.int64)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS, block: int = BLOCK) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of `words`-word shingles share at least
    `percent` % of their union. `component_id` is the smallest `doc_id` that links lead to,
    the document's own included; that document is `kept`. Null texts and texts without
    words have no shingles and are linked with nothing, as are rows without a `doc_id`,
    which are kept. `doc_id` should be unique. Other columns are ignored.
    """

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(x, words) for x in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(x) for x in sets],
                    "same": [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets],
                    "buckets": [sketch(x, bands, rows) if len(x) else None for x in sets],
                }
            )

    docs = docs.select("doc_id", "text")
    found = saved(docs.mapInPandas(sketches, "doc_id bigint, n_shingles bigint, same binary, buckets array<bigint>"), "sketches")
    members = found.select("doc_id", "n_shingles", "same", part_of("doc_id"))
    parts = members.where("same is not null").groupBy("same", "part").agg(F.min("doc_id").alias("first_id"))
    first = parts.groupBy("same").agg(F.min("first_id").alias("first_id"))

    rows_ = found.where("same is not null").join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    rows_ = rows_.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    shared = rows_.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(rows_.join(shared, "bucket"), "buckets")

    groups = components(_links(docs, _stars(shared), words, percent, block))
    first = first.join(groups, first["first_id"] == groups["node"], "left").select("same", F.coalesce("component", "first_id").alias("component_id"))
    members = members.join(parts.select("same", "part").join(first, "same"), ["same", "part"], "left")
    members = members.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return members.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _stars(shared: DataFrame) -> DataFrame:
    """Pairs of a hub `a` and a document `b` of `size` shingles that share a bucket."""
    weights = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("hub"))
    stars = shared.join(hubs.select("bucket", F.col("hub.id").alias("a")), "bucket").where("a != id")
    return saved(stars.groupBy("a", F.col("id").alias("b")).agg(F.max("size").alias("size")), "stars")


def _links(docs: DataFrame, stars: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Links (a, b) that connect all documents which similar pairs of a star connect."""
    parts = stars.groupBy("a").agg(F.ceil(F.sum("size") / block).cast("int").alias("parts"))
    members = stars.join(parts, "a").select(F.col("b").alias("doc_id"), "a", "parts", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"))
    hubs = parts.select(F.col("a").alias("doc_id"), "a", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # always a shuffle: the places of texts grow with the documents, so they are never broadcast
    texts = members.unionByName(hubs).hint("merge").join(docs, "doc_id").withColumn("is_member", F.col("doc_id") != F.col("a"))
    texts = texts.repartition("a", "part").sortWithinPartitions("a", "part", "is_member")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links of the stars in one part, and the edits of the documents of all others."""
        star, hub, near = None, None, _Near(percent)
        for batch in batches:
            rows = []
            for doc_id, a, parts, part, text, is_member in batch.itertuples(index=False):
                if star != (a, part):
                    rows += near.links()
                    star, hub, near = (a, part), shingle_hashes(text, words), _Near(percent)
                if not is_member:
                    continue
                found = shingle_hashes(text, words)
                edits = np.setxor1d(hub, found, assume_unique=True).view(np.int64)
                linked = similar(len(hub), len(found), len(edits), percent)
                if parts > 1:
                    rows.append((a, doc_id, linked, len(found), edits))
                    continue
                near.add(doc_id, len(found), edits, linked)
                if linked:
                    rows.append((a, doc_id, True, None, None))
            yield _link_rows(rows)
        yield _link_rows(near.links())

    found = saved(texts.select("doc_id", "a", "parts", "part", "text", "is_member").mapInPandas(compared, _LINK), "compared")
    return found.where("linked").select("a", "b").unionByName(_links_over_parts(found.where("edits is not null"), percent, block))


def _links_over_parts(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Links (a, b) between documents of large stars of which at least one isn't linked with the hub.

    The documents of a star are dealt into rows, and those without a link also into columns. Each
    cell compares its column with its row, so that the few without a link travel, not the many with one.
    """
    length = F.size("edits") + 1
    cuts = members.groupBy("a").agg(
        F.ceil(F.sum(length) / block).cast("int").alias("n_rows"),
        F.ceil(F.sum(F.when(~F.col("linked"), length)) / block).cast("int").alias("n_columns"),
    )
    place = lambda n: F.pmod(F.xxhash64("b"), n).cast("int")
    rows = members.join(cuts.where("n_columns > 0"), "a").withColumn("own_row", place("n_rows")).withColumn("own_column", place("n_columns"))
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    along = F.transform(F.sequence(F.lit(0), F.col("n_columns") - 1), lambda i: cell(F.col("own_row"), i))
    down = F.transform(F.sequence(F.lit(0), F.col("n_rows") - 1), lambda i: cell(i, F.col("own_column")))
    rows = rows.withColumn("cell", F.explode(F.when(F.col("linked"), along).otherwise(F.array_union(along, down))))
    rows = rows.select("a", "cell.row", "cell.column", "b", "size", "edits", "linked", (F.col("own_column") == F.col("cell.column")).alias("asks"))
    rows = rows.repartition("a", "row", "column").sortWithinPartitions("a", "row", "column")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, near = None, _Near(percent)
        for batch in batches:
            found = []
            for a, row, column, b, size, edits, linked, asks in batch.itertuples(index=False):
                if cell != (a, row, column):
                    found += near.links()
                    cell, near = (a, row, column), _Near(percent)
                near.add(b, size, edits, linked, asks)
            yield _link_rows(found)
        yield _link_rows(near.links())

    return saved(rows.mapInPandas(compared, _LINK).select("a", "b"), "links-over-parts")


_LINK = "a bigint, b bigint, linked boolean, size bigint, edits array<bigint>"


def _link_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["a", "b", "linked", "size", "edits"]).astype({"size": "Int64"})


def similar(size: int | np.ndarray, other: int | np.ndarray, edits: int | np.ndarray, percent: int) -> bool | np.ndarray:
    """Whether sets of these sizes that differ in `edits` elements share `percent` % of their union."""
    return 100 * (size + other - edits) >= percent * (size + other + edits)


class _Near:
    """Documents that were compared with one hub, as their edits of it."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.ids, self.sizes, self.edits, self.linked, self.asks = [], [], [], [], []

    def add(self, doc_id: int, size: int, edits: np.ndarray, linked: bool, asks: bool = True) -> None:
        self.ids.append(doc_id)
        self.sizes.append(size)
        self.edits.append(edits)
        self.linked.append(linked)
        self.asks.append(asks and not linked)

    def links(self) -> list[tuple]:
        """Links that connect the documents without a link to the hub with all similar ones."""
        if len(self.ids) < 2 or not any(self.asks):
            return []
        sizes, lengths = np.array(self.sizes), np.array([len(x) for x in self.edits])
        ends = np.cumsum(lengths)
        values, edits = np.unique(np.concatenate(self.edits), return_inverse=True)
        # documents of one group are connected; those linked with the hub are from the start
        group = np.where(self.linked, -1, np.arange(len(sizes)))
        rows = []
        for i in np.flatnonzero(self.asks):
            own = np.zeros(len(values), bool)
            own[edits[ends[i] - lengths[i] : ends[i]]] = True
            common = np.concatenate([[0], np.cumsum(own[edits])])
            common = common[ends] - common[ends - lengths]
            near = similar(sizes[i], sizes, lengths[i] + lengths - 2 * common, self.percent) & (group != group[i])
            others, at = np.unique(group[near], return_index=True)
            rows += [(self.ids[i], self.ids[j], True, None, None) for j in np.flatnonzero(near)[at]]
            group[np.isin(group, others)] = group[i]
        return rows


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document left of each group of similar ones."""
    dropped = near_duplicates(docs, words, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
