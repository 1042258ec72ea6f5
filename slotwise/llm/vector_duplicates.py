"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and the pairs of codewords
form a grid of cells. A vector looks for partners in the cells nearest to it, in
ascending order of the summed distances of its halves to the cell's codewords. How far
it has to go is measured: partners at exactly the wanted cosine are made up for a sample
of the vectors, and the traversal goes on until it would have met the wanted share of them.
All vectors met are compared in double precision.

Vectors of different lengths are never alike, so each length has an index of its own.
Neighbouring cells share blocks of about equal size, and a vector is sent only to the
blocks whose cells it visits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import saved
from slotwise.llm.components import components

#: About how many vectors of a length its codebooks are fitted on. Every vector is indexed.
SAMPLE = 8192
RECALL = 0.999
#: Members of neighbouring cells that a task holds at once.
BLOCK = 8192


@dataclass
class MultiIndex:
    """Two codebooks, and how much farther than the nearest cell the traversal goes."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = len(self.books[0][0])
        return tuple(((part * part).sum(1)[:, None] - 2 * part @ book.T + (book * book).sum(1)) for part, book in zip((x[:, :half], x[:, half:]), self.books))

    def excess(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much farther each half is from each codeword than from its nearest one."""
        a, b = self.distances(x)
        return a - a.min(1)[:, None], b - b.min(1)[:, None]

    @property
    def columns(self) -> int:
        return len(self.books[1])

    @property
    def size(self) -> int:
        return len(self.books[0]) * self.columns

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell that each vector belongs to."""
        a, b = self.distances(x)
        return a.argmin(1) * self.columns + b.argmin(1)

    def near(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector and cell of all visits that the traversal makes.

        Cells come in ascending order of the distance sum a[i] + b[j], and it ends
        at `reach` above the first. Which cells that are doesn't depend on the order, so
        they are found at once.
        """
        a, b = self.excess(x)
        n, i, j = np.nonzero(a[:, :, None] + b[:, None, :] <= self.reach)
        return n, i * self.columns + j

    def visited(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether the vectors (columns) visit the cells (rows)."""
        a, b = self.excess(x)
        return (a[:, cells // self.columns] + b[:, cells % self.columns] <= self.reach).T


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means over the rows of x."""
    book = x[rng.choice(len(x), size, replace=False)]
    for _ in range(12):
        nearest = ((book * book).sum(1) - 2 * x @ book.T).argmin(1)
        for k in range(size):
            own = x[nearest == k]
            if len(own):
                book[k] = own.mean(0)
    return book


def fit(sample: np.ndarray, rows: int, cosine: float, recall: float = RECALL) -> MultiIndex:
    """Fit the index on unit vectors of one length. `rows` is the number of all of them."""
    rng = np.random.default_rng(7)
    size = int(np.clip(round(rows**0.25), 1, min(256, len(sample))))
    half = (sample.shape[1] + 1) // 2
    index = MultiIndex((_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)), 0.0)
    aside = rng.standard_normal((8,) + sample.shape)
    aside -= (aside * sample).sum(-1, keepdims=True) * sample
    length = np.linalg.norm(aside, axis=-1, keepdims=True)
    partner = cosine * sample + np.sqrt(1 - cosine**2) * aside / np.where(length == 0, 1, length)
    a, b = index.distances(sample)
    excess = []
    for x in partner:
        i, j = np.divmod(index.cells(x), index.columns)
        n = np.arange(len(sample))
        excess.append(a[n, i] - a.min(1) + b[n, j] - b.min(1))
    index.reach = float(np.quantile(np.concatenate(excess), recall)) + 1e-9
    return index


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1)[:, None]


def _spanning(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Few pairs that connect what the true entries of `near` (left x right) connect."""
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near, label = near[np.ix_(rows, columns)], right[columns].copy()
    while True:
        low = np.where(near, label, np.iinfo(np.int64).max).min(1)
        new = np.minimum(label, np.where(near, low[:, None], np.iinfo(np.int64).max).min(0))
        if (new == label).all():
            return [*zip(left[rows].tolist(), low.tolist()), *zip(right[columns].tolist(), label.tolist())]
        label = new


def _blocks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each cell, and how many blocks it is spread over.

    Small neighbouring cells share a block; a cell with more members than a block may have
    gets several of its own. Empty cells have none.
    """
    first, spread = np.zeros(len(counts), np.int64), -(-counts // BLOCK)
    block, filled = 0, 0
    for cell in np.flatnonzero(counts):
        if filled and filled + counts[cell] > BLOCK:
            block, filled = block + 1, 0
        first[cell] = block
        filled += counts[cell]
        if spread[cell] > 1:
            block, filled = block + spread[cell], 0
    return first, spread


def vector_duplicates(vectors: DataFrame, cosine: float = 0.9, recall: float = RECALL) -> DataFrame:
    """Groups of vectors that point the same way: vec_id, n_links, component_id, kept.

    Two rows are linked if the cosine of their `embedding` is at least `cosine`.
    `n_links` counts the other rows linked with a row directly, `component_id` is the
    smallest `vec_id` that links lead to, and that row is `kept`. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do rows
    without a `vec_id`. Vectors link only with others of their length; there must be a moderate
    number of different lengths. Equal vectors are compared once and counted as often as
    they occur. Other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    same = rows.where(F.coalesce(usable, F.lit(False))).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = saved(same.withColumn("length", F.size("vector")), "vectors")
    totals = {r["length"]: r["n"] for r in distinct.groupBy("length").agg(F.count("*").alias("n")).collect()}
    everything = rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector")).join(distinct, "vector", "left")
    if not totals:
        return _answer(everything.withColumn("links", F.lit(0)).withColumn("component", F.lit(None).cast("bigint")))
    # a sample by hash is the same on every run
    shares = F.create_map(*(F.lit(x) for n, total in totals.items() for x in (n, math.ceil(1_000_000 * min(1.0, SAMPLE / total)))))
    sample = distinct.where(F.pmod(F.xxhash64("first_id"), F.lit(1_000_000)) < shares[F.col("length")]).select("length", "vector").toPandas()
    indexes, begins, begin = {}, {}, 0
    for length, part in sample.groupby("length"):
        indexes[length], begins[length] = fit(_units(part["vector"]), totals[length], cosine, recall), begin
        begin += indexes[length].size

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                yield part.assign(cell=begins[length] + indexes[length].cells(_units(part["vector"])))

    members = saved(distinct.mapInPandas(placed, "vector array<double>, first_id bigint, copies bigint, length int, cell bigint"), "cells")
    # one count per cell, of which a length has 65536 at most
    counts = np.zeros(begin, np.int64)
    for row in members.groupBy("cell").agg(F.count("*").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    first, spread, blocks = np.zeros_like(counts), np.zeros_like(counts), 0
    for length, index in indexes.items():
        own = slice(begins[length], begins[length] + index.size)
        first[own], spread[own] = _blocks(counts[own])
        first[own] += blocks
        blocks = int((first[own] + spread[own]).max()) + 1

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                step = max(1, 4_000_000 // indexes[length].size)
                for at in range(0, len(rows), min(step, 1000)):
                    part = rows.iloc[at : at + min(step, 1000)]
                    n, cell = indexes[length].near(_units(part["vector"]))
                    cell += begins[length]
                    # a cell that is spread over several blocks is visited in each
                    times = spread[cell]
                    turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    n, cell = np.repeat(n, times), np.repeat(cell, times)
                    block = first[cell] + turn
                    order = np.lexsort((cell, block, n))
                    n, cell, block = n[order], cell[order], block[order]
                    starts = np.flatnonzero((np.diff(n, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
                    ends = np.append(starts[1:], len(n))
                    for k in range(0, len(starts), 5000):
                        a, b = starts[k : k + 5000], ends[k : k + 5000]
                        yield part.iloc[n[a]].assign(block=block[a], cells=[cell[x:y] for x, y in zip(a, b)])

    kind = "vector array<double>, first_id bigint, copies bigint, length int, cell bigint, block bigint, cells array<bigint>"
    places = distinct.sparkSession.createDataFrame(pd.DataFrame({"cell": np.arange(begin), "first": first, "spread": spread})[counts > 0])
    block = F.col("first") + F.pmod(F.xxhash64("first_id"), F.col("spread"))
    held = members.join(F.broadcast(places), "cell").withColumn("block", block).withColumn("cells", F.lit(None).cast("array<bigint>")).drop("first", "spread")
    # the members of a block come first and are held; those that look for partners stream past
    both = held.unionByName(members.mapInPandas(visits, kind)).withColumn("looks", F.col("cells").isNotNull())
    both = both.repartition("block").sortWithinPartitions("block", "looks", "cell")

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, members_, cells = None, [], None
        for batch in batches:
            for block, part in batch.groupby("block", sort=False):
                if block != place:
                    place, members_, cells = block, [], None
                own = part[~part["looks"]]
                if len(own):
                    members_.append(own)
                part = part[part["looks"]]
                if not len(part):
                    continue
                if cells is None:
                    cells = {c: (_units(x["vector"]), x["first_id"].to_numpy(), x["copies"].to_numpy()) for c, x in pd.concat(members_).groupby("cell")}
                length = part["length"].iloc[0]
                for at in range(0, len(part), 2000):
                    yield from _compared(part.iloc[at : at + 2000], cells, cosine, indexes[length], begins[length])

    found = saved(both.mapInPandas(met, "node bigint, links bigint, other bigint"), "vector-links")
    links = found.where("links is not null").groupBy(F.col("node").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null").select("node", "other"))
    everything = everything.join(links, "first_id", "left").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    return _answer(everything)


def _compared(part: pd.DataFrame, cells: dict, cosine: float, index: MultiIndex, begin: int) -> Iterator[pd.DataFrame]:
    """Compare vectors with the members of the cells they visit.

    Gives rows of two kinds: how many rows a vector is linked with, and pairs that connect
    what the links connect. A link counts for the vector that found it, and also for the
    other one unless that finds it by its own visits.
    """
    x, ids, copies = _units(part["vector"]), part["first_id"].to_numpy(), part["copies"].to_numpy()
    home = part["cell"].to_numpy() - begin
    visited = np.concatenate(part["cells"].to_numpy())
    who = np.repeat(np.arange(len(part)), part["cells"].map(len))
    nodes, links, pairs = [], [], []
    for c in np.unique(visited):
        if c in cells:
            members, others, times = cells[c]
            own = who[visited == c]
            near = (x[own] @ members.T >= cosine) & (ids[own, None] != others)
            if near.any():
                pairs += _spanning(near, ids[own], others)
                known = np.flatnonzero(near.any(0))
                unseen = near[:, known] & ~index.visited(members[known], home[own])
                nodes += [ids[own], others[known]]
                links += [near @ times, copies[own] @ unseen]
    if nodes:
        counts = pd.Series(np.concatenate(links)).groupby(np.concatenate(nodes)).sum()
        counts = counts[counts > 0]
        yield pd.DataFrame({"node": counts.index, "links": pd.array(counts, "Int64"), "other": pd.array([None] * len(counts), "Int64")})
    pairs = [p for p in set(pairs) if p[0] != p[1]]
    yield pd.DataFrame({"node": [a for a, _ in pairs], "links": pd.array([None] * len(pairs), "Int64"), "other": pd.array([b for _, b in pairs], "Int64")})


def _answer(rows: DataFrame) -> DataFrame:
    links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    rows = rows.select("vec_id", links.cast("bigint").alias("n_links"), F.coalesce("component", "first_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
