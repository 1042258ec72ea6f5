"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import saved

#: Vectors that are searched side by side, so that their marks stay in a processor's cache.
SIDE_BY_SIDE = 4096
#: Components from here on are too large to be squared and summed in 64 bits.
LARGEST = 1 << 24


class Codebook:
    """Entries for one part of the vectors, with every entry's neighbours, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.stack([((entries - e) ** 2).sum(1) for e in entries])
        self.near = np.argsort(apart, axis=1, kind="stable")
        # the last column ends every list
        self.apart = np.pad(np.take_along_axis(apart, self.near, 1), ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every vector and its squared distance; the lower number wins ties.

        A search walks along the neighbours of the best entry so far and moves to the
        list of any better one. Entries it has met are marked and skipped. It ends at a neighbour more than
        twice as far from the best entry as the vector is, since none from there on can be nearer.
        """
        best = np.zeros(len(vectors), np.int64)
        least = ((vectors - self.entries[0]) ** 2).sum(1)
        met = np.zeros((len(vectors), len(self.entries)), bool)
        met[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        going = np.arange(len(vectors))
        while True:
            going = going[self.apart[best[going], place[going]] <= 4 * least[going]]
            if not len(going):
                return best, least
            entry = self.near[best[going], place[going]]
            place[going] += 1
            new = ~met[going, entry]
            rows, entry = going[new], entry[new]
            met[rows, entry] = True
            distance = ((vectors[rows] - self.entries[entry]) ** 2).sum(1)
            better = (distance < least[rows]) | ((distance == least[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], least[rows], place[rows] = entry[better], distance[better], 0


def _coded(batches, books: list[Codebook]):
    """Batches with the vectors' integer parts, and the nearest entries and distances of each part."""
    edges = np.cumsum([0] + [b.entries.shape[1] for b in books])
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("components"))
        vectors = column.flatten().to_numpy().astype(np.int64).reshape(len(column), edges[-1])
        for start in range(0, len(vectors), SIDE_BY_SIDE):
            some = vectors[start : start + SIDE_BY_SIDE]
            parts = [some[:, a:b] for a, b in zip(edges, edges[1:])]
            yield batch.slice(start, len(some)), parts, [book.nearest(part) for book, part in zip(books, parts)]


def _moved(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Codebooks whose entries are the floored means of the parts nearest to them."""

    def sums(batches):
        totals = [np.zeros((len(b.entries), b.entries.shape[1] + 1), np.int64) for b in books]
        for _, parts, found in _coded(batches, books):
            for total, part, (entry, _) in zip(totals, parts, found):
                np.add.at(total, entry, np.column_stack([part, np.ones(len(part), np.int64)]))
        for i, total in enumerate(totals):
            used = np.flatnonzero(total[:, -1])
            if len(used):
                yield pa.RecordBatch.from_pydict({"part": np.full(len(used), i), "entry": used, "totals": list(total[used])})

    parts = vectors.select("components").mapInArrow(sums, "part bigint, entry bigint, totals array<bigint>")
    summed = parts.select("part", "entry", F.posexplode("totals").alias("place", "total")).groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))
    totals = [np.zeros((len(b.entries), b.entries.shape[1] + 1), np.int64) for b in books]
    for part, entry, place, total in summed.collect():  # no more rows than the codebooks have numbers
        totals[part][entry, place] = total
    counts = [t[:, -1:] for t in totals]
    return [Codebook(np.where(n > 0, t[:, :-1] // np.maximum(n, 1), b.entries)) for b, t, n in zip(books, totals, counts)]


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Codes of embeddings: vec_id, code, error, label_error, codebooks_sha256.

    `vectors` has vec_id, embedding and label; other columns are ignored. Components are
    multiplied by `scale` and floored, and vectors are cut into `parts` consecutive parts of equal
    length (some one longer if it doesn't divide). A codebook for each starts as
    that part of the first `entries` vectors by vec_id and is fitted in `rounds` passes over all vectors:
    entries move to the floored mean of the parts nearest to them, and unused ones stay.

    `code` holds two hex digits for each part, `error` the squared distance between a vector
    and its entries, `label_error` the sum of errors over all vectors with the same label, nulls
    together. `codebooks_sha256` tells which codebooks belong to the codes.

    Left out are vectors that are null or empty, hold null, non-finite or extremely large
    components, or differ in length from the first vector. Rows that repeat a vec_id are coded like all others.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits number at most 256 entries")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False)))
    usable = vectors.where("size(embedding) > 0").where(fine)
    whole = saved(usable.select("vec_id", "label", scaled.cast("array<int>").alias("components")), "vectors")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "components").select("components").limit(entries).collect()
    width = len(first[0].components) if first else 0
    same = whole.where(F.size("components") == width)
    if any(len(r.components) != width for r in first):
        first = same.orderBy(F.asc_nulls_last("vec_id"), "components").select("components").limit(entries).collect()
    start = np.array([r.components for r in first], np.int64).reshape(len(first), width)
    books = [Codebook(p) for p in np.array_split(start, parts, axis=1)] if first else []
    for _ in range(rounds if first else 0):
        books = _moved(same, books)

    def codes(batches):
        for batch, _, found in _coded(batches, books):
            code = [bytes(c).hex() for c in np.column_stack([entry for entry, _ in found]).astype(np.uint8)]
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(code, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    numbers = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    types = {f.name: f.dataType.simpleString() for f in same.schema}
    coded = saved(same.mapInArrow(codes, f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint"), "codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
