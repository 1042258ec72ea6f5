"""Vector codes against comparing with every codebook entry. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from slotwise.llm.vector_codes import Codebook, vector_codes


@pytest.mark.parametrize("spread", [3, 1000])
def test_nearest_entry_with_ties(spread):
    rng = np.random.default_rng(1)
    entries = rng.integers(-spread, spread, (200, 3))
    vectors = rng.integers(-spread, spread, (3000, 3))
    distances = ((vectors[:, None] - entries) ** 2).sum(2)
    found, least = Codebook(entries).nearest(vectors)
    assert (found == distances.argmin(1)).all() and (least == distances.min(1)).all()


def codes_by_hand(rows, entries, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([v for _, v, _ in kept])
    first = sorted(range(len(kept)), key=lambda r: (kept[r][0], kept[r][1]))[:entries]
    codes, errors, numbers = [""] * len(kept), np.zeros(len(kept), int), []
    for part in np.split(vectors, 4, axis=1):
        book = part[first]
        for left in range(rounds, -1, -1):
            distances = ((part[:, None] - book) ** 2).sum(2)
            nearest = distances.argmin(1)
            if left:
                book = np.array([[math.floor(sum(c) / len(c)) for c in part[nearest == e].T.tolist()] if (nearest == e).any() else book[e] for e in range(len(book))])
        codes = [c + f"{e:02x}" for c, e in zip(codes, nearest)]
        errors += distances.min(1)
        numbers += book.ravel().tolist()
    labels = {label: sum(e for e, (_, _, other) in zip(errors.tolist(), kept) if other == label) for _, _, label in kept}
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    return sorted((i, code, error, labels[label], digest) for (i, _, label), code, error in zip(kept, codes, errors.tolist()))


def test_codes_equal_comparing_with_every_entry(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.2, 8).tolist(), i % 3 if i % 7 else None) for i in range(500, 0, -1)]
    rows += [(600, rows[3][1], 1), (601, rows[3][1], 1), (601, rows[3][1], 1), (602, None, 1), (603, [], 1), (0, [float("inf")] * 8, 1), (-1, [None] + [0.0] * 7, 1), (-2, [float("nan")] * 8, 1), (-3, [0.0] * 8, 9)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "'x' AS code", "1 AS same_label")
    found = vector_codes(table.repartition(5), entries=20)
    assert sorted(tuple(r) for r in found.collect()) == codes_by_hand(rows, 20, 4)


def test_few_and_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert vector_codes(table([])).count() == vector_codes(table([(1, None, 1)])).count() == 0
    found = vector_codes(table([(2, [0.5] * 4, 1), (3, [0.5] * 8, 1), (4, [1e30] * 4, 1)])).collect()
    assert [(r.vec_id, r.code, r.error) for r in found] == [(2, "00000000", 0)]
