"""Vector codes against a plain version that compares every vector with every entry."""

import math
import random
from itertools import product

import numpy as np
import pytest

from tidemark.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, position int"


def plain_codes(vectors, parts, rounds):
    """Codes, errors and codebooks of (id, vector) rows, all with Python's own integers."""
    rows = sorted((i, v) for i, v in vectors)
    scaled = [[math.floor(1024 * x) for x in v] for _, v in rows]
    width = len(scaled[0]) // parts
    books = [[v[p * width : (p + 1) * width] for v in scaled[:256]] for p in range(parts)]

    def assign(p):
        out = []
        for v in scaled:
            own = v[p * width : (p + 1) * width]
            out.append(min((sum((a - b) ** 2 for a, b in zip(own, e)), k) for k, e in enumerate(books[p])))
        return out

    for _ in range(rounds):
        for p in range(parts):
            chosen = [k for _, k in assign(p)]
            for k in set(chosen):
                members = [v[p * width : (p + 1) * width] for v, c in zip(scaled, chosen) if c == k]
                books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    last = [assign(p) for p in range(parts)]
    codes = sorted((i, bytes(last[p][r][1] for p in range(parts)), sum(last[p][r][0] for p in range(parts))) for r, (i, _) in enumerate(rows))
    return codes, books


@pytest.mark.parametrize("n", [1, 40, 700])
def test_codes_equal_the_plain_version(spark, n):
    rnd = random.Random(n)
    centres = [[rnd.gauss(0, 0.4) for _ in range(8)] for _ in range(12)]
    rows = [(i, [float(np.float32(rnd.gauss(x, 0.05))) for x in rnd.choice(centres)]) for i in rnd.sample(range(5000), n)]
    rows += [(6000 + i, rows[0][1]) for i in range(n // 3)] + [rows[-1]] * 2
    odd = [(7000, None), (1, []), (2, [None] * 8), (3, [math.nan] * 8), (0, [math.inf, *[0.0] * 7])]
    table = spark.createDataFrame([(i, v, i % 3 or None, 0) for i, v in rows + odd], SCHEMA).repartition(4)
    got, codebooks = vectorcodes.compress(table, carried=("label",), rounds=3)
    codes, books = plain_codes(rows, 4, 3)
    found = got.collect()
    assert sorted((r.row.vec_id, bytes(r.codes), r.error) for r in found) == codes
    assert all(r.row.label == (r.row.vec_id % 3 or None) for r in found)
    assert codebooks.tolist() == books


def test_no_vectors_give_no_codes(spark):
    got, codebooks = vectorcodes.compress(spark.createDataFrame([(1, None, 1, 1)], SCHEMA))
    assert got.count() == 0 and codebooks.size == 0


def test_hilbert_neighbours_touch():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        points = np.array(list(product(range(1 << bits), repeat=axes))).T
        keys = vectorcodes.hilbert_keys(points, bits)
        assert sorted(keys) == list(range(points.shape[1]))
        assert (np.abs(np.diff(points[:, np.argsort(keys)], axis=1)).sum(axis=0) == 1).all()
