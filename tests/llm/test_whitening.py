"""Whitened embeddings against plain numpy over all rows."""

import math

import numpy as np
import pytest

from tidemark.llm.whitening import ORIGIN, SCALE, whiten


def plain(vectors, weigh_copies, components=16):
    """x vector -> exact deviation and whitened coordinates, with the eigenvalue shares."""
    x = [tuple(math.floor(SCALE * float(c)) + ORIGIN for c in v) for v in vectors]
    fitted = np.array(x if weigh_copies else sorted(set(x)), dtype=object)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (fitted * n - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    results = {}
    for v in x:
        off = np.array(v, dtype=object) * n - sums
        results[v] = int((off**2).sum()), (off.astype(float) / n) @ axes / np.sqrt(values)
    return x, n, results, values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_plain_whitening(spark, weigh_copies):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in np.round(rng.normal(size=(300, 5)) * [5, 3, 2, 1, 0.3], 2)]
    # A third of all rows share one vector; two differ by less than the grid shows.
    vectors += [vectors[0]] * 200 + [[c + 1e-9 if c > 0 else c for c in vectors[1]]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i % 490 if i else None, v, 7, "x") for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>, copies int, component string")
    got = whiten(frame.repartition(7), weigh_copies=weigh_copies).collect()
    x, n, results, shares = plain(vectors, weigh_copies)
    assert len(got) == 5 * len(vectors)
    assert {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    assert np.allclose([next(r.explained for r in got if r.component == k + 1) for k in range(5)], shares)

    def ordered(rows):
        return sorted((i if i is not None else -1, c, d, round(abs(w), 6)) for i, c, d, w in rows)

    want = [(i % 490 if i else None, k + 1, results[v][0], results[v][1][k]) for i, v in enumerate(x) for k in range(5)]
    have = ordered((r.vec_id, r.component, int(r.deviation), r.whitened) for r in got)
    for one, other in zip(have, ordered(want), strict=True):
        assert one[:3] == other[:3] and abs(one[3] - other[3]) < 1e-5


def test_vectors_that_hardly_differ(spark):
    schema = "vec_id int, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, None)] * 4
    line = whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], schema)).orderBy("vec_id", "component").collect()
    assert [r.whitened is None for r in line] == [False, True] * 2
    assert [abs(r.whitened) for r in line[::2]] == [1.0, 1.0] and {r.deviation for r in line} == {64**2}


def test_exact_deviation_of_far_vectors(spark):
    rows = [(i, [i * 1e9, -1e30 if i else 0.0]) for i in range(4)]
    got = whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), components=1).collect()
    x = [(64 * i * 10**9, -(2**40) if i else 0) for i in range(4)]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in got} == {
        i: sum((4 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)
    }
