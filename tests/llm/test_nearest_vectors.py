"""Nearest vectors against all distances. All vectors are made up for the tests."""

import numpy as np
import pytest

from cuvee.llm import nearest_vectors


def all_distances(rows, k):
    """The nearest of every row whose id is divisible by 5, from all distances."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    expected = {}
    for i, v in zip(ids, vectors):
        if i % 5 == 0:
            distance = np.sqrt(((vectors - v) ** 2).sum(1))
            order = [j for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
            expected[int(i)] = [(int(ids[j]), distance[j]) for j in order]
    return expected


def search(spark, rows, k=10, **options):
    table = spark.createDataFrame([(i, v, 0.5, 1) for i, v in rows], "vec_id long, embedding array<float>, score double, block int")
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 5 = 0"), k, **options)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


@pytest.fixture(scope="module")
def rows():
    """A third near copies of one vector, a tenth exact copies of another, the rest all over the place."""
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32))
    vectors[:1000] = vectors[0] + 0.05 * rng.standard_normal((1000, 32))
    vectors[1000:1300] = vectors[1000]
    vectors[1300:1500] *= rng.uniform(0.01, 50, (200, 1))
    return list(zip(rng.permutation(9000)[:3000].tolist(), vectors.astype(np.float32).tolist()))


@pytest.mark.parametrize("block_rows", [10**6, 700])
def test_recall_and_distances(spark, rows, block_rows):
    got, expected = search(spark, rows, block_rows=block_rows), all_distances(rows, 10)
    assert got.keys() == expected.keys()
    shared = sum(len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in expected.items())
    assert shared >= 0.95 * 10 * len(expected)
    known = dict(rows)
    for q, near in got.items():
        assert len(near) == 10 and near == sorted(near, key=lambda n: (n[1], n[0]))
        for i, score in near:
            assert np.isclose(score, np.linalg.norm(np.array(known[q]) - known[i]), rtol=1e-12, atol=0)
    # Of many exact copies, those with the smallest ids are named.
    copies = {i for i, v in rows if v == rows[1000][1]}
    for q in copies & got.keys():
        assert got[q] == [(i, 0.0) for i in sorted(copies - {q})[:10]]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0]), (10, [1.0, 0.0]), (10, [0.0, 2.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (15, None), (20, [0.0, 0.0]),
            (25, [nan, 1.0]), (30, [inf, 1.0]), (35, [None, 1.0]), (40, []), (45, [1.0]), (None, [1.0, 0.0])]
    got = search(spark, rows)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {5: [10, 3, 3, 10], 10: [3, 3, 5]}
    assert search(spark, [(5, [1.0, 0.0])]) == {} and search(spark, [(5, None)]) == {}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(empty, empty).count() == 0
