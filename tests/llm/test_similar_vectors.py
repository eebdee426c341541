"""Links between similar vectors, on vectors made up for these tests, against all pairs."""

import numpy as np
import pytest

from floodready.llm import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label string, center string"


def expected(vectors, similarity):
    """vec_id -> (links, component) by comparing all pairs."""
    ids = sorted(vectors)
    units = np.array([vectors[k] for k in ids], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= similarity
    label = np.arange(len(ids))
    while True:
        least = np.where(close, label, len(ids)).min(1)
        if (least == label).all():
            return {k: (int(n) - 1, ids[root]) for k, n, root in zip(ids, close.sum(1), label)}
        label = least


def spread(rng, centre, angles):
    """Vectors at the given angles from ``centre``."""
    away = rng.normal(size=(len(angles), len(centre)))
    away -= away @ centre[:, None] * centre
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return np.cos(angles)[:, None] * centre + np.sin(angles)[:, None] * away


@pytest.mark.parametrize("size", [8, 64, 100])
def test_links_equal_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(12, size))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    found = [rng.normal(size=(300, size)), np.repeat(centres[:1], 40, 0), spread(rng, centres[1], rng.uniform(0, 0.03, 400)),
             *[spread(rng, c, rng.uniform(0, 0.3, 40)) for c in centres[2:]]]
    chain = np.zeros((30, size))  # each is linked with its neighbours only
    chain[:, 0], chain[:, 1] = np.cos(0.2 * np.arange(30)), np.sin(0.2 * np.arange(30))
    vectors = dict(enumerate(np.concatenate([*found, chain])))
    df = spark.createDataFrame([(k, v.tolist(), "x", "y") for k, v in vectors.items()], SCHEMA)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors.similar_vectors(df).collect()}
    want = expected(vectors, 0.95)
    assert got.keys() == want.keys()
    assert sum(n for n, _ in got.values()) >= 0.999 * sum(n for n, _ in want.values())
    assert all(got[k][0] <= want[k][0] for k in got)
    assert np.mean([got[k] == want[k] for k in got]) > 0.99


def test_odd_vectors(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, one), (2, one), (2, other), (3, None), (4, []), (5, [0.0, 0.0, 0.0]), (6, [1.0, None, 0.0]),
            (7, [float("nan"), 1.0, 0.0]), (8, [float("inf"), 0.0, 0.0]), (9, [1.0, 0.0]), (None, one), (10, [5.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    got = {tuple(r) for r in similar_vectors.similar_vectors(df).collect()}
    assert got == {(1, 1, 1, True), (10, 1, 1, False), (None, 0, None, True), *[(k, 0, k, True) for k in range(2, 10)]}
    assert similar_vectors.similar_vectors(df.limit(0)).count() == 0
    assert similar_vectors.similar_vectors(df.where("embedding is null")).count() == 1
