"""Near vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np

from tablewise.llm.embeddings import near_vectors, train_codes

SCHEMA = "vec_id long, embedding array<float>, label int, v string, node long"


def _expected(rows, least=0.9):
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    label = np.arange(len(rows))
    while True:
        new = np.array([label[near[i]].min() for i in range(len(rows))])
        if (new == label).all():
            break
        label = new
    least_id = {lab: min(ids[i] for i in np.flatnonzero(label == lab)) for lab in set(label)}
    return {ids[i]: (near[i].sum() - 1, least_id[label[i]], ids[i] == least_id[label[i]]) for i in range(len(rows))}


def _rows(rng, n, dims=32):
    """Random vectors, exact copies, tight clusters and pairs around the threshold."""
    x = rng.standard_normal((n, dims))
    x[n // 2:n // 2 + 40] = x[0]
    for begin, size, spread in ((100, 300, 0.03), (400, 60, 0.055), (460, 40, 0.08)):
        x[begin:begin + size] = x[begin] / np.linalg.norm(x[begin]) + spread * rng.standard_normal((size, dims))
    return [(int(i), v.tolist(), 0, "clash", None) for i, v in zip(rng.permutation(10 * n)[:n], x)]


def _shares(spark, rows, **options):
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA), **options).collect()}
    want = _expected(rows)
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)  # no link below the threshold
    return (sum(g[0] for g in got.values()) / sum(w[0] for w in want.values()), np.mean([got[i][1:] == want[i][1:] for i in want]))


def test_small_table_is_exact(spark):
    assert _shares(spark, _rows(np.random.default_rng(1), 600)) == (1, 1)


def test_tables_find_nearly_all(spark):
    links, groups = _shares(spark, _rows(np.random.default_rng(2), 6000))
    assert links > 0.98 and groups > 0.98


def test_sliced_keys_and_balls_change_nothing(spark):
    rows = _rows(np.random.default_rng(3), 600)
    assert _shares(spark, rows, slice_rows=50) == (1, 1)


def test_codes_reach_the_wanted_recall():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((4000, 48)) * np.linspace(3, 0.3, 48) + 0.5
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes = train_codes(x[:2000], 10, 0.9, 0.95)
    y = rng.standard_normal(x.shape)
    y -= (y * x).sum(axis=1, keepdims=True) * x
    y = 0.9 * x + (1 - 0.81) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    held_out = (codes.keys(x[2000:]) == codes.keys(y[2000:])).any(axis=1).mean()
    assert held_out > 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 0.0, 0.0]),
            (8, [1.0, 0.0]), (9, [2.0, 0.0]), (10, [-1.0, 0.0]), (8, [1.0, 0.1]), (None, [1.0, 0.0]), (11, [1e-30, 1e-30]), (12, [1e30, 1e30])]
    got = sorted(map(tuple, near_vectors(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)).collect()), key=str)
    near = {8: (3, 8, True), 9: (3, 8, False), None: (3, 8, False), 11: (1, 11, True), 12: (1, 11, False)}
    assert got == sorted([(i, *near.get(i, (0, i, True))) for i, _ in rows], key=str)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
