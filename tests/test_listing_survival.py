"""Survival of listings by hand, against SQL, and Cox effects against planted ones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewise.operators.survival import cox_effects, kaplan_meier
from tablewise.plans import listing_survival as ls
from tests.oracle import assert_same


def test_curve_by_hand(spark):
    rows = [("a", 0, True), ("a", 2, True), ("a", 2, False), ("a", 3, False), ("a", 5, True), ("b", 1, False)]
    got = kaplan_meier(spark.createDataFrame(rows, "g string, day int, ended boolean"), "g").orderBy("day").collect()
    assert [tuple(r)[1:4] for r in got] == [(0, 5, 1), (2, 4, 1), (5, 1, 1)]
    assert [r.still_there for r in got] == pytest.approx([0.8, 0.6, 0.0])


def _likelihood(b, rows):
    total = 0.0
    for day, ended, *x in rows:
        if ended:
            total += np.dot(b, x) - math.log(sum(math.exp(np.dot(b, y[2:])) for y in rows if y[0] >= day))
    return total


def test_effects_maximise_the_likelihood(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 2))
    days = np.ceil(rng.exponential(40 * np.exp(-x @ [0.8, -0.5])))
    rows = [("g", int(min(d, 90)), bool(d <= 90), *map(float, v)) for d, v in zip(days, x)]
    # One group is separated perfectly, one has a constant feature: neither has a single finite maximum.
    rows += [("apart", 10 if i < 30 else 20, i < 30, float(i < 30), float(rng.standard_normal())) for i in range(60)]
    rows += [("flat", 1 + i % 7, True, float(i % 5), 0.0) for i in range(60)]
    got = cox_effects(spark.createDataFrame(rows, "r string, day int, ended boolean, u double, v double"), "r", ["u", "v"])
    assert got["apart"] is None and got["flat"] is None
    b, error = got["g"]
    assert np.abs(b - [0.8, -0.5]).max() < 0.25
    own = [r[1:] for r in rows if r[0] == "g"]
    best = _likelihood(b, own)
    for i in range(2):
        step = np.eye(2)[i] * 1e-3
        left, right = _likelihood(b - step, own), _likelihood(b + step, own)
        assert abs(right - left) / 2e-3 < 1e-4 and left < best > right
    h = 1e-3
    curve = lambda i, j: (_likelihood(b + h * (np.eye(2)[i] + np.eye(2)[j]), own) - _likelihood(b + h * np.eye(2)[i], own)
                          - _likelihood(b + h * np.eye(2)[j], own) + best) / h ** 2
    assert error == pytest.approx(np.sqrt(np.diag(np.linalg.inv(-np.array([[curve(i, j) for j in range(2)] for i in range(2)])))), rel=1e-2)


def test_tables(spark, sf_small, data_root):
    for folder in (sf_small, f"{data_root}/odd"):
        assert_same(ls.listing_survival(spark, folder), ls.LISTING_SURVIVAL_SQL, folder)
        rows = ls.listing_time_drivers(spark, folder).collect()
        assert len(rows) == 5 * len({r.region for r in rows}) and all((r.effect is None) == (r.std_error is None) for r in rows)
        assert any(r.effect is not None for r in rows)
