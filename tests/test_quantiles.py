"""Exact quantiles against numpy on skewed groups, NULL keys and duplicates."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewise.operators.quantiles import LOWER, approx_quantiles, exact_quantiles


def _frame(spark):
    rng = np.random.default_rng(7)
    rows = []
    # one hot group holding most rows, with many repeated values
    for x in rng.integers(0, 50, 4000):
        rows.append(("hot", float(x)))
    for g in ["a", "b", None]:
        for x in rng.normal(10, 3, 37):
            rows.append((g, float(round(x, 2))))
    rows.append(("single", 5.0))
    rows.append(("nulls", None))
    rows.append(("a", None))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["g", "x"]).astype({"g": object}),
                                 "g string, x double"), rows


def _disc(values, p):
    s = sorted(values)
    k = max(math.ceil(p * len(s)) - 1, 0)
    return s[k]


def test_exact_linear_matches_numpy(spark):
    df, rows = _frame(spark)
    probs = {"q1": 0.25, "med": 0.5, "p99": 0.99, "p0": 0.0, "p1": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "x", probs, by=["g"], ranges=8).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_exact_lower_and_global(spark):
    df, rows = _frame(spark)
    vals = [x for _, x in rows if x is not None]
    got = exact_quantiles(df, "x", {"d99": 0.99, "d50": 0.5}, interpolation=LOWER).collect()
    assert len(got) == 1
    assert got[0]["n"] == len(vals)
    assert got[0]["d99"] == _disc(vals, 0.99)
    assert got[0]["d50"] == _disc(vals, 0.5)


def test_approx_rank_error(spark):
    df, rows = _frame(spark)
    got = {r["g"]: r for r in approx_quantiles(df, "x", {"m": 0.5}, by=["g"]).collect()}
    hot = sorted(x for g, x in rows if g == "hot")
    rank = hot.index(got["hot"]["m"])
    assert abs(rank - 0.5 * len(hot)) <= 0.01 * len(hot) + hot.count(got["hot"]["m"])


def test_range_split_plan_matches_direct(spark):
    df, rows = _frame(spark)
    probs = {"q1": 0.25, "med": 0.5, "p99": 0.99}
    split = {r["g"]: r for r in exact_quantiles(df, "x", probs, by=["g"], ranges=8,
                                                slice_values=0).collect()}
    direct = {r["g"]: r for r in exact_quantiles(df, "x", probs, by=["g"]).collect()}
    assert set(split) == set(direct)
    for g in split:
        for name in probs:
            assert split[g][name] == pytest.approx(direct[g][name], abs=1e-9)
    low_split = exact_quantiles(df, "x", {"d": 0.99}, interpolation=LOWER,
                                slice_values=0).first()
    low_direct = exact_quantiles(df, "x", {"d": 0.99}, interpolation=LOWER).first()
    assert low_split["d"] == low_direct["d"] and low_split["n"] == low_direct["n"]


@pytest.mark.parametrize("bound", [5, 40, 300])
def test_recursive_slices_match_numpy(spark, bound):
    df, rows = _frame(spark)
    probs = {"q1": 0.25, "med": 0.5, "p99": 0.99, "top": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "x", probs, by=["g"], ranges=4,
                                              slice_values=bound).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float),
                                    st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=60),
       st.floats(0, 1), st.sampled_from([0, 7, 10_000]))
def test_property_matches_numpy(spark, rows, p, bound):
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", {"q": p}, by=["g"], ranges=4,
                                              slice_values=bound).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        assert got[g]["q"] == pytest.approx(float(np.quantile(vals, p)), rel=1e-9, abs=1e-6)
        disc = exact_quantiles(df.where(df.g == g) if g is not None else df.where(df.g.isNull()),
                               "x", {"d": p}, interpolation=LOWER, slice_values=bound).first()
        assert disc["d"] == _disc(vals, p)
