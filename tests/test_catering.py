"""Catering analyses against DuckDB; price text parsing; phi-k properties."""

from __future__ import annotations

import numpy as np
import pytest

from tablewise.functions.prices import price_range_midpoint
from tablewise.operators.association import phik_from_table
from tablewise.plans import catering as ct
from tests.oracle import assert_same

CASES = [
    (ct.venues_prepare, ct.VENUES_PREPARE_SQL, False),
    (ct.price_range_midpoint_values, ct.PRICE_RANGE_MIDPOINT_SQL, False),
    (ct.venue_distribution, ct.VENUE_DISTRIBUTION_SQL, False),
    (ct.venue_chain_share, ct.VENUE_CHAIN_SHARE_SQL, False),
    (ct.venue_seats, ct.VENUE_SEATS_SQL, False),
    (ct.venue_ratings, ct.VENUE_RATINGS_SQL, False),
    (ct.venue_top_chains, ct.VENUE_TOP_CHAINS_SQL, True),
    (ct.venue_bill_by_district, ct.VENUE_BILL_BY_DISTRICT_SQL, False),
    (ct.venue_duplicate_groups, ct.VENUE_DUPLICATE_GROUPS_SQL, False),
    (ct.venue_chain_category_spread, ct.VENUE_CHAIN_CATEGORY_SPREAD_SQL, False),
    (ct.venue_price_tier_mix, ct.VENUE_PRICE_TIER_MIX_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), sql, d, ordered=ordered, rel=1e-9, abs_=1e-9)


def test_price_texts(spark):
    # made-up price texts for the test, including malformed ones
    texts = ["Средний счёт:1000–1500 ₽", "Средний счёт: 1000 - 1500 ₽", "Средний счёт:1450 ₽",
             "Средний счёт:от 500 ₽", "Средний счёт:до 500 ₽", "средний счёт:500 ₽",
             "Цена одной чашки капучино:130–220 ₽", "Средний счёт:500", None, "Средний счёт:",
             "Средний счёт:1000–1500–2000 ₽"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(price_range_midpoint("t")).collect()]
    assert got == [1250.0, 1250.0, 1450.0, 500.0, None, None, None, 500.0, None, None, None]
    cup = [r[0] for r in df.select(price_range_midpoint("t", "Цена одной чашки капучино")).collect()]
    assert cup[6] == 175.0 and cup[0] is None


def test_phik_with_unequal_marginals():
    assert phik_from_table(np.array([[50, 0], [40, 10]]))[0] == pytest.approx(0.48, abs=0.01)


def test_phik_properties():
    rng = np.random.default_rng(3)
    assert phik_from_table(np.eye(4) * 50)[0] == pytest.approx(1.0)
    indep = np.histogram2d(rng.normal(size=5000), rng.normal(size=5000), bins=8)[0]
    assert phik_from_table(indep)[0] < 0.1
    x = rng.multivariate_normal([0, 0], [[1, .5], [.5, 1]], 20000)
    t = np.histogram2d(x[:, 0], x[:, 1], bins=10)[0]
    assert phik_from_table(t)[0] == pytest.approx(0.5, abs=0.05)
    assert phik_from_table(t)[0] == pytest.approx(phik_from_table(t.T)[0], abs=1e-6)
    assert np.isnan(phik_from_table(np.array([[5, 6, 7]]))[0])


def test_rating_drivers_shape(spark, sf_small):
    rows = ct.venue_rating_drivers(spark, sf_small).collect()
    assert {r["feature"] for r in rows} == {"category", "district", "chain", "seats", "price",
                                            "is_24_7"}
    assert all(r["phik"] is None or 0.0 <= r["phik"] <= 1.0 for r in rows)


def test_association_matrix_matches_drivers(spark, sf_small):
    m = {(r["col_a"], r["col_b"]): r["phik"] for r in ct.venue_association_matrix(spark, sf_small)
         .collect()}
    assert len(m) == 21
    drivers = {r["feature"]: r["phik"] for r in ct.venue_rating_drivers(spark, sf_small).collect()}
    for feature, value in drivers.items():
        other = m[("rating", feature)]
        assert (value is None and other is None) or value == pytest.approx(other, abs=1e-9)


def test_phik_counts_match_pandas_crosstab(spark):
    import pandas as pd
    rng = np.random.default_rng(5)
    n = 600
    x = rng.normal(size=n)
    cat = np.where(x + rng.normal(scale=0.5, size=n) > 0, "hi", "lo")
    rows = [(float(a), str(c)) if i % 50 else (None, str(c)) for i, (a, c) in enumerate(zip(x, cat))]
    df = spark.createDataFrame(rows, "x double, c string")
    from tablewise.operators.association import phik_against
    got = phik_against(df, "x", ["c"], numeric={"x": True}).first()
    pdf = pd.DataFrame(rows, columns=["x", "c"]).dropna()
    lo, hi = pdf.x.min(), pdf.x.max()
    bins = np.minimum(np.floor((pdf.x - lo) / ((hi - lo) / 10)), 9).astype(int)
    table = pd.crosstab(bins, pdf.c).to_numpy()
    expected, chi2 = phik_from_table(table)
    assert got["n"] == len(pdf)
    assert got["chi2"] == pytest.approx(chi2, rel=1e-9)
    assert got["phik"] == pytest.approx(expected, abs=1e-9)
    assert got["phik"] > 0.3
