"""Real-estate listings against DuckDB, approximate bounds and the published table."""

from __future__ import annotations

import math

import pytest

from tablewise.plans import listings as ls
from tests.oracle import assert_same, duckdb_connection

CASES = [
    (ls.listings_curate, ls.LISTINGS_CURATE_SQL, False),
    (ls.listing_outlier_limits, ls.LISTING_OUTLIER_LIMITS_SQL, False),
    (ls.listing_trimmed_ids, ls.LISTING_TRIMMED_IDS_SQL, False),
    (ls.listing_activity, ls.LISTING_ACTIVITY_SQL, False),
    (ls.listing_seasonality, ls.LISTING_SEASONALITY_SQL, True),
    (ls.price_per_m2_by_town, ls.PRICE_PER_M2_BY_TOWN_SQL, False),
    (ls.listing_price_index_monthly, ls.LISTING_PRICE_INDEX_MONTHLY_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), sql, d, ordered=ordered, abs_=1.5e-2)


def test_days_quantiles_rank_error(spark, sf_small):
    got = {(r["region"], r["year"]): r
           for r in ls.listing_days_quantiles_approx(spark, sf_small).collect()}
    con = duckdb_connection(sf_small)
    rows = con.execute(f"SELECT region, year(first_day_exposition), list(days_exposition ORDER BY "
                       f"days_exposition) FROM ({ls.LISTINGS_CURATE_SQL}) WHERE days_exposition "
                       f"IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(got) == len(rows)
    for region, year, values in rows:
        n = len(values)
        for q, p in (("q25", .25), ("q50", .5), ("q75", .75), ("q90", .9)):
            v = got[(region, year)][q]
            target = math.ceil(p * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9


def test_publish_partitions_and_overwrites(spark, sf_tiny, scratch):
    path = f"{scratch}/listings"
    ls.publish_curated_listings(spark, sf_tiny, path)
    ls.publish_curated_listings(spark, sf_tiny, path)
    back = spark.read.parquet(path)
    assert "exposition_year" in back.columns
    assert back.count() == ls.listings_curate(spark, sf_tiny).count()
