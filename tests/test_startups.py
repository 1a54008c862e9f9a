"""Startup funding analyses against DuckDB; cleaning invariants."""

from __future__ import annotations

import pytest

from tablewise.plans import startups as su
from tablewise.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (su.startups_clean, su.STARTUPS_CLEAN_SQL, False),
    (su.funding_duration_mix, su.FUNDING_DURATION_MIX_SQL, False),
    (su.market_segments, su.MARKET_SEGMENTS_SQL, False),
    (su.outlier_segments, su.OUTLIER_SEGMENTS_SQL, True),
    (su.funding_coverage, su.FUNDING_COVERAGE_SQL, False),
    (su.funding_active_years, su.FUNDING_ACTIVE_YEARS_SQL, False),
    (su.funding_type_summary, su.FUNDING_TYPE_SUMMARY_SQL, False),
    (su.funding_yearly, su.FUNDING_YEARLY_SQL, True),
    (su.growing_segments, su.GROWING_SEGMENTS_SQL, False),
    (su.growing_segments_yearly, su.GROWING_SEGMENTS_YEARLY_SQL, False),
    (su.normalized_returns, su.NORMALIZED_RETURNS_SQL, False),
    (su.normalized_returns_dollars, su.NORMALIZED_RETURNS_DOLLARS_SQL, False),
    (su.funding_outlier_share_by_country, su.FUNDING_OUTLIER_SHARE_BY_COUNTRY_SQL, False),
    (su.market_size_histogram, su.MARKET_SIZE_HISTOGRAM_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), sql, d, ordered=ordered, rel=1e-9, abs_=1e-9)


def test_nullity_correlation_matches_pandas(spark, sf_small):
    got = {(r["col_a"], r["col_b"]): r["corr"]
           for r in su.startups_nullity_correlation(spark, sf_small).collect()}
    pdf = su.coerce_raw(read_table(spark, sf_small, "startup_investments")).toPandas()
    masks = pdf.isna().astype(float)
    masks = masks.loc[:, (masks.sum() > 0) & (masks.sum() < len(masks))]
    expected = masks.corr()
    cols = sorted(masks.columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    assert set(got) == set(pairs)
    for a, b in pairs:
        assert got[(a, b)] == pytest.approx(expected.loc[a, b], abs=1e-9)


def test_clean_step_report(spark, sf_tiny):
    rows = su.rows_removed_by_step(read_table(spark, sf_tiny, "startup_investments")).collect()
    rows = sorted(rows, key=lambda r: r["step_no"])
    assert rows[-1]["rows"] == su.startups_clean(spark, sf_tiny).count()
    assert sum(r["removed"] for r in rows) == rows[0]["rows"] - rows[-1]["rows"]


def test_junk_dates_become_null(spark):
    from tablewise.functions.dates import coerce_timestamp
    df = spark.createDataFrame([("2013-02-30",), ("0020-06-01",), ("n/a",), ("2012-05-01",),
                                (None,), (" 2011-01-31 ",)], "d string")
    got = [r[0] for r in df.select(coerce_timestamp("d")).collect()]
    assert got[:3] == [None, None, None] and got[4] is None
    assert str(got[3]) == "2012-05-01 00:00:00" and str(got[5]) == "2011-01-31 00:00:00"


def test_publish_clean_from_archives(spark, sf_tiny, scratch):
    import glob
    import os
    import zipfile
    raw = read_table(spark, sf_tiny, "startup_investments")
    raw.repartition(2).write.option("header", True).option("sep", ";").option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(f"{scratch}/csv")
    os.makedirs(f"{scratch}/zip")
    for i, part in enumerate(sorted(glob.glob(f"{scratch}/csv/part-*.csv"))):
        with zipfile.ZipFile(f"{scratch}/zip/e{i}.zip", "w") as z:
            z.write(part, arcname=f"e{i}.csv")
    out = su.publish_clean_startups_archives(spark, f"{scratch}/zip", f"{scratch}/out")
    clean = spark.read.parquet(out["startups_clean"])
    assert clean.count() == su.startups_clean(spark, sf_tiny).count()
    steps = spark.read.parquet(out["startups_clean_steps"]).orderBy("step_no").collect()
    assert steps[0]["rows"] == raw.count()
