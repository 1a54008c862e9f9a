"""Plan checks: no row-at-a-time Python, pushdown."""

from __future__ import annotations

import pytest

from tablewise.plans import catering, delivery, listings, startups, talks


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", [
    
    listings.listing_activity,
    catering.venue_seats, startups.outlier_segments, delivery.conversion_rate,
    delivery.retention_rate, talks.talk_drilldown])
def test_no_python_evaluation(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_range_reaches_scan(spark, sf_tiny):
    df = delivery.daily_active_users(spark, sf_tiny)
    text = _plan(df)
    assert "GreaterThanOrEqual(ts" in text and "LessThan(ts" in text
