"""Edge cases on small made-up inputs: empty columns, constant values, empty groups,
and results that must not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewise.operators.distribution import equal_width_histogram
from tablewise.operators.profiling import describe_numeric, duplicate_counts
from tablewise.operators.quantiles import exact_quantiles
from tablewise.plans import talks
from tablewise.sources.tables import SCHEMAS


def test_describe_empty_and_single_columns(spark):
    df = spark.createDataFrame([(1.0, None, 5), (3.0, None, None)], "a double, b double, c int")
    got = {r["column_name"]: r for r in describe_numeric(df, ["a", "b", "c"]).collect()}
    assert got["b"]["n"] == 0 and got["b"]["mean"] is None and got["b"]["q50"] is None
    assert got["c"]["n"] == 1 and got["c"]["std"] is None and got["c"]["q25"] == 5.0
    assert got["a"]["q50"] == 2.0 and got["a"]["std"] == pytest.approx(2 ** 0.5)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 10.0, None]], "x double")
    rows = equal_width_histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 1, 0, 0, 1]
    assert rows[-1]["bin_end"] == 10.0 and rows[0]["bin_start"] == 0.0
    const = equal_width_histogram(spark.createDataFrame([(4.0,), (4.0,)], "x double"), "x", 5)
    assert [(r["bin"], r["count"]) for r in const.collect()] == [(0, 2)]


def test_quantiles_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).selectExpr("id % 3 AS g", "(id * 7919) % 1013 AS x")
    a = sorted(exact_quantiles(df, "x", {"m": 0.5, "p": 0.9}, by=["g"]).collect())
    b = sorted(exact_quantiles(df.repartition(13), "x", {"m": 0.5, "p": 0.9}, by=["g"],
                               slice_values=50).collect())
    assert a == b


def test_duplicate_counts_with_null_keys(spark):
    df = spark.createDataFrame([("k1", 1), ("k1", 1), ("k1", 2), (None, 3), (None, 3), ("k2", 4)],
                               "k string, v int")
    got = duplicate_counts(df, ["k"]).first()
    assert (got["rows"], got["duplicate_rows"], got["duplicate_keys"], got["conflicting_keys"]) == (
        6, 2, 3, 1)


def test_drilldown_keeps_empty_conference(spark, scratch):
    d = f"{scratch}/talks"
    # made-up conferences, speakers and talks for the test; NATION_C has no talks
    spark.createDataFrame([(0, "NATION_A", 0), (1, "NATION_B", 0), (2, "NATION_C", 1)],
                          SCHEMAS["nation"]).write.parquet(f"{d}/nation.parquet")
    spark.createDataFrame([(0, "EUROPE"), (1, "ASIA")], SCHEMAS["region"]).write.parquet(
        f"{d}/region.parquet")
    spark.createDataFrame([(10, "s10", 0, 0.0, "BUILDING"), (11, "s11", 1, 0.0, "MACHINERY")],
                          SCHEMAS["customer"]).write.parquet(f"{d}/customer.parquet")
    ts = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(1, 10, "O", 1000.0, ts, "1-URGENT"), (2, 10, "O", 3000.0, ts, "2-HIGH"),
                           (3, 11, "O", None, ts, "1-URGENT"), (4, 99, "O", 5.0, ts, "1-URGENT")],
                          SCHEMAS["orders"]).write.parquet(f"{d}/orders.parquet")
    got = {(r["level"], r["country"], r["conference"]): r for r in
           talks.talk_drilldown(spark, d).collect()}
    assert got[("conference", "ASIA", "NATION_C")]["speakers"] == 0
    assert got[("conference", "ASIA", "NATION_C")]["mean_duration"] is None
    assert got[("conference", "EUROPE", "NATION_A")]["mean_duration"] == 2.0
    assert got[("conference", "EUROPE", "NATION_B")]["mean_duration"] is None
    assert got[("conference", "EUROPE", "NATION_B")]["speakers"] == 1
    assert got[("country", "EUROPE", None)]["speakers"] == 2
    assert got[("country", "ASIA", None)]["speakers"] == 0
    kpis = talks.talk_kpis(spark, d).first()
    assert (kpis["conferences"], kpis["talks"], kpis["speakers"]) == (3, 4, 3)
