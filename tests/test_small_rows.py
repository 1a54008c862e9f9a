"""Small inputs with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from tablewise.functions.prices import price_range_midpoint
from tablewise.operators.distribution import box_stats, equal_width_histogram
from tablewise.plans.delivery import order_funnel_daily
from tablewise.plans.listings import price_per_m2_by_town
from tablewise.plans.startups import category_combinations, normalized_returns
from tablewise.plans.talks import talk_details, talk_drilldown
from tablewise.sources.tables import FUNDING_TYPES, SCHEMAS


def test_price_texts(spark):
    want = {"Средний счёт:500–700 ₽": 600.0, "Средний счёт:от 500 ₽": 500.0, "Средний счёт:от 500–700 ₽": None,
            "Средний счёт:1450 ₽": 1450.0, "Цена бокала пива:200 ₽": None, "": None}
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r[0]: r[1] for r in df.select("t", price_range_midpoint("t")).collect()} == want


def test_value_on_an_edge_belongs_to_the_higher_bin(spark):
    rows = equal_width_histogram(spark.createDataFrame([(1,), (4,), (5,)], "x int"), "x", 300).where("count > 0").collect()
    assert {r.bin: r["count"] for r in rows} == {0: 1, 225: 1, 299: 1}


def test_box_stats_without_groups(spark):
    r = box_stats(spark.createDataFrame([(x,) for x in (1, 2, 3, 4, 100)], "x int"), "x", []).first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (5, 2, 3, 4, 1, 4, 1)


def test_funnel_needs_each_step_later(spark, tmp_path):
    at = lambda minute: dt.datetime(2024, 5, 1, 10, minute)
    events = [(1, "view", 1), (1, "click", 2), (1, "purchase", 3), (2, "view", 5), (2, "click", 5), (2, "purchase", 6),
              (3, "purchase", 1), (3, "view", 2), (3, "click", 3), (4, "click", 1), (None, "view", 1)]
    spark.createDataFrame([(i, at(m), u, k, 0.0, None) for i, (u, k, m) in enumerate(events)],
                          "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
                          ).write.parquet(str(tmp_path / "events.parquet"))
    assert [tuple(r) for r in order_funnel_daily(spark, str(tmp_path)).collect()] == [(dt.date(2024, 5, 1), 3, 2, 1)]


def test_talks_without_a_speaker_stay(spark, tmp_path):
    tables = {
        "orders": ([(1, 7, "O", 60_000.0, dt.datetime(2020, 1, 2), "tag"), (2, None, "O", 1000.0, dt.datetime(2020, 1, 2), None)],
                   "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"),
        "customer": ([(7, "n", 3, 0.0, "s")], "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"),
        "nation": ([(3, "conf", 1)], "n_nationkey int, n_name string, n_regionkey int"),
        "region": ([(1, "land")], "r_regionkey int, r_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.talk_id: (r.country, r.conference) for r in talk_details(spark, str(tmp_path)).collect()}
    assert got == {1: ("land", "conf"), 2: (None, None)}
    assert [r.talk_id for r in talk_details(spark, str(tmp_path), country="land").collect()] == [1]


def test_categories_are_combined_once_per_company(spark, tmp_path):
    schema = SCHEMAS["startup_investments"]
    rows = [("|b| a |b||", "1,00", "2013-05-01"), ("a|b", " 300 ", "2014-05-01"), ("a|B", "7", None), ("b", "9", "2013-01-01"), (None, "9", None)]
    rows = [{"name": str(i), "category_list": c, "funding_total_usd": f, "mid_funding_at": d} for i, (c, f, d) in enumerate(rows)]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{tmp_path}/startup_investments.parquet")
    got = {tuple(r) for r in category_combinations(spark, str(tmp_path)).collect()}
    assert got == {("a", "b", 2, 400.0, 100.0, 300.0, 2.0), ("B", "a", 1, 7.0, 0.0, 0.0, None)}


def test_places_that_share_a_name_are_different_towns(spark, tmp_path):
    spark.createDataFrame([("v", "Луга", "деревня"), ("t", "Луга", "город")], SCHEMAS["towns"]).write.parquet(f"{tmp_path}/towns.parquet")
    flats = [(i, "v" if i < 60 else "t", 10.0, *[None] * 12) for i in range(110)]
    spark.createDataFrame(flats, SCHEMAS["flats"]).write.parquet(f"{tmp_path}/flats.parquet")
    spark.createDataFrame([(i, dt.date(2017, 1, 1), None, 100.0 if i < 60 else 200.0) for i in range(110)], SCHEMAS["adverts"]).write.parquet(f"{tmp_path}/adverts.parquet")
    assert [tuple(r) for r in price_per_m2_by_town(spark, str(tmp_path)).collect()] == [("Луга", "город", 50, 20.0, 20.0), ("Луга", "деревня", 60, 10.0, 10.0)]


def test_conferences_that_share_a_name_are_one_row(spark, tmp_path):
    tables = {
        "orders": ([(i, i, "O", 1000.0 * i, dt.datetime(2020, 1, 2), "tag") for i in (7, 8)],
                   "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"),
        "customer": ([(7, "n", 3, 0.0, "s"), (8, "n", 4, 0.0, "s")], "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"),
        "nation": ([(3, "conf", 1), (4, "conf", 1)], "n_nationkey int, n_name string, n_regionkey int"),
        "region": ([(1, "land")], "r_regionkey int, r_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {(r.level, r.country, r.conference): (r.mean_duration, r.speakers) for r in talk_drilldown(spark, str(tmp_path)).collect()}
    assert got == {("country", "land", None): (7.5, 2), ("conference", "land", "conf"): (7.5, 2)}
    assert talk_drilldown(spark, str(tmp_path)).count() == 2


def test_a_year_without_amounts_of_a_type_has_a_ratio(spark, tmp_path):
    schema = SCHEMAS["startup_investments"]
    rows = [{"name": f"{y}-{i}", "market": "m", "funding_total_usd": "100", "mid_funding_at": f"{y}-05-01", "venture": 50.0} for y in (2010, 2011) for i in range(60)]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{tmp_path}/startup_investments.parquet")
    returns = [(y, *[float(y - 2010) if t == "seed" else 6000.0 for t in FUNDING_TYPES]) for y in (2010, 2011)]
    spark.createDataFrame(returns, SCHEMAS["funding_returns"]).write.parquet(f"{tmp_path}/funding_returns.parquet")
    got = {(r.year, r.funding_type): (r.ratio, r.value) for r in normalized_returns(spark, str(tmp_path)).collect()}
    assert len(got) == 26 and got[2010, "seed"] == (0.0, 0.0) and got[2011, "seed"] == (10.0, 1.0) and got[2010, "angel"] == (10.0, None)
    assert abs(got[2010, "venture"][0] - 2) < 1e-9
