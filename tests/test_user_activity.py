"""Payback, active users, visits and alarms on rows worked out by hand, and on tables."""

from __future__ import annotations

import datetime as dt

from tablewise.plans import user_activity as ua
from tests.oracle import assert_same

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def _at(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 3, day, hour, minute, second)


def _write_events(spark, folder, rows):
    spark.createDataFrame([(i, ts, u, kind, value, None) for i, (ts, u, kind, value) in enumerate(rows)], EVENTS).write.parquet(f"{folder}/events.parquet")


def test_payback_with_refunds_and_silent_channels(spark, tmp_path):
    customers = [(1, "n", 0, 3000.0, "tv"), (2, "n", 0, -1000.0, "tv"), (3, "n", 0, 500.0, "radio"), (4, "n", 0, None, None), (5, "n", 0, -5.0, "web")]
    spark.createDataFrame(customers, "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string").write.parquet(f"{tmp_path}/customer.parquet")
    _write_events(spark, tmp_path, [
        (_at(1), 1, "purchase", 15.0), (_at(2), 1, "purchase", 9.0), (_at(2, 5), 2, "purchase", -5.0), (_at(3), 2, "purchase", 1.0), (_at(4), 2, "purchase", -9.0),
        (None, 1, "purchase", 100.0), (_at(1), 1, "view", 50.0), (_at(1), 9, "purchase", 7.0), (_at(1), 4, "purchase", 2.0), (_at(1), None, "purchase", 7.0), (_at(5), 5, "purchase", None)])
    got = {r.channel: tuple(r)[1:] for r in ua.acquisition_payback(spark, str(tmp_path)).collect()}
    assert got == {"tv": (2, 20.0, 111.0, 111 / 20, dt.date(2024, 3, 3)), "radio": (1, 5.0, 0.0, 0.0, None), None: (1, 0.0, 2.0, None, None), "web": (1, -0.05, 0.0, None, None)}


def test_visits_end_after_half_an_idle_hour(spark, tmp_path):
    _write_events(spark, tmp_path, [
        (_at(1, 23, 50), 1, "view", 0.0), (_at(2, 0, 19, 59), 1, "purchase", 1.0), (_at(2, 0, 49, 59), 1, "view", 0.0), (_at(2, 1, 19, 58), 1, "view", 0.0),
        (_at(2, 10), 2, "Purchase", 0.0), (_at(2, 10), 2, "Purchase", 0.0), (_at(2, 10, 29, 59), 2, None, 0.0), (_at(2, 10, 59, 58), 2, "view", 0.0),
        (_at(2, 12), None, "view", 0.0), (None, 2, "view", 0.0)])
    rows = [tuple(r) for r in ua.visit_conversion(spark, str(tmp_path)).orderBy("log_date").collect()]
    assert rows == [(dt.date(2024, 3, 1), 1, 1, 1.0), (dt.date(2024, 3, 2), 2, 0, 0.0)]


def test_a_day_written_again_replaces_its_summary(spark, tmp_path):
    def day(d, users):
        return spark.createDataFrame([(_at(d), u) for u in users], "ts timestamp_ntz, user_id long")

    path = str(tmp_path / "users")
    ua.store_daily_users(day(1, range(20)).union(day(9, range(10, 40))), path)
    ua.store_daily_users(day(1, range(5)).union(day(1, range(5))), path)
    got = {r.log_date.day: (r.dau, r.wau, r.mau) for r in ua.active_users(spark, path, {"dau": 1, "wau": 7, "mau": 30}).collect()}
    assert got == {1: (5, 5, 5), 9: (30, 30, 35)}


def test_periods_stay_close_to_exact_counts(spark, sf_small):
    exact = {}
    for r in spark.read.parquet(f"{sf_small}/events.parquet").where("user_id IS NOT NULL AND ts IS NOT NULL").selectExpr("CAST(ts AS DATE) d", "user_id").distinct().collect():
        exact.setdefault(r.d, set()).add(r.user_id)
    rows = ua.active_users_periods(spark, sf_small).collect()
    assert {r.log_date for r in rows} == set(exact)
    for r in rows:
        for got, days in ((r.dau, 1), (r.wau, 7), (r.mau, 30)):
            want = len(set().union(*(exact.get(r.log_date - dt.timedelta(i), set()) for i in range(days))))
            assert abs(got - want) <= max(0.05 * want, 5 if want < 100 else 0)


def test_alarm_needs_seven_earlier_values(spark):
    values = [10.0, 11.0, 12.0, 10.0, None, 11.0, 12.0, 11.0, 30.0, 11.0]
    rows = [(dt.date(2024, 3, 1 + i), "m", v) for i, v in enumerate(values)] + [(dt.date(2024, 5, 1), "m", 1.0)]
    got = [r.anomaly for r in ua.flag_unusual(spark.createDataFrame(rows, "log_date date, metric string, value double")).orderBy("log_date").collect()]
    assert got == [None] * 8 + [True, False, None]


def test_tables(spark, sf_small, data_root):
    for folder in (sf_small, f"{data_root}/odd"):
        assert_same(ua.acquisition_payback(spark, folder), ua.ACQUISITION_PAYBACK_SQL, folder)
        assert_same(ua.visit_conversion(spark, folder), ua.VISIT_CONVERSION_SQL, folder)
        assert_same(ua.delivery_metric_anomalies(spark, folder), ua.DELIVERY_METRIC_ANOMALIES_SQL, folder)
