"""Streaming jobs: final results equal the batch answer, restarts do not double count."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tablewise.sources.tables import read_table
from tablewise.streaming import jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_match_batch(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(jobs.purchases_hourly_stream(spark, d), jobs.PURCHASES_HOURLY_SQL, d)
    assert_same(jobs.daily_active_users_stream(spark, d), jobs.DAILY_ACTIVE_USERS_STREAM_SQL, d)
    assert_same(jobs.listing_removals_monthly_stream(spark, d), jobs.LISTING_REMOVALS_MONTHLY_SQL, d)


@pytest.mark.parametrize("zone", ["Europe/Moscow", "Asia/Kolkata"])
def test_days_and_hours_are_the_same_in_every_time_zone(spark, sf_tiny, zone):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(jobs.purchases_hourly_stream(spark, sf_tiny), jobs.PURCHASES_HOURLY_SQL, sf_tiny)
        assert_same(jobs.daily_active_users_stream(spark, sf_tiny), jobs.DAILY_ACTIVE_USERS_STREAM_SQL, sf_tiny)
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)


def _write_part(pdf: pd.DataFrame, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pdf.to_parquet(os.path.join(folder, name), index=False)


def test_hourly_restart_and_late_rows(spark, scratch):
    schema_cols = ["transaction_id", "id", "item_code", "amount", "purchased_at", "received_at"]
    ts = pd.Timestamp
    # made-up purchases for the test: a redelivery, a row 2 days late, one 10 days late
    first = pd.DataFrame([
        ["t1", "p1", 1, 10.0, ts("2021-03-01 10:05"), ts("2021-03-01 10:06")],
        ["t2", "p2", 1, 5.0, ts("2021-03-01 10:30"), ts("2021-03-01 10:31")],
        ["t3", "p1", 2, None, ts("2021-03-01 11:00"), ts("2021-03-01 11:01")],
    ], columns=schema_cols)
    second = pd.DataFrame([
        ["t1", "p1", 1, 10.0, ts("2021-03-01 10:05"), ts("2021-03-02 09:00")],
        ["t4", "p3", 3, 7.5, ts("2021-03-20 08:00"), ts("2021-03-20 08:01")],
        ["t5", "p2", 3, 1.0, ts("2021-03-18 23:10"), ts("2021-03-20 08:02")],
    ], columns=schema_cols)
    third = pd.DataFrame([
        ["t6", "p4", 3, 2.0, ts("2021-03-01 10:10"), ts("2021-03-21 00:00")],
    ], columns=schema_cols)
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    for frame in (first, second, third):
        frame["purchased_at"] = frame["purchased_at"].astype("datetime64[us]")
        frame["received_at"] = frame["received_at"].astype("datetime64[us]")
        frame["item_code"] = frame["item_code"].astype("int32")
    _write_part(first, src, "part-1.parquet")
    jobs.start_hourly_purchases(spark, src, out, cp).awaitTermination()
    _write_part(second, src, "part-2.parquet")
    jobs.start_hourly_purchases(spark, src, out, cp).awaitTermination()
    _write_part(third, src, "part-3.parquet")
    jobs.start_hourly_purchases(spark, src, out, cp).awaitTermination()
    got = {str(r["window_start"]): (r["purchases"], r["buyers"], r["revenue"])
           for r in jobs.hourly_purchases(spark, out, src).collect()}
    finished = [str(r["window_start"]) for r in spark.read.parquet(out).collect()]
    assert sorted(finished) == ["2021-03-01 10:00:00", "2021-03-01 11:00:00"]  # written once; the others are still open
    assert got["2021-03-01 10:00:00"] == (2, 2, 15.0)
    assert got["2021-03-01 11:00:00"] == (1, 1, None)
    assert got["2021-03-18 23:00:00"] == (1, 1, 1.0)
    assert got["2021-03-20 08:00:00"] == (1, 1, 7.5)
    assert len(got) == 4


def test_monthly_listings_restart(spark, sf_tiny, scratch):
    adverts = read_table(spark, sf_tiny, "adverts").toPandas()
    half = len(adverts) // 2
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    _write_part(adverts.iloc[:half], src, "a.parquet")
    jobs.start_monthly_listings(spark, src, out, cp).awaitTermination()
    _write_part(adverts.iloc[half:], src, "b.parquet")
    jobs.start_monthly_listings(spark, src, out, cp).awaitTermination()
    jobs.start_monthly_listings(spark, src, out, cp).awaitTermination()
    got = jobs.monthly_listings(spark, out)
    assert_same(got, jobs.LISTING_REMOVALS_MONTHLY_SQL, sf_tiny)


def test_daily_active_users_restart_and_lateness(spark, scratch):
    from tablewise.sources.tables import SCHEMAS
    ts = pd.Timestamp
    cols = ["event_id", "ts", "user_id", "event_type", "value", "props"]
    # made-up app events for the test: repeats, a view, an unknown user and late orders
    first = pd.DataFrame([
        [1, ts("2024-01-01 09:00"), 1, "purchase", 5.0, None],
        [2, ts("2024-01-01 10:00"), 1, "purchase", 6.0, None],
        [3, ts("2024-01-01 11:00"), 2, "view", None, None],
        [4, ts("2024-01-02 08:00"), 99, "purchase", 1.0, None],
    ], columns=cols)
    second = pd.DataFrame([
        [5, ts("2024-01-05 12:00"), 2, "purchase", 2.0, None],
        [6, ts("2024-01-04 13:00"), 3, "purchase", 2.0, None],
        [7, ts("2024-01-01 12:00"), 3, "purchase", 2.0, None],
    ], columns=cols)
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    for frame in (first, second):
        frame["ts"] = frame["ts"].astype("datetime64[us]")
    customers = spark.createDataFrame([(1, "c1", 0, 0.0, "x"), (2, "c2", 1, 0.0, "x"),
                                       (3, "c3", 0, 0.0, "x")], SCHEMAS["customer"])
    nations = spark.createDataFrame([(0, "A", 0), (1, "B", 0)], SCHEMAS["nation"])
    _write_part(first, src, "e1.parquet")
    jobs.start_daily_active_users(spark, src, customers, nations, out, cp).awaitTermination()
    _write_part(second, src, "e2.parquet")
    jobs.start_daily_active_users(spark, src, customers, nations, out, cp).awaitTermination()
    jobs.start_daily_active_users(spark, src, customers, nations, out, cp).awaitTermination()
    # newest order time is now 2024-01-05 12:00; an order of 2024-01-02 is over a day older
    third = pd.DataFrame([[8, ts("2024-01-02 09:00"), 1, "purchase", 1.0, None]], columns=cols)
    third["ts"] = third["ts"].astype("datetime64[us]")
    _write_part(third, src, "e3.parquet")
    jobs.start_daily_active_users(spark, src, customers, nations, out, cp).awaitTermination()
    got = {(r["city"], str(r["log_date"])): r["dau"]
           for r in jobs.daily_active_users_by_city(spark, out, src, customers, nations).collect()}
    assert sorted(str(r["log_date"]) for r in spark.read.parquet(out).collect()) == ["2024-01-01", "2024-01-02"]
    # user 3's order of 2024-01-01 12:00 arrived 20 hours behind the newest order: it counts
    assert got[("A", "2024-01-01")] == 2
    assert got[(None, "2024-01-02")] == 1
    assert got[("B", "2024-01-05")] == 1
    assert got[("A", "2024-01-04")] == 1
    assert ("A", "2024-01-02") not in got
    assert len(got) == 4
