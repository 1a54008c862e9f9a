"""Delivery metrics, talks dashboard and table profiles against DuckDB."""

from __future__ import annotations

import pytest

from tablewise.plans import delivery as dl
from tablewise.plans import table_profiles as tp
from tablewise.plans import talks as tk
from tests.oracle import assert_same, duckdb_connection

CASES = [
    (dl.daily_active_users, dl.DAILY_ACTIVE_USERS_SQL, True),
    (dl.conversion_rate, dl.CONVERSION_RATE_SQL, False),
    (dl.average_check, dl.AVERAGE_CHECK_SQL, False),
    (dl.lifetime_value, dl.LIFETIME_VALUE_SQL, False),
    (dl.retention_rate, dl.RETENTION_RATE_SQL, False),
    (tk.talk_kpis, tk.TALK_KPIS_SQL, False),
    (tk.talk_drilldown, tk.TALK_DRILLDOWN_SQL, False),
    (tk.talk_top_funniest, tk.TALK_TOP_FUNNIEST_SQL, True),
    (tk.talk_top_tags, tk.TALK_TOP_TAGS_SQL, True),
    (tk.talk_applause_by_occupation, tk.TALK_APPLAUSE_BY_OCCUPATION_SQL, False),
    (tk.talk_details, tk.TALK_DETAILS_SQL, False),
    (tp.table_duplicate_count, tp.TABLE_DUPLICATE_COUNT_SQL, False),
    (tp.value_frequencies, tp.VALUE_FREQUENCIES_SQL, False),
    (tp.numeric_describe, tp.NUMERIC_DESCRIBE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), sql, d, ordered=ordered, rel=1e-9, abs_=1e-9)


def test_schema_profile(spark, sf_small):
    rows = tp.table_schema_profile(spark, sf_small).collect()
    con = duckdb_connection(sf_small)
    n = con.execute("SELECT count(*) FROM startup_investments").fetchall()[0][0]
    cols = [d[0] for d in con.execute("SELECT * FROM startup_investments LIMIT 0").description]
    assert [r["column_name"] for r in rows] == cols
    assert [r["position"] for r in rows] == list(range(1, len(cols) + 1))
    for r in rows:
        expect = con.execute(f'SELECT count("{r["column_name"]}") FROM startup_investments')
        assert r["non_null"] == expect.fetchall()[0][0] and r["rows"] == n
    assert rows[0]["data_type"] == "string"


def test_talk_details_selectors(spark, sf_small):
    import datetime as dt
    all_rows = tk.talk_details(spark, sf_small)
    first = all_rows.orderBy("talk_id").first()
    picked = tk.talk_details(spark, sf_small, country=first["country"],
                             conference=first["conference"], tag=first["tag"],
                             date_from=first["film_date"], date_to=first["film_date"])
    ids = [r["talk_id"] for r in picked.collect()]
    assert first["talk_id"] in ids
    expected = all_rows.where((all_rows.country == first["country"])
                              & (all_rows.conference == first["conference"])
                              & (all_rows.tag == first["tag"])
                              & (all_rows.film_date == first["film_date"])).count()
    assert len(ids) == expected
    assert tk.talk_details(spark, sf_small, date_from=dt.date(1900, 1, 1),
                           date_to=dt.date(1900, 1, 2)).count() == 0


def test_dau_approx_within_bounds(spark, sf_small):
    got = {(r["log_date"], r["event_type"]): r["users_approx"]
           for r in dl.daily_active_users_approx(spark, sf_small).collect()}
    con = duckdb_connection(sf_small)
    exact = con.execute("SELECT CAST(ts AS DATE), event_type, count(DISTINCT user_id) FROM events "
                        "GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for d, t, n in exact:
        assert abs(got[(d, t)] - n) <= (0.05 * n if n >= 100 else 5)
