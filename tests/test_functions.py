"""Column expressions on small rows that include the awkward cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewise.functions.bands import bucketize
from tablewise.functions.dates import add_days_half_up, month_name
from tablewise.functions.numbers import clip, coerce_double, parse_grouped_number, percent
from tablewise.functions.text import contains_flag, normalize_column_names, normalize_text, strip


def _col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_coerce_double(spark):
    vals = ["1.5", " 2 ", "1e3", "-.5", "unknown", "tbd", "NaN", "inf", "", None, "1,5"]
    got = [r[0] for r in _col(spark, vals, "string").select(coerce_double("v")).collect()]
    assert got == [1.5, 2.0, 1000.0, -0.5, None, None, None, None, None, None, None]


def test_parse_grouped_number(spark):
    vals = [" 17,50,000 ", "9,00,00,000", " - ", "-", "1,000.5", "abc", None]
    got = [r[0] for r in _col(spark, vals, "string").select(parse_grouped_number("v")).collect()]
    assert got == [1750000.0, 90000000.0, None, None, 1000.5, None, None]


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 1), d) for d in [0.5, 1.5, 2.4, 30.5, None]],
                               "d date, n double")
    got = [r[0] for r in df.select(add_days_half_up("d", "n")).collect()]
    assert got == [dt.date(2019, 1, 2), dt.date(2019, 1, 3), dt.date(2019, 1, 3),
                   dt.date(2019, 2, 1), None]
    months = [r[0] for r in _col(spark, [1, 12, 0, 13, None], "int").select(month_name("v")).collect()]
    assert months == ["Январь", "Декабрь", None, None, None]


def test_bands_and_clip(spark):
    bands = [(8, 10, "high"), (3, 8, "mid"), (0, 3, "low")]
    vals = [0.0, 2.99, 3.0, 7.99, 8.0, 9.99, 10.0, -1.0, None]
    got = [r[0] for r in _col(spark, vals, "double").select(bucketize("v", bands, "none")).collect()]
    assert got == ["low", "low", "mid", "mid", "high", "high", "none", "none", "none"]
    closed = [r[0] for r in _col(spark, [10.0], "double").select(
        bucketize("v", bands, "none", closed="both")).collect()]
    assert closed == ["high"]
    clipped = [r[0] for r in _col(spark, [-1.0, 5.0, 11.0, None], "double").select(
        clip(F.col("v"), 0.0, 10.0)).collect()]
    assert clipped == [0.0, 5.0, 10.0, None]
    pct = spark.createDataFrame([(1, 3), (1, 0)], "a int, b int").select(
        percent(F.col("a"), F.col("b"), 4)).collect()
    assert pct[0][0] == pytest.approx(33.3333) and pct[1][0] is None


def test_text(spark):
    vals = ["\t Кафе  ", "ЕЖЕДНЕВНО, КРУГЛОСУТОЧНО", None]
    df = _col(spark, vals, "string")
    assert [r[0] for r in df.select(strip("v")).collect()] == ["Кафе", "ЕЖЕДНЕВНО, КРУГЛОСУТОЧНО",
                                                              None]
    assert [r[0] for r in df.select(normalize_text("v")).collect()][0] == "кафе"
    assert [r[0] for r in df.select(contains_flag("v", "ежедневно, круглосуточно")).collect()] == [
        False, True, False]
    assert normalize_column_names([" Year of Release", "NA sales "]) == ["year_of_release",
                                                                         "na_sales"]
    with pytest.raises(ValueError):
        normalize_column_names(["a b", "A_B"])
