"""Merged listings, misspelt listings and intervals for medians."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tablewise.operators.distribution import _most_heads
from tablewise.operators.matching import near_strings
from tablewise.plans import venue_registry as vr
from tablewise.plans.catering import venue_bill_intervals
from tests.oracle import assert_same

VENUES = "id string, name string, address string, district string, category string, hours string, rating double, chain int, seats double"


def _write(spark, folder, venues, prices=()):
    spark.createDataFrame(venues, VENUES).write.parquet(f"{folder}/venues.parquet")
    spark.createDataFrame(prices, "id string, price string, avg_bill string").write.parquet(f"{folder}/venue_prices.parquet")


def test_listings_fill_each_other(spark, tmp_path):
    _write(spark, tmp_path, [("b", "КАФЕ", "Ул 1", "d2", "бар", "24", 4.0, 1, None), ("a", "Кафе", "УЛ 1", None, "кафе", None, 3.0, 0, None),
                             ("c", "Кафе ", "Ул 1", "d", "c", "h", 1.0, 0, 5.0)], [("b", None, "x"), ("a", "p", None)])
    out = vr.publish_venue_registry(spark, str(tmp_path), str(tmp_path / "out"))
    got = {r.venue_id: tuple(r)[1:] for r in spark.read.parquet(out["venue_registry"]).collect()}
    assert got == {"a": (["a", "b"], "кафе", "ул 1", "d2", "кафе", "24", 3.0, 0, None, "p", "x"),
                   "c": (["c"], "кафе ", "ул 1", "d", "c", "h", 1.0, 0, 5.0, None, None)}
    assert {tuple(r) for r in spark.read.parquet(out["venue_listings"]).collect()} == {("a", "a"), ("b", "a"), ("c", "c")}


def test_near_strings_match_all_pairs(spark):
    rng = random.Random(6)
    texts = {"".join(rng.choice("aбß") for _ in range(rng.randrange(6))) for _ in range(120)}

    def edits(a, b):
        if a == b:
            return 0
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b))
        a, b = sorted((a, b), key=len)
        return 1 if any(b[:i] + b[i + 1:] == a for i in range(len(b))) else 2

    got = {(r.t, r.near): r.edits for r in near_strings(spark.createDataFrame([(t,) for t in [*texts, None]], "t string"), "t").collect()}
    assert got == {(a, b): edits(a, b) for a in texts for b in texts if edits(a, b) <= 1}


def test_near_strings_with_the_same_digits(spark):
    df = spark.createDataFrame([("ул 12",), ("ул 13",), ("уа 12",), ("ул 1 2",), ("ул 1",), (None,)], "t string")
    near = near_strings(df, "t", same=F.regexp_replace("t", "[^0-9]", ""))
    assert {(r.t, r.near) for r in near.where("t < near").collect()} == {("уа 12", "ул 12"), ("ул 1 2", "ул 12")}


def test_venues_are_not_sent_to_the_driver(spark, sf_small):
    plan = vr.venue_near_duplicates(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_misspelt_listings(spark, tmp_path):
    rest = ("d", "c", None, 1.0, 0, None)
    _write(spark, tmp_path, [("1", "Шоколад", "Тверская, 12", *rest), ("2", "шоколад", "ТВЕРСКАЯ, 12", *rest), ("3", "Шаколад", "Тверская 12", *rest),
                             ("4", "Шоколад", "Тверская, 13", *rest), ("5", "Шкоолад", "Тверская, 12", *rest), ("6", "шоколад", "Тверска, 12", *rest)])
    got = {tuple(r) for r in vr.venue_near_duplicates(spark, str(tmp_path)).collect()}
    assert got == {("1", "2", 0, 0), ("1", "3", 1, 1), ("2", "3", 1, 1), ("1", "6", 0, 1), ("2", "6", 0, 1), ("3", "6", 1, 1)}


def test_rank_of_the_interval():
    for n in [*range(1, 200), 1000, 1001]:
        k, below = 0, 0
        while 40 * (below + math.comb(n, k)) <= 2 ** n:  # exact: the chance of at most k heads is at most 1/40
            below += math.comb(n, k)
            k += 1
        assert _most_heads(n) == k


def test_district_that_differs(spark, tmp_path):
    venues = [(f"{d}{i}", "n", "a", d, "c", None, 1.0, 0, None) for d, n in (("cheap", 30), ("dear", 30), ("few", 5)) for i in range(n)]
    bills = {"cheap": 500, "dear": 900, "few": 100}
    _write(spark, tmp_path, venues, [(v[0], None, f"Средний счёт:{bills[v[3]] + int(v[0].lstrip(v[3]))} ₽") for v in venues])
    got = {r.district: tuple(r)[1:] for r in venue_bill_intervals(spark, str(tmp_path)).collect()}
    assert got == {"cheap": (30, 514.5, 509.0, 520.0, True), "dear": (30, 914.5, 909.0, 920.0, True), "few": (5, 102.0, None, None, None)}


def test_tables(spark, sf_small, data_root):
    for folder in (sf_small, f"{data_root}/odd"):
        assert_same(vr.venue_registry(spark, folder), vr.VENUE_REGISTRY_SQL, folder)
        assert_same(vr.venue_near_duplicates(spark, folder), vr.VENUE_NEAR_DUPLICATES_SQL, folder)
