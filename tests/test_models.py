"""Learned jobs: held-out quality, determinism and output laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.plans import models as md


def test_payer_propensity_quality_and_laws(spark, sf_small, scratch):
    report = md.payer_propensity_report(spark, sf_small, scratch)
    assert report["auc"] >= report["baseline_auc"] - 0.02
    scored = spark.read.parquet(report["scores"])
    players = spark.read.parquet(f"{sf_small}/players.parquet")
    assert scored.count() == players.count()
    assert scored.where(F.col("p_payer").isNull() | (F.col("p_payer") < 0)
                        | (F.col("p_payer") > 1)).count() == 0
    feats = md.payer_features(spark, sf_small).join(scored.select("id", "p_payer"), "id")
    spread = feats.groupBy(*md.PAYER_FEATURES).agg(
        (F.max("p_payer") - F.min("p_payer")).alias("d"))
    assert spread.where("d > 1e-12").count() == 0
    again = md.payer_propensity(spark, sf_small)
    diff = again.join(scored.select("id", F.col("p_payer").alias("p0")), "id").where(
        F.abs(F.col("p_payer") - F.col("p0")) > 1e-12)
    assert diff.count() == 0


def test_flat_price_model_no_worse_than_mean(spark, sf_small, scratch):
    report = md.flat_price_report(spark, sf_small, f"{scratch}/real")
    assert report["r2_log"] > -0.05
    pred = spark.read.parquet(report["predictions"])
    assert pred.where("predicted_price_per_m2 IS NULL OR predicted_price_per_m2 <= 0").count() == 0


def test_flat_price_model_learns_signal(spark, scratch):
    import numpy as np
    rng = np.random.default_rng(11)
    n = 3000
    # made-up listings for the test: price per m2 rises with area and differs by town
    town = rng.integers(0, 4, n)
    area = rng.uniform(20, 150, n)
    ppm = 50000 + 600 * area + 20000 * town
    ppm = ppm * np.exp(rng.normal(0, 0.05, n))
    d = f"{scratch}/synthetic"
    from tablewise.sources.tables import SCHEMAS
    flat_rows = [(int(i), f"T{t}", float(a), int(r)) + (None,) * 11
                 for i, t, a, r in zip(range(n), town, area, rng.integers(1, 5, n))]
    spark.createDataFrame(flat_rows, SCHEMAS["flats"]).write.parquet(f"{d}/flats.parquet")
    import datetime as dt
    advert_rows = [(int(i), dt.date(2017, 1, 1), 10.0, float(p * a))
                   for i, p, a in zip(range(n), ppm, area)]
    spark.createDataFrame(advert_rows, SCHEMAS["adverts"]).write.parquet(f"{d}/adverts.parquet")
    town_rows = [(f"T{t}", f"Town {t}", "город") for t in range(4)]
    spark.createDataFrame(town_rows, SCHEMAS["towns"]).write.parquet(f"{d}/towns.parquet")
    report = md.flat_price_report(spark, d, f"{scratch}/out")
    assert report["r2_log"] > 0.6


def test_venue_segments(spark, sf_small):
    seg = md.venue_segments_cluster(spark, sf_small)
    venues = spark.read.parquet(f"{sf_small}/venues.parquet")
    assert seg.count() == venues.count()
    values = {r["segment"] for r in seg.select("segment").distinct().collect()}
    assert values <= set(range(5)) and len(values) >= 2
