"""Learned jobs: payer propensity, price per m² valuation and venue segments.

All three use Spark ML, so training and scoring are distributed. Scores that
are reported for every row are out-of-fold: rows are split into folds by a
hash, and each fold is scored by a model trained on the other folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.joins import attach_one_row, materialize
from tablewise.plans.catering import venues_prepare
from tablewise.plans.game_monetisation import player_lifetime_value
from tablewise.plans.listings import curate
from tablewise.sources.sinks import publish_table
from tablewise.sources.tables import read_table

FOLDS = 3
SEED = 42


def fold_of(columns: Sequence[str], folds: int = FOLDS) -> F.Column:
    """Fold number from a hash of ``columns``; equal values share a fold."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns], F.lit(SEED)), F.lit(folds)).cast("int")


def out_of_fold(df: DataFrame, pipeline: Pipeline, fold_col: str = "fold",
                folds: int = FOLDS) -> DataFrame:
    """Score every row with a model fitted on the other folds.

    Iterative learners read their input many times, so callers pass a
    materialized frame.
    """
    scored = None
    for f in range(folds):
        model = pipeline.fit(df.where(F.col(fold_col) != f))
        part = model.transform(df.where(F.col(fold_col) == f))
        scored = part if scored is None else scored.unionByName(part)
    return scored


# --- payer propensity -------------------------------------------------------------------

PAYER_FEATURES = ["purchases", "paid_purchases", "total_amount", "log_total", "mean_amount",
                  "zero_purchases", "active_days", "first_epoch", "has_purchase"]


def payer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player purchase behaviour (never the payer flag itself) and the label."""
    plv = player_lifetime_value(spark, data_dir)
    first = F.unix_seconds(F.col("first_purchase_at").cast("timestamp"))
    last = F.unix_seconds(F.col("last_purchase_at").cast("timestamp"))
    return plv.select(
        "id", F.col("payer").cast("double").alias("label"),
        F.col("purchases").cast("double").alias("purchases"),
        F.col("paid_purchases").cast("double").alias("paid_purchases"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.log1p(F.greatest(F.col("total_amount"), F.lit(0.0))).alias("log_total"),
        F.coalesce(F.try_divide(F.col("total_amount"), F.col("purchases")), F.lit(0.0))
        .alias("mean_amount"),
        (F.col("purchases") - F.col("paid_purchases")).cast("double").alias("zero_purchases"),
        F.coalesce((last - first) / 86400.0, F.lit(0.0)).alias("active_days"),
        F.coalesce(first.cast("double"), F.lit(0.0)).alias("first_epoch"),
        (F.col("purchases") > 0).cast("double").alias("has_purchase"))


def _payer_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=PAYER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                       withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                           maxIter=100)])


def scored_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold payer probabilities with label and features kept.

    Buyers with equal features share a fold, so they get equal scores from a
    model that saw none of them. Players who never bought all have the same
    features; their folds are drawn by id, or no model would see any of
    them, and they share the mean of their scores.
    """
    fold = F.when(F.col("has_purchase") > 0, fold_of(PAYER_FEATURES)).otherwise(fold_of(["id"]))
    feats = materialize(payer_features(spark, data_dir).withColumn("fold", fold))
    scored = materialize(out_of_fold(feats, _payer_pipeline()).select(
        *feats.columns, vector_to_array("probability")[1].alias("__p")))
    idle = scored.agg(F.avg(F.when(F.col("has_purchase") == 0, F.col("__p"))).alias("__idle"))
    return attach_one_row(scored, idle).withColumn("p_payer", F.when(
        F.col("has_purchase") > 0, F.col("__p")).otherwise(F.col("__idle"))).drop("__p", "__idle")


def payer_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's out-of-fold probability of being a payer."""
    return scored_payers(spark, data_dir).select("id", "p_payer")


def payer_propensity_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write scored players and the achieved area under the ROC curve.

    The baseline is the area under the curve of total spend alone.
    """
    path = publish_table(scored_payers(spark, data_dir).select(
        "id", "label", "total_amount", "p_payer"), f"{out_dir}/payer_propensity")
    scored = spark.read.parquet(path)
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    auc = ev.setRawPredictionCol("p_payer").evaluate(scored)
    base = ev.setRawPredictionCol("total_amount").evaluate(scored)
    metrics = spark.createDataFrame([(float(auc), float(base))], "auc double, baseline_auc double")
    publish_table(metrics.coalesce(1), f"{out_dir}/payer_propensity_metrics")
    return {"scores": path, "auc": auc, "baseline_auc": base}


# --- price per square metre -------------------------------------------------------------

FLAT_NUMERIC = ["total_area", "rooms", "ceiling_height", "floors_total", "living_area", "floor",
                "kitchen_area", "balcony", "airports_nearest", "parks_around3000",
                "ponds_around3000", "is_apartment", "open_plan"]


def flat_price_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    adverts = read_table(spark, data_dir, "adverts")
    flats = read_table(spark, data_dir, "flats")
    towns = read_table(spark, data_dir, "towns")
    listings = curate(adverts, flats, towns).select("id", "city", "price_per_m2")
    # Missing values become 0 plus a missing flag, so the linear model learns
    # their effect instead of a guessed value, even when a column is all NULL.
    feats = flats.select(
        "id", "city_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}_f") for c in FLAT_NUMERIC],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in FLAT_NUMERIC])
    return listings.join(feats, "id", "inner").where(F.col("price_per_m2").isNotNull())


def _price_pipeline() -> Pipeline:
    filled = [f"{c}_f" for c in FLAT_NUMERIC] + [f"{c}_missing" for c in FLAT_NUMERIC]
    return Pipeline(stages=[
        VectorAssembler(inputCols=filled, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_s", withMean=True, withStd=True),
        StringIndexer(inputCol="city_id", outputCol="town_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["town_ix"], outputCols=["town_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["numeric_s", "town_oh"], outputCol="features"),
        LinearRegression(labelCol="log_price", featuresCol="features", regParam=0.05,
                         elasticNetParam=0.0, solver="l-bfgs", maxIter=200)])


def flat_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predicted price per m² of every curated listing.

    A regularised linear model of the log price on standardised flat
    features and the town: the log keeps a few absurd prices from dominating
    the fit, and the penalty keeps the town effects from chasing noise in
    towns with few listings. Listings with a non-positive price per m² are
    not priced.
    """
    df = flat_price_frame(spark, data_dir).where(F.col("price_per_m2") > 0)
    df = materialize(df.withColumn("fold", fold_of(["id"])).withColumn(
        "log_price", F.log("price_per_m2")))
    scored = out_of_fold(df, _price_pipeline())
    return scored.select("id", "city", "price_per_m2",
                         F.exp("prediction").alias("predicted_price_per_m2"), "fold")


def flat_price_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write predictions and their out-of-fold errors on the log scale.

    ``r2`` compares the model with predicting the mean log price; it is near
    zero when the features carry no information about the price.
    """
    path = publish_table(flat_price_model(spark, data_dir), f"{out_dir}/flat_price_predictions")
    pred = spark.read.parquet(path).select(F.log("price_per_m2").alias("y"),
                                           F.log("predicted_price_per_m2").alias("p"))
    ev = RegressionEvaluator(labelCol="y", predictionCol="p")
    rmse, r2 = ev.evaluate(pred, {ev.metricName: "rmse"}), ev.evaluate(pred, {ev.metricName: "r2"})
    return {"predictions": path, "rmse_log": rmse, "r2_log": r2}


# --- venue segments ---------------------------------------------------------------------

def venue_segments_cluster(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-means segments of venues by rating, seats, bill and category.

    Missing seats and bills become 0 with a missing flag; numbers are
    standardised and the category is one-hot encoded, so no single unit
    dominates the distance.
    """
    v = venues_prepare(spark, data_dir).select(
        "id", "category", "rating", F.col("seats").cast("double").alias("seats"),
        "middle_avg_bill")
    numeric = ["rating", "seats", "middle_avg_bill"]
    filled = materialize(v.select("*", *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"{c}_f") for c in numeric],
                      *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in numeric]))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_ix"], outputCols=["category_oh"]),
        VectorAssembler(inputCols=[f"{c}_f" for c in numeric] + [f"{c}_missing" for c in numeric],
                        outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["numeric_s", "category_oh"], outputCol="features"),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")])
    model = pipeline.fit(filled)
    return model.transform(filled).select("id", "category", "rating", "seats", "middle_avg_bill",
                                     F.col("segment").cast("int").alias("segment"))
