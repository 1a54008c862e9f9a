"""How fast listings leave the market, and which features of a flat speed it up.

Inputs as in ``tablewise.plans.listings``. Listings that are still open count up
to the latest publication day in ``adverts``, instead of being set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.joins import materialize, null_safe_join
from tablewise.operators.survival import cox_effects, kaplan_meier
from tablewise.plans.listings import LISTINGS_CURATE_SQL, listings_curate, town_listings
from tablewise.sources.tables import read_table

FEATURES = ["total_area", "price_per_m2", "rooms", "balcony", "floors_total"]
MIN_REMOVED = 50


def with_duration(listings: DataFrame, adverts: DataFrame) -> DataFrame:
    """Add ``day``, the whole days that a listing lasted or was observed, and ``ended``.

    Days on market are rounded half up; listings with negative ones are left out.
    """
    latest = adverts.select(F.max("first_day_exposition")).scalar()
    lasted = F.col("days_exposition")
    return listings.where(lasted.isNull() | (lasted >= 0)).withColumns({
        "day": F.coalesce(F.round(lasted).cast("int"), F.datediff(latest, "first_day_exposition")), "ended": lasted.isNotNull()})


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings still on the market per region after every day on which any was removed."""
    rows = with_duration(listings_curate(spark, data_dir), read_table(spark, data_dir, "adverts"))
    return kaplan_meier(rows, "region").withColumnRenamed("still_there", "still_listed")


LISTING_SURVIVAL_SQL = f"""
WITH c AS (SELECT region, days_exposition IS NOT NULL AS ended,
                  coalesce(floor(days_exposition + 0.5)::INTEGER, (SELECT max(first_day_exposition) FROM adverts) - first_day_exposition)::INTEGER AS day
           FROM ({LISTINGS_CURATE_SQL}) WHERE days_exposition IS NULL OR days_exposition >= 0),
r AS (SELECT region, day, count(*) AS removed FROM c WHERE ended GROUP BY 1, 2),
k AS (SELECT r.*, (SELECT count(*) FROM c WHERE c.region = r.region AND c.day >= r.day) AS at_risk FROM r)
SELECT region, day, at_risk::BIGINT AS at_risk, removed::BIGINT AS removed,
       product(1 - removed / at_risk) OVER (PARTITION BY region ORDER BY day) AS still_listed FROM k
"""


def listing_time_drivers(spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2018) -> DataFrame:
    """Effect of each feature on how soon a town listing is removed, per region.

    A Cox model over features scaled to mean 0 and deviation 1 in their region;
    positive effects mean sooner removed. Effects are NULL for regions with few
    removed listings and where the features don't determine them.
    """
    rows = town_listings(spark, data_dir, first_year, last_year).withColumn("balcony", F.coalesce("balcony", F.lit(0)))
    rows = with_duration(rows, read_table(spark, data_dir, "adverts")).dropna(subset=FEATURES)
    rows = materialize(rows.select("region", "day", "ended", *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    scales = materialize(rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("ended").alias("removed"),
        *[f(c).alias(f"{c}_{name}") for c in FEATURES for name, f in (("mean", F.avg), ("std", F.stddev_samp))]))
    enough = scales.where(F.col("removed") >= MIN_REMOVED)
    scaled = materialize(null_safe_join(rows, enough, ["region"]).select("region", "day", "ended", *[
        F.try_divide(F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_std")).alias(c) for c in FEATURES]))
    effects = [(region, name, float(b), float(e)) for region, fit in cox_effects(scaled, "region", FEATURES).items() if fit
               for name, b, e in zip(FEATURES, *fit)]
    fitted = spark.createDataFrame(effects, "region string, feature string, effect double, std_error double")
    grid = scales.select("region", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"), "listings", "removed")
    return null_safe_join(grid, fitted, ["region", "feature"], "left")
