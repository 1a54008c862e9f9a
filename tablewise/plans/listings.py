"""Real-estate listings: curation, outlier trimming, activity and seasonality.

Inputs: ``adverts`` (one row per listed flat: publication day, days on
market, price), ``flats`` (one row per flat) and ``towns`` (a fixed table of
settlements). Two thirds of flats lie in one city, so grouped statistics use
the skew-safe exact quantiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import add_days_half_up, month_name
from tablewise.operators.joins import attach_one_row, materialize, null_safe_join
from tablewise.operators.quantiles import LINEAR, LOWER, approx_quantiles, exact_quantiles
from tablewise.operators.reshape import to_long, wide_from_long
from tablewise.sources.sinks import publish_table
from tablewise.sources.tables import read_table

# The big city and the name used for every other settlement's region.
BIG_CITY = "Санкт-Петербург"
OTHER_REGION = "Ленинградская область"
TOWN_TYPE = "город"

# Days-on-market segment labels, shortest first, and the label for listings still open.
SEGMENTS = ["1. Около одного месяца", "2. От одного до трёх месяцев",
            "3. От трёх месяцев до полугода", "4. Более полугода"]
NO_SEGMENT = "non category"


def curate(adverts: DataFrame, flats: DataFrame, towns: DataFrame) -> DataFrame:
    """One row per listed flat with town, region, price per m² and removal day."""
    located = flats.join(towns, "city_id", "inner")
    joined = adverts.join(located, "id", "inner")
    return joined.select(
        "id", "city", "type",
        F.when(F.col("city") == BIG_CITY, F.lit(BIG_CITY)).otherwise(F.lit(OTHER_REGION))
        .alias("region"),
        "first_day_exposition", "days_exposition",
        add_days_half_up("first_day_exposition", "days_exposition").alias("removed_on"),
        "last_price", "total_area",
        F.try_divide(F.col("last_price"), F.col("total_area")).alias("price_per_m2"),
        "rooms", "balcony", "ceiling_height", "floors_total")


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "adverts"), read_table(spark, data_dir, "flats"),
            read_table(spark, data_dir, "towns"))


def listings_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated listings table (adverts × flats × towns, inner)."""
    return curate(*_tables(spark, data_dir))


def publish_curated_listings(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the curated listings partitioned by exposition year, replacing any old copy."""
    df = listings_curate(spark, data_dir).withColumn(
        "exposition_year", F.year("first_day_exposition"))
    return publish_table(df, out_path, partition_by=["exposition_year"])


LISTINGS_CURATE_SQL = """
SELECT a.id, t.city, t.type,
       CASE WHEN t.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
       a.first_day_exposition, a.days_exposition,
       (a.first_day_exposition + CAST(floor(a.days_exposition + 0.5) AS INTEGER))::DATE AS removed_on,
       a.last_price, f.total_area, a.last_price / nullif(f.total_area, 0) AS price_per_m2,
       f.rooms, f.balcony, f.ceiling_height, f.floors_total
FROM adverts a JOIN flats f ON a.id = f.id JOIN towns t ON f.city_id = t.city_id
"""


def outlier_limits(flats: DataFrame) -> DataFrame:
    """One row of trimming limits, computed over all flats, NULLs ignored.

    Area and ceiling height use interpolated quantiles; rooms and balconies
    use the discrete quantile (smallest value reaching the share).
    """
    cont = exact_quantiles(to_long(flats, ["total_area", "ceiling_height"]), "value",
                           {"h": 0.99, "l": 0.01}, by=["column_name"], interpolation=LINEAR)
    disc = exact_quantiles(to_long(flats, ["rooms", "balcony"]), "value",
                           {"h": 0.99}, by=["column_name"], interpolation=LOWER)

    def pick(df, column, q):
        return F.max(F.when(F.col("column_name") == column, F.col(q)))

    c = cont.agg(pick(cont, "total_area", "h").alias("total_area_limit"),
                 pick(cont, "ceiling_height", "h").alias("ceiling_height_limit_h"),
                 pick(cont, "ceiling_height", "l").alias("ceiling_height_limit_l"))
    d = disc.agg(pick(disc, "rooms", "h").alias("rooms_limit"),
                 pick(disc, "balcony", "h").alias("balcony_limit"))
    both = attach_one_row(c, d)
    return both.select("total_area_limit", "rooms_limit", "balcony_limit",
                       "ceiling_height_limit_h", "ceiling_height_limit_l")


def listing_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_limits(read_table(spark, data_dir, "flats"))


LISTING_OUTLIER_LIMITS_SQL = """
SELECT quantile_cont(total_area, 0.99) AS total_area_limit,
       (SELECT min(rooms) FROM (SELECT rooms, cume_dist() OVER (ORDER BY rooms) cd
                                FROM flats WHERE rooms IS NOT NULL) WHERE cd >= 0.99)::DOUBLE AS rooms_limit,
       (SELECT min(balcony) FROM (SELECT balcony, cume_dist() OVER (ORDER BY balcony) cd
                                  FROM flats WHERE balcony IS NOT NULL) WHERE cd >= 0.99)::DOUBLE AS balcony_limit,
       quantile_cont(ceiling_height, 0.99) AS ceiling_height_limit_h,
       quantile_cont(ceiling_height, 0.01) AS ceiling_height_limit_l
FROM flats
"""


def trim_outliers(flats: DataFrame) -> DataFrame:
    """Flats within the limits; NULL rooms, balconies and ceilings are kept.

    All comparisons are strict and a NULL area fails. The limits row is a
    global aggregate, so attaching it is a one-row broadcast.
    """
    limited = attach_one_row(flats, outlier_limits(flats))
    keep = ((F.col("total_area") < F.col("total_area_limit"))
            & ((F.col("rooms") < F.col("rooms_limit")) | F.col("rooms").isNull())
            & ((F.col("balcony") < F.col("balcony_limit")) | F.col("balcony").isNull())
            & (((F.col("ceiling_height") < F.col("ceiling_height_limit_h"))
                & (F.col("ceiling_height") > F.col("ceiling_height_limit_l")))
               | F.col("ceiling_height").isNull()))
    return limited.where(keep).select(*flats.columns)


def listing_trimmed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_outliers(read_table(spark, data_dir, "flats")).select("id")


_LIMITS_CTE = f"""
limits AS ({LISTING_OUTLIER_LIMITS_SQL}),
kept AS (
  SELECT f.* FROM flats f, limits l
  WHERE f.total_area < l.total_area_limit
    AND (f.rooms < l.rooms_limit OR f.rooms IS NULL)
    AND (f.balcony < l.balcony_limit OR f.balcony IS NULL)
    AND ((f.ceiling_height < l.ceiling_height_limit_h AND f.ceiling_height > l.ceiling_height_limit_l)
         OR f.ceiling_height IS NULL))"""

LISTING_TRIMMED_IDS_SQL = f"WITH {_LIMITS_CTE} SELECT id FROM kept"


def segment_of_days(days) -> F.Column:
    """Days-on-market segment; whole-number gaps such as 0 or 30.5 get NULL."""
    return (F.when(days.isNull(), F.lit(NO_SEGMENT))
            .when(days.between(1, 30), F.lit(SEGMENTS[0]))
            .when(days.between(31, 90), F.lit(SEGMENTS[1]))
            .when(days.between(91, 180), F.lit(SEGMENTS[2]))
            .when(days > 180, F.lit(SEGMENTS[3])))


def town_listings(spark: SparkSession, data_dir: str, first_year: int = 2015,
                  last_year: int = 2018, town_type: str = TOWN_TYPE) -> DataFrame:
    """Curated listings of trimmed flats in settlements of one type, published in a year range.

    The year range is a date range, so it reaches the Parquet scan of adverts.
    Trimming limits are computed over all flats, before these filters.
    """
    adverts, flats, towns = _tables(spark, data_dir)
    adverts = adverts.where(
        (F.col("first_day_exposition") >= F.lit(dt.date(first_year, 1, 1)))
        & (F.col("first_day_exposition") < F.lit(dt.date(last_year + 1, 1, 1))))
    towns = towns.where(F.col("type") == town_type)
    return curate(adverts, trim_outliers(flats), towns)


def listing_activity(spark: SparkSession, data_dir: str, first_year: int = 2015,
                     last_year: int = 2018, town_type: str = TOWN_TYPE) -> DataFrame:
    """Listings per region and days-on-market segment with shares, means and medians."""
    base = materialize(town_listings(spark, data_dir, first_year, last_year, town_type).select(
        "region", segment_of_days(F.col("days_exposition")).alias("activity_segment"), "last_price", "price_per_m2",
        "total_area", "rooms", "balcony", "floors_total"))
    keys = ["region", "activity_segment"]
    agg = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count_flats"),
        F.round(F.avg("last_price"), 2).alias("avg_price"),
        F.round(F.avg("price_per_m2"), 2).alias("avg_costs"),
        F.round(F.avg("total_area"), 2).alias("avg_total_area"))
    region_rows = F.sum("count_flats").over(Window.partitionBy("region"))
    agg = agg.withColumn("share_count_flats",
                         F.round(F.col("count_flats") * 100.0 / region_rows, 2))
    medians = exact_quantiles(to_long(base, ["rooms", "balcony", "floors_total"], ids=keys),
                              "value", {"m": 0.5}, by=keys + ["column_name"])
    wide = wide_from_long(medians, keys, "column_name", "m", ["rooms", "balcony", "floors_total"],
                          prefix="median_")
    out = null_safe_join(agg, wide, keys, "left")
    return out.select(
        "region", "activity_segment", "count_flats", "share_count_flats", "avg_price",
        "avg_costs", "avg_total_area",
        *[F.round(f"median_{c}", 4).alias(f"median_{c}") for c in ["rooms", "balcony",
                                                                     "floors_total"]],
    ).orderBy(F.desc("region"), "activity_segment")


_BASE_CTE = f"""{_LIMITS_CTE},
base AS (
  SELECT CASE WHEN t.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         a.first_day_exposition, a.days_exposition,
         (a.first_day_exposition + CAST(floor(a.days_exposition + 0.5) AS INTEGER))::DATE AS removed_on,
         a.last_price, k.total_area, a.last_price / nullif(k.total_area, 0) AS price_per_m2,
         k.rooms, k.balcony, k.floors_total
  FROM adverts a JOIN kept k ON a.id = k.id JOIN towns t ON k.city_id = t.city_id
  WHERE t.type = 'город' AND year(a.first_day_exposition) BETWEEN 2015 AND 2018)"""

LISTING_ACTIVITY_SQL = f"""
WITH {_BASE_CTE},
seg AS (
  SELECT *, CASE WHEN days_exposition IS NULL THEN 'non category'
                 WHEN days_exposition BETWEEN 1 AND 30 THEN '1. Около одного месяца'
                 WHEN days_exposition BETWEEN 31 AND 90 THEN '2. От одного до трёх месяцев'
                 WHEN days_exposition BETWEEN 91 AND 180 THEN '3. От трёх месяцев до полугода'
                 WHEN days_exposition > 180 THEN '4. Более полугода' END AS activity_segment
  FROM base)
SELECT region, activity_segment, count(*)::BIGINT AS count_flats,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY region), 2) AS share_count_flats,
       round(avg(last_price), 2) AS avg_price, round(avg(price_per_m2), 2) AS avg_costs,
       round(avg(total_area), 2) AS avg_total_area,
       round(quantile_cont(rooms, 0.5), 4) AS median_rooms,
       round(quantile_cont(balcony, 0.5), 4) AS median_balcony,
       round(quantile_cont(floors_total, 0.5), 4) AS median_floors_total
FROM seg GROUP BY region, activity_segment
"""


def listing_seasonality(spark: SparkSession, data_dir: str, first_year: int = 2015,
                        last_year: int = 2018, town_type: str = TOWN_TYPE) -> DataFrame:
    """Publications against removals per calendar month, with gapless ranks.

    Removals are the same listings (filtered by publication year) grouped by
    the month of their removal day. Both sides have at most twelve rows, so
    the ranking windows run on twelve rows.
    """
    base = town_listings(spark, data_dir, first_year, last_year, town_type)

    def side(df, month_col, prefix):
        return df.groupBy(F.month(month_col).alias("number_month")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_count"),
            F.round(F.avg("price_per_m2"), 2).alias(f"{prefix}_avg_cost"),
            F.round(F.avg("total_area"), 2).alias(f"{prefix}_avg_area"))

    pub = side(base, "first_day_exposition", "publish")
    rem = side(base.where(F.col("days_exposition").isNotNull()), "removed_on", "removing")
    months = pub.join(rem, "number_month", "left")
    every = Window.partitionBy(F.lit(0))
    return months.select(
        F.col("number_month").cast("int").alias("number_month"),
        month_name("number_month").alias("month"),
        F.dense_rank().over(every.orderBy(F.desc_nulls_first("publish_count"))).cast("int")
        .alias("publish_rank"),
        "publish_count", "publish_avg_cost", "publish_avg_area",
        F.dense_rank().over(every.orderBy(F.desc_nulls_first("removing_count"))).cast("int")
        .alias("removing_rank"),
        "removing_count", "removing_avg_cost", "removing_avg_area",
    ).orderBy("number_month")


LISTING_SEASONALITY_SQL = f"""
WITH {_BASE_CTE},
pub AS (SELECT month(first_day_exposition) AS m, count(*) AS c, round(avg(price_per_m2), 2) AS cost,
               round(avg(total_area), 2) AS area FROM base GROUP BY 1),
rem AS (SELECT month(removed_on) AS m, count(*) AS c, round(avg(price_per_m2), 2) AS cost,
               round(avg(total_area), 2) AS area FROM base WHERE days_exposition IS NOT NULL GROUP BY 1)
SELECT pub.m::INTEGER AS number_month,
       ['Январь','Февраль','Март','Апрель','Май','Июнь','Июль','Август','Сентябрь','Октябрь','Ноябрь','Декабрь'][pub.m] AS month,
       (dense_rank() OVER (ORDER BY pub.c DESC NULLS FIRST))::INTEGER AS publish_rank,
       pub.c::BIGINT AS publish_count, pub.cost AS publish_avg_cost, pub.area AS publish_avg_area,
       (dense_rank() OVER (ORDER BY rem.c DESC NULLS FIRST))::INTEGER AS removing_rank,
       rem.c::BIGINT AS removing_count, rem.cost AS removing_avg_cost, rem.area AS removing_avg_area
FROM pub LEFT JOIN rem ON pub.m = rem.m ORDER BY 1
"""


def listing_days_quantiles_approx(spark: SparkSession, data_dir: str,
                                  accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and 0.9 quantile of days on market per region and year."""
    cur = listings_curate(spark, data_dir).where(F.col("days_exposition").isNotNull())
    cur = cur.withColumn("year", F.year("first_day_exposition"))
    return approx_quantiles(cur, "days_exposition",
                            {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9},
                            by=["region", "year"], accuracy=accuracy)


def price_per_m2_by_town(spark: SparkSession, data_dir: str, min_listings: int = 50
                         ) -> DataFrame:
    """Listings, mean and median price per m² per town with enough listings.

    A town is a name and a settlement type: places of different type may share a name.
    """
    keys = ["city", "type"]
    cur = materialize(listings_curate(spark, data_dir).select(*keys, "price_per_m2"))
    agg = cur.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.round(F.avg("price_per_m2"), 2).alias("avg_price_per_m2"))
    agg = agg.where(F.col("listings") >= min_listings)
    med = exact_quantiles(cur.join(agg.select(*keys), keys, "left_semi"), "price_per_m2",
                          {"median_price_per_m2": 0.5}, by=keys)
    out = agg.join(med.drop("n"), keys, "left")
    return out.select(*keys, "listings", "avg_price_per_m2",
                      F.round("median_price_per_m2", 2).alias("median_price_per_m2")
                      ).orderBy(F.desc("avg_price_per_m2"), *keys)


PRICE_PER_M2_BY_TOWN_SQL = f"""
WITH cur AS ({LISTINGS_CURATE_SQL})
SELECT city, type, count(*)::BIGINT AS listings,
       round(avg(price_per_m2), 2) AS avg_price_per_m2,
       round(quantile_cont(price_per_m2, 0.5), 2) AS median_price_per_m2
FROM cur GROUP BY city, type HAVING count(*) >= 50
"""


def listing_price_index_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and exact median price per m² per region and publication month.

    A price index for dashboards: the median resists the few absurd prices,
    and it is computed skew-safe although one region holds most listings.
    """
    cur = listings_curate(spark, data_dir).withColumn(
        "month_start", F.trunc("first_day_exposition", "month"))
    keys = ["region", "month_start"]
    counts = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    med = exact_quantiles(cur, "price_per_m2", {"median_price_per_m2": 0.5}, by=keys).drop("n")
    out = counts.join(med, keys, "left")
    return out.select("region", "month_start", "listings",
                      F.round("median_price_per_m2", 2).alias("median_price_per_m2"))


LISTING_PRICE_INDEX_MONTHLY_SQL = f"""
WITH cur AS ({LISTINGS_CURATE_SQL})
SELECT region, date_trunc('month', first_day_exposition)::DATE AS month_start, count(*)::BIGINT AS listings,
       round(quantile_cont(price_per_m2, 0.5), 2) AS median_price_per_m2
FROM cur GROUP BY 1, 2
"""
