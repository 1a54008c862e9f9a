"""Catering market: venue mix, chains, seats, ratings, bills and duplicates.

Inputs: ``venues`` (one row per listed venue) and ``venue_prices`` (at most
one row per venue: price tier and the average-bill text). Categories and
districts are few and skewed, so per-group statistics are aggregated first
and joined back as small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.prices import AVG_BILL_PREFIX, COFFEE_CUP_PREFIX, price_range_midpoint
from tablewise.functions.text import contains_flag
from tablewise.operators.association import phik_against, phik_matrix
from tablewise.operators.distribution import box_stats, median_interval_rank
from tablewise.operators.joins import attach_one_row, materialize, null_safe_join
from tablewise.operators.quantiles import exact_quantiles
from tablewise.operators.ranking import top_k
from tablewise.sources.sinks import publish_table
from tablewise.sources.tables import read_table

# Opening-hours text that marks a venue open around the clock.
ALL_DAY = "ежедневно, круглосуточно"


def prepare(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Venues with their price row, lower-cased name and address, 24/7 flag and bills.

    A left join on the venue id (both sides unique on it); NULLs and repeated
    venues are kept.
    """
    joined = venues.join(prices, "id", "left")
    return joined.select(
        "id", F.lower("name").alias("name"), F.lower("address").alias("address"), "district",
        "category", "hours", "rating", "chain", "seats", "price", "avg_bill",
        price_range_midpoint("avg_bill", AVG_BILL_PREFIX).alias("middle_avg_bill"),
        price_range_midpoint("avg_bill", COFFEE_CUP_PREFIX).alias("middle_coffee_cup"),
        contains_flag("hours", ALL_DAY).alias("is_24_7"))


def venues_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(read_table(spark, data_dir, "venues"), read_table(spark, data_dir, "venue_prices"))


def publish_prepared_venues(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the prepared venue table, replacing any earlier copy."""
    return publish_table(venues_prepare(spark, data_dir), out_path)


def _midpoint_sql(col: str, prefix: str) -> str:
    pat = f"^{prefix}\\s*:\\s*(?:от\\s+)?([0-9]+)\\s*(?:[–-]\\s*([0-9]+)\\s*)?(?:₽\\s*)?$"
    return (f"CASE WHEN regexp_full_match({col}, '{pat}') THEN "
            f"CASE WHEN regexp_extract({col}, '{pat}', 2) = '' "
            f"THEN CAST(regexp_extract({col}, '{pat}', 1) AS DOUBLE) "
            f"ELSE (CAST(regexp_extract({col}, '{pat}', 1) AS DOUBLE) + "
            f"CAST(regexp_extract({col}, '{pat}', 2) AS DOUBLE)) / 2 END END")


VENUES_PREPARE_SQL = f"""
SELECT v.id, lower(v.name) AS name, lower(v.address) AS address, v.district, v.category, v.hours,
       v.rating, v.chain, v.seats, p.price, p.avg_bill,
       {_midpoint_sql('p.avg_bill', 'Средний счёт')} AS middle_avg_bill,
       {_midpoint_sql('p.avg_bill', 'Цена одной чашки капучино')} AS middle_coffee_cup,
       coalesce(contains(lower(v.hours), 'ежедневно, круглосуточно'), false) AS is_24_7
FROM venues v LEFT JOIN venue_prices p ON v.id = p.id
"""


def price_range_midpoint_values(spark: SparkSession, data_dir: str,
                                prefix: str = AVG_BILL_PREFIX) -> DataFrame:
    """The numeric estimate of every price text for one prefix."""
    prices = read_table(spark, data_dir, "venue_prices")
    return prices.select("id", "avg_bill", price_range_midpoint("avg_bill", prefix).alias("value"))


PRICE_RANGE_MIDPOINT_SQL = f"""
SELECT id, avg_bill, {_midpoint_sql('avg_bill', 'Средний счёт')} AS value FROM venue_prices
"""


def venue_distribution(spark: SparkSession, data_dir: str, district: str | None = None
                       ) -> DataFrame:
    """Count and share by category, by district, and by category inside one district.

    Without ``district`` the district with the most venues is used (ties by
    name), as a scalar subquery rather than a driver round trip.
    """
    venues = read_table(spark, data_dir, "venues")
    if district is None:
        chosen = (venues.where(F.col("district").isNotNull()).groupBy("district")
                  .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "district")
                  .limit(1).select("district").scalar())
    else:
        chosen = F.lit(district)

    def breakdown(df, column, name):
        counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("count"))
        return counts.select(F.lit(name).alias("breakdown"), "value", "count")

    parts = (breakdown(venues, "category", "category")
             .unionByName(breakdown(venues, "district", "district"))
             .unionByName(breakdown(venues.where(F.col("district") == chosen), "category",
                                    "category_in_district")))
    total = F.sum("count").over(Window.partitionBy("breakdown"))
    return parts.withColumn("share", F.col("count") / total)


VENUE_DISTRIBUTION_SQL = """
WITH top AS (SELECT district FROM venues WHERE district IS NOT NULL GROUP BY district
             ORDER BY count(*) DESC, district LIMIT 1),
parts AS (
  SELECT 'category' AS breakdown, category AS value, count(*) AS count FROM venues
  WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'district', district, count(*) FROM venues WHERE district IS NOT NULL GROUP BY district
  UNION ALL
  SELECT 'category_in_district', category, count(*) FROM venues
  WHERE category IS NOT NULL AND district = (SELECT district FROM top) GROUP BY category)
SELECT breakdown, value, count::BIGINT AS count, count / sum(count) OVER (PARTITION BY breakdown) AS share
FROM parts
"""


def venue_chain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain share over all venues and per category, in one rollup."""
    venues = read_table(spark, data_dir, "venues")
    agg = venues.rollup("category").agg(
        F.grouping("category").alias("__all"),
        F.count(F.lit(1)).alias("total"), F.sum("chain").cast("long").alias("chains"))
    return agg.select(
        F.when(F.col("__all") == 1, F.lit("all")).otherwise(F.lit("category")).alias("scope"),
        "category", "total", "chains",
        (F.col("chains") / F.col("total")).alias("share"))


VENUE_CHAIN_SHARE_SQL = """
SELECT 'all' AS scope, NULL::VARCHAR AS category, count(*)::BIGINT AS total, sum(chain)::BIGINT AS chains,
       sum(chain) / count(*) AS share FROM venues
UNION ALL
SELECT 'category', category, count(*)::BIGINT, sum(chain)::BIGINT, sum(chain) / count(*) FROM venues
GROUP BY category
"""


def venue_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat statistics per category and overall (category NULL), by median descending."""
    venues = read_table(spark, data_dir, "venues").select("category", "seats")
    scoped = venues.select(F.explode(F.array(
        F.struct(F.lit(False).alias("__all"), F.col("category").alias("category")),
        F.struct(F.lit(True).alias("__all"), F.lit(None).cast("string").alias("category"))))
        .alias("g"), "seats").select("g.__all", "g.category", "seats")
    stats = box_stats(scoped, "seats", ["__all", "category"])
    return stats.drop("__all").orderBy(F.desc("median"), "category")


VENUE_SEATS_SQL = """
WITH s AS (SELECT category AS g, seats FROM venues WHERE seats IS NOT NULL
           UNION ALL SELECT NULL, seats FROM venues WHERE seats IS NOT NULL),
q AS (SELECT g, count(*)::BIGINT AS n, avg(seats) AS mean, stddev_samp(seats) AS std, min(seats) AS min,
             quantile_cont(seats, 0.25) AS q1, quantile_cont(seats, 0.5) AS median,
             quantile_cont(seats, 0.75) AS q3, max(seats) AS max FROM s GROUP BY g),
f AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS category, n, mean, std, min, q1, median, q3, max,
       min(s.seats) FILTER (WHERE s.seats BETWEEN lo AND hi) AS whisker_low,
       max(s.seats) FILTER (WHERE s.seats BETWEEN lo AND hi) AS whisker_high,
       count(*) FILTER (WHERE s.seats < lo OR s.seats > hi)::BIGINT AS outliers
FROM f JOIN s ON f.g IS NOT DISTINCT FROM s.g
GROUP BY ALL
"""


def venue_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per category and per price tier (NULL tiers dropped)."""
    v = venues_prepare(spark, data_dir)
    long = v.select("rating", F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("price").alias("dimension"), F.col("price").alias("value")))).alias("d"))
    return long.where(F.col("d.value").isNotNull()).groupBy("d.dimension", "d.value").agg(
        F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"))


VENUE_RATINGS_SQL = """
WITH v AS (SELECT v.category, p.price, v.rating FROM venues v LEFT JOIN venue_prices p ON v.id = p.id)
SELECT 'category' AS dimension, category AS value, count(*)::BIGINT AS venues, avg(rating) AS mean_rating
FROM v WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'price', price, count(*)::BIGINT, avg(rating) FROM v WHERE price IS NOT NULL GROUP BY price
"""


def venue_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """phi-k of rating with category, district, chain, seats, price tier and 24/7.

    Rating and seats are cut into ten equal-width bins; the rest are
    categories. Highest association first.
    """
    v = venues_prepare(spark, data_dir)
    features = ["category", "district", "chain", "seats", "price", "is_24_7"]
    out = phik_against(v, "rating", features, numeric={"rating": True, "seats": True})
    return out.orderBy(F.desc_nulls_last("phik"), "feature")


def venue_top_chains(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` (name, category) chains with most outlets, with mean rating."""
    v = venues_prepare(spark, data_dir).where(F.col("chain") == 1)
    per = v.groupBy("name", "category").agg(
        F.count(F.lit(1)).alias("outlets"), F.avg("rating").alias("mean_rating"))
    ranked = top_k(per, k, [F.desc("outlets"), F.asc("name"), F.asc("category")])
    return ranked.select("rank_no", "name", "category", "outlets", "mean_rating")


VENUE_TOP_CHAINS_SQL = """
WITH p AS (SELECT lower(name) AS name, category, count(*)::BIGINT AS outlets, avg(rating) AS mean_rating
           FROM venues WHERE chain = 1 GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY outlets DESC, name, category))::INTEGER AS rank_no, name, category,
       outlets, mean_rating
FROM p ORDER BY outlets DESC, name, category LIMIT 15
"""


def venue_bill_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median of the bill midpoint per district, highest mean first."""
    v = venues_prepare(spark, data_dir)
    agg = v.groupBy("district").agg(
        F.count("middle_avg_bill").alias("venues_with_bill"),
        F.avg("middle_avg_bill").alias("mean"))
    med = exact_quantiles(v, "middle_avg_bill", {"median": 0.5}, by=["district"]).drop("n")
    out = null_safe_join(agg, med, ["district"], "left")
    return out.select("district", "venues_with_bill", "mean", "median").orderBy(
        F.desc_nulls_last("mean"), "district")


VENUE_BILL_BY_DISTRICT_SQL = f"""
WITH v AS ({VENUES_PREPARE_SQL})
SELECT district, count(middle_avg_bill)::BIGINT AS venues_with_bill, avg(middle_avg_bill) AS mean,
       quantile_cont(middle_avg_bill, 0.5) AS median
FROM v GROUP BY district
"""


def venue_bill_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median bill per district with a 95 % confidence interval, and whether it leaves the city's median out.

    The interval runs between two of the district's own bills, whose ranks
    hold the true median at that rate whatever the distribution.
    """
    bills = materialize(venues_prepare(spark, data_dir).where("middle_avg_bill IS NOT NULL").select("district", "middle_avg_bill"))
    ranks = {"median": 0.5, "low": lambda n: F.greatest(median_interval_rank(n) - 1, F.lit(0)),
             "high": lambda n: n - F.greatest(median_interval_rank(n), F.lit(1))}
    per = exact_quantiles(bills, "middle_avg_bill", ranks, by=["district"])
    city = exact_quantiles(bills, "middle_avg_bill", {"city": 0.5}).select("city")
    some = median_interval_rank(F.col("n")) > 0
    out = attach_one_row(per, city.agg(F.max("city").alias("city"))).select(
        "district", F.col("n").alias("venues"), "median", "city", *[F.when(some, F.col(c)).alias(c) for c in ("low", "high")])
    return out.select("district", "venues", "median", "low", "high", ((F.col("city") < F.col("low")) | (F.col("city") > F.col("high"))).alias("differs"))


def venue_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues sharing name and address once case is ignored, with the group size.

    Keys are counted first; only keys with two or more venues are joined back.
    """
    venues = read_table(spark, data_dir, "venues").select(
        "id", F.lower("name").alias("name_key"), F.lower("address").alias("address_key"))
    keys = ["name_key", "address_key"]
    sizes = venues.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= 2)
    return venues.join(sizes, keys, "inner").select("id", *keys, "group_size")


VENUE_DUPLICATE_GROUPS_SQL = """
WITH v AS (SELECT id, lower(name) AS name_key, lower(address) AS address_key FROM venues),
g AS (SELECT name_key, address_key, count(*)::BIGINT AS group_size FROM v GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT v.id, v.name_key, v.address_key, g.group_size FROM v JOIN g USING (name_key, address_key)
"""


def venue_chain_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains (by lower-cased name) present in more than one category, outlets per category.

    Shows where grouping chains by name and by (name, category) differ.
    """
    v = venues_prepare(spark, data_dir).where(F.col("chain") == 1)
    per = v.groupBy("name", "category").agg(F.count(F.lit(1)).alias("outlets"))
    spread = per.groupBy("name").agg(F.count(F.lit(1)).alias("categories"),
                                     F.sum("outlets").alias("chain_outlets")).where(
        F.col("categories") > 1)
    return per.join(spread, "name", "inner").select("name", "category", "outlets", "categories",
                                                    "chain_outlets")


VENUE_CHAIN_CATEGORY_SPREAD_SQL = """
WITH p AS (SELECT lower(name) AS name, category, count(*)::BIGINT AS outlets FROM venues WHERE chain = 1
           GROUP BY 1, 2),
s AS (SELECT name, count(*)::BIGINT AS categories, sum(outlets)::BIGINT AS chain_outlets FROM p GROUP BY 1
      HAVING count(*) > 1)
SELECT p.name, p.category, p.outlets, s.categories, s.chain_outlets FROM p JOIN s USING (name)
"""


def venue_association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """phi-k between every pair of venue attributes (rating, seats, category, district,
    chain, price tier, 24/7), the table behind a correlation heat map."""
    v = venues_prepare(spark, data_dir)
    cols = ["rating", "category", "district", "chain", "seats", "price", "is_24_7"]
    return phik_matrix(v, cols, numeric={"rating": True, "seats": True})


def venue_price_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each price tier among the priced venues of every category and district.

    Reads the bill analysis by segment: which tiers dominate where. The
    window giving each segment's total runs over the aggregated rows.
    """
    v = venues_prepare(spark, data_dir).where(F.col("price").isNotNull())
    long = v.select("price", F.explode(F.array(
        F.struct(F.lit("category").alias("breakdown"), F.col("category").alias("value")),
        F.struct(F.lit("district").alias("breakdown"), F.col("district").alias("value"))))
        .alias("d")).select("d.breakdown", "d.value", "price").where(F.col("value").isNotNull())
    counts = long.groupBy("breakdown", "value", "price").agg(F.count(F.lit(1)).alias("venues"))
    total = F.sum("venues").over(Window.partitionBy("breakdown", "value"))
    return counts.withColumn("share", F.col("venues") / total)


VENUE_PRICE_TIER_MIX_SQL = """
WITH v AS (SELECT v.category, v.district, p.price FROM venues v JOIN venue_prices p ON v.id = p.id
           WHERE p.price IS NOT NULL),
l AS (SELECT 'category' AS breakdown, category AS value, price FROM v WHERE category IS NOT NULL
      UNION ALL SELECT 'district', district, price FROM v WHERE district IS NOT NULL),
c AS (SELECT breakdown, value, price, count(*)::BIGINT AS venues FROM l GROUP BY 1, 2, 3)
SELECT breakdown, value, price, venues, venues / sum(venues) OVER (PARTITION BY breakdown, value) AS share
FROM c
"""
