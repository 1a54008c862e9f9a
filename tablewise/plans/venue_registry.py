"""One entry per venue: merging repeated listings, and finding those that are misspelt.

Inputs: ``venues`` and ``venue_prices``. Names and addresses are compared in
lower case and otherwise as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.joins import materialize
from tablewise.operators.matching import near_strings
from tablewise.sources.sinks import publish_table
from tablewise.sources.tables import read_table

_KEYS = ["name", "address"]


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venues").withColumns({c: F.lower(c) for c in _KEYS})


def venue_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per venue, filled column by column from its listings in the order of their ids."""
    listings = _listings(spark, data_dir).join(read_table(spark, data_dir, "venue_prices"), "id", "left")
    columns = [c for c in listings.columns if c not in ("id", *_KEYS)]
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in columns]
    venues = listings.groupBy(*_KEYS).agg(F.sort_array(F.collect_list("id")).alias("listing_ids"), *first)
    return venues.select(F.get("listing_ids", F.lit(0)).alias("venue_id"), "listing_ids", *_KEYS, *columns)


VENUE_REGISTRY_SQL = """
WITH v AS (SELECT id, lower(name) AS name, lower(address) AS address, * EXCLUDE (id, name, address)
           FROM venues LEFT JOIN venue_prices USING (id))
SELECT min(id) AS venue_id, list(id ORDER BY id) AS listing_ids, name, address,
       first(district ORDER BY id) FILTER (WHERE district IS NOT NULL) AS district,
       first(category ORDER BY id) FILTER (WHERE category IS NOT NULL) AS category,
       first(hours ORDER BY id) FILTER (WHERE hours IS NOT NULL) AS hours,
       first(rating ORDER BY id) FILTER (WHERE rating IS NOT NULL) AS rating,
       first(chain ORDER BY id) FILTER (WHERE chain IS NOT NULL) AS chain,
       first(seats ORDER BY id) FILTER (WHERE seats IS NOT NULL) AS seats,
       first(price ORDER BY id) FILTER (WHERE price IS NOT NULL) AS price,
       first(avg_bill ORDER BY id) FILTER (WHERE avg_bill IS NOT NULL) AS avg_bill
FROM v GROUP BY name, address
"""


def publish_venue_registry(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the registry and a map from every listing to its venue, replacing old copies."""
    registry = publish_table(venue_registry(spark, data_dir), f"{out_dir}/venue_registry")
    listed = spark.read.parquet(registry).select(F.explode("listing_ids").alias("listing_id"), "venue_id")
    return {"venue_registry": registry, "venue_listings": publish_table(listed, f"{out_dir}/venue_listings")}


def venue_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listings whose name and address are each at most one edit apart, with equal digits.

    Near names and near addresses are found among distinct ones. Each distinct
    venue then looks up the venues that it could be mistaken for by exact
    keys, so a chain's many outlets or a mall's many tenants are never paired.
    The joins ask for a merge: texts take ten times their file's size in
    memory, and Spark, which goes by the file, would send all venues to the driver.
    """
    listings = materialize(_listings(spark, data_dir).select("id", *_KEYS))
    venues = materialize(listings.select(*_KEYS).distinct())
    digits = F.regexp_replace("address", "[^0-9]", "")
    names = near_strings(venues, "name").select("name", F.col("near").alias("near_name"), F.col("edits").alias("name_edits"))
    addresses = near_strings(venues, "address", same=digits).select(
        "address", F.col("near").alias("near_address"), F.col("edits").alias("address_edits"))
    alike = venues.join(addresses.hint("merge"), "address").join(names.hint("merge"), "name")
    alike = alike.where(F.struct(*_KEYS) <= F.struct("near_name", "near_address"))
    other = venues.select(F.col("name").alias("near_name"), F.col("address").alias("near_address"))
    alike = alike.join(other.hint("merge"), ["near_name", "near_address"], "left_semi")
    near = listings.select(F.col("id").alias("near_id"), F.col("name").alias("near_name"), F.col("address").alias("near_address"))
    pairs = alike.join(listings.hint("merge"), _KEYS).join(near.hint("merge"), ["near_name", "near_address"])
    same = (F.col("name_edits") == 0) & (F.col("address_edits") == 0)
    pairs = pairs.where((F.col("id") < F.col("near_id")) | (~same & (F.col("id") > F.col("near_id"))))
    return pairs.select(F.least("id", "near_id").alias("id_a"), F.greatest("id", "near_id").alias("id_b"), "name_edits", "address_edits")


VENUE_NEAR_DUPLICATES_SQL = """
WITH v AS (SELECT id, lower(name) AS n, lower(address) AS a, regexp_replace(address, '[^0-9]', '', 'g') AS d FROM venues)
SELECT x.id AS id_a, y.id AS id_b, levenshtein(x.n, y.n)::INTEGER AS name_edits, levenshtein(x.a, y.a)::INTEGER AS address_edits
FROM v x JOIN v y ON x.d = y.d AND x.id < y.id AND abs(length(x.n) - length(y.n)) <= 1
WHERE levenshtein(x.n, y.n) <= 1 AND levenshtein(x.a, y.a) <= 1
"""
