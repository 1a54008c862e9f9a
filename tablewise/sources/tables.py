"""Declared schemas of the analysed tables and a reader that uses them.

Reading with a declared schema skips inference (no extra scan) and fails fast
when a file drifts from its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The thirteen funding types of the startup export, in export order.
FUNDING_TYPES = [
    "seed", "venture", "equity_crowdfunding", "undisclosed", "convertible_note",
    "debt_financing", "angel", "grant", "private_equity", "post_ipo_equity",
    "post_ipo_debt", "secondary_market", "product_crowdfunding",
]
ROUND_COLUMNS = [f"round_{c}" for c in "abcdefgh"]

SCHEMAS: dict[str, T.StructType] = {
    "players": _schema(("id", S), ("race_id", S), ("payer", I), ("registered_at", TS)),
    "races": _schema(("race_id", S), ("race", S)),
    "game_items": _schema(("item_code", I), ("game_items", S)),
    "game_purchases": _schema(("transaction_id", S), ("id", S), ("item_code", I),
                              ("amount", D), ("purchased_at", TS), ("received_at", TS)),
    "flats": _schema(("id", L), ("city_id", S), ("total_area", D), ("rooms", I),
                     ("ceiling_height", D), ("floors_total", I), ("living_area", D),
                     ("floor", I), ("is_apartment", I), ("open_plan", I),
                     ("kitchen_area", D), ("balcony", I), ("airports_nearest", D),
                     ("parks_around3000", I), ("ponds_around3000", I)),
    "adverts": _schema(("id", L), ("first_day_exposition", DT), ("days_exposition", D),
                       ("last_price", D)),
    "towns": _schema(("city_id", S), ("city", S), ("type", S)),
    "games_raw": _schema(("name", S), ("platform", S), ("year_of_release", D), ("genre", S),
                         ("na_sales", D), ("eu_sales", S), ("jp_sales", S),
                         ("other_sales", D), ("critic_score", D), ("user_score", S),
                         ("rating", S)),
    "venues": _schema(("id", S), ("name", S), ("address", S), ("district", S),
                      ("category", S), ("hours", S), ("rating", D), ("chain", I),
                      ("seats", D)),
    "venue_prices": _schema(("id", S), ("price", S), ("avg_bill", S)),
    "startup_investments": _schema(
        ("name", S), ("homepage_url", S), ("category_list", S), ("market", S),
        ("funding_total_usd", S), ("status", S), ("country_code", S), ("state_code", S),
        ("region", S), ("city", S), ("funding_rounds", D), ("participants", D),
        ("founded_at", S), ("founded_month", S), ("founded_quarter", S),
        ("founded_year", D), ("first_funding_at", S), ("mid_funding_at", S),
        ("last_funding_at", S), *[(c, D) for c in FUNDING_TYPES],
        *[(c, D) for c in ROUND_COLUMNS]),
    "funding_returns": _schema(("year", I), *[(c, D) for c in FUNDING_TYPES]),
    "events": _schema(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S),
                      ("value", D), ("props", S)),
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", D), ("c_mktsegment", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "region": _schema(("r_regionkey", I), ("r_name", S)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", D), ("o_orderdate", TS), ("o_orderpriority", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema; others as stored.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
