"""Profiles of any table: schema and completeness, duplicates, frequencies, numbers.

Each takes the table's name (read from the data folder) so it works for any
input; the defaults are the tables these checks are usually run on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators.profiling import (describe_numeric, duplicate_counts, numeric_columns,
                                           schema_profile, value_counts)
from tablewise.sources.tables import read_table


def table_schema_profile(spark: SparkSession, data_dir: str,
                         table: str = "startup_investments") -> DataFrame:
    """Per column: position, name as stored, type, non-NULL count, and the row count."""
    return schema_profile(spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet"))


def table_duplicate_count(spark: SparkSession, data_dir: str, table: str = "game_purchases",
                          key: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Rows, duplicate rows, duplicate keys and keys carried by differing rows."""
    return duplicate_counts(read_table(spark, data_dir, table), list(key))


TABLE_DUPLICATE_COUNT_SQL = """
WITH v AS (SELECT transaction_id, count(*) AS n FROM (SELECT DISTINCT * FROM game_purchases) GROUP BY 1)
SELECT (SELECT count(*) FROM game_purchases)::BIGINT AS rows,
       ((SELECT count(*) FROM game_purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM game_purchases)))::BIGINT
         AS duplicate_rows,
       ((SELECT count(*) FROM game_purchases) - (SELECT count(*) FROM v))::BIGINT AS duplicate_keys,
       (SELECT count(*) FROM v WHERE n >= 2)::BIGINT AS conflicting_keys
"""


def value_frequencies(spark: SparkSession, data_dir: str, column: str | None = None,
                      table: str = "flats") -> DataFrame:
    """Count and share of each non-NULL value of a column.

    Without ``column``, the settlement type of each flat (flats joined to the
    town table) is counted.
    """
    if column is None:
        flats = read_table(spark, data_dir, "flats").select("city_id")
        towns = read_table(spark, data_dir, "towns").select("city_id", "type")
        df, column = flats.join(towns, "city_id", "inner"), "type"
    else:
        df = read_table(spark, data_dir, table)
    return value_counts(df, column)


VALUE_FREQUENCIES_SQL = """
SELECT t.type AS value, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share
FROM flats f JOIN towns t ON f.city_id = t.city_id WHERE t.type IS NOT NULL GROUP BY 1
"""


def numeric_describe(spark: SparkSession, data_dir: str, table: str = "flats",
                     exclude: Sequence[str] = ("id",)) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric column but the key."""
    df = read_table(spark, data_dir, table)
    return describe_numeric(df, numeric_columns(df, exclude))


def numeric_describe_sql(columns: Sequence[str], table: str = "flats") -> str:
    """DuckDB SQL for ``numeric_describe`` of ``columns`` of ``table``."""
    parts = [f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, "
             f"stddev_samp({c}) AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, "
             f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
             f"max({c})::DOUBLE AS max FROM {table}" for c in columns]
    return "\nUNION ALL\n".join(parts)


# Numeric columns of the flats table other than its key, in table order.
FLATS_NUMERIC = ["total_area", "rooms", "ceiling_height", "floors_total", "living_area", "floor",
                 "is_apartment", "open_plan", "kitchen_area", "balcony", "airports_nearest",
                 "parks_around3000", "ponds_around3000"]
NUMERIC_DESCRIBE_SQL = numeric_describe_sql(FLATS_NUMERIC)

