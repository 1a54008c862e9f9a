"""CSV sources with raw headers and pandas-style missing-value tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.text import normalize_column_names

# The text tokens pandas' CSV reader treats as missing by default.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Headers of the game catalogue file, in file order.
GAMES_CSV_HEADERS = ["Name", "Platform", "Year of Release", "Genre", "NA sales", "EU sales",
                     "JP sales", "Other sales", "Critic Score", "User Score", "Rating"]
# Catalogue columns that are numeric in every file; the rest stay text.
GAMES_NUMERIC = ["year_of_release", "na_sales", "other_sales", "critic_score"]


def read_text_csv(spark: SparkSession, path: str, headers: list[str], sep: str = ",",
                  na_tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Read a headed CSV as text columns with normalised names; NA tokens become NULL.

    The schema is declared (no inference pass). Doubled quotes inside quoted
    fields are read as one quote.
    """
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headers])
    df = (spark.read.schema(schema).option("header", True).option("sep", sep)
          .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
          .option("enforceSchema", True).csv(path))
    names = normalize_column_names(headers)
    return df.select(*[F.when(~F.col(f"`{h}`").isin(na_tokens), F.col(f"`{h}`")).alias(n)
                       for h, n in zip(headers, names)])


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw game catalogue from its CSV export, typed like the stored raw table.

    Sales in Europe and Japan and the user score stay text, because the file
    carries tokens such as ``unknown`` and ``tbd`` in them.
    """
    df = read_text_csv(spark, path, GAMES_CSV_HEADERS)
    return df.select(*[F.col(c).try_cast("double").alias(c) if c in GAMES_NUMERIC else F.col(c)
                       for c in df.columns])
