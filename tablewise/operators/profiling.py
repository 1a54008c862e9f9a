"""Table profiling: schema and completeness, duplicates, numeric summaries.

Every profile is one or two aggregation passes over the table (all columns
in the same pass), reshaped to one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.joins import attach_one_row, materialize
from tablewise.operators.quantiles import exact_quantiles
from tablewise.operators.reshape import to_long

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column in schema order: position, name as stored, type, non-NULL count, rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(_q(f.name))).alias(f"__c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"__c{i}").alias("non_null")) for i, f in enumerate(fields)]
    out = counts.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows").alias("rows"))
    return out.select("e.position", "e.column_name", "e.data_type", "e.non_null", "rows")


def missing_stats(df: DataFrame) -> DataFrame:
    """Per column: NULL count and NULL share of all rows (NaN counts as missing)."""
    fields = df.schema.fields

    def is_missing(f):
        c = F.col(_q(f.name))
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(is_missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.col(f"__m{i}").alias("missing")) for i, f in enumerate(fields)]
    out = counts.select(F.explode(F.array(*entries)).alias("e"), "__rows")
    return out.select("e.position", "e.column_name", "e.missing",
                      F.try_divide(F.col("e.missing").cast("double"), F.col("__rows")).alias("share"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows, and rows beyond the first copy of each distinct row (NULL equals NULL)."""
    distinct = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return distinct.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                        (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("long")
                        .alias("duplicate_rows"))


def duplicate_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows, duplicate whole rows, duplicate keys and keys carried by differing rows.

    Distinct whole rows are counted first, so the per-key step sees each
    distinct row once; a hot key costs one row per variant, not per copy.
    """
    variants = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__n"))
    whole = variants.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                         F.count(F.lit(1)).alias("__distinct_rows"))
    per_key = variants.groupBy(*[F.col(_q(k)) for k in key]).agg(
        F.count(F.lit(1)).alias("__variants"))
    keys = per_key.agg(F.count(F.lit(1)).alias("__distinct_keys"),
                       F.count_if(F.col("__variants") >= 2).alias("conflicting_keys"))
    both = attach_one_row(whole, keys)
    return both.select("rows",
                       (F.col("rows") - F.col("__distinct_rows")).alias("duplicate_rows"),
                       (F.col("rows") - F.col("__distinct_keys")).alias("duplicate_keys"),
                       "conflicting_keys")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    Columns without values get n = 0 and NULL statistics. Quartiles are exact
    and skew-safe (see ``exact_quantiles``).
    """
    long = to_long(df, columns).where(~F.isnan("value") | F.col("value").isNull())
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75},
                         by=["column_name"]).drop("n")
    out = moments.join(qs, "column_name", "left")
    return out.select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of the NULL masks of every pair of columns.

    Rows collapse to their pattern of NULL columns (few distinct patterns in
    practice), so the data is scanned once into a small table; mask counts
    and joint counts come from that table. Columns never or always NULL are
    left out. Pairs are ``col_a < col_b`` by name.
    """
    names = sorted(df.columns)
    spark = df.sparkSession
    pattern = F.array_compact(F.array(*[F.when(F.col(_q(c)).isNull(), F.lit(i))
                                        for i, c in enumerate(names)]))
    patterns = materialize(df.groupBy(pattern.alias("p")).agg(F.count(F.lit(1)).alias("n")))
    total = patterns.select(F.sum("n")).scalar()
    cells = patterns.select("p", "n", F.explode("p").alias("i"))
    singles = cells.groupBy("i").agg(F.sum("n").alias("s"))
    a, b = cells.alias("a"), cells.alias("b")
    joint = a.join(b, (F.col("a.p") == F.col("b.p")) & (F.col("a.i") < F.col("b.i"))).groupBy(
        F.col("a.i").alias("i"), F.col("b.i").alias("j")).agg(F.sum("a.n").alias("sab"))
    index = spark.createDataFrame(list(enumerate(names)), "i int, name string")
    pairs = (index.alias("x").join(index.alias("y"), F.col("x.i") < F.col("y.i"))
             .select(F.col("x.i").alias("i"), F.col("y.i").alias("j"),
                     F.col("x.name").alias("col_a"), F.col("y.name").alias("col_b")))
    sa = singles.select(F.col("i"), F.col("s").alias("sa"))
    sb = singles.select(F.col("i").alias("j"), F.col("s").alias("sb"))
    full = pairs.join(sa, "i").join(sb, "j").join(joint, ["i", "j"], "left")
    n = total.cast("double")
    x, y, xy = F.col("sa").cast("double"), F.col("sb").cast("double"), \
        F.coalesce(F.col("sab"), F.lit(0)).cast("double")
    varying = (x < n) & (y < n)
    corr = (n * xy - x * y) / F.sqrt((n * x - x * x) * (n * y - y * y))
    return full.where(varying).select("col_a", "col_b", corr.alias("corr"))


def value_counts(df: DataFrame, column: str, value_alias: str = "value") -> DataFrame:
    """Count and share of each non-NULL value; shares are of non-NULL rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(
        F.col(column).alias(value_alias)).agg(F.count(F.lit(1)).alias("count"))
    total = df.select(F.count(F.col(column))).scalar()
    return counts.select(value_alias, "count",
                         F.try_divide(F.col("count").cast("double"), total).alias("share"))
