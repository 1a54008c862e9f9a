"""Distribution summaries: box statistics, IQR outliers and histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.joins import attach_one_row, null_safe_join
from tablewise.operators.quantiles import exact_quantiles


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, mean, sample std, min, quartiles, max, whiskers and outliers.

    Whiskers are the most extreme values inside [q1 - 1.5 IQR, q3 + 1.5 IQR];
    outliers are the values outside it. The quartiles are exact and computed
    skew-safe; the fences are joined back and one aggregate then gives the moments, whiskers and outlier counts.
    """
    keys = list(by)
    vals = df.select(*keys, F.col(value).cast("double").alias("__x")).where(
        F.col("__x").isNotNull())
    qs = exact_quantiles(vals, "__x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*keys, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("__lo"),
                       (F.col("q3") + 1.5 * iqr).alias("__hi"))
    marked = (null_safe_join(vals, fences, keys) if keys
              else attach_one_row(vals, fences))
    inside = (F.col("__x") >= F.col("__lo")) & (F.col("__x") <= F.col("__hi"))
    stats = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("__x").alias("mean"),
        F.stddev_samp("__x").alias("std"), F.min("__x").alias("min"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.max("__x").alias("max"),
        F.min(F.when(inside, F.col("__x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("__x"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return stats


def iqr_outlier_flags(df: DataFrame, value: str, by: Sequence[str],
                      flag: str = "is_outlier") -> DataFrame:
    """Flag rows strictly beyond q1 - 1.5 IQR or q3 + 1.5 IQR of their group.

    Groups with a single row are never flagged, nor are NULL values.
    """
    keys = list(by)
    qs = exact_quantiles(df, value, {"__q1": 0.25, "__q3": 0.75}, by=keys)
    fences = qs.select(*keys, "n", (F.col("__q1") - 1.5 * (F.col("__q3") - F.col("__q1")))
                       .alias("__lo"), (F.col("__q3") + 1.5 * (F.col("__q3") - F.col("__q1")))
                       .alias("__hi"))
    joined = df.join(fences, keys, "left")
    x = F.col(value)
    out = (F.col("n") > 1) & ((x < F.col("__lo")) | (x > F.col("__hi")))
    return joined.withColumn(flag, F.coalesce(out, F.lit(False))).drop("n", "__lo", "__hi")


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max], the last bin closed.

    Every bin appears, empty ones with 0. If all values are equal there is a
    single bin.
    """
    x = F.col(value).cast("double")
    vals = df.select(x.alias("__x")).where(F.col("__x").isNotNull())
    bounds = vals.agg(F.min("__x").alias("__min"), F.max("__x").alias("__max"))
    width = (F.col("__max") - F.col("__min")) / bins
    grid = bounds.select("__min", "__max", width.alias("__w"), F.explode(
        F.when(F.col("__max") > F.col("__min"), F.sequence(F.lit(0), F.lit(bins - 1)))
        .otherwise(F.array(F.lit(0)))).alias("bin"))
    located = attach_one_row(vals, bounds.select("__min", "__max", width.alias("__w")))
    idx = F.when(F.col("__w") > 0, F.least(F.floor(
        (F.col("__x") - F.col("__min")) * bins / (F.col("__max") - F.col("__min"))), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = located.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("__min") + F.col("bin") * F.col("__w")).alias("bin_start"),
        F.when(F.col("__w") > 0, F.col("__min") + (F.col("bin") + 1) * F.col("__w"))
        .otherwise(F.col("__max")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


@F.pandas_udf(T.LongType())
def median_interval_rank(n: pd.Series) -> pd.Series:
    """Rank k, from 1, such that the k-th smallest and k-th largest of n values hold the median at 95 %.

    It is the largest k for which n tosses of a fair coin give fewer than k
    heads with a probability of at most 0.025; 0 where there is none.
    """
    return n.map(_most_heads)


def _most_heads(n: int, chance: float = 0.025) -> int:
    """Sums the chances of 0, 1, 2, ... heads, beginning where they first matter."""
    first = max(0, math.floor(n / 2 - 6 * math.sqrt(n)))
    heads = np.arange(first, n // 2 + 1, dtype=float)
    log = math.lgamma(n + 1) - math.lgamma(first + 1) - math.lgamma(n - first + 1) - n * math.log(2)
    steps = np.log((n - heads[:-1]) / (heads[:-1] + 1))
    below = np.exp(log + np.concatenate([[0.0], np.cumsum(steps)])).cumsum()
    return first + int((below <= chance).sum())
