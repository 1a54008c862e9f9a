"""Exact and approximate quantiles that scale with skewed groups.

Spark's exact ``percentile`` merges every distinct value of a group in one
task. ``exact_quantiles`` instead

1. collapses equal values to ``(value, count)`` pairs (map-side combine),
2. turns every wanted quantile into ranks within its group,
3. while a group with a wanted rank has too many distinct values for one task,
   cuts it into value ranges at approximate quantiles and goes on with the
   ranges that hold wanted ranks,
4. finds the values at the ranks with a running count.

So a group holding a third of all rows is spread over many tasks and only a
bounded slice of it is ever sorted. Results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.joins import materialize, null_safe_join

SLICE_VALUES = 2_000_000  # distinct values that one task sorts

LINEAR = "linear"  # interpolated between neighbouring ranks (pandas, PERCENTILE_CONT)
LOWER = "lower"    # smallest value whose cumulative share reaches p (PERCENTILE_DISC)


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float | Callable[[Column], Column]],
                    by: Sequence[str] = (), interpolation: str = LINEAR,
                    ranges: int = 128, accuracy: int = 2000,
                    slice_values: int = SLICE_VALUES) -> DataFrame:
    """Exact quantiles of ``value`` per group, NULLs and NaN ignored.

    Returns the ``by`` columns, ``n`` (non-NULL values) and one double column
    per entry of ``probs``: a share from 0 to 1, or a function that gives the
    wanted rank, from 0, for the number of values. Groups without values are
    absent. Equal values are counted into a stored table when this function is
    called; the result is read from it. No task sorts more than
    ``slice_values`` distinct values.
    """
    if interpolation not in (LINEAR, LOWER):
        raise ValueError(f"unknown interpolation {interpolation!r}")
    keys = list(by) or ["__g"]
    v = df.select(*[F.col(k) for k in by], F.col(value).cast("double").alias("__v"))
    if not by:
        v = v.withColumn("__g", F.lit(0))
    v = v.where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    counts = materialize(v.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c")))

    def position(p: float | Callable[[Column], Column]):
        if callable(p):
            return p(F.col("__n")).cast("double")
        p = float(p)
        if interpolation == LINEAR:
            return F.lit(p) * (F.col("__n") - 1)
        return F.greatest(F.ceil(F.lit(p) * F.col("__n")) - 1, F.lit(0)).cast("double")

    sizes = counts.groupBy(*keys).agg(F.sum("__c").alias("__n"), F.count(F.lit(1)).alias("__distinct"))
    wanted = sizes.select(*keys, "__n", "__distinct", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), position(p).alias("pos")) for name, p in probs.items()])).alias("__t"))
    pos = F.col("__t.pos")
    ranks = wanted.select(*keys, "__n", "__distinct", F.col("__t.q").alias("__q"), (pos - F.floor(pos)).alias("__part"),
                          F.explode(F.array_distinct(F.array(F.floor(pos), F.ceil(pos)))).alias("__r"))
    hits = _values_at_ranks(counts, keys, ranks, ranges, accuracy, max(slice_values, 1))

    def at(name: str):
        own = F.col("__q") == name
        low, high = F.min(F.when(own, F.col("__v"))), F.max(F.when(own, F.col("__v")))
        return (low + (high - low) * F.max(F.when(own, F.col("__part")))).alias(name)

    out = hits.groupBy(*keys).agg(F.max("__n").alias("n"), *map(at, probs))
    return out.drop("__g") if not by else out


def _values_at_ranks(counts: DataFrame, keys: list[str], ranks: DataFrame, ranges: int,
                     accuracy: int, slice_values: int, depth: int = 0) -> DataFrame:
    """Add ``__v``, the value at the 0-based rank ``__r`` of its group, to ``ranks``.

    ``counts`` holds (keys, __v, __c) with distinct values per group, whose
    number ``ranks`` has in ``__distinct``. Groups with too many are cut at
    approximate quantiles of their distinct values, and the search goes on
    inside the slices with ranks made relative to each slice.
    """
    if (ranks.agg(F.max("__distinct")).first()[0] or 0) <= slice_values:
        w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
        running = counts.withColumn("__upto", F.sum("__c").over(w))
        return null_safe_join(running, ranks, keys).where(
            (F.col("__upto") - F.col("__c") <= F.col("__r")) & (F.col("__r") < F.col("__upto"))
        ).drop("__upto", "__c")

    b = f"__b{depth}"
    fractions = [i / ranges for i in range(1, ranges)]
    edges = materialize(counts.groupBy(*keys).agg(F.percentile_approx("__v", fractions, accuracy).alias("__e")))
    ranged = null_safe_join(counts, edges, keys).withColumn(
        b, F.aggregate("__e", F.lit(0), lambda acc, e: acc + F.when(e < F.col("__v"), 1)
                       .otherwise(0))).drop("__e")
    slices = ranged.groupBy(*keys, b).agg(F.sum("__c").alias("__held"), F.count(F.lit(1)).alias("__distinct"))
    w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("__end", F.sum("__held").over(w))
    start = F.col("__end") - F.col("__held")
    located = materialize(null_safe_join(ranks.drop("__distinct"), slices, keys).where(
        (start <= F.col("__r")) & (F.col("__r") < F.col("__end"))
    ).withColumn("__r", F.col("__r") - start).drop("__end", "__held"))
    inner = materialize(null_safe_join(ranged, located.select(*keys, b).distinct(), keys + [b], how="left_semi"))
    return _values_at_ranks(inner, keys + [b], located, ranges, accuracy, slice_values, depth + 1).drop(b)


def approx_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with rank error at most about 1/accuracy of n.

    One pass with partial aggregation: each task keeps a bounded summary per
    group, so memory does not grow with the data.
    """
    names = list(probs)
    agg = F.percentile_approx(F.col(value).cast("double"), [float(probs[k]) for k in names],
                              accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), agg.alias("__qs"))
    return out.select(*by, "n", *[F.col("__qs")[i].alias(nm) for i, nm in enumerate(names)])
