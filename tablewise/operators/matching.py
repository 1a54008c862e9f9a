"""Strings that differ by one edit, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _variants(text: Column) -> Column:
    """Hashes of ``text`` and of everything that it becomes by losing one character."""
    n = F.length(text)
    without = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(n > 0, without).otherwise(F.array().cast("array<long>"))))


def near_strings(df: DataFrame, column: str, same: Column | None = None) -> DataFrame:
    """Each distinct string of ``column`` with those at most one edit away, itself included.

    Returns ``column``, ``near`` and ``edits`` (0 or 1); NULL is left out. An
    edit inserts, deletes or replaces one character. Strings one edit apart
    become equal when each loses at most one character, so they meet on a
    shared variant. Few strings share a variant, whatever the data. A string
    makes as many variants as it has characters, which suits names and
    addresses, not documents. With ``same``, an expression over ``column``,
    only strings for which it is equal are near; others never meet.

    Strings are grouped by variant, not joined: a join would pair each string
    with itself at every variant, and Spark, which takes the variants to be as
    small as their strings, could send them all to every executor.
    """
    texts = df.where(F.col(column).isNotNull()).select(
        F.col(column).alias("s"), (F.lit(0) if same is None else same).alias("same")).distinct()
    met = texts.select("s", "same", F.explode(_variants(F.col("s"))).alias("v")).groupBy("v", "same").agg(F.collect_list("s").alias("met"))
    pairs = met.where(F.size("met") > 1).select("met", F.explode("met").alias("s")).select("s", F.explode("met").alias("t"))
    pairs = pairs.where("s < t").distinct().where(F.levenshtein("s", "t", 1) == 1)
    both = pairs.select(F.explode(F.array(F.struct("s", "t"), F.struct(F.col("t").alias("s"), F.col("s").alias("t")))).alias("p"))
    near = both.select("p.s", "p.t", F.lit(1).alias("edits")).unionByName(texts.select("s", F.col("s").alias("t"), F.lit(0).alias("edits")))
    return near.select(F.col("s").alias(column), F.col("t").alias("near"), "edits")
