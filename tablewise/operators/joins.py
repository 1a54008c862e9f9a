"""Stored intermediate tables, NULL-safe joins, one-row joins and joins on very common keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import temporary_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and read it back.

    Used for narrow intermediate results that are read several times: the
    lineage is cut, losing an executor loses nothing, and no executor memory
    is held. Writing a table computes the frame once (an eager checkpoint
    would compute it twice). The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = temporary_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    The right side must be a global aggregate, which has exactly one row, so
    this is a broadcast of a single row rather than a product of two tables.
    """
    return df.join(F.broadcast(one_row.withColumn("__one", F.lit(1))),
                   F.lit(1) == F.col("__one"), "inner").drop("__one")


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, common: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one narrow row per key.

    A key may hold any share of ``rows``. Keys with more than one row in
    ``common`` are fewer than ``common``, so their lookup rows are broadcast and
    the rows stay where they are; only rows with rarer keys are shuffled.
    ``rows`` is read three times and should be a stored table.
    """
    total = rows.count()
    frequent = F.broadcast(materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                                       .where(F.col("__n") * common > total).select(key)))
    met = rows.join(F.broadcast(lookup.join(frequent, key, "left_semi")), key)
    return met.unionByName(rows.join(frequent, key, "left_anti").join(lookup, key))
