"""Top-k with deterministic tie-breaking and a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = "rank_no"
          ) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    ``order`` must end with a unique key so ties are broken the same way on
    every run. Spark plans this as a per-task top-k followed by one merge of
    at most ``k`` rows per task, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
