"""Interval labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.functions.text import col_of


def bucketize(c: str | Column, bands: Sequence[tuple[float, float, str]],
              fallback: str | None = None, closed: str = "left") -> Column:
    """Label a number by the first band it falls in.

    ``bands`` holds ``(low, high, label)``; ``closed`` is ``left`` for
    [low, high), ``both`` for [low, high]. Values in no band, and NULL, get
    ``fallback``.
    """
    x = col_of(c)
    expr = None
    for low, high, label in bands:
        cond = (x >= low) & ((x <= high) if closed == "both" else (x < high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)
