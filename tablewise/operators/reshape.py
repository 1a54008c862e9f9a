"""Long and wide forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
            name_col: str = "column_name", value_col: str = "value",
            cast: str | None = "double") -> DataFrame:
    """Unpivot ``columns`` into ``(ids..., name_col, value_col)``; NULL values are kept."""
    src = df.select(*ids, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in columns])
    return src.unpivot(list(ids), list(columns), name_col, value_col)


def wide_from_long(df: DataFrame, keys: Sequence[str], name_col: str, value_col: str,
                   names: Sequence[str], prefix: str = "") -> DataFrame:
    """Pivot known ``names`` of ``name_col`` into columns, without a discovery job."""
    return df.groupBy(*keys).agg(*[
        F.max(F.when(F.col(name_col) == n, F.col(value_col))).alias(prefix + n) for n in names])

