"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace of any Unicode kind (Spark's trim only removes spaces).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove all leading and trailing whitespace, tabs and newlines included."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def normalize_text(c: str | Column) -> Column:
    """Lower-case (Unicode aware) and strip."""
    return F.lower(strip(c))


def contains_flag(c: str | Column, needle: str) -> Column:
    """Case-insensitive literal containment; NULL text gives false."""
    return F.coalesce(F.lower(col_of(c)).contains(needle.lower()), F.lit(False))


def replace_substring(c: str | Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(col_of(c), F.lit(old), F.lit(new))


def normalize_column_names(names: list[str]) -> list[str]:
    """Strip, lower-case and put underscores for spaces; raise on collisions."""
    out = [n.strip().lower().replace(" ", "_") for n in names]
    if len(set(out)) != len(out):
        raise ValueError(f"column names collide after normalising: {out}")
    return out
