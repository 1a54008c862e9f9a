"""Numeric coercion and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.functions.text import col_of, strip

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_double(c: str | Column) -> Column:
    """Text to double; anything that is not a plain number becomes NULL.

    Tokens such as ``unknown`` or ``tbd`` become NULL, and so do ``NaN`` and
    ``inf``, which a bare cast would accept.
    """
    s = strip(col_of(c).cast("string"))
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def parse_grouped_number(c: str | Column) -> Column:
    """Parse amounts with irregular digit grouping such as `` 17,50,000 ``.

    The text is stripped and its commas removed; a lone ``-`` (unknown) and
    any non-number become NULL.
    """
    return coerce_double(F.replace(strip(c), F.lit(","), F.lit("")))


def percent(numerator: Column, denominator: Column, digits: int | None = None) -> Column:
    """100 * numerator / denominator as a double, NULL when the denominator is 0."""
    value = F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))
    return value if digits is None else F.round(value, digits)


def ratio(numerator: Column, denominator: Column, digits: int | None = None) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return value if digits is None else F.round(value, digits)


def clip(c: Column, lower: float, upper: float) -> Column:
    """Clamp to [lower, upper]; NULL stays NULL."""
    return F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)


def fraction_digits(part: str | Column, whole: str | Column) -> Column:
    """A value that orders whole-number fractions exactly, where doubles could tie or differ by rounding.

    ``part`` and ``whole`` are 64-bit numbers, 0 <= part <= whole, whole > 0.
    Equal fractions give equal values. The value holds 54 decimal digits in
    three numbers, more than enough to tell any two such fractions apart.
    """
    whole, left, digits = col_of(whole).cast("decimal(19,0)"), col_of(part).cast("decimal(38,0)"), []
    for _ in range(4):
        rest = left % whole
        digits.append(((left - rest) / whole).cast("long"))
        left = rest.cast("decimal(19,0)") * F.lit(10 ** 18).cast("decimal(19,0)")
    return F.array(*digits)
