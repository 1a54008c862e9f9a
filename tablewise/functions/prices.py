"""Numbers from price text such as ``Средний счёт:1000–1500 ₽``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.functions.text import col_of

# Prefixes of the price texts: average bill, a cup of cappuccino, a glass of beer.
AVG_BILL_PREFIX = "Средний счёт"
COFFEE_CUP_PREFIX = "Цена одной чашки капучино"
BEER_GLASS_PREFIX = "Цена бокала пива"


def price_range_midpoint(text: str | Column, prefix: str = AVG_BILL_PREFIX) -> Column:
    """Midpoint of ``<prefix>:A–B ₽``, the number of ``<prefix>:N ₽`` or ``от N``.

    The prefix must match exactly (case included). Ranges may use an en dash
    or a hyphen; the rouble sign is optional and spaces around parts are
    ignored. Anything else gives NULL.
    """
    pattern = (r"^" + re.escape(prefix) + r"\s*:\s*(?:от\s+(?=[0-9]+\s*(?:₽\s*)?$))?([0-9]+)\s*"
               r"(?:[–-]\s*([0-9]+)\s*)?(?:₽\s*)?$")
    t = col_of(text)
    matched = t.rlike(pattern)
    low = F.regexp_extract(t, pattern, 1).try_cast("double")
    high_text = F.regexp_extract(t, pattern, 2)
    high = F.when(high_text != "", high_text.try_cast("double"))
    return F.when(matched, F.when(high.isNull(), low).otherwise((low + high) / 2.0))
