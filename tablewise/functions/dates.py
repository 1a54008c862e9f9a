"""Dates and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.functions.text import col_of, strip

# Month names in Russian, January first, as the listing reports print them.
MONTHS_RU = ["Январь", "Февраль", "Март", "Апрель", "Май", "Июнь", "Июль", "Август",
             "Сентябрь", "Октябрь", "Ноябрь", "Декабрь"]


# First and last whole days of a timestamp that counts nanoseconds from 1970 in 64 bits.
NANOSECOND_DAYS = dt.date(1677, 9, 22), dt.date(2262, 4, 11)


def coerce_timestamp(c: str | Column, days: tuple[dt.date, dt.date] = NANOSECOND_DAYS) -> Column:
    """``YYYY-MM-DD`` text to a zone-less midnight timestamp.

    Unparseable text and impossible dates (``2013-02-30``) give NULL, and so do
    days outside ``days``, both included.
    """
    s = strip(c)
    day = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    return F.when(day.between(*map(F.lit, days)), day.cast("timestamp_ntz"))


def add_days_half_up(day: str | Column, days: str | Column) -> Column:
    """date + days, with days rounded half up to whole days; NULL days give NULL."""
    return F.date_add(col_of(day), F.round(col_of(days), 0).cast("int"))


def month_name(month: str | Column, names: list[str] = MONTHS_RU) -> Column:
    """Month number 1..12 to its name; other numbers give NULL."""
    m = col_of(month).cast("int")
    return F.when(m.between(1, len(names)), F.element_at(F.array(*[F.lit(n) for n in names]), m))


def midpoint_timestamp(start: str | Column, end: str | Column) -> Column:
    """Halfway between two midnights; may fall at noon. NULL if either is NULL."""
    s, e = col_of(start), col_of(end)
    return F.timestamp_add("HOUR", F.datediff(e, s) * 12, s)
