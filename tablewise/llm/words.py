"""The library's notion of a word, as a pattern and as column expressions.

A word is a maximal run of characters other than ASCII white space (space,
tab, line feed, vertical tab, form feed, carriage return). Python's
``bytes.split()`` cuts at exactly the same six characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; NULL gives an empty array."""
    parts = F.split(F.coalesce(text, F.lit("")), GAP)
    return F.filter(parts, lambda w: w != "")


def count_words(text: Column) -> Column:
    """How many words ``text`` has; NULL has none.

    Cutting at the gaps leaves one piece per word, and an empty piece where
    the text begins or ends with a gap.
    """
    t = F.coalesce(text, F.lit(""))
    pieces = F.split(t, GAP)
    edge = (F.element_at(pieces, 1) == "").cast("long") + (F.element_at(pieces, -1) == "").cast("long")
    n = F.size(pieces).cast("long") - edge
    return F.greatest(n, F.lit(0).cast("long"))
