"""Connected components of links between keys, by random contraction.

Every key joins the neighbour (or itself) that comes first in a hashed order,
links are carried over to the joined keys, and links within one key vanish. A
constant share of the keys goes with every round, whatever the graph's shape,
so long chains and large stars end after a logarithmic number of rounds. Only
grouped minima and joins are used; no component ever meets in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.joins import materialize


def components(links: DataFrame) -> DataFrame:
    """Map every key of ``links`` (columns ``a``, ``b``) to one key of its component.

    Returns ``key``, ``label``. Keys without links do not occur. An empty
    table gives an empty result.
    """
    found = None
    links = materialize(links.where("a <> b").distinct())
    while found is None or not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min_by("b", F.xxhash64("b"))
        own = F.xxhash64("a") < F.min(F.xxhash64("b"))
        joined = materialize(ends.groupBy("a").agg(F.when(own, F.col("a")).otherwise(first).alias("to")))
        if found is None:
            found = joined.select(F.col("a").alias("key"), F.col("to").alias("label"))
        else:
            found = found.join(joined, F.col("label") == F.col("a"), "left").select(
                "key", F.coalesce("to", "label").alias("label"))
        found = materialize(found)
        left = joined.select("a", F.col("to").alias("x"))
        right = joined.select(F.col("a").alias("b"), F.col("to").alias("y"))
        links = materialize(links.join(left, "a").join(right, "b").where("x <> y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return found


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few that connect the same: each value with the least it reaches."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(values))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]
