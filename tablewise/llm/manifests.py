"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves. Within a group they are ordered by id, and every run of
``FANOUT`` neighbours becomes one digest, level by level, until one is left;
the groups' digests form another such tree, whose top is the root. Changing,
adding or dropping any row changes the root.

A level is one aggregation: conditional aggregates spread the children of a
parent over columns, one for each slot. All columns joined give the parent's
digest, and all but its own column give a child's siblings. Proofs are handed
down from the root, so the rows themselves are shuffled only on the way up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.joins import materialize

FANOUT = 8
STEP = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (lowercase hex) of values: each its UTF-8 length, a colon and its text; NULL is ``-``."""
    def part(c: str | Column) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def merkle_manifest(rows: DataFrame, leaf: str = "leaf", row_id: str = "doc_id", group: str = "lang",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Where every row stands in the tree over all rows, with its proof.

    ``rows`` has the digest of each row in ``leaf``. Returns ``row_id``,
    ``group``, ``leaf``, the columns ``keep``, ``subroot`` (top of the row's
    group), ``root`` and ``proof``: for every level from the leaf to the root
    the joined digests ``left`` and ``right`` of it.

    Rows are ordered by id within their group and groups by value, NULL first;
    rows that share an id are ordered by digest, and each is a leaf. The only
    row of a group is the group's top itself, and the only group's top is the
    root. An empty table has no root and gives an empty result.
    """
    kept = F.struct(F.col(row_id).alias("id"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)])
    leaves = materialize(rows.select(F.col(group).alias("tree"), F.col(row_id).alias("id"), F.col(leaf).alias("node"), kept.alias("kept")))
    levels = _grow(_numbered(leaves))
    tops = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("id"), "node", F.struct(F.col("tree").alias("id")).alias("kept"))
    over = _grow(_numbered(materialize(tops)))
    top = over[-1].first()
    if top is None:
        return rows.select(row_id, group, leaf, *keep, F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(STEP).alias("proof"))
    none = F.array().cast(STEP)
    groups = _handed_down(over, over[-1].select("tree", "at", F.lit("").alias("subroot"), none.alias("proof")))
    start = groups.select(F.col("kept.id").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "proof")
    placed = _handed_down(levels, start)
    return placed.select(
        F.col("kept.id").alias(row_id), F.col("tree").alias(group), F.col("node").alias(leaf),
        *[F.col(f"kept.k{i}").alias(c) for i, c in enumerate(keep)], "subroot", F.lit(top["node"]).alias("root"), "proof")


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place of a leaf in its tree from 0, and ``n``, the tree's leaves.

    Leaves are sorted over ranges of (tree, id), so a large tree lies in many
    tasks; the few counts of each range and tree give the places where they begin.
    """
    order = ["tree", "id", "node"]
    row = F.monotonically_increasing_id()  # the range in the upper bits, the row's place in it in the lower 33
    ranged = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("row", row).withColumn("range", F.shiftright("row", 33)))
    parts = ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("tree").alias("t"), F.col("range").alias("r"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("held").over(tree).alias("n"))
    return ranged.join(parts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("range") == F.col("r"))).select(
        "tree", "node", "kept", (F.col("row") + F.col("shift")).alias("at"), "n")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves``, each stored; the last has one node for every tree.

    ``slots`` of a node are its children, each with its digest and what is kept
    of it. The only node of a tree is passed up as it is.
    """
    levels, below = [], leaves
    while True:
        slot = F.col("at") % FANOUT
        child = F.struct("node", "kept")
        wide = below.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at")).agg(
            F.max("n").alias("below"), *[F.max(F.when(slot == i, child)).alias(f"s{i}") for i in range(FANOUT)])
        slots = [F.col(f"s{i}") for i in range(FANOUT)]
        joined = F.sha2(F.concat_ws("", *[s["node"] for s in slots]), 256)
        levels.append(materialize(wide.select(
            "tree", "at", F.when(F.col("below") > 1, joined).otherwise(slots[0]["node"]).alias("node"),
            (F.col("below") > 1).alias("hashed"), F.ceil(F.col("below") / FANOUT).alias("n"), F.array(*slots).alias("slots"))))
        if (levels[-1].agg(F.max("n")).first()[0] or 1) == 1:
            return levels
        below = levels[-1].select("tree", "at", "node", "n", F.lit(None).cast("string").alias("kept"))


def _handed_down(levels: list[DataFrame], start: DataFrame) -> DataFrame:
    """Leaves with their proofs; ``start`` has the proof (and other columns) of every tree's top."""
    for level in reversed(levels):
        known = start.withColumnsRenamed({"tree": "t", "at": "a"})
        spread = level.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.col("at") == F.col("a"))).drop("t", "a", "node", "n")
        spread = spread.select("*", F.posexplode("slots").alias("slot", "child")).where("child IS NOT NULL")
        nodes = F.transform("slots", lambda s: s["node"])
        step = F.struct(F.array_join(F.slice(nodes, F.lit(1), F.col("slot")), "").alias("left"),
                        F.array_join(F.slice(nodes, F.col("slot") + 2, F.lit(FANOUT)), "").alias("right"))
        proof = F.when(F.col("hashed"), F.concat(F.array(step), "proof")).otherwise(F.col("proof"))
        start = spread.select("tree", (F.col("at") * FANOUT + F.col("slot")).alias("at"), F.col("child.node").alias("node"),
                              F.col("child.kept").alias("kept"), "subroot", proof.alias("proof"))
        if level is not levels[0]:
            start = start.drop("node", "kept")
    return start
