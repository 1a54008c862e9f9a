"""The prefix trie of conversations, and what sharing its prefixes saves.

Conversations that begin with the same turns share a path from the root. Each
turn gets a digest of everything up to it, so equal digests are equal prefixes
and no text is compared or shuffled twice. Equal conversations are collapsed to
one weighted sequence first; sequences that another one continues are told from
leaves by an anti-join; then each sequence adds its weight to all its prefixes.

Bytes under a node are summed without walking the trie: every node belongs to
the smallest conversation id that runs through it, so the nodes of one sequence
are the end of its path, and a sequence knows how many bytes it brings to each
of its prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.joins import lookup_join, materialize

ROOT = bytes(32)  # stands for the empty prefix
ID_BLOCK = 1024  # width of the ranges in which lists of ids are put together
_PATH = ["conv_id", "depth", "node", "parent", "size", "upto", "last"]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one (the root) included.

    Returns ``conv_id`` (smallest id of a conversation that starts with the
    prefix), ``depth`` (its turns), ``parent_conv_id`` (NULL for the root),
    ``n_convs`` (conversations that start with it), ``n_children``,
    ``n_leaves`` (childless nodes under it, itself included), ``saved_bytes``
    (UTF-8 bytes of text under it that need not be stored or computed again)
    and ``ends_sha256`` (digest of the comma-joined ids that end there).

    Turns are taken in the order of ``turn``, NULL first, ties by role, then
    text; repeated rows all count. A NULL role or text is empty. Rows without a
    conversation id are left out. Ids are whole numbers. ``conversations`` may
    list further ids, which have no turns and end at the root. Without any
    conversation there is no row.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    paths = rows.repartition("conv_id").sortWithinPartitions(*rows.columns).mapInArrow(
        _follow, "conv_id long, depth long, node binary, parent binary, size long, upto long, last boolean")
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conv_id")).where("conv_id IS NOT NULL")
        silent = ids.distinct().join(rows.select("conv_id").distinct(), "conv_id", "left_anti")
        paths = paths.unionByName(silent.select(
            "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
            F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("upto"), F.lit(True).alias("last")))
    paths = materialize(paths)

    ends = paths.where("last")
    sequences = materialize(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.max("upto").alias("total")))
    kept = materialize(lookup_join(paths, sequences.drop("node"), "conv_id"))

    continued = kept.where("NOT last").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owners = kept.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"))
    owned = owners.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.sum("size").alias("own_bytes"))
    facts = materialize(sequences.select("conv_id").join(leaves, "conv_id", "left").join(owned, "conv_id", "left"))

    below = F.col("total") - F.col("upto") + F.col("size")  # bytes of the sequence from this turn on
    once = F.when(F.col("depth") >= F.col("own_from"), below).otherwise(F.coalesce("own_bytes", F.lit(0)))
    nodes = materialize(lookup_join(kept, facts, "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * below - once).alias("saved_bytes")))

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = lookup_join(nodes.where("depth > 0"), parents, "parent").unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return placed.join(children, "node", "left").join(_lists_digested(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation to one row per prefix; only the last row is held back."""
    held = None
    for batch in batches:
        out = []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if held is None or held[0] != conv:
                if held:
                    out.append((*held, True))
                held = (conv, 0, ROOT, None, 0, 0)
            out.append((*held, False))
            role, text = role.encode(), text.encode()
            node = hashlib.sha256(held[2] + len(role).to_bytes(8) + role + text).digest()
            held = (conv, held[1] + 1, node, held[2], len(text), held[5] + len(text))
        yield _rows(out)
    if held:
        yield _rows([(*held, True)])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _PATH)


def _lists_digested(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of every node.

    Ranges of ids are joined to text in parallel; the digest then runs over
    these pieces in order, so a node with any number of ids needs no memory.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    pieces = ends.groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate((pa.binary(), pa.string()))],
                                             ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "block").mapInArrow(digest, "node binary, ends_sha256 string")
