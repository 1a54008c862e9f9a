"""Near-duplicate vectors by cosine, found through learnt binary codes.

Iterative quantisation turns the vectors' principal axes until their signs are
balanced bits that near vectors share. The codes are cut into short keys, one
for each of several tables, and vectors with an equal key in any table are
compared by their original values. As many tables are used as it takes to find
a pair right at the threshold with the wanted probability; nearer pairs are
found more often still.

Links are counted, never listed. Equal vectors are compared once. A pair that
meets in several tables counts in the first. Where very many vectors share a
key, those within half the threshold's angle of one of them form a ball: all
of them are linked to each other without comparing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.components import components, stars
from tablewise.operators.joins import lookup_join, materialize

BUCKET = 512  # vectors that should share a key if codes were spread evenly
SLICE = 4096  # vectors of one key that a task compares with as many others
BLOCK = 1024  # rows and columns of similarities that are worked on at once


@dataclass
class Codes:
    """Learnt axes: a vector has a bit for each of ``axes``, set where it lies beyond ``mean``.

    Every ``bits`` bits in turn are the key of one of ``tables`` tables.
    """
    mean: np.ndarray
    axes: np.ndarray
    bits: int
    tables: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        on = (vectors - self.mean) @ self.axes > 0
        on = on[:, :self.bits * self.tables].reshape(len(vectors), self.tables, self.bits)
        return on @ (1 << np.arange(self.bits, dtype=np.int64))


def train_codes(sample: np.ndarray, bits: int, least: float, recall: float, rounds: int = 40) -> Codes:
    """Learn rotations of unit vectors ``sample`` until pairs with cosine ``least`` share a key often enough.

    ``recall`` is the wanted share, measured on pairs made from the sample by a
    turn in a random direction.
    """
    bits = min(bits, sample.shape[1])
    if bits == 0:
        return Codes(sample.mean(axis=0), np.zeros((sample.shape[1], 0)), 0, 1)
    rng = np.random.default_rng(0)
    mean, dims = sample.mean(axis=0), sample.shape[1]
    centred = sample - mean
    principal = np.linalg.eigh(centred.T @ centred)[1]
    turned = rng.standard_normal(sample.shape)
    turned -= (turned * sample).sum(axis=1, keepdims=True) * sample
    turned = least * sample + math.sqrt(1 - least ** 2) * _unit(turned)
    axes, apart = [], np.ones(len(sample), bool)
    tables = 0
    while True:
        flat = centred @ principal
        turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        for _ in range(rounds):  # the bits nearest to the turned vectors, then the turn nearest to these bits
            u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        axes.append((principal @ turn)[:, :dims // bits * bits])
        new = Codes(mean, axes[-1], bits, dims // bits)
        equal = new.keys(sample) == new.keys(turned)
        for i in range(dims // bits):
            apart &= ~equal[:, i]
            tables += 1
            if apart.mean() <= 1 - recall:
                return Codes(mean, np.hstack(axes), bits, tables)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    return _unit(rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300))


def near_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", least: float = 0.9,
                 recall: float = 0.99, sample: int = 20_000, slice_rows: int = SLICE) -> DataFrame:
    """How many near-duplicates every vector has, and the group that they connect.

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of at least
    ``least``), ``component_id`` (smallest id that links lead to) and ``kept``
    (whether that is the row's own id). A pair right at ``least`` is found with
    probability ``recall``; no pair below it is ever linked.

    The codes are learnt from ``sample`` distinct vectors; all are indexed and
    compared. Vectors that are NULL, empty, zero or hold a NULL or a number
    that is not finite link with nothing, and so do those whose length is not
    the most frequent one. Rows that repeat an id are vectors of their own; a
    row without an id counts as a link but names no group.
    """
    v, own = F.col("v"), F.col("id")
    rows = materialize(vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("v")))
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    length = rows.where(sound).groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    sound = sound & (F.size("v") == (length["d"] if length else 0))
    good = rows.where(sound)
    lone = rows.where(~sound).select(own.alias(vec_id), F.lit(0).cast("long").alias("n_links"), own.alias("component_id"), F.lit(True).alias("kept"))
    if length is None:
        return lone

    distinct = materialize(good.groupBy("v").agg(F.min("id").alias("least_id"), F.count(F.lit(1)).alias("weight"))
                           .withColumn("node", F.monotonically_increasing_id()))
    n = distinct.count()
    drawn = _matrix(distinct.select("v").orderBy(F.xxhash64("v"), "v").limit(sample).toArrow().column("v"))
    codes = train_codes(drawn, max(0, round(math.log2(n / BUCKET))), least, recall)
    coded = _in_balls(_coded(distinct.select("node", "weight", "v"), codes), n, least, slice_rows)

    links = materialize(_compared(coded, least, slice_rows))
    balls = coded.where("ball >= 0").groupBy("ball").agg(F.min("node").alias("first"), F.sum("weight").alias("held"))
    inside = materialize(lookup_join(coded.where("ball >= 0").select("node", "weight", "ball"), balls, "ball").select(
        "node", F.col("first").alias("to"), (F.col("held") - F.col("weight")).alias("n")))
    links = links.unionByName(inside)
    groups = components(links.select(F.col("node").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    known = materialize(distinct.join(counts, "node", "left").join(groups.withColumnRenamed("key", "node"), "node", "left").select(
        "v", "least_id", (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("label", "node").alias("label")))
    firsts = materialize(known.groupBy("label").agg(F.min("least_id").alias("component_id")))
    known = materialize(lookup_join(known, firsts, "label").select("v", "n_links", "component_id"))
    return lookup_join(good, known, "v").select(
        own.alias(vec_id), "n_links", "component_id", own.eqNullSafe(F.col("component_id")).alias("kept")).unionByName(lone)


def _coded(distinct: DataFrame, codes: Codes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = codes.keys(_matrix(batch.column("v")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    kind = distinct.schema["v"].dataType.simpleString()
    return materialize(distinct.mapInArrow(run, f"node long, weight long, v {kind}, keys array<long>"))


def _in_balls(coded: DataFrame, n: int, least: float, slice_rows: int) -> DataFrame:
    """Add ``ball``, the number of a ball that holds the vector, or -1.

    Keys of more than a thousandth of all vectors are fewer than a thousand
    for each table; one vector of each is the middle of a ball.
    """
    met = coded.select("v", F.posexplode("keys").alias("t", "k"))
    common = met.groupBy("t", "k").agg(F.count(F.lit(1)).alias("held")).where(
        (F.col("held") > slice_rows) & (F.col("held") * 1000 > n)).select("t", "k")
    middles = met.join(F.broadcast(materialize(common)), ["t", "k"]).groupBy("t", "k").agg(F.min_by("v", F.xxhash64("v")).alias("v"))
    middles = middles.select("v").distinct().orderBy("v").toArrow().column("v")
    if not len(middles):
        return coded.withColumn("ball", F.lit(-1))
    middles, near = _matrix(middles), math.sqrt((1 + least) / 2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                inside = _matrix(batch.column("v")) @ middles.T >= near
                ball = np.where(inside.any(axis=1), inside.argmax(axis=1), -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball, pa.int32())], [*batch.schema.names, "ball"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.schema)
    return materialize(coded.mapInArrow(run, f"{kinds}, ball int"))


def _compared(coded: DataFrame, least: float, slice_rows: int) -> DataFrame:
    """Linked vectors outside common balls: ``node``, a node ``to`` that links lead to, and ``n`` linked rows.

    The vectors of a key are dealt over slices, and every two slices meet in
    one group, but for those of the same ball.
    """
    met = coded.select("node", "weight", "v", "keys", "ball", F.posexplode("keys").alias("t", "k"))
    parts = met.groupBy("t", "k", "ball").agg(F.ceil(F.count(F.lit(1)) / slice_rows).alias("own"))
    key = Window.partitionBy("t", "k")
    parts = parts.select("*", F.sum("own").over(key).alias("all"),
                         (F.sum("own").over(key.orderBy("ball").rowsBetween(Window.unboundedPreceding, 0)) - F.col("own")).alias("first"))
    place = F.col("first") + F.pmod(F.xxhash64("node"), F.col("own"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("all") - 1), lambda x: (
        F.col("ball") < 0) | (x < F.col("first")) | (x >= F.col("first") + F.col("own")))
    dealt = met.join(parts, ["t", "k", "ball"]).select("t", "k", "node", "weight", "v", "keys", "ball", place.alias("at"), F.explode(others).alias("other"))
    groups = dealt.withColumns({"x": F.least("at", "other"), "y": F.greatest("at", "other")}).drop("other")

    def compare(table: pa.Table) -> pa.Table:
        node, weight, ball, at = (table.column(c).to_numpy() for c in ("node", "weight", "ball", "at"))
        vectors, t = _matrix(table.column("v")), table.column("t")[0].as_py()
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(node), -1)[:, :t]
        alone = table.column("x")[0] == table.column("y")[0]
        found, a_all, b_all = np.zeros(len(node), np.int64), [], []
        for i in range(0, len(node), BLOCK):
            for j in range(i, len(node), BLOCK):
                a, b = np.nonzero(vectors[i:i + BLOCK] @ vectors[j:j + BLOCK].T >= least)
                a, b = a + i, b + j
                first = (a < b) & ((at[a] != at[b]) | alone) & ((ball[a] != ball[b]) | (ball[a] < 0))
                a, b = a[first], b[first]
                new = ~(keys[a] == keys[b]).any(axis=1)
                a, b = a[new], b[new]
                found += np.bincount(a, weight[b], len(node)).astype(np.int64) + np.bincount(b, weight[a], len(node)).astype(np.int64)
                a, b = stars(a, b)
                a_all.append(a)
                b_all.append(b)
        a, b = stars(np.concatenate(a_all), np.concatenate(b_all))
        to = np.arange(len(node))
        to[a] = b
        some = found > 0
        return pa.table({"node": node[some], "to": node[to[some]], "n": found[some]})

    return groups.groupBy("t", "k", "x", "y").applyInArrow(compare, "node long, to long, n long")
