"""Near-duplicates by SimHash: fingerprints within a few bits, found by meeting in the middle.

Two fingerprints that differ in at most 2 * h bits have a common variant that
differs from each in at most h. Every distinct fingerprint therefore stands
for all variants within h flips, and fingerprints with a common variant are
linked. To keep the shuffle small, a fingerprint is sent once for each way of
flipping its leading bits, with the flips that it has left, and the task that
receives a slot of leading bits makes the variants of the trailing bits there.

All fingerprints around one variant are within 2 * h bits of each other, so a
chain through them links them all, and no group is expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.components import components, stars
from tablewise.operators.joins import lookup_join, materialize

SEED = 42
BATCH_HASHES = 500_000  # that a task holds before it counts their bits
MOST_VARIANTS = 4_000_000  # that a task holds at once


def fingerprint_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle: int = 4) -> DataFrame:
    """SimHash of every whole text: ``doc_id`` and ``fingerprint``, a signed 64-bit number.

    A-Z are lower-cased, shingles are runs of ``shingle`` words joined by
    single spaces, each as often as it occurs, hashed by XXH64. A bit is set
    where over half the hashes have it. A text with fewer words is one
    shingle; NULL and texts without words have fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, hashes, held = [], [], 0
            for value in batch.column(1):
                hashes.append(_shingle_hashes((value.as_py() or "").encode().lower().split(), shingle))
                held += len(hashes[-1])
                if held > BATCH_HASHES:
                    prints.append(_majority(hashes))
                    hashes, held = [], 0
            prints.append(_majority(hashes))
            bits = np.concatenate(prints).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], [doc_id, "fingerprint"])

    source = docs.select(F.col(doc_id), F.col(text))
    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{doc_id}` {id_type}, fingerprint long")


def _shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """XXH64 of every shingle, in order."""
    if len(words) <= shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else [], np.uint64)
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())], np.uint64)


def _majority(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits that over half of them have.

    Counts are kept in the eight bytes of a word: shifted by k and masked, a
    hash adds 0 or 1 to each byte, for up to 255 hashes at a time.
    """
    out = np.zeros(len(hashes), np.uint64)
    sizes = np.array([len(h) for h in hashes])
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    every = np.concatenate(hashes)
    ends = np.cumsum(sizes[full])
    cuts = [np.arange(e - n, e, 255) for e, n in zip(ends, sizes[full])]
    first = np.concatenate([[0], np.cumsum([len(c) for c in cuts])[:-1]]).astype(np.int64)
    cuts = np.concatenate(cuts)
    lanes = np.uint64(0x0101010101010101)
    bits = np.zeros(len(full), np.uint64)
    for k in range(8):
        part = np.add.reduceat((every >> np.uint64(k)) & lanes, cuts)
        counts = np.add.reduceat(part.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        over = (2 * counts > sizes[full][:, None]).astype(np.uint64)
        bits |= (over << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(k))).sum(axis=1, dtype=np.uint64)
    out[full] = bits
    return out


def link_near(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` differing bits.

    ``prints`` has distinct values in ``fingerprint``. Not every near pair is
    a link, but any two near fingerprints are connected, and every link is a
    near pair or leads through near pairs. ``max_bits`` must be even.
    """
    if max_bits % 2 or not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be even, from 0 to 8")
    half = max_bits // 2
    # One slot of leading bits for some dozens of fingerprints, so slots grow in number, not in size.
    lead = min(32, max(4, math.ceil(math.log2(max(prints.count(), 1))) - 6))
    flips = F.array(*[F.struct(F.lit(m).cast("long").alias("m"), F.lit(half - m.bit_count()).alias("left"))
                      for m in _masks(lead, half).tolist()])
    sent = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.shiftrightunsigned("fingerprint", 64 - lead).bitwiseXOR(F.col("flip.m")).alias("slot"),
        "fingerprint", F.col("flip.left").alias("left"))

    def meet(table: pa.Table) -> pa.Table:
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        left = table.column("left").to_numpy()
        a, b = _meet(prints, left, 64 - lead)
        near = np.bitwise_count(a ^ b) <= max_bits
        a, b = stars(a[near], b[near])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sent.groupBy("slot").applyInArrow(meet, "a long, b long").distinct()


@lru_cache
def _masks(bits: int, most: int) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``most`` set."""
    return np.array([sum(1 << i for i in on) for n in range(most + 1) for on in combinations(range(bits), n)], np.uint64)


def _meet(prints: np.ndarray, left: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours among fingerprints that share a variant in their ``low`` trailing bits.

    Sorting holds a variant and its owner in one number. Where that has no
    room, or there are too many variants at once, the next bit splits the
    work: each fingerprint goes to its own side, and to the other for a flip.
    """
    n = len(prints)
    if n < 2:
        return prints[:0], prints[:0]
    made = sum(int((left == k).sum()) * len(_masks(low, int(k))) for k in np.unique(left))
    room = 64 - low
    if low and (n > 1 << room or made > MOST_VARIANTS):
        side = (prints >> np.uint64(low - 1)) & np.uint64(1)
        parts = []
        for s in (0, 1):
            budget = left - (side != s)
            parts.append(_meet(prints[budget >= 0], budget[budget >= 0], low - 1))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    tail = prints & np.uint64((1 << low) - 1)
    keys = []
    for k in np.unique(left):
        who = np.flatnonzero(left == k).astype(np.uint64)
        variants = tail[left == k][:, None] ^ _masks(low, int(k))[None, :]
        keys.append(((variants << np.uint64(room)) | who[:, None]).ravel() if low < 64 else variants.ravel())
    keys = np.sort(np.concatenate(keys))
    same = (keys[1:] >> np.uint64(room)) == (keys[:-1] >> np.uint64(room))
    owner = keys & np.uint64((1 << room) - 1)
    pairs = np.unique(owner[:-1][same] * np.uint64(n) + owner[1:][same])
    return prints[pairs // np.uint64(n)], prints[pairs % np.uint64(n)]


def _grouped(docs: DataFrame, text: str, doc_id: str, shingle: int, max_bits: int) -> tuple[DataFrame, ...]:
    """Stored tables: fingerprints of all rows, the group of each distinct one, and each group's smallest id."""
    prints = materialize(fingerprint_documents(docs, text, doc_id, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("least")))
    groups = components(link_near(distinct.select("fingerprint"), max_bits))
    labelled = materialize(distinct.join(groups, F.col("fingerprint") == F.col("key"), "left").select(
        "fingerprint", "least", F.coalesce("label", "fingerprint").alias("label")))
    return prints, labelled, materialize(labelled.groupBy("label").agg(F.min("least").alias("component_id")))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    in the document's group (NULL if all its ids are NULL). Every row of
    ``docs`` gives one row, repeated rows too; other columns are not read.
    Copies share one fingerprint, which is compared once. An empty table gives
    an empty result.
    """
    prints, labelled, least = _grouped(docs, text, doc_id, shingle, max_bits)
    # One group may hold a large share of the fingerprints, and one fingerprint of the documents.
    known = materialize(lookup_join(labelled.select("fingerprint", "label"), least, "label").select("fingerprint", "component_id"))
    return lookup_join(prints, known, "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_one(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays.

    Of rows that repeat an id one stays, the same in every run. Rows without an
    id are all kept. NULL and empty texts are copies of each other.
    """
    least = _grouped(docs.where(F.col(doc_id).isNotNull()), text, doc_id, shingle, max_bits)[2]
    row = F.xxhash64(*docs.columns)
    first = docs.groupBy(doc_id).agg(F.min(row).alias("__row"))
    stay = materialize(least.select(F.col("component_id").alias(doc_id)).join(first, doc_id))
    named = docs.withColumn("__row", row).join(stay, [doc_id, "__row"], "left_semi").dropDuplicates([doc_id]).drop("__row")
    return named.select(*docs.columns).unionByName(docs.where(F.col(doc_id).isNull()))
