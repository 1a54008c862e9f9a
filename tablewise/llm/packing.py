"""Pack tokenised documents into as few sequences of fixed length as possible.

How many pieces there are of each length is all that matters, and that
histogram has at most as many entries as a sequence has tokens. On it a linear
program over configurations (sets of lengths that fill one sequence) is solved
approximately: every length has a weight, a knapsack over the weights finds
each length's best company, and the weights of lengths that get used too often
fall by a factor. Whole numbers of the configurations are taken and the rest is
solved again. Rounding ends where it uses fewest sequences when the pieces left
go where they fit best; so there are never more than by best fit alone. The
pieces then find their places from their rank among pieces of their length.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.joins import materialize

LENGTH = 2048
PIECES_PER_SLICE = 200_000  # of one length that a task ranks, about
END_OF_TEXT = 0
ADDED = "<|endoftext|>"  # these vocabularies have it as one token after all ranks
# How byte-level BPE vocabularies of this family cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache
def _encoder(lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={ADDED: len(ranks)})


def tokenize_pieces(docs: DataFrame, ranks_path: str, text: str = "text", doc_id: str = "doc_id",
                    length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Token ids of every whole text and ``END_OF_TEXT``, cut where they exceed ``length``.

    ``ranks_path`` is a local file of byte-level BPE ranks, read once here.
    ``ADDED`` within a text is one id.
    Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), and with ``with_ids`` the ``ids``. Only
    a document's first piece is shorter than ``length``. NULL counts as an
    empty text, which is one piece of one id.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(_encoder(shared.value).encode, allowed_special="all")
        for batch in batches:
            rows, pieces = [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.array([*encode(value.as_py() or ""), END_OF_TEXT], "<u4")
                ends = range(len(ids) % length or length, len(ids) + 1, length)
                for k, end in enumerate(ends):
                    start = max(0, end - length) if k else 0
                    own = ids[start:end]
                    rows.append(i)
                    pieces.append((k, start, end - start, zlib.crc32(own.tobytes()), own if with_ids else None))
            columns = list(zip(*pieces)) or [()] * 5
            out = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                   *[pa.array(c, pa.int64()) for c in columns[1:4]]]
            names = [doc_id, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                out, names = [*out, pa.array(columns[4], pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(out, names)

    source = docs.select(doc_id, text)
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{doc_id}` {kind}, piece int, start long, length long, ids_crc32 long"
                             + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``length``.

    In every sequence the pieces stand from offset 0 on without gaps. All rows
    get a place, repeated rows one each. An empty table gives an empty result.
    """
    # One row for each length: of fixed size.
    counts = np.zeros(length + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(configurations(counts)))

    # Rank among all pieces of a length, however many: counts by slice first, then ranks within slices.
    keys = [c for c in pieces.columns if not pieces.schema[c].dataType.typeName() == "array"]
    slices = max(256, int(counts.max()) // PIECES_PER_SLICE)
    sliced = pieces.withColumn("__slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = sliced.groupBy("length", "__slice").count().withColumn(
        "__before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy("length", "__slice").orderBy(*keys))
    ranked = sliced.withColumn("__within", within - 1).join(begins, ["length", "__slice"])
    ranked = ranked.select(*pieces.columns, (F.col("__before") + F.col("__within")).alias("sequence_id"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, each, first, offsets = places.value
        for batch in batches:
            size = batch.column("length").to_numpy()
            rank = batch.column("sequence_id").to_numpy()
            at = np.searchsorted(keys, size * _SPAN + rank, side="right") - 1
            rank = size * _SPAN + rank - keys[at]
            sequence = first[at] + rank // each[at]
            offset = offsets[at] + rank % each[at] * size
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(place, T.StructType([*ranked.schema.fields, T.StructField("offset", T.LongType())]))


_SPAN = 1 << 50  # more than there are pieces of a length


def _places(plan: list[tuple[dict[int, int], int]]) -> tuple[np.ndarray, ...]:
    """For each configuration and length: the first rank, how many in a sequence, first sequence, offset."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for size, n in lengths.items():
            rows.append((size * _SPAN + used[size], n, sequence, offset))
            used[size] += n * times
            offset += n * size
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def configurations(counts: np.ndarray, rounds: int = 4) -> list[tuple[dict[int, int], int]]:
    """Ways to fill sequences, each with how often to use it, that use up ``counts`` exactly.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    sequence length.
    """
    left, plan = counts.astype(np.int64), []
    capacity = len(counts) - 1
    plan.append(({capacity: 1}, int(left[capacity])))
    left[capacity] = 0
    rare = np.zeros_like(left)
    fewest, upto, rest = np.inf, 0, []
    while True:
        fitted = _best_fit(left + rare)
        total = sum(n for _, n in plan) + sum(n for _, n in fitted)
        if total <= fewest:
            fewest, upto, rest = total, len(plan), fitted
        if not left.any():
            return [(c, n) for c, n in plan[:upto] if n] + rest
        sizes = np.flatnonzero(left)
        weights = sizes / capacity
        for _ in range(rounds):
            owners, items = _companies(sizes, weights, capacity)
            used = np.bincount(items, left[sizes][owners], minlength=capacity + 1)[sizes]
            ratio = used / left[sizes]
            weights = weights * np.exp(-0.02 * np.log(ratio / np.exp(np.log(ratio).mean())))
        # Take each as often as the most wanted of its lengths allows.
        share = np.ones(len(sizes))
        np.minimum.at(share, owners, (left[sizes] / used)[np.searchsorted(sizes, items)])
        times = np.floor(share * left[sizes]).astype(np.int64)
        if times.sum() < len(sizes):
            # Lengths that too many others want hold everything up: these few pieces come last.
            scarce = sizes[left[sizes] <= 2 * left[sizes].min()]
            rare[scarce], left[scarce] = left[scarce], 0
            continue
        order = np.argsort(owners, kind="stable")
        for i, group in enumerate(np.split(items[order], np.cumsum(np.bincount(owners, minlength=len(sizes)))[:-1])):
            if times[i]:
                lengths = dict(Counter(group.tolist()))
                plan.append((lengths, int(times[i])))
                for size, n in lengths.items():
                    left[size] -= n * times[i]


def _companies(sizes: np.ndarray, weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length the heaviest configuration that holds it, as (index of the length, item) pairs."""
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    upto = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        fits = upto[room]
        values = best[room - sizes[:fits]] + weights[:fits]
        i = int(values.argmax())
        best[room], pick[room] = values[i], sizes[i]
    owners, items = [np.arange(len(sizes))], [sizes]
    who, room = owners[0], capacity - sizes
    while len(who):
        item = pick[room]
        who, room, item = who[item > 0], room[item > 0], item[item > 0]
        owners.append(who)
        items.append(item)
        room = room - item
    return np.concatenate(owners), np.concatenate(items)


def _best_fit(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Longest first, each piece into the fullest sequence with room for it; equal sequences at once."""
    capacity = len(counts) - 1
    open_bins: dict[int, list[tuple[dict[int, int], int]]] = {}

    def put(held: dict[int, int], room: int, times: int, left: int) -> tuple[int, int]:
        """Fill up to ``times`` sequences that hold the same; returns those used and the pieces left."""
        each, used = room // size, 0
        for n, many in ((each, min(times, left // each)), (left % each, 1)):
            if n and many and used < times:
                open_bins.setdefault(room - n * size, []).append(({**held, size: n}, many))
                used, left = used + many, left - n * many
        return used, left

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        for room in sorted(r for r in open_bins if r >= size):
            groups = open_bins.pop(room)
            while groups and left:
                held, times = groups.pop()
                used, left = put(held, room, times, left)
                if used < times:
                    groups.append((held, times - used))
            if groups:
                open_bins.setdefault(room, []).extend(groups)
            if not left:
                break
        if left:
            put({}, capacity, left, left)
    return [group for groups in open_bins.values() for group in groups]


def build_sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.flatten("parts.ids").alias("ids"))


def pack_documents(docs: DataFrame, ranks_path: str, text: str = "text", doc_id: str = "doc_id",
                   length: int = LENGTH) -> DataFrame:
    """Place of every piece of every document: tokenised, then packed. See the two steps."""
    return pack(materialize(tokenize_pieces(docs, ranks_path, text, doc_id, length)), length)
