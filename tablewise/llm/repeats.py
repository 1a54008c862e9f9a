"""Remove passages that an earlier document already has, in whole words or in bytes.

Comparing every document with every other would take squared time, so equal
passages are brought together first. Of each window of fixed length the
smallest hash of the short runs in it is the window's anchor; equal windows
have equal anchors wherever they stand. The steps, all grouped by keys that
spread evenly:

1. blocks of documents tell which anchors they have;
2. anchors that several blocks have, or one has twice, mark the candidates;
3. blocks send each candidate passage to the shard of its anchor, a passage
   that repeats within the block only once;
4. shards index their passages and look up, for every window, who has it first;
5. blocks cut what the shards report.

Unrepeated text is never sent to a shard, and a passage that many documents
share reaches its shard at most once for each block. A common phrase can be the
anchor of ever more different passages. The more it has, the longer the text
around it that windows must share to meet, so no shard grows with the corpus.
The index decides what is equal; anchors only choose what it sees. See
``suffixes`` for the two indexes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.suffixes import equal_by_expansion, equal_by_search, numbered
from tablewise.llm.tokens import Texts, scramble

BLOCK = 2_000_000  # bytes of text in a block, more only where one document has more
SHARD = 24_000_000  # bytes of text for which there is a shard
LAST = 2 ** 63 - 1  # order of rows without an id


@dataclass
class Kind:
    """What is compared: ``window`` units, found by runs of ``run`` of them."""

    window: int
    run: int
    words: bool  # units are words, else bytes
    within: bool  # whether a repeat within one document counts
    index: Callable[[np.ndarray, int], np.ndarray]
    nearest: int  # neighbouring windows that stay together even at the most common anchors
    meet: int = 5000  # different passages of one anchor that meet whatever is around it
    indexed: int = 500_000  # symbols that a shard indexes at once

    @property
    def span(self) -> int:
        """Runs in a window."""
        return self.window - self.run + 1


WORDS = Kind(20, 5, True, True, equal_by_search, nearest=1)
BYTES = Kind(50, 16, False, False, equal_by_expansion, nearest=4)


class _Units:
    """Units of some texts: where they start and end in the data, and each text's first."""

    def __init__(self, texts: Texts, kind: Kind):
        self.kind, self.texts = kind, texts
        if kind.words:
            self.starts, self.ends = self.texts.words()
            self.hashes = self.texts.hashes(self.starts, self.ends)
            self.first = np.searchsorted(self.starts, self.texts.first)
            self.stop = self.first[1:]
        else:
            self.starts = np.arange(len(self.texts.data))
            self.ends = self.starts + 1
            self.first, self.stop = self.texts.first, self.texts.first[1:] - 1

    def _runs(self) -> np.ndarray:
        """A hash of the run of units that starts at each unit."""
        if not self.kind.words:
            return self.texts.runs(self.kind.run)
        n = len(self.starts) - self.kind.run + 1
        total = np.zeros(n, np.uint64)
        for k in range(self.kind.run):
            total = scramble(total + self.hashes[k:k + n])
        return total

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of windows with one anchor: first unit, end, anchor, whether it repeats here."""
        window, span = self.kind.window, self.kind.span
        n = len(self.starts) - window + 1
        if n <= 0:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, bool))
        runs = self.runs = self._runs()
        least = _sliding(np.minimum, runs, span)
        whole = np.ones(n, bool)
        for stop, first in zip(self.stop, self.first):
            whole[max(first, stop - window + 1):stop + (not self.kind.words)] = False
        new = whole.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
        last = whole.copy()
        last[:-1] &= new[1:] | ~whole[1:]
        begin, end = np.flatnonzero(new), np.flatnonzero(last) + 1
        # A text that repeats itself can keep one anchor for long; it is cut into stretches.
        parts = (end - begin + span - 1) // span
        begin = np.repeat(begin - span * (np.cumsum(parts) - parts), parts) + span * np.arange(parts.sum())
        end = np.minimum(np.repeat(end, parts), begin + span)
        anchors = least[begin]
        # An anchor repeats if its hash stands in two places that some window chose.
        least[~whole] = 0
        chosen = runs[_sliding(np.maximum, np.pad(least, span - 1), span) == runs]
        chosen.sort()
        twice = chosen[1:][chosen[1:] == chosen[:-1]]
        return begin, end - 1 + window, anchors, _among(anchors, twice)

    def owners(self, start: np.ndarray) -> np.ndarray:
        """The text that each unit lies in."""
        return np.searchsorted(self.first, start, side="right") - 1

    def contents(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of stretches as they are written."""
        return self.texts.hashes(self.starts[start], self.ends[end - 1])

    def divided(self, start: np.ndarray, end: np.ndarray, anchor: np.ndarray,
                width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut stretches of windows so that those of a part have their anchor at ``width`` neighbouring places.

        All windows of a part share ``window - width + 1`` units, whose hash
        is their new anchor. Equal windows still have equal ones.
        """
        window = self.kind.window
        count = end - start - window + 1
        at, own = _stretches(start, count), np.repeat(np.arange(len(start)), count)
        wanted, place = anchor[own], np.zeros(len(at), np.int64)
        for k in reversed(range(self.kind.span)):
            place[self.runs[at + k] == wanted] = k
        section = place // width[own]
        new = np.append(True, (own[1:] != own[:-1]) | (place[1:] != place[:-1] - 1) | (section[1:] != section[:-1]))
        head = np.flatnonzero(new)
        width = width[own[head]]
        low, size = at[head] + place[head] - section[head] * width, window - width + 1
        if self.kind.words:
            shared = np.zeros(len(head), np.uint64)
            for k in range(window):
                more = k < size
                shared[more] = scramble(shared[more] + self.hashes[low[more] + k])
        else:
            shared = self.texts.hashes(low, low + size)
        return at[head], at[np.append(head[1:], len(at)) - 1] + window, shared


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """Least or greatest of each ``span`` neighbouring values."""
    reach = 1
    while reach * 2 <= span:
        values, reach = pick(values[:-reach], values[reach:]), reach * 2
    return pick(values[:len(values) - (span - reach)], values[span - reach:])


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _read(block: pa.Table) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """A block's order by id then text, its texts in that order, and their ids."""
    texts = [(x.as_py() or "").encode() for x in block.column("__text")]
    ids = block.column("__order").to_numpy()
    order = np.array(sorted(range(len(texts)), key=lambda i: (ids[i], texts[i])), np.int64)
    return order, [texts[i] for i in order], ids[order]


def _group(keys: np.ndarray) -> list[np.ndarray]:
    """Places of each distinct key, in order of the keys."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []


def remove_repeats(docs: DataFrame, kind: Kind, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Cut from every whole text what windows of an earlier document, or place, cover.

    With ``WORDS`` a word goes if a run of 20 words over it also starts
    earlier: in a document with a smaller id, or before in the same one. With
    ``BYTES`` a byte goes if a string of 50 bytes over it also starts in a
    document with a smaller id. Runs are compared as they stand in the input.

    Returns ``doc_id``, ``n_units`` and ``n_removed`` (words or bytes),
    ``n_spans`` (runs of removed ones) and ``kept``, the bytes that are left;
    words are joined by single spaces. NULL counts as an empty text. ``doc_id``
    must be an integer; rows without one come last. Every row of ``docs``
    gives one row; other columns are not read.
    """
    source = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text"),
                         F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("__order"))
    size = source.select(F.sum(F.octet_length("__text"))).first()[0] or 0
    blocks, shards = math.ceil(size / BLOCK) or 1, max(24, math.ceil(size / SHARD))
    place = F.pmod(F.xxhash64("__order", F.when(F.col("__order") == LAST, F.col("__text"))), F.lit(blocks))
    source = source.withColumn("block", place)

    def tell(block: pa.Table) -> pa.Table:
        units = _Units(Texts(_read(block)[1]), kind)
        start, end, anchors, _ = units.passages()
        # Once for each different passage, so that the shard can count them.
        anchors = np.sort(anchors[np.unique(units.contents(start, end), return_index=True)[1]])
        parts = _group(anchors % np.uint64(shards))
        return pa.table({"shard": pa.array([int(anchors[p[0]] % np.uint64(shards)) for p in parts], pa.int64()),
                         "block": pa.array([block.column("block")[0].as_py()] * len(parts), pa.int64()),
                         "anchors": pa.array([anchors[p].tobytes() for p in parts], pa.binary())})

    def compare(shard: pa.Table) -> pa.Table:
        told = [np.frombuffer(x.as_py(), np.uint64) for x in shard.column("anchors")]
        every = np.sort(np.concatenate(told))
        head = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        places = np.diff(np.append(head, len(every)))
        common, places = every[head[places > 1]], places[places > 1]
        told = [t[np.append(True, t[1:] != t[:-1])] for t in told]
        found = [t[_among(t, common)] for t in told]
        widths = np.clip(kind.span * kind.meet // places, kind.nearest, kind.span).astype(np.uint8)
        return pa.table({"block": shard.column("block"), "anchors": pa.array([f.tobytes() for f in found], pa.binary()),
                         "widths": pa.array([widths[np.searchsorted(common, f)].tobytes() for f in found], pa.binary())})

    def send(key, block: pa.Table, common: pa.Table) -> pa.Table:
        order, texts, ids = _read(block)
        units = _Units(Texts(texts), kind)
        start, end, anchor, twice = units.passages()
        shared = np.frombuffer(b"".join(common.column("anchors").to_pylist()), np.uint64)
        widths = np.frombuffer(b"".join(common.column("widths").to_pylist()), np.uint8).astype(np.int64)
        take = twice | _among(anchor, np.sort(shared))
        start, end, anchor = start[take], end[take], anchor[take]

        def stand_before(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Which passages an earlier place of the block has: all their windows come again, without an index."""
            content, doc = units.contents(start, end), units.owners(start)
            by = np.argsort(content, kind="stable")
            head = np.append(True, content[by][1:] != content[by][:-1]) if len(by) else np.zeros(0, bool)
            first = np.empty(len(by), np.int64)
            first[by] = by[head][np.cumsum(head) - 1]
            return (first < np.arange(len(by))) & (kind.within | (ids[doc] > ids[doc[first]]))

        again = stand_before(start, end)
        gone = [(start[again], end[again])]
        start, end, anchor = start[~again], end[~again], anchor[~again]
        often = np.argsort(shared[widths < kind.span])
        often, widths = shared[widths < kind.span][often], widths[widths < kind.span][often]
        split = _among(anchor, often)
        if split.any():
            parts = units.divided(start[split], end[split], anchor[split], widths[np.searchsorted(often, anchor[split])])
            again = stand_before(*parts[:2])
            gone.append((parts[0][again], parts[1][again]))
            start, end, anchor = (np.concatenate([x[~split], y[~again]]) for x, y in zip((start, end, anchor), parts))
        low, high = (np.concatenate(x) for x in zip(*gone))
        doc = units.owners(low)
        rows = [_row(-1 - key[0].as_py(), key[0].as_py(), doc, low - units.first[doc], high - low, ids[:0], anchor[:0], b"")]
        doc, low, high = units.owners(start), units.starts[start], units.ends[end - 1]
        data = units.texts.data.tobytes()
        for p in _group(anchor % np.uint64(shards)):
            cut = b"".join([data[a:b] + b"\n" for a, b in zip(low[p].tolist(), high[p].tolist())])
            rows.append(_row(int(anchor[p[0]] % np.uint64(shards)), key[0].as_py(), doc[p], (start - units.first[doc])[p],
                             (high - low)[p], ids[doc[p]], anchor[p] // np.uint64(shards), cut))
        return pa.Table.from_pylist(rows, PASSAGES)

    def look_up(shard: pa.Table) -> pa.Table:
        if shard.column("shard")[0].as_py() < 0:
            return shard.select(SPANS.names)
        rows = shard.to_pylist()
        doc, begin, size = (np.concatenate(x) for x in zip(*map(_unpacked, rows)))
        ids = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in rows])
        part = np.concatenate([np.frombuffer(r["parts"], np.uint8) for r in rows])
        data = b"".join([pa.decompress(r["data"], r["bytes"], codec="zstd", asbytes=True) for r in rows])
        block = np.repeat(np.arange(len(rows)), [len(r["ids"]) // 8 for r in rows])
        where, start, length = _find_repeats(data, size, ids, begin, part, kind)
        return pa.Table.from_pylist([
            {"block": rows[block[where[p[0]]]]["block"], **_packed(doc[where[p]], start[p], length[p])}
            for p in _group(block[where])], SPANS)

    def cut(key, block: pa.Table, spans: pa.Table) -> pa.Table:
        order, texts, _ = _read(block)
        units = _Units(Texts(texts), kind) if not kind.words else None
        words = [t.split() for t in texts] if kind.words else None
        count = np.array([len(w) for w in words] if kind.words else units.stop - units.first[:-1], np.int64)
        first = np.concatenate([[0], np.cumsum(count + 1)])
        change = np.zeros(first[-1] + 1, np.int64)
        for r in spans.to_pylist():
            doc, start, size = _unpacked(r)
            np.add.at(change, first[doc] + start, 1)
            np.add.at(change, first[doc] + start + size, -1)
        gone = np.cumsum(change) > 0
        edges = gone & ~np.concatenate([[False], gone[:-1]])
        out = []
        for i, text in enumerate(texts):
            own = gone[first[i]:first[i] + count[i]]
            removed = int(own.sum())
            if kind.words:
                kept = b" ".join(words[i] if not removed else [words[i][k] for k in np.flatnonzero(~own)])
            else:
                kept = text if not removed else np.frombuffer(text, np.uint8)[~own].tobytes()
            out.append((int(count[i]), removed, int(edges[first[i]:first[i] + count[i]].sum()), kept))
        columns = list(zip(*out))
        return pa.table([block.column("__id").take(pa.array(order)), *[pa.array(c, pa.int64()) for c in columns[:3]],
                         pa.array(columns[3], pa.binary())], names=[doc_id, "n_units", "n_removed", "n_spans", "kept"])

    by_block = source.groupBy("block")
    told = by_block.applyInArrow(tell, "shard long, block long, anchors binary")
    common = told.groupBy("shard").applyInArrow(compare, "block long, anchors binary, widths binary")
    sent = by_block.cogroup(common.groupBy("block")).applyInArrow(
        send, "shard long, block long, docs binary, starts binary, sizes binary, ids binary, parts binary, bytes long, data binary")
    spans = sent.groupBy("shard").applyInArrow(look_up, "block long, docs binary, starts binary, sizes binary")
    id_type = source.schema["__id"].dataType.simpleString()
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        cut, f"`{doc_id}` {id_type}, n_units long, n_removed long, n_spans long, kept binary")


SPANS = pa.schema([("block", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary())])
PASSAGES = pa.schema([pa.field("shard", pa.int64()), *SPANS, pa.field("ids", pa.binary()), pa.field("parts", pa.binary()),
                      pa.field("bytes", pa.int64()), pa.field("data", pa.binary())])


def _packed(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, bytes]:
    """Columns of stretches: which document of the block, first unit or byte, length."""
    return {name: x.astype(np.int32).tobytes() for name, x in (("docs", docs), ("starts", starts), ("sizes", sizes))}


def _unpacked(row: dict) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(row[name], np.int32).astype(np.int64) for name in ("docs", "starts", "sizes"))


def _row(shard: int, block: int, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray,
         anchors: np.ndarray, data: bytes) -> dict:
    """Passages of a block for a shard. ``parts`` splits them by anchor where they are too many for one index."""
    return {"shard": shard, "block": block, **_packed(docs, starts, sizes), "ids": ids.tobytes(), "parts": (anchors % np.uint64(256)).astype(np.uint8).tobytes(),
            "bytes": len(data), "data": pa.compress(data, codec="zstd", asbytes=True)}


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the stretches, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _find_repeats(data: bytes, sizes: np.ndarray, ids: np.ndarray, begin: np.ndarray, part: np.ndarray,
                  kind: Kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of units to remove from passages: which passage, start in its document, length."""
    content, symbols, counts = _symbols(data, sizes, kind)
    first_symbol = np.cumsum(counts + 1) - counts - 1
    # Of equal passages the earliest stands for all; the others come again as a whole.
    order = np.lexsort((begin, ids, content))
    head = np.append(True, content[order][1:] != content[order][:-1]) if len(order) else np.zeros(0, bool)
    first = order[head][np.cumsum(head) - 1]
    later = (ids[order] > ids[first]) | (kind.within & ~head)
    again, rest = order[later], order[~later]
    found = [(again, begin[again], counts[again])]
    # Equal windows have equal anchors, so parts can be indexed one by one.
    rest = rest[np.argsort(part[rest], kind="stable")]
    held = np.concatenate([[0], np.cumsum(counts[rest] + 1)])
    cuts, last = [0], 0
    for border in [*(np.flatnonzero(np.diff(part[rest])) + 1).tolist(), len(rest)]:
        if last > cuts[-1] and held[border] - held[cuts[-1]] > kind.indexed:
            cuts.append(last)
        last = border
    cuts.append(len(rest))
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            own = np.sort(rest[a:b])
            where, start, length = _spans(symbols[_stretches(first_symbol[own], counts[own] + 1)], counts[own], ids[own], begin[own], kind)
            found.append((own[where], start, length))
    return tuple(np.concatenate(x) for x in zip(*found))


def _symbols(data: bytes, sizes: np.ndarray, kind: Kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each passage, the units of all with a 0 after each passage, and how many each has."""
    ends = np.cumsum(sizes + 1)
    content, symbols, counts = [], [], []
    at = 0
    while at < len(sizes):
        low = ends[at] - sizes[at] - 1
        upto = max(at + 1, int(np.searchsorted(ends, low + BLOCK)))
        units = _Units(Texts.laid(data[low:ends[upto - 1]], sizes[at:upto]), kind)
        content.append(units.texts.hashes(units.texts.first[:-1], units.texts.first[1:] - 1))
        counts.append(units.stop - units.first[:-1])
        values = units.hashes | np.uint64(1) if kind.words else units.texts.data.astype(np.uint16) + np.uint16(1)
        flat = np.zeros(int(counts[-1].sum()) + len(counts[-1]), values.dtype)
        place = _stretches(np.cumsum(counts[-1] + 1) - counts[-1] - 1, counts[-1])
        flat[place] = values if kind.words else values[_stretches(units.first[:-1], counts[-1])]
        symbols.append(flat)
        at = upto
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (content, symbols, counts))


def _spans(symbols: np.ndarray, counts: np.ndarray, ids: np.ndarray, begin: np.ndarray, kind: Kind) -> tuple[np.ndarray, ...]:
    """Index passages and give the spans of those windows that an earlier place has."""
    equal = kind.index(numbered(symbols)[0], kind.window)
    at = np.flatnonzero(equal >= 0)
    at = at[np.bincount(equal[at])[equal[at]] > 1]  # most windows have no equal
    passage = np.repeat(np.arange(len(counts)), counts + 1)[at]
    start = at - (np.cumsum(counts + 1) - counts - 1)[passage] + begin[passage]
    order = np.lexsort((start, ids[passage], equal[at]))
    group = equal[at][order]
    head = np.append(True, group[1:] != group[:-1])[:len(group)]
    first = order[head][np.cumsum(head) - 1]
    later = ids[passage[order]] > ids[passage[first]]
    if kind.within:
        later |= ~head
    gone = np.sort(order[later])
    passage, start = passage[gone], start[gone]
    new = np.append(True, (passage[1:] != passage[:-1]) | (start[1:] != start[:-1] + 1)) if len(gone) else np.zeros(0, bool)
    heads = np.flatnonzero(new)
    return passage[heads], start[heads], np.diff(np.append(heads, len(gone))) + kind.window - 1
