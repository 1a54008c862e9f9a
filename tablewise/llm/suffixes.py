"""Indexes over the passages of one shard, as numpy arrays.

Passages are sequences of symbols, laid end to end with a separator after
each. ``Suffixes`` sorts their suffixes; the two functions below tell which
stretches of a given length are equal, one by searching a compressed FM-index,
one by expanding intervals of the Burrows-Wheeler transform.
"""

from __future__ import annotations

import numpy as np


def numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Replace values by their rank among the distinct ones; also how many there are."""
    if values.dtype.itemsize <= 2:  # few can be distinct: no need to sort
        seen = np.bincount(values) > 0
        return (np.cumsum(seen) - 1)[values], int(seen.sum())
    order = np.argsort(values)
    ordered = values[order]
    rank = np.zeros(len(values), np.int64)
    rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return rank, int(rank[order[-1]]) + 1 if len(values) else 0


def _sorted_by(keys: np.ndarray, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``keys``, where each one's group of equals begins in it, and which stand alone.

    Keys marked ``apart`` equal no other; they keep the order of their place.
    """
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()) >> (63 - bits) == 0:  # with its place behind it a key sorts much faster
        both = np.sort((keys << bits) | np.arange(len(keys)))
        order, ordered = both & ((1 << bits) - 1), both >> bits
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    if apart is not None:
        new |= apart[order]
    begin = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return order, begin, new & np.append(new[1:], True)


class Suffixes:
    """Sorted suffixes of passages.

    ``symbols`` are numbers from 1 on, with 0 as separator after each passage;
    separators sort before all symbols and differ from each other. ``order``
    has the suffixes' starts, ``place`` is its inverse, ``before`` the symbol
    before each sorted suffix (the Burrows-Wheeler transform). ``close`` is a
    rank by the first ``depth`` symbols, ``depth`` being less than ``window``.
    """

    def __init__(self, symbols: np.ndarray, window: int):
        # First by as many symbols as fit into one number, with the place; what follows a separator is left out.
        bits = max(1, int(symbols.max()).bit_length())
        step = max(1, min((63 - len(symbols).bit_length()) // bits, window - 1, 8))
        key, ended = symbols.astype(np.int64), symbols == 0
        for k in range(1, step):
            key <<= bits
            key[:-k] |= np.where(ended[:-k], 0, symbols[k:])
            ended[:-k] |= symbols[k:] == 0
        order, begin, alone = _sorted_by(key, ended)
        rank = np.empty(len(key), np.int64)
        rank[order] = begin
        self.close, self.depth = rank, step
        # Then twice as many each time, only where suffixes are still equal.
        todo = order[~alone]
        while len(todo):
            if 2 * step < window:
                self.close = rank
            elif self.close is rank:
                rank = rank.copy()
            old = rank[todo]
            order, begin, alone = _sorted_by(old * len(rank) + rank[todo + step])
            todo, old = todo[order], old[order]
            first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), np.arange(len(old)), 0))
            rank[todo] = old + begin - first
            todo = todo[~alone]
            step *= 2
            if step < window:
                self.depth = step
        self.symbols, self.place = symbols, rank
        self.order = np.empty(len(rank), np.int64)
        self.order[rank] = np.arange(len(rank))
        self.before = symbols[self.order - 1]

    def alike(self, length: int) -> np.ndarray:
        """For each sorted suffix, whether it shares its first ``length`` symbols with the one before.

        ``length`` must lie between ``depth`` and twice that.
        """
        first = self.close[self.order]
        last = self.close[np.minimum(self.order + length - self.depth, len(self.order) - 1)]
        return np.concatenate([[False], (first[1:] == first[:-1]) & (last[1:] == last[:-1])])


class WaveletMatrix:
    """Counts of any symbol in any prefix of a sequence, in a bit for each symbol and level."""

    def __init__(self, sequence: np.ndarray):
        self.levels = max(1, int(sequence.max()).bit_length())
        self.bits, self.counts, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            on = ((sequence >> level) & 1).astype(bool)
            packed = np.packbits(np.pad(on, (0, 64 - len(on) % 64)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32))
            self.zeros.append(len(on) - int(on.sum()))
            sequence = np.concatenate([sequence[~on], sequence[on]])

    def walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where prefixes of length ``at`` end among the symbols sorted by level; differences are counts."""
        for level, packed, counts, zeros in zip(reversed(range(self.levels)), self.bits, self.counts, self.zeros):
            word = at >> 6
            below = packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[word] + np.bitwise_count(below)
            at = np.where((symbols >> level) & 1, zeros + ones, at - ones)
        return at


def equal_by_search(symbols: np.ndarray, window: int) -> np.ndarray:
    """A number for every place where ``window`` symbols start, equal for equal stretches; -1 elsewhere.

    The passages are streamed against the FM-index of the shard, all at once,
    from their last symbol to their first. Each step searches backward for one
    more symbol; matches are cut at ``window`` by widening the interval to the
    suffixes that share one symbol less. An interval of full length is a hit.
    """
    index = Suffixes(symbols, window)
    matrix = WaveletMatrix(index.before)
    distinct = int(symbols.max()) + 1
    first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=distinct))])[:-1]
    every = np.arange(distinct)
    shift = first - matrix.walk(every, np.zeros(distinct, np.int64))
    starts = np.flatnonzero(~index.alike(window - 1))
    group = np.cumsum(~index.alike(window - 1)) - 1
    stops = np.append(starts[1:], len(symbols))

    found = np.full(len(symbols), -1)
    at = np.flatnonzero(symbols == 0) - 1
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(symbols))
    for length in range(1, len(symbols) + 1):
        going = (at >= 0) & (symbols[at] > 0)
        at, low, high = at[going], low[going], high[going]
        if not len(at):
            break
        if length > window:
            wide = group[low]
            low, high = starts[wide], stops[wide]
        now = symbols[at]
        low, high = matrix.walk(now, low) + shift[now], matrix.walk(now, high) + shift[now]
        if length >= window:
            found[at] = low
        at = at - 1
    return found


def equal_by_expansion(symbols: np.ndarray, window: int) -> np.ndarray:
    """Like ``equal_by_search``, from common prefixes found in order of their length.

    Two neighbouring suffixes part after n + 1 symbols if they begin alike and
    what follows parts after n. So the intervals of suffixes that share n
    symbols, extended backward by one symbol, give those that share n + 1. The
    expansion is breadth first and stops at ``window``; neighbours that have
    parted take no further part.
    """
    index = Suffixes(symbols, window)
    n, distinct = len(symbols), int(symbols.max()) + 1
    before = index.before.astype(np.min_scalar_type(distinct))
    by_symbol = np.argsort(before, kind="stable")  # each symbol's occurrences in order
    places = before[by_symbol].astype(np.int64) * n + by_symbol
    # The ranks by the first symbols already tell which intervals those share.
    parted = ~index.alike(index.depth)
    fresh = np.flatnonzero(parted)
    # Sorted by their first symbol, suffixes lie as their symbols do in ``by_symbol``.
    open_ = np.flatnonzero(~parted)
    left, right = by_symbol[open_ - 1], by_symbol[open_]
    for _ in range(window - index.depth):
        if len(fresh) * distinct > n // 8:  # many borders: look at all neighbours
            border = np.cumsum(parted, dtype=np.int32)
            apart = border[left] != border[right]
            fresh = open_[apart]
            open_, left, right = open_[~apart], left[~apart], right[~apart]
        else:  # few: extend each by every symbol
            next_ = np.searchsorted(places, (np.arange(1, distinct)[:, None] * n + fresh).ravel())
            next_ = next_[next_ < n]
            fresh = np.unique(next_[~parted[next_]])
        parted[fresh] = True
    group = (np.cumsum(parted) - 1)[index.place]
    stops = np.flatnonzero(symbols == 0)
    to_end = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(symbols))
    return np.where(to_end >= window, group, -1)
