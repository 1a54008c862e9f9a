"""Words and their hashes for many texts at once, as numpy arrays.

Texts are UTF-8 bytes laid end to end, each followed by a line feed, so words
never run across texts. A word's hash comes from running sums over all bytes,
without a loop over words: a 64-bit value for each byte, times a power of an
odd number for its place, summed; differences of the sums give any stretch.
Long stretches of few letters can be made to agree in such sums, so stretches of
``LONG`` bytes or more, which are few, are hashed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

CHUNK = 2_000_000  # bytes of text that are worked on at once; a longer text is taken alone

LONG = 512

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2 ** 63, 256, np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _places(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2 ** 64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Texts:
    """Some texts: ``data`` (bytes), ``first`` (where each starts; one more at the end)."""

    def __init__(self, texts: list[bytes]):
        self._lay(b"\n".join(texts) + b"\n", np.fromiter(map(len, texts), np.int64, len(texts)))

    @classmethod
    def laid(cls, data: bytes, sizes: np.ndarray) -> Texts:
        """Texts of ``sizes`` that already lie end to end, each followed by a line feed."""
        new = cls.__new__(cls)
        new._lay(data, sizes)
        return new

    def _lay(self, data: bytes, sizes: np.ndarray) -> None:
        self.data = np.frombuffer(data, np.uint8)
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int64)
        up, self._down = _places(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * up[:-1], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches [start, end); equal bytes have equal hashes."""
        size = ends - starts
        found = scramble((self._sums[ends] - self._sums[starts]) * self._down[starts] + size.view(np.uint64))
        for i in np.flatnonzero(size >= LONG) if size.max(initial=0) >= LONG else ():
            found[i] = xxhash.xxh3_64_intdigest(self.data[starts[i]:ends[i]])
        return found

    def runs(self, size: int) -> np.ndarray:
        """The same hashes for every stretch of ``size`` bytes, fewer than ``LONG``."""
        sums = self._sums[size:] - self._sums[:-size]
        return scramble(sums * self._down[:len(sums)] + np.uint64(size))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end."""
        inside = np.concatenate([[False], ~SPACE[self.data]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """For places in ascending order, the text that each lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(np.searchsorted(starts, self.first)))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds ``first``; an empty stretch has 0."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def chunks(column: pa.Array, most: int = CHUNK) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a string column into runs of texts (NULL: empty) of about ``most`` bytes, with each run's first row."""
    begin, held, size = 0, [], 0
    for i, value in enumerate(column):
        held.append((value.as_py() or "").encode())
        size += len(held[-1])
        if size >= most:
            yield begin, held
            begin, held, size = i + 1, [], 0
    if held:
        yield begin, held
