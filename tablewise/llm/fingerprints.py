"""One-permutation MinHash fingerprints of documents, in Spark expressions only.

Every run of ``SHINGLE`` words is hashed once. The hash's high bits choose one
of ``BINS`` bins, and each bin keeps its smallest hash. An empty bin borrows
from a filled one that it finds by its own fixed sequence of random bins, so
two texts with alike filled bins borrow alike (optimal densification). Where
``TRIES`` bins in a row are empty, which short texts of a few shingles often
meet, it borrows from the filled bin whose number hashes lowest with its own;
that choice is as alike for alike texts. Of each
bin the low ``BITS`` bits are stored. The share of equal bins estimates the
Jaccard likeness of two shingle sets, once the bins that agree by chance are
taken off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.words import split_words

SHINGLE = 5
BITS = 8
BINS = 256  # 2 ** BITS, so the bin number is the hash's highest byte
TRIES = 16


def add_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, an array of ``BINS`` bytes, computed from the whole of ``text``.

    A text of fewer words than a shingle counts as one shingle. NULL and texts
    without words share one sketch of their own. Equal texts, and texts that
    differ in white space only, have equal sketches.
    """
    # Each step is a column of its own: a lambda would compute an inlined array again for every element.
    kept = df.columns
    df = df.withColumn("__words", F.transform(split_words(F.col(text)), lambda w: F.xxhash64(w)))
    n = F.size("__words")
    df = df.withColumn("__hashes", F.when(n >= SHINGLE, F.transform(
        F.sequence(F.lit(0), n - SHINGLE),
        lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(SHINGLE)])))
        .when(n > 0, F.array(F.xxhash64("__words"))).otherwise(F.array().cast("array<bigint>")))
    df = df.select(*kept, F.sort_array("__hashes").alias("__sorted"))
    # Sorted hashes lie bin by bin, smallest first: keep each bin's first.
    df = df.select(*kept, F.filter("__sorted", lambda h, i: (i == 0) | (
        _bin(h) != _bin(F.get("__sorted", i - 1)))).alias("__lowest"))
    gap = F.transform("__lowest", lambda h, i: F.concat(
        _blanks(_bin(h) - F.when(i == 0, -1).otherwise(_bin(F.get("__lowest", i - 1))) - 1), F.array(h)))
    end = BINS - 1 - F.coalesce(_bin(F.get("__lowest", F.size("__lowest") - 1)), F.lit(-1))
    df = df.select(*kept, "__lowest", F.concat(F.flatten(gap), _blanks(end)).alias("__bins"))
    return df.select(*kept, F.transform("__bins", lambda h, i: (F.coalesce(
        h, *[F.get("__bins", _draw(i, F.lit(t))) for t in range(TRIES)], _nearest(i), F.lit(0).cast("long")
    ).bitwiseAND(F.lit(2 ** BITS - 1)) - 2 ** (BITS - 1)).cast("tinyint")).alias(name))


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h.bitwiseXOR(F.lit(-2 ** 63)), 64 - BITS).cast("int")


def _blanks(n: Column) -> Column:
    return F.array_repeat(F.lit(None).cast("bigint"), n)


def _draw(i: Column, t: Column) -> Column:
    """The bin that bin ``i`` asks at its try ``t``."""
    return F.pmod(F.xxhash64(i, t), F.lit(BINS)).cast("int")


def _nearest(i: Column) -> Column:
    """For nearly empty sketches, where tries may all fail: a filled bin by lowest pair hash."""
    return F.array_min(F.transform("__lowest", lambda h: F.struct(F.xxhash64(i, _bin(h)), h.alias("h"))))["h"]


def fingerprint(sketch: str) -> Column:
    """A sketch as a string of two hexadecimal digits a bin."""
    def eight(j: Column) -> Column:
        lanes = [F.shiftleft(F.get(sketch, j * 8 + k).cast("long") + 2 ** (BITS - 1), 56 - 8 * k) for k in range(8)]
        word = lanes[0]
        for lane in lanes[1:]:
            word = word.bitwiseOR(lane)
        return F.lpad(F.lower(F.hex(word)), 16, "0")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), eight), "")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the texts behind two sketches."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 2.0 ** -BITS
    return F.greatest((equal - chance) / (1 - chance), F.lit(0.0))
