"""Fingerprints: likeness estimates against exact Jaccard likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablewise.llm.fingerprints import BINS, add_sketch, fingerprint, likeness


def _shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)}


def test_likeness_is_near_jaccard(spark):
    rng = random.Random(5)
    pairs = []
    for n in (3, 20, 60, 400, 3000):
        for share in (0.0, 0.3, 0.7, 0.9, 1.0):
            a = [f"w{rng.randrange(10**6)}" for _ in range(n)]
            cut = int(n * share)
            pairs.append((" ".join(a), " ".join(a[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(n - cut)])))
    df = spark.createDataFrame(pairs, "a string, b string")
    df = add_sketch(add_sketch(df, "a", "sa"), "b", "sb")
    errors = []
    for r in df.select("a", "b", likeness("sa", "sb").alias("near")).collect():
        x, y = _shingles(r.a), _shingles(r.b)
        exact = len(x & y) / len(x | y)
        errors.append(abs(r.near - exact))
        assert errors[-1] < 0.25 and 0 <= r.near <= 1
    assert sum(errors) / len(errors) < 0.05


def test_likeness_of_short_texts(spark):
    """Texts of 1 to 20 shingles fill few bins, so most are borrowed: right on average, with more spread."""
    rng = random.Random(9)
    pairs = []
    for n in range(1, 21):
        for _ in range(60):
            a = [f"w{rng.randrange(10**6)}" for _ in range(n + 4)]
            cut = rng.randrange(n + 5)
            pairs.append((n, " ".join(a), " ".join(a[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(n + 4 - cut)])))
    df = spark.createDataFrame(pairs, "n int, a string, b string")
    rows = add_sketch(add_sketch(df, "a", "sa"), "b", "sb").select("n", "a", "b", likeness("sa", "sb").alias("near")).collect()
    errors = {}
    for r in rows:
        x, y = _shingles(r.a), _shingles(r.b)
        errors.setdefault((r.n - 1) // 5, []).append(r.near - len(x & y) / len(x | y))
    for found in errors.values():
        assert abs(sum(found) / len(found)) < 0.03 and sum(map(abs, found)) / len(found) < 0.12


def test_odd_texts(spark):
    rows = [(None,), ("",), (" \n",), ("one",), ("one",), (" one ",), ("a b c d",), ("é ß " * 30_000,)]
    df = add_sketch(spark.createDataFrame(rows, "text string"), "text", "s")
    got = [(r.f, r.n) for r in df.select(fingerprint("s").alias("f"), F.size("s").alias("n")).collect()]
    assert all(len(f) == 2 * BINS and n == BINS for f, n in got)
    f = [x[0] for x in got]
    assert f[0] == f[1] == f[2] and f[3] == f[4] == f[5] and len(set(f)) == 4
    assert add_sketch(df.limit(0), "text", "t").count() == 0
