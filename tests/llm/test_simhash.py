"""SimHash: fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import random

import xxhash

from tablewise.llm.components import components
from tablewise.llm.simhash import keep_one, link_near, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, label string"


def _fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def _groups(values, near):
    """Component of each value: plain search over all pairs."""
    label = {}
    for v in sorted(set(values)):
        if v in label:
            continue
        todo, label[v] = [v], v
        while todo:
            x = todo.pop()
            for y in set(values):
                if y not in label and near(x, y):
                    label[y] = v
                    todo.append(y)
    return label


def _docs(rng):
    texts = [None, "", "one", "One", "É é", "a b c", "A  b\nc", "x " * 300, "w" * 100_000]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 60, 400]))]
        texts += [" ".join(words)] * 3
        for _ in range(6):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    return [(i * 7 % 1000, t, "clash", None) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    rows = _docs(random.Random(2))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = {i: _fingerprint(t) for i, t, *_ in rows}
    label = _groups(list(prints.values()), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    least = {}
    for i, p in prints.items():
        least[label[p]] = min(i, least.get(label[p], i))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (p, least[label[p]]) for i, p in prints.items()}
    kept = keep_one(spark.createDataFrame([*rows, rows[3]], SCHEMA)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(least.values())


def test_dense_clusters_of_fingerprints(spark):
    rng = random.Random(4)
    values = []
    for _ in range(20):
        centre = rng.getrandbits(64)
        for _ in range(60):
            v = centre
            for _ in range(rng.randrange(9)):
                v ^= 1 << rng.randrange(64)
            values.append(v - (1 << 64) if v >> 63 else v)
    values = sorted(set(values))
    groups = {r.key: r.label for r in components(link_near(
        spark.createDataFrame([(v,) for v in values], "fingerprint long"))).collect()}
    want = _groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    by_label = {}
    for v in values:
        by_label.setdefault(groups.get(v, v), set()).add(want[v])
    assert all(len(x) == 1 for x in by_label.values()) and len(by_label) == len(set(want.values()))


def test_long_chain_and_empty(spark):
    chain = spark.range(2000).selectExpr("id a", "id + 1 b")
    assert {r.label for r in components(chain).select("label").distinct().collect()}.__len__() == 1
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
