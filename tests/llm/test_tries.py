"""The prefix trie against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

from tablewise.llm.tries import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, weight int"


def _expected(rows, ids):
    convs = {i: [] for i in ids if i is not None}
    for c, t, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    paths = {c: tuple((r, x) for *_, r, x in sorted(ts)) for c, ts in convs.items()}
    members = {}
    for c, p in paths.items():
        for d in range(len(p) + 1):
            members.setdefault(p[:d], []).append(c)
    out = set()
    for p, cs in members.items():
        under = [q for q in members if q[:len(p)] == p]
        kids = [q for q in under if len(q) == len(p) + 1]
        leaves = [q for q in under if not any(len(r) == len(q) + 1 and r[:-1] == q for r in members)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in under if q)
        ends = ",".join(map(str, sorted(c for c in cs if paths[c] == p)))
        out.add((min(cs), len(p), min(members[p[:-1]]) if p else None, len(cs), len(kids), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _check(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    extra = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = [tuple(r) for r in conversation_trie(turns, extra).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, ids)


def test_random_conversations(spark):
    # Made-up turns from a tiny vocabulary, so that many conversations share prefixes or are equal.
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "user", None]), rng.choice(["ß", "ab", ""]), "x", 1)
            for c in rng.sample(range(-3000, 3000), 150) for t in range(rng.randrange(7))]
    _check(spark, rows, [*range(40, 60), None])


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, None), (1, 0, "user", "long " * 50_000, None, None), (1, 0, "user", "a", None, None),
            (1, 0, "user", "a", None, None), (2, 0, "", "", None, None), (None, 0, "user", "lost", None, None)]
    rows += [(3, t, "user", str(t % 3), None, None) for t in range(700)] + [(4, t, "user", str(t % 3), None, None) for t in range(650)]
    rows += [(c, 0, "user", "hot", None, None) for c in range(5000, 8000)]
    got = {(r.conv_id, r.depth): r for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[5000, 1].n_convs == 3000 and got[5000, 1].saved_bytes == 2999 * 3
    assert got[5000, 1].ends_sha256 == hashlib.sha256(",".join(map(str, range(5000, 8000))).encode()).hexdigest()
    assert got[3, 650].n_convs == 2 and got[3, 700].parent_conv_id == 3 and got[3, 0 + 1].n_leaves == 1
    _check(spark, [r for r in rows if r[0] is None or r[0] < 3])


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
