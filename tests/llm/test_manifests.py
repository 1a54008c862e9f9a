"""Merkle manifests against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest

from tablewise.llm.manifests import fold, merkle_manifest, row_digest

SCHEMA = "doc_id long, lang string, text string, leaf string, slots string, tree int"


def _h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top of ``nodes`` and the siblings of each, level by level."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        nodes, spans = [_h(nodes[i] for i in run) for run in runs], [[x for i in run for x in spans[i]] for run in runs]
    return nodes[0], proofs


def _leaf(doc_id, lang, text):
    return _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 1, "ß": 64, "z": 65, "": 8}, {"a": 600, "b": 3},
                                   {f"l{i}": 1 + i % 3 for i in range(30)}])
def test_matches_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    ids = iter(rng.sample(range(-10_000, 10_000), sum(sizes.values())))
    rows = [(next(ids), lang, rng.choice([None, "", "Ä b", "x" * 1000]), "clash", "clash", 1) for lang, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(["doc_id", "lang", "text"]))
    got = merkle_manifest(docs, keep=["tree"]).withColumn("folded", fold("leaf", "proof")).collect()
    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted(r[:3] for r in rows if r[1] == lang)
        trees[lang] = (mine, *_tree([_leaf(*r) for r in mine]))
    root, over = _tree([t[1] for t in trees.values()])
    want = {r[0]: (_leaf(*r), top, root, "".join(own + upper))
            for (mine, top, proofs), upper in zip(trees.values(), over) for r, own in zip(mine, proofs)}
    assert len(got) == len(want) and all(r.folded == root and r.tree == 1 for r in got)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.proof)) for r in got} == want


def test_repeated_rows_and_no_rows(spark):
    rows = [(None, None, "a", None, None, None)] * 2 + [(1, None, "b", None, None, None)] * 3
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(["doc_id", "text"]))
    got = merkle_manifest(docs).withColumn("folded", fold("leaf", "proof")).collect()
    assert len(got) == 5 and len({r.root for r in got} | {r.folded for r in got}) == 1
    assert merkle_manifest(docs.limit(0)).count() == 0
