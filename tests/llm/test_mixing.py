"""Mixing: exact apportionment, targets by simple iteration, and what the mix takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewise.llm.mixing import apportion, capped_targets, cyclic_weights, mix, plan_mix

SCHEMA = "doc_id long, text string, source string, size string"


def _docs(spark, n=300, seed=1):
    rng = random.Random(seed)
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(rng.choice([0, 1, 40, 300]))),
             "big" if i % 3 == 0 else rng.choice(["a", "b", "c", None]), "clash") for i in range(n)]
    rows += [(n, None, "a", None), (n + 1, " \t\n", "empty", None), rows[1], rows[1], (n + 2, " x  y ", "tiny", None)]
    return spark.createDataFrame(rows, SCHEMA), rows


def _targets(sizes, weights, most):
    """Share by weight; fix those above their cap and share the rest again."""
    total, fixed = float(sum(sizes)), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        rest, w = total - sum(fixed.values()), sum(weights[i] for i in free)
        above = [i for i in free if rest * weights[i] / w > sizes[i] * most]
        if not above:
            return [fixed.get(i, rest * weights[i] / w if free else 0) for i in range(len(sizes))]
        fixed |= {i: sizes[i] * most for i in above}


@pytest.mark.parametrize("sizes", [[100, 5, 40, 1], [7, 7, 7], [1000, 1, 1, 1, 0]])
def test_targets(spark, sizes):
    weights = [1 + i % 3 for i in range(len(sizes))]
    df = spark.createDataFrame([(str(i), s, float(w)) for i, (s, w) in enumerate(zip(sizes, weights))],
                               "source string, size long, weight double")
    got = {int(r.source): r.target for r in capped_targets(df, 3).collect()}
    assert [got[i] for i in range(len(sizes))] == pytest.approx(_targets(sizes, weights, 3))


def test_apportion_gives_seats_by_highest_quotient(spark):
    rng = random.Random(3)
    for seats in (0, 1, 5, 100):
        votes = [rng.choice([0, 1, 3, 50, 50, 999]) for _ in range(9)] + [1]
        df = spark.createDataFrame([(i, float(v), seats) for i, v in enumerate(votes)], "k long, v double, seats long")
        got = {r.k: r.won for r in apportion(df, "v", "seats", [], ["k"], "won").collect()}
        want = dict.fromkeys(range(len(votes)), 0)
        for _ in range(seats):
            want[max(want, key=lambda k: (votes[k] / (2 * want[k] + 1), -k))] += 1
        assert got == want


def test_plan(spark):
    docs, rows = _docs(spark)
    weights = cyclic_weights(docs)
    options = {"block_words": 16, "shard_words": 2000}
    plan = plan_mix(docs, weights, **options)
    assert plan.columns[:4] == docs.columns
    got = plan.collect()
    assert len(got) == len(rows)
    assert all(r.mix_size == len((r.text or "").split()) and 0 <= r.mix_taken <= 3 * r.mix_size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.mix_size for r in own) == own[0].mix_source_size
        assert abs(sum(r.mix_taken for r in own) - own[0].mix_target) <= 4 * 16, source
    again = plan_mix(docs.repartition(5, "text"), weights, **options)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_mixed_texts_hold_the_taken_words(spark):
    docs, _ = _docs(spark)
    weights = cyclic_weights(docs)
    plan = plan_mix(docs, weights, block_words=16, shard_words=2000).groupBy("doc_id").agg(F.sum("mix_taken").alias("n"))
    want = {r.doc_id: r.n for r in plan.collect() if r.n}
    got, out = {}, mix(docs, weights, block_words=16, shard_words=2000)
    assert out.columns == docs.columns
    for r in out.collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
        assert set(r.text.split()) <= {f"w{r.doc_id}_{j}" for j in range(300)} | {"x", "y"}
    assert got == want


def test_empty(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert plan_mix(docs, cyclic_weights(docs)).count() == 0
    assert mix(docs, cyclic_weights(docs)).count() == 0
