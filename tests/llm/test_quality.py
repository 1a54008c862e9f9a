"""Quality rules: counts against plain loops; the classifier on labelled texts it has not seen."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm.quality import BUCKETS, UNIT, QualityModel, _counts, _features, rate_quality, train_quality
from tablewise.llm.tokens import Texts


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i:i + 3])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(hit), len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_counts(spark):
    rng = random.Random(8)
    texts = [None, "", "\n\n", "a", "a b", "a b a b a b", " é\n é\né\n\n \n", "x\ry z w " * 30, "a " * 200_000,
             "w" * 3_000_000]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "É", "#", "|", " ", "\n", "\t", "\v", "c d\n"]) for _ in range(rng.randrange(600))))
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r[0]: tuple(r[1:7]) for r in rate_quality(df, QualityModel()).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}
    assert rate_quality(df.limit(0), QualityModel()).count() == 0


def _features_of(text):
    """Features of one text, laid alone."""
    return [(f[a[0]:a[1]].tolist(), a[1] - a[0]) for f, a in _features(Texts([text.encode()]))]


def test_score_does_not_depend_on_neighbours():
    rng = np.random.default_rng(7)
    texts = ["", "a", "ab", "abc", "éß中", "x y  z", "\n"] + ["".join(rng.choice(list("aé中 \n"), n)) for n in rng.integers(0, 400, 60)]
    model = QualityModel(rng.integers(-2 ** 24, 2 ** 24, 2 * BUCKETS), 0.1, 1.3, 0.2)
    alone = [model.probability(Texts([t.encode()]))[0] for t in texts]
    for order in (range(len(texts)), rng.permutation(len(texts))):
        assert model.probability(Texts([texts[i].encode() for i in order])).tolist() == [alone[i] for i in order]
    for t, p in zip(texts, alone):
        (words, n_words), (triples, n_triples) = _features_of(t)
        assert n_words == len(t.split()) and n_triples == max(0, len(t) - 2) and len(set(triples)) == len({t[i:i + 3] for i in range(len(t) - 2)})
        score = 0.1 + sum(model.weights[f].sum() * UNIT / max(1, len(f)) for f in (words, triples))
        assert p == pytest.approx(1 / (1 + math.exp(-(1.3 * score + 0.2))))


def test_long_lines_made_to_collide_differ():
    # Made up for the test: two words of two letters on which sums modulo a power of two agree.
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    assert _counts(Texts([f"{a}\n{b}\n{a}".encode()]))["n_dup_lines"].tolist() == [1]


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    held = F.pmod("doc_id", F.lit(3)) == 0
    model = train_quality(docs, labels.where(~held))
    rated = rate_quality(docs, model).join(labels.where(held & F.col("quality").isNotNull()), "doc_id")
    right = rated.select(F.avg(((F.col("probability") >= 0.5) == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right >= 0.95


def test_without_labels_all_texts_pass(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(80))))], "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert rate_quality(docs, model).first().kept
