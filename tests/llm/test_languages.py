"""Language identification: accuracy on documents that it did not learn from, and odd texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewise.llm.languages import identify_languages, train_languages


def test_scores_match_plain_counting(spark):
    rng = random.Random(2)
    draw = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, draw({"x": "abc", "y": "bcd", "z": "cde"}[lang], 30), lang) for i, lang in enumerate("xyz" * 8)]
    words, runs = {x: Counter() for x in "xyz"}, {x: Counter() for x in "xyz"}
    for _, text, lang in rows:
        for w in text.split():
            words[lang][w] += 1
            runs[lang].update(f" {w} "[i:i + n] for n in range(1, 5) for i in range(max(1, len(w) + 3 - n)))

    def chance(table, lang, x):
        return math.log(table[lang][x] + 0.5) - math.log(sum(table[lang].values()) + 1)

    def score(word, lang):
        if any(word in words[x] for x in "xyz"):
            return chance(words, lang, word)
        for n in range(4, 0, -1):
            found = [r for i in range(len(word) + 3 - n) if any((r := f" {word} "[i:i + n]) in runs[x] for x in "xyz")]
            if found:
                return sum(chance(runs, lang, r) for r in found) / len(found)
        return 0.0

    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [draw("abcdef", rng.randrange(1, 12)) for _ in range(200)]
    got = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    for r, text in zip(got, texts):
        sums = {x: sum(score(w, x) for w in text.split()) for x in "xyz"}
        best = max(sums.values())
        assert sums[r.lang_pred] == pytest.approx(best)
        assert r.score == pytest.approx(1 / sum(math.exp((s - best) / len(text.split())) for s in sums.values()))


def test_many_languages_share_the_vocabulary(spark):
    # Made up for the test: 200 languages with words of their own.
    rows = spark.range(2000).selectExpr("id doc_id", "concat('l', id % 200) lang", "id % 200 k").withColumn("text", F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(199)), lambda i: F.translate(F.concat(F.col("k"), F.lit("x"), i % 40), "0123456789", "abcdefghij")), " "))
    model = train_languages(rows, vocabulary=20_000)
    assert len(model.languages) == 200 and len(model.words.gains) <= 10_000 and len(model.runs.gains) <= 10_000
    assert identify_languages(rows, model).join(rows, "doc_id").where("lang <> lang_pred").count() == 0


def test_accuracy_with_a_tenth_of_the_vocabulary(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    got = identify_languages(docs, train_languages(docs, vocabulary=40_000)).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] >= 0.98


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    held = F.pmod("doc_id", F.lit(3)) == 0
    model = train_languages(docs.where(~held))
    got = identify_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.where("lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] >= 0.98


def test_unseen_words_back_off_to_character_runs(spark):
    # Made up for the test: two languages with words of their own endings.
    rows = [(i, f"{a}ung {b}keit", "x") for i, (a, b) in enumerate([("ab", "sau"), ("rad", "lo"), ("mer", "fit")])]
    rows += [(i + 9, f"{a}tion {b}eaux", "y") for i, (a, b) in enumerate([("na", "bat"), ("sec", "tabl"), ("ra", "mort")])]
    schema = "doc_id long, text string, lang string"
    model = train_languages(spark.createDataFrame(rows + [(90, None, "x"), (91, "a", None)], schema))
    odd = [(1, "Hoffnung", None), (2, "FONCTION châteaux", None), (3, None, None), (4, "", None), (5, "12 ... ²", None),
           (6, "ung " * 400_000, None), (6, "中文", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd[:-1], schema), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["x", "y", "und", "und", "und", "x"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(spark.createDataFrame(odd, schema), model).count() == len(odd)
    none = train_languages(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(odd, schema), none).collect()} == {"und"}
