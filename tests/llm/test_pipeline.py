"""The corpus pipeline: every stage on odd rows, and what a whole run keeps."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _prose(rng, n=120):
    return " ".join("".join(rng.choice(["an", "the", "or", "it", "on", "re"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(1)
    texts = [_prose(rng) for _ in range(60)]
    # Made up for the test: a credential, junk, copies, empty and missing values.
    texts += [texts[0], texts[1], None, "", "short", "spam " * 300, texts[2] + " password=abc123def456", "x" * 200_000]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), len(t or ""), "clash", i % 3 or None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long, secrets string, mix_size int")
    spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, docs.limit(0)):
        table = spark.createDataFrame(table.collect(), docs.schema)
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, str(tmp_path))
            kept = spark.createDataFrame(out.collect(), out.schema)
            if name != "packing":
                assert kept.columns == docs.columns, name
                assert all(r.n_chars == len(r.text) for r in kept.collect())
                assert "abc123def456" not in " ".join(r.text for r in kept.collect()) or name in ("quality rules", "near duplicates")
            assert bool(kept.count()) == bool(table.count()), name
            table = kept


def test_whole_run(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    total = packed.groupBy("sequence_id").sum("length")
    assert total.where("`sum(length)` > 2048").count() == 0 and packed.count() > 100
