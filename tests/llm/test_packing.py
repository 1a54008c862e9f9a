"""Packing: exact round trips of token ids, full use of sequences."""

from __future__ import annotations

import bisect
import os
import random

import numpy as np
import pytest

from tablewise.llm.packing import build_sequences, configurations, pack, pack_documents, tokenize_pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, length string"


def _best_fit_decreasing(lengths, capacity=2048):
    """One piece at a time: the number of sequences that plain best fit needs."""
    rooms = []
    for size in sorted(lengths.tolist(), reverse=True):
        at = bisect.bisect_left(rooms, size)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - size)
    return len(rooms)


@pytest.mark.parametrize("shape", ["any", "long", "equal", "few", "halves", "thirds"])
def test_configurations_use_up_the_histogram(shape):
    rng = np.random.default_rng(1)
    lengths = {"any": rng.integers(1, 2049, 30_000), "long": rng.integers(700, 1500, 30_000), "equal": np.full(9999, 500),
               "few": np.array([3, 2048, 1]), "halves": rng.integers(1000, 1050, 5000), "thirds": rng.integers(600, 760, 30_000)}[shape]
    counts = np.bincount(lengths, minlength=2049)
    plan, used = configurations(counts), np.zeros(2049, int)
    for config, times in plan:
        assert sum(size * n for size, n in config.items()) <= 2048 and times > 0
        for size, n in config.items():
            used[size] += n * times
    assert (used == counts).all()
    total = sum(n for _, n in plan)
    assert total <= _best_fit_decreasing(lengths)
    assert total <= {"any": 1.002, "long": 1.11, "equal": 1.03, "few": 2, "halves": 1.04, "thirds": 1.02}[shape] * lengths.sum() / 2048 + 1


@needs_files
def test_round_trip(spark):
    from tokenizers import Tokenizer

    # Made up for the test, with white space and letters that are cut in special ways.
    rng = random.Random(6)
    texts = [None, "", "a", "it's  we'll\n\n x  ", "é中文 ½ ²³ _#\t\r\n 　ß", "<|endoftext|>"]
    texts += ["".join(rng.choice(["the ", "ing", "\n", " ", "É", "9", "!!"]) for _ in range(rng.randrange(9000))) for _ in range(40)]
    texts += [texts[9]] * 5 + ["one  <|endoftext|>\n\ntwo<|endoftext|><|endoftext| >" * 300]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}

    packed = pack(tokenize_pieces(docs, RANKS, with_ids=True))
    sequences = {r.sequence_id: r.ids for r in build_sequences(packed).collect()}
    assert all(len(ids) <= 2048 for ids in sequences.values())
    rows = packed.drop("ids").collect()
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows)
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, []))
        assert r["length"] == 2048 or r.piece == 0
        got[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r["length"]]
    assert got == want


@needs_files
def test_repeated_rows_and_empty(spark):
    docs = spark.createDataFrame([(1, "same text", None)] * 7 + [(None, "no id", None)], SCHEMA)
    rows = pack_documents(docs, RANKS).collect()
    assert len(rows) == 8 and len({(r.sequence_id, r.offset) for r in rows}) == 8
    assert pack_documents(docs.limit(0), RANKS).count() == 0
