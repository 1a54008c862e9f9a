"""Removal of repeated passages against plain loops over all windows."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from tablewise.llm import repeats
from tablewise.llm.repeats import BYTES, WORDS, remove_repeats
from tablewise.llm.suffixes import equal_by_expansion, equal_by_search
from tablewise.llm.tokens import Texts

SCHEMA = "doc_id long, text string, kept string"


def _expected(rows, kind):
    size, seen, out = kind.window, {}, {}
    docs = sorted((i, (t or "").encode().split() if kind.words else (t or "").encode()) for i, t, _ in rows)
    for doc, units in docs:
        for k in range(len(units) - size + 1):
            seen.setdefault(tuple(units[k:k + size]), (doc, k))
    for doc, units in docs:
        gone = [False] * len(units)
        for k in range(len(units) - size + 1):
            first = seen[tuple(units[k:k + size])]
            if first < (doc, k) if kind.words else first[0] < doc:
                gone[k:k + size] = [True] * size
        kept = [u for u, g in zip(units, gone) if not g]
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc] = (len(units), sum(gone), spans, b" ".join(kept) if kind.words else bytes(kept))
    return out


def _docs(rng):
    words = ["é", "of", "the", "a"] + [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(n) for n in (19, 20, 21, 60, 200)]
    texts = [None, "", "one", "a " * 3000, "a b " * 70, "x" * 5000, "ab" * 300, " \n".join(["the same line again"] * 40)]
    for _ in range(120):
        parts = [rng.choice([prose(rng.randrange(80)), rng.choice(shared), "\n", " \t "]) for _ in range(rng.randrange(1, 7))]
        texts.append(" ".join(parts))
    texts += rng.sample(texts, 30) + [texts[-1]] * 20
    for t in rng.sample([t for t in texts if t and len(t) > 300], 20):
        k = rng.randrange(len(t))
        texts.append(t[:k] + "edit" + t[k + 3:])
    ids = rng.sample(range(-50, 5000), len(texts))
    return [(i, t, "clash") for i, t in zip(ids, texts)]


@pytest.mark.parametrize("kind", [WORDS, BYTES], ids=["words", "bytes"])
@pytest.mark.parametrize("block, indexed, meet", [(2_000_000, 2_000_000, 5000), (9_000, 500, 5000), (9_000, 500, 1), (9_000, 500, 9)])
def test_matches_plain_loops(spark, monkeypatch, kind, block, indexed, meet):
    monkeypatch.setattr(repeats, "BLOCK", block)
    kind = replace(kind, indexed=indexed, meet=meet)
    rows = _docs(random.Random(7))
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           remove_repeats(spark.createDataFrame(rows, SCHEMA), kind).collect()}
    want = _expected(rows, kind)
    wrong = [(i, got[i][:3], want[i][:3]) for i in want if got[i] != want[i]]
    assert not wrong and len(got) == len(rows)


def test_rows_without_id_and_empty(spark):
    rows = [(None, "a " * 50, None), (None, "a " * 50, None), (4, "a " * 50, None), (4, "b", None), (4, "b", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    for kind in (WORDS, BYTES):
        assert remove_repeats(df, kind).count() == len(rows)
        assert remove_repeats(df.limit(0), kind).count() == 0


@pytest.mark.parametrize("kind", [WORDS, BYTES], ids=["words", "bytes"])
def test_common_phrase_fills_no_index(spark, monkeypatch, kind):
    """One phrase in thousands of different passages, a few of which repeat."""
    monkeypatch.setattr(repeats, "BLOCK", 50_000)
    rng = random.Random(3)
    prose = lambda: " ".join(f"{rng.randrange(10 ** 6):x}" for _ in range(25))
    texts = [f"{prose()} if it is so we do as it is to be {prose()}" for _ in range(4000)]
    rows = [(i, t, None) for i, t in enumerate(texts + rng.sample(texts, 50))]
    most, look = 10_000, kind.index

    def index(symbols, window):
        if len(symbols) > most:
            raise ValueError(f"{len(symbols)} symbols in one index")
        return look(symbols, window)

    docs = spark.createDataFrame(rows, SCHEMA)
    small = replace(kind, index=index, indexed=most, meet=100)
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, small).collect()}
    assert got == _expected(rows, kind)
    with pytest.raises(Exception, match="symbols in one index"):  # what the division prevents
        remove_repeats(docs, replace(small, meet=10 ** 6)).collect()


@pytest.mark.parametrize("index", [equal_by_search, equal_by_expansion])
@pytest.mark.parametrize("distinct, window", [(2, 20), (2, 50), (90, 50), (250, 50), (60_000, 20)])
def test_index_tells_equal_windows(index, distinct, window):
    rng = np.random.default_rng(distinct)
    shared = rng.integers(1, distinct + 1, 400)
    parts = []
    for _ in range(60):
        a, n = rng.integers(0, 300), rng.integers(1, 100)
        parts += [rng.integers(1, distinct + 1, rng.integers(0, 9)), shared[a:a + n], [0]]
    symbols = np.concatenate(parts).astype(np.int64)
    equal = index(symbols, window)
    windows = {}
    for i in range(len(symbols)):
        w = tuple(symbols[i:i + window])
        whole = len(w) == window and 0 not in w
        assert (equal[i] >= 0) == whole
        if whole:
            assert windows.setdefault(w, equal[i]) == equal[i]
    assert len(set(windows.values())) == len(windows)


def test_runs_are_hashed_like_stretches():
    texts = Texts([b"some text", b"", "übung".encode()])
    starts = np.arange(len(texts.data) - 3)
    assert (texts.runs(4) == texts.hashes(starts, starts + 4)).all()
