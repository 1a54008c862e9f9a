"""Secret scans against Python's matcher. All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tablewise.llm.secrets import GENERATED, find_secrets, label_samples, mask_secrets, spans_text, train_ratio

SCHEMA = "doc_id long, text string, secrets string"


def _expected(text):
    text, out = text or "", []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, ok) in enumerate([
            ("assign", assign, lambda m: len(m[2]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
            ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]):
        out += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if ok(m)]
    return ",".join(x[2] for x in sorted(out))


def test_patterns(spark):
    rng = random.Random(3)
    parts = ["password", "Token", "API_KEY", "apikey", "secret=token:", " ", "=", ":", "'", '"', "abc", "12345678", "é", "\n",
             "AKIA", "AKIAAKIA", "ABCDEFGHIJKLMNOPQR", "0123456789abcdef", "deadbeef", "中", "-", "x.y_z/+="]
    texts = [None, "", "password=hunter22", "a" * 30, "f" * 100_000, ("token=" + "a1" * 15 + "\n") * 3000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r[0]: r[1] for r in find_secrets(df, None).select("doc_id", spans_text("secrets")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected(t), t
    assert find_secrets(df.limit(0), None).count() == 0


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(5)
    words = ["request", "handler", "value", "count", "user", "name", "index", "buffer", "stream", "total", "update", "column"]
    name = lambda: "_".join(rng.sample(words, 3))
    key = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(32))
    docs = [(i, f"token={key()} x") if i % 2 else (i, f"{name()} {name()}") for i in range(600)]
    ratio = train_ratio(label_samples(spark.createDataFrame(docs, "doc_id long, text string")))
    fresh = [(i, f"see {key()} here") if i % 2 else (i, f"see {name()} here") for i in range(400)]
    df = spark.createDataFrame(fresh, "doc_id long, text string")
    got = {r[0]: r[1] for r in find_secrets(df, ratio).select("doc_id", spans_text("secrets")).collect()}
    assert sum(bool(got[i]) == bool(i % 2) for i in got) >= 0.98 * len(got)
    assert {got[i] for i in got if got[i]} == {"random:4:36"}


def test_keys_behind_names_and_in_paths(spark):
    rng = random.Random(8)
    words = ["session", "signature", "storage", "download", "report", "final", "connection", "credentials", "string", "folder"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n, more="": "".join(rng.choice(letters + more) for _ in range(n))
    name = lambda sep: sep.join(rng.sample(words, 3))
    docs = [(i, f"token={key(32)} x") if i % 2 else (i, f"{name('_')} //{name('/')}") for i in range(1000)]
    ratio = train_ratio(label_samples(spark.createDataFrame(docs, "doc_id long, text string")))
    access = "AKIA" + "MADEUPFORTHETEST"
    glued = [lambda: (f"{name('_')}=", key(24)), lambda: (f"//{name('/')}/", key(32)), lambda: (f"/{name('-')}/", key(40, "+/")),
             lambda: (f"{access}/", key(40))]
    rows = [(k, *make()) for k, make in enumerate(glued) for _ in range(100)]
    df = spark.createDataFrame([(k, f"see {before}{secret} here", secret) for k, before, secret in rows], "kind int, text string, secret string")
    hidden = [r.kind for r in mask_secrets(df, ratio).collect() if r.secret not in r.text]
    assert all(hidden.count(k) >= 95 for k in range(len(glued))), hidden
    plain = [f"see {name('_')}={name('/')}/{rng.randrange(10**15, 10**16)} here" for _ in range(100)]
    df = spark.createDataFrame([(t, t) for t in plain], "text string, before string")
    assert mask_secrets(df, ratio).where("text = before").count() >= 98


def test_rare_secrets_are_learnt_from_all_documents(spark):
    docs = [(i, f"token=Zq8Rt{i}Kw3Lx9Bn" if i % 1000 == 7 else "ordinary_words everywhere") for i in range(5000)]
    samples = label_samples(spark.createDataFrame(docs, "doc_id long, text string"), sample=20)
    counts = {r.secret: r["count"] for r in samples.groupBy("secret").count().collect()}
    assert counts[True] == 5 + GENERATED and 0 < counts[False] < 200
    assert train_ratio(samples) is not None


def test_a_model_without_any_find(spark):
    docs = spark.createDataFrame([(i, "ordinary_words_here another-identifier everywhere", "clash") for i in range(50)], SCHEMA)
    ratio = train_ratio(label_samples(docs))
    rows = [(1, "see q7Zk2LxW9vBn4TtR8sYp0GdF here", "clash"), (2, "see another_ordinary_identifier here", None)]
    got = {r.doc_id: (r.text, r.secrets) for r in mask_secrets(spark.createDataFrame(rows, SCHEMA), ratio).collect()}
    assert got == {1: ("see [secret] here", "clash"), 2: (rows[1][1], None)}
    assert "secrets" in find_secrets(docs, ratio).columns


def test_masks(spark):
    digest = hashlib.sha256(b"made up").hexdigest()
    rows = [(1, f"é {digest} z"), (2, f"password: '{digest}'!"), (3, None), (4, "clean"), (5, f"{digest} {digest}")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, note string")
    got = {r.doc_id: r.text for r in mask_secrets(df, None).collect()}
    assert got == {1: "é [secret] z", 2: "[secret]'!", 3: None, 4: "clean", 5: "[secret] [secret]"}
    assert train_ratio(label_samples(df.limit(0))) is None
