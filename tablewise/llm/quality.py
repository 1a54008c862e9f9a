"""Quality rules: simple counts, and a calibrated classifier of words and characters.

The classifier is a logistic regression over hashed words and hashed triples
of characters, each as its share of the text. It learns from a bounded sample of
labelled texts; a second regression on texts it has not seen turns its score
into a probability. Scoring takes whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.tokens import SPACE, Texts, chunks, per_text, scramble
from tablewise.operators.joins import materialize

BUCKETS = 60_000  # for words, and again for triples; a gradient is then below the 1 MiB that tasks send directly
UNIT = 2 ** -24  # weights are whole multiples, so a text's sum never depends on its neighbours
SAMPLE = 10_000
MIN_WORDS = 50
MOST_REPEATED = 0.5
MIN_PROBABILITY = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass
class QualityModel:
    """Weights by feature, an intercept, and the line that calibrates the score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 * BUCKETS, np.int64))  # in ``UNIT``
    intercept: float = 0.0
    slope: float = 1.0
    shift: float = 100.0  # an untrained model finds every text good

    def probability(self, texts: Texts) -> np.ndarray:
        """Probability that each text is good."""
        score = self.intercept
        for features, first in _features(texts):
            n = np.maximum(np.diff(first), 1)
            score = score + per_text(self.weights[features], first) * UNIT / n
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50)))


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, then triples of characters: features of all texts, and each text's first."""
    starts, ends = texts.words()
    yield (texts.hashes(starts, ends) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, texts.first)
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    first = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.first]
    inside = np.ones(len(chars), bool)  # whether a triple that starts here ends before its text does
    for k in (1, 2, 3):
        inside[np.maximum(first[1:] - k, first[:-1])] = False
    inside = inside[:-2]
    triples = scramble((chars[:-2] << np.uint64(42)) ^ (chars[1:-1] << np.uint64(21)) ^ chars[2:])[inside]
    first = np.concatenate([[0], np.cumsum(inside)])[np.minimum(first, len(inside))]
    yield (triples % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS, first


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from about ``sample`` of the rows of ``docs`` that ``labels`` calls good (1) or bad (0).

    Rows are drawn by a hash of their id, half from each label where there are
    enough. A fifth of them only calibrates. Rows without a label or text are
    left out; of labels that repeat an id the best counts. With fewer than two
    of either label the model calls all texts good.
    """
    labels = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.max(F.col(label).cast("double")).alias("label"))
    count = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if min(count.get(0.0, 0), count.get(1.0, 0)) < 2:
        return QualityModel()
    draw = F.pmod(F.xxhash64(F.col(doc_id), F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, sample / 2 / count[1.0]).otherwise(sample / 2 / count[0.0])
    drawn = labels.where(draw < share).withColumn(
        "weight", F.when(F.col("label") == 1, 1 / min(count[1.0], sample / 2)).otherwise(1 / min(count[0.0], sample / 2)))
    # About ``sample`` ids go to the texts, so that these are never shuffled.
    rows = docs.where(F.col(text).isNotNull()).select(doc_id, text).join(F.broadcast(drawn), doc_id)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, group in chunks(batch.column(0)):
                found, texts = [], Texts(group)
                parts = list(_features(texts))
                for i in range(len(group)):
                    own = [np.unique(f[a[i]:a[i + 1]], return_counts=True) for f, a in parts]
                    found.append({"at": np.concatenate([u for u, _ in own]),
                                  "share": np.concatenate([n / max(1, n.sum()) for _, n in own])})
                part = batch.slice(begin, len(group))
                at, share = (pa.array([f[k] for f in found]) for k in ("at", "share"))
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), part.column(3), at, share],
                                                 ["label", "weight", "fit", "at", "share"])

    fit = F.pmod(F.xxhash64(F.col(doc_id), F.lit(4)), F.lit(5)) > 0
    vector = F.udf(lambda at, share: SparseVector(2 * BUCKETS, at, share), VectorUDT())
    rows = materialize(rows.select(text, "label", "weight", fit.alias("fit")).mapInArrow(
        counted, "label double, weight double, fit boolean, at array<long>, share array<double>"))
    rows = rows.select("label", "weight", "fit", vector("at", "share").alias("features"))
    base = LogisticRegression(weightCol="weight", standardization=False, regParam=1e-5, maxIter=40)
    model = base.fit(rows.where("fit"))
    weights, intercept = model.coefficients.toArray(), model.intercept
    whole = np.rint(weights / UNIT).astype(np.int64)
    raw = F.udf(lambda v: [float(v.dot(weights)) + intercept], "array<double>")
    held = rows.where("not fit").select("label", "weight", raw("features").alias("raw"))
    one = F.udf(lambda x: SparseVector(1, [0], x), VectorUDT())
    line = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40)
    if held.select("label").distinct().count() < 2:
        return QualityModel(whole, intercept, 1.0, 0.0)
    fitted = line.fit(held.select("label", "weight", one("raw").alias("features")))
    return QualityModel(whole, intercept, float(fitted.coefficients[0]), float(fitted.intercept))


def rate_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text",
                 min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Counts, probability and verdict for every whole text; one row for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in runs of
    three that occur more than once), ``base_failed`` (under 50 words, or over
    half of them repeated), ``probability`` and ``kept``. NULL counts as an
    empty text, which fails. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, group in chunks(batch.column(1)):
                texts = Texts(group)
                counts = _counts(texts)
                failed = _failed(counts)
                good = shared.value.probability(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(group)), *[pa.array(counts[n]) for n in names],
                     pa.array(failed), pa.array(good), pa.array(~failed & (good >= min_probability))],
                    [doc_id, *names, "base_failed", "probability", "kept"])

    source = docs.select(doc_id, text)
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{doc_id}` {kind}, " + ", ".join(f"{n} long" for n in names)
                             + ", base_failed boolean, probability double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text",
              min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns. See ``rate_quality``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, group in chunks(batch.column(at)):
                texts = Texts(group)
                good = ~_failed(_counts(texts)) & (shared.value.probability(texts) >= min_probability)
                yield batch.slice(begin, len(group)).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)


def _failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def _counts(texts: Texts) -> dict[str, np.ndarray]:
    data, first = texts.data, texts.first
    starts, ends = texts.words()
    owner = texts.owners(starts)
    words = np.searchsorted(starts, first)
    return {
        "n_words": np.diff(words),
        "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80), first),
        "n_symbols": per_text(_SYMBOL[data], first),
        "n_dup_lines": _repeated_lines(texts, starts),
        "n_repeat_words": _repeated_words(texts.hashes(starts, ends), owner, words),
    }


def _repeated_lines(texts: Texts, words: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[filled], ends[filled]
    owner = texts.owners(starts)
    keys = scramble(texts.hashes(starts, ends) + owner.astype(np.uint64))
    _, earliest = np.unique(keys, return_index=True)
    return np.bincount(owner, minlength=len(texts.first) - 1) - np.bincount(owner[earliest], minlength=len(texts.first) - 1)


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run of three words which the text has at least twice."""
    if len(hashes) < 3:
        return np.zeros(len(first) - 1, np.int64)
    runs = scramble(scramble(hashes[:-2] + owner[:-2].astype(np.uint64)) + hashes[1:-1]) + hashes[2:]
    inside = owner[:-2] == owner[2:]
    keys = np.where(inside, runs, 0)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    twice &= inside
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[k:len(hashes) - 2 + k] |= twice
    return per_text(covered, first)
