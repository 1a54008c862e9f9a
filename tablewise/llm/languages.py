"""Language identification: known words first, then ever shorter character runs.

A known word adds its log frequency in each language. An unseen word backs
off: its character runs of four letters are looked up, then of three, two and
one, and the first length with a known run decides. The language with the
highest sum wins.

The model holds the most frequent words and runs of a bounded sample. Of each it
stores only the languages in which it occurs; in all others it counts as much as
any word that was never seen there. So the model's size depends on neither the
corpus nor the number of languages; it is broadcast and applied in Arrow batches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.joins import materialize

SAMPLE = 5_000  # documents a language
VOCABULARY = 400_000  # words and runs, over all languages
LONGEST = 4
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
CACHE = 300_000  # unseen words that a task remembers


@dataclass
class Entries:
    """Words or runs, and how much more than an unseen one each speaks for the languages that have it.

    Entry i of ``at`` has the languages ``langs[first[i]:first[i + 1]]`` and as
    many ``gains``. ``floor`` has the log frequency of an unseen one for every language.
    """

    at: dict[str, int]
    first: np.ndarray
    langs: np.ndarray
    gains: np.ndarray
    floor: np.ndarray

    def sums(self, entries: list[int]) -> np.ndarray:
        """Sum of the log frequencies of ``entries`` for every language."""
        at = np.array(entries, np.int64)
        begin, size = self.first[at], self.first[at + 1] - self.first[at]
        held = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.langs[held], self.gains[held], len(self.floor)) + len(entries) * self.floor


@dataclass
class LanguageModel:
    languages: list[str]
    words: Entries
    runs: Entries


class _Lookup:
    """Log frequencies of a text's words; what unseen words back off to is remembered."""

    def __init__(self, model: LanguageModel):
        self.words, self.runs, self.seen = model.words, model.runs, {}

    def sums(self, words: list[str]) -> np.ndarray:
        at = self.words.at
        known = [at[w] for w in words if w in at]
        total = self.words.sums(known)
        for word in words if len(known) < len(words) else ():
            if word not in at:
                if word not in self.seen:
                    if len(self.seen) >= CACHE:
                        self.seen.clear()
                    self.seen[word] = self._back_off(word)
                total = total + self.seen[word]
        return total

    def _back_off(self, word: str) -> np.ndarray | float:
        framed = f" {word} "
        for n in range(LONGEST, 0, -1):
            found = [self.runs.at[r] for i in range(len(framed) - n + 1) if (r := framed[i:i + n]) in self.runs.at]
            if found:
                return self.runs.sums(found) / len(found)
        return 0.0


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                    sample: int = SAMPLE, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn from about ``sample`` documents of every language, drawn by a hash of their id.

    Every language has an equal part of ``vocabulary``, half for its most
    frequent words and half for its most frequent character runs. Rows without
    text or language are left out. Without any row the model knows no language
    and predicts ``und``.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(subset=["text", "lang"])
    # One number for each language: looking it up in the rows spares a join that would deal texts by language.
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, sample / n)])[F.col("lang")] if counts else F.lit(0.0)
    draw = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    words = docs.where(draw < share).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    words = materialize(words.groupBy("lang", "word").count())
    runs = F.flatten(F.array(*[_runs(F.concat(F.lit(" "), F.col("word"), F.lit(" ")), n) for n in range(1, LONGEST + 1)]))
    runs = words.select("lang", "count", F.explode(runs).alias("word")).groupBy("lang", "word").agg(F.sum("count").alias("count"))
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    most = max(1, vocabulary // 2 // max(1, len(languages)))
    return LanguageModel(languages, *[_entries(_most_frequent(rows, most), languages) for rows in (words, runs)])


def _entries(rows: pa.Table, languages: list[str]) -> Entries:
    """Frequencies from rows (``lang``, ``word``, ``count``), half a count added to each."""
    rows = rows.sort_by([("word", "ascending"), ("lang", "ascending")])
    words = rows.column("word").combine_chunks().dictionary_encode()
    langs = np.searchsorted(np.array(languages, object), rows.column("lang").to_numpy(zero_copy_only=False)) if len(rows) else np.zeros(0, int)
    counts = rows.column("count").to_numpy()
    floor = np.log(0.5) - np.log(np.bincount(langs, counts, len(languages)) + 1)
    first = np.concatenate([[0], np.cumsum(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)))]).astype(np.int64)
    return Entries({w: i for i, w in enumerate(words.dictionary.to_pylist())}, first, langs.astype(np.int32), np.log(2 * counts + 1), floor)


def _runs(word: Column, n: int) -> Column:
    """All stretches of ``n`` characters; a shorter word is one itself."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(word) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(word, i, F.lit(n)))


def _most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """The ``most`` frequent words of every language; ties by the word."""
    part = F.spark_partition_id()
    order = [F.desc("count"), "word"]
    # First within partitions, so that no task ranks all words of a language.
    first = counts.withColumn("n", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("n") <= most)
    ranked = first.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("n") <= most).select("lang", "word", "count").toArrow()


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       doc_id: str = "doc_id") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` (0 to 1) is the language's share of likelihood for an average
    word of the text. Of equally likely languages the first by name wins. NULL
    and texts without letters give ``und`` with score 0. Every row of ``docs`` gives a row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, lookup = shared.value.languages, _Lookup(shared.value)
        for batch in batches:
            found = [_identify(value.as_py() or "", languages, lookup) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [doc_id, "lang_pred", "score"])

    source = docs.select(doc_id, text)
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{doc_id}` {kind}, lang_pred string, score double")


def _identify(text: str, languages: list[str], lookup: _Lookup) -> tuple[str, float]:
    if not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    words = _LETTERS.findall(text.lower())
    sums, n = np.zeros(len(languages)), max(len(words), 1)
    for i in range(0, len(words), CACHE):
        sums += lookup.sums(words[i:i + CACHE])
    best = int(sums.argmax())
    return languages[best], 1 / sum(math.exp((s - sums[best]) / n) for s in sums)
