"""Find and mask secrets: known forms by pattern, others by how random they look.

Two character Markov models, one of secrets and one of ordinary identifiers,
give every long run of identifier characters a log-likelihood ratio. Runs that
reach a threshold, as a whole or in a stretch as long as a run, are reported
beside what the patterns find: a name or path before a key does not hide it.
The models learn from
labelled samples; samples can be drawn from documents, where pattern matches
are the secrets. Only Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG = 16
# Matches of the patterns are consumed first, so what is glued to them is a run of its own.
RUN = (rf"{ASSIGN}|{ACCESS}|{HEX}|(?=[A-Za-z0-9+/_=-]{{{LONG}}})"
       rf"(?:(?!{ASSIGN}|{ACCESS}|{HEX})[A-Za-z0-9+/_=-]){{{LONG},}}+")
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SAMPLE = 20_000  # documents that ordinary samples are drawn from
GENERATED = 300  # random strings beside the secrets found
THRESHOLD = 12.0  # in favour of a secret, as a natural logarithm
STEP = 256


@dataclass
class MarkovRatio:
    """For each pair of neighbouring characters, how much it speaks for a secret."""

    table: list[float]


def label_samples(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """Labelled samples (``sample``, ``secret``) from documents.

    What the patterns find is a secret, and all documents count for that, as
    finds may be rare; ``GENERATED`` random strings stand beside them, so that
    there is a model without any find. Long words of texts without any find are
    not secrets; they come from about ``sample`` documents, drawn by a hash of
    their id. NULL and empty texts have no samples, repeated rows count each time.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64(F.col(doc_id), F.lit(9)), F.lit(1 << 30)) / float(1 << 30)
    texts = docs.select(F.coalesce(text, F.lit("")).alias("t"), ((draw < share) | F.col(doc_id).isNull()).alias("drawn"))
    found = F.concat(F.regexp_extract_all("t", F.lit(ASSIGN), F.lit(2)),
                     F.regexp_extract_all("t", F.lit(f"({ACCESS}|{HEX})")))
    found = F.filter(found, lambda s: F.length(s) >= 6)
    ordinary = F.regexp_extract_all("t", F.lit(r"([A-Za-z0-9+/_=-]{8,})"))
    rows = texts.select("t", "drawn", found.alias("found")).select(
        (F.size("found") > 0).alias("secret"),
        F.explode(F.when(F.size("found") > 0, F.col("found")).when(F.col("drawn"), ordinary)).alias("sample"))
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    generated = docs.sparkSession.range(GENERATED).select(F.rtrim(F.base64(digest), F.lit("=")).alias("sample"), F.lit(True).alias("secret"))
    return rows.select("sample", "secret").unionByName(generated)


def train_ratio(samples: DataFrame) -> MarkovRatio | None:
    """Learn both models from rows (``sample``, ``secret``); None if either has no sample."""
    chars = F.split("sample", "")
    pairs = F.zip_with(F.slice(chars, F.lit(1), F.size(chars) - 1), F.slice(chars, F.lit(2), F.size(chars)),
                       lambda a, b: F.concat(a, b))
    long = samples.where(F.length("sample") > 1)
    counts = {(r.secret, r.pair): r["count"] for r in long.select("secret", F.explode(pairs).alias("pair"))
              .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("secret", "pair").count().collect()}
    if len({secret for secret, _ in counts}) < 2:
        return None

    def alone(secret: bool) -> list[float]:
        """How often each character comes second in a pair."""
        seen = [sum(counts.get((secret, a + b), 0) for a in ALPHABET) + 0.1 for b in ALPHABET]
        return [n / sum(seen) for n in seen]

    general = {secret: alone(secret) for secret in (True, False)}

    def chance(secret: bool, a: str) -> list[float]:
        """Log probabilities of what follows ``a``; rare pairs lean on the second character alone."""
        seen = [counts.get((secret, a + b), 0) + g for b, g in zip(ALPHABET, general[secret])]
        return [math.log(n / sum(seen)) for n in seen]

    return MarkovRatio([s - o for a in ALPHABET for s, o in zip(chance(True, a), chance(False, a))])


def _ratio(run: Column, table: Column) -> Column:
    """Log-likelihood ratio of a run of characters of ``ALPHABET``."""
    chars = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.zip_with(F.slice(chars, F.lit(1), F.length(run) - 1), F.slice(chars, F.lit(2), F.length(run) - 1),
                       lambda a, b: F.get(table, a * len(ALPHABET) + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def _looks_random(run: Column, table: Column) -> Column:
    """Whether ``run`` reaches ``THRESHOLD``, or neighbouring parts of it do that have ``LONG`` characters together.

    Parts stand between separators; those without a letter are mere numbers and left out.
    """
    parts = F.filter(F.regexp_extract_all(run, F.lit("[A-Za-z0-9]+"), F.lit(0)), lambda part: part.rlike("[A-Za-z]"))

    def add(state: Column, part: Column) -> Column:
        total, size = state["total"] + _ratio(part, table), state["size"] + F.length(part)
        against = total <= 0
        return F.struct(F.when(against, 0.0).otherwise(total).alias("total"), F.when(against, 0).otherwise(size).alias("size"),
                        (state["found"] | ((total >= THRESHOLD) & (size >= LONG))).alias("found"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("size"), F.lit(False).alias("found"))
    return run.rlike("[A-Za-z]") & ((_ratio(run, table) >= THRESHOLD) | F.aggregate(parts, start, add, lambda state: state["found"]))


def find_secrets(docs: DataFrame, ratio: MarkovRatio | None, text: str = "text") -> DataFrame:
    """Add ``secrets`` to ``docs``: spans (``start``, ``rank``, ``end``) in order, for every whole text.

    ``start`` and ``end`` count characters from 0, the end exclusive; ``rank``
    is the place in ``KINDS``. Spans of one kind never overlap; those of
    different kinds may, except that ``random`` ones stand clear of all others.
    NULL and empty texts have none. Without ``ratio`` only patterns count. A
    column ``secrets`` that ``docs`` has already is replaced.
    """
    kept, whole = [c for c in docs.columns if c != "secrets"], F.coalesce(F.col(text), F.lit(""))
    long_enough = {0: lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6}
    if ratio:
        table = F.array(*map(F.lit, ratio.table))
        long_enough[3] = lambda hit: _looks_random(hit, table)
    patterns = [ASSIGN, ACCESS, HEX, *[RUN] * bool(ratio)]
    hits = {f"__hits{k}": _hits(whole, p, long_enough.get(k, lambda hit: F.lit(True))) for k, p in enumerate(patterns)}
    df = docs.select("*", *[c.alias(name) for name, c in hits.items()])
    df = df.select(*kept, *[_placed(f"__hits{k}", k).alias(f"__found{k}") for k in range(len(patterns))])
    df = df.select(*kept, F.concat("__found0", "__found1", "__found2").alias("__base"),
                   *(["__found3"] if ratio else []))
    found = F.col("__base")
    if ratio:
        clear = F.filter("__found3", lambda r: ~F.exists("__base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
        found = F.concat(found, clear)
    return df.select(*kept, F.array_sort(found).alias("secrets"))


def _hits(text: Column, pattern: str, counts: Callable[[Column], Column]) -> Column:
    """For each match: the gap before it, its size, and whether it counts. NULL without a match.

    The last entry is what follows the last match, and does not count.
    """
    return F.when(text.rlike(pattern), F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern),
        lambda hit, gap: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"), (hit.isNotNull() & counts(hit)).alias("ok"))))


def _placed(hits: str, rank: int) -> Column:
    """Spans of the hits that count. Running sums go in steps, so many hits don't make them slow."""
    def from_step(k: Column) -> Column:
        before = F.aggregate(F.slice(hits, F.lit(1), k * STEP), F.lit(0), lambda at, h: at + h["gap"] + F.coalesce(h["size"], F.lit(0)))
        start = F.struct(before.alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int>>").alias("spans"))

        def add(state: Column, h: Column) -> Column:
            begin = state["at"] + h["gap"]
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + h["size"]).alias("end"))
            return F.struct((begin + F.coalesce(h["size"], F.lit(0))).alias("at"),
                            F.when(h["ok"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        return F.aggregate(F.slice(hits, k * STEP + 1, F.lit(STEP)), start, add, lambda state: state["spans"])

    steps = F.sequence(F.lit(0), (F.size(hits) / STEP).cast("int"))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return F.when(F.col(hits).isNull(), nothing).otherwise(F.flatten(F.transform(steps, from_step)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, ratio: MarkovRatio | None, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mask``, overlapping ones by one.

    Every row stays, repeated ones too, with all its columns whatever their
    names; NULL, empty and clean texts stay as they are.
    """
    def add(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        more = F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, more).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                         lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    others = F.struct(F.lit(0).alias("-"), *[F.col(c) for c in docs.columns if c != text])
    found = find_secrets(docs.select(F.col(text).alias("text"), others.alias("others")), ratio)
    new = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return found.select(*[new.alias(c) if c == text else F.col("others")[c].alias(c) for c in docs.columns])
