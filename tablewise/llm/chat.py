"""Format conversations as training text with one template, reversibly.

Each run of turns by one role becomes one block::

    <|im_start|>role
    first text<|part|>second text<|im_end|>

A control marker is ``<|`` followed by a name. Where a role or text holds
``<|`` itself, a backslash goes between the two characters (one more where
backslashes already stand there), so no text can open or close a turn and
``parse_turns`` restores every text exactly.

Everything is built from Spark expressions. A conversation is one row of the
result, so its turns meet in one task; its formatted text must fit there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END, BREAK = "<|im_start|>", "<|part|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    """Defuse every ``<|`` in ``text``; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text",
                 learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its formatted text and what to learn from it.

    Returns ``conversation``, ``segments`` and ``formatted``. ``segments`` is
    an array of (text, loss): concatenated, the texts are ``formatted``, and
    ``loss`` marks those that a model learns to write, the texts of the role
    ``learn_from``. ``unescape`` of a marked segment is the original text.

    Turns are taken in the order of ``turn``, NULL first; turns with equal
    numbers are ordered by role, then text, and repeated rows all stay.
    A NULL role or text counts as empty. Rows without a conversation id form
    one conversation with a NULL id. An empty table gives an empty result.
    """
    rows = turns.select(
        F.col(conversation).alias("__id"),
        F.struct(F.col(turn).alias("turn"),
                 F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text")).alias("__turn"))
    sorted_turns = rows.groupBy("__id").agg(F.sort_array(F.collect_list("__turn")).alias("__turns"))
    all_turns = F.col("__turns")
    last = F.size(all_turns) - 1

    def role_at(i: Column) -> Column:
        return F.get(all_turns, i)["role"]

    def pieces(t: Column, i: Column) -> Column:
        """A turn's three segments: what leads to its text, the text, what ends it."""
        opens = (i == 0) | (role_at(i - 1) != t["role"])
        closes = (i == last) | (role_at(i + 1) != t["role"])
        name = F.regexp_replace(escape(t["role"]), "\n", BREAK.replace("$", r"\$"))
        return F.array(
            _segment(F.when(opens, F.concat(F.lit(START), name, F.lit("\n"))).otherwise(PART), F.lit(False)),
            _segment(escape(t["text"]), t["role"] == learn_from),
            _segment(F.when(closes, F.lit(END)).otherwise(""), F.lit(False)))

    segments = F.filter(F.flatten(F.transform(all_turns, pieces)),
                        lambda s: s["loss"] | (s["text"] != ""))
    out = sorted_turns.select(F.col("__id").alias(conversation), segments.alias("segments"))
    return out.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        head = F.length(F.lit(START)) + 1
        cut = F.locate("\n", block)
        name = unescape(F.regexp_replace(F.substring(block, head, cut - head), r"<\|nl\|>", "\n"))
        texts = F.split(F.substring(block, cut + 1, F.length(block)), r"<\|part\|>")
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))
