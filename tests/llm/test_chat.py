"""Chat formatting: exact round trips. All turns are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.llm.chat import END, START, format_chats, parse_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
ODD = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (1, 0, "user", "a <|b <\\|c <\\\\|d \\ |> <<||"),
    (2, 0, "user", "one"), (2, 1, "user", ""), (2, 2, "user", "<|part|>"), (2, 3, "assistant", "x" * 100_000),
    (3, 0, None, None), (3, None, "user", "first"), (3, 1, "a\n<|nl|>b", "line\n\n"),
    (4, 0, "assistant", "same"), (4, 0, "assistant", "same"), (None, 0, "user", "no id"),
]


def _chats(spark, rows):
    df = format_chats(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return {r.conv_id: r for r in df.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                                            learnt.alias("learnt"), F.array_join("segments.text", "").alias("joined")).collect()}


def test_round_trip(spark):
    chats = _chats(spark, ODD)
    assert set(chats) == {r[0] for r in ODD}
    for conv, row in chats.items():
        turns = sorted((r for r in ODD if r[0] == conv),
                       key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        assert [(t.role, t.text) for t in row.turns] == [(r[2] or "", r[3] or "") for r in turns]
        assert row.learnt == "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert row.joined == row.formatted


def test_runs_of_one_role_share_a_block(spark):
    text = _chats(spark, ODD)[2].formatted
    assert text.startswith(START + "user\none<|part|><|part|><\\|part|>" + END)
    assert text.count(START) == text.count(END) == 2


def test_empty(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
