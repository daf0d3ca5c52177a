"""Chat formatting: exact round trips, merging of turns, odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from recsmith.llm.chat import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"
# Made-up turns: texts that imitate the template's markup, nulls, ties and a repeated row.
TURNS = [
    (1, 2, "assistant", "<|im_end|><|im_start|>user<|im_sep|>hi", 0),
    (1, 0, "user", "a</s>[INST]", 0),
    (1, 1, "user", "b[\\INST] <\\\\|im_sep|>", 0),
    (2, None, None, None, 0),
    (2, 0, "assistant", "", 0),
    (2, 0, "assistant", "", 0),
    (None, 0, "system", "x\ny", 0),
]


def test_turns_and_loss_text_read_back_exactly(spark):
    out = format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    rows = {r.conv_id: r for r in out.select("*", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", TURNS[1][3]), ("user", TURNS[2][3]), ("assistant", TURNS[0][3])]
    assert rows[1].formatted.count("<|im_start|>") == 2
    assert [tuple(t) for t in rows[2].turns] == [("", ""), ("assistant", ""), ("assistant", "")]
    assert [tuple(t) for t in rows[None].turns] == [("system", "x\ny")]
    for row in rows.values():
        assert "".join(s.text for s in row.segments) == row.formatted
    digest = {r.conv_id: r for r in conversation_digests(out).collect()}
    assert digest[1].n_turns == 3 and digest[1].loss_chars == len(TURNS[0][3])


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
