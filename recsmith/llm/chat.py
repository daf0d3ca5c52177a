"""Chat formatting: conversations stored one turn per row become training strings.

The template writes each run of turns by one role as::

    <|im_start|>role<|im_sep|>first text<|im_sep|>second text<|im_end|>

so adjacent turns of the same role share one block and can still be told apart. Control
strings inside texts get a backslash after their first bracket (one more if they already
have some), which keeps a text from opening or closing turns and is undone on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this template and of other common chat templates, without their first bracket.
_CONTROL_TAILS = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"
_ESCAPABLE = rf"([<\[])(\\*)({_CONTROL_TAILS})"
_ESCAPED = rf"([<\[])\\(\\*)({_CONTROL_TAILS})"


def escape_control(text: Column) -> Column:
    """Put one backslash after the first bracket of every control string."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2$3")


def unescape_control(text: Column) -> Column:
    """Undo :func:`escape_control`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. ``segments`` are
    the pieces whose concatenation is ``formatted``, each with ``loss``: true for the (escaped)
    texts of ``loss_role``, false for everything else.

    Null texts and roles count as empty. Turns are ordered by ``turn`` (null first), then role
    and text, so ties and repeated rows always come out alike; repeated rows stay. A null
    ``conv_id`` is a conversation of its own. The output of a conversation is one string, so
    one conversation has to fit in a row. An empty table gives an empty result.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    count = F.size("turns")
    at = lambda i: F.element_at("turns", i)
    # Positions (from 1) at which another role takes over, closed by the position after the last.
    opens = F.filter(
        F.sequence(F.lit(1), count), lambda i: (i == 1) | (at(i)["role"] != at(F.greatest(i - 1, F.lit(1)))["role"])
    )
    runs = F.transform(
        F.arrays_zip(
            F.col("opens").alias("first"),
            F.concat(F.slice("opens", F.lit(2), F.size("opens")), F.array(count + 1)).alias("after"),
        ),
        lambda run: F.struct(
            at(run["first"])["role"].alias("role"),
            F.transform(F.slice("turns", run["first"], run["after"] - run["first"]), lambda t: t["text"]).alias("texts"),
        ),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(run: Column) -> Column:
        head = F.array(segment(F.concat(F.lit(START), escape_control(run["role"])), F.lit(False)))
        body = F.flatten(
            F.transform(
                run["texts"],
                lambda t: F.array(segment(F.lit(SEP), F.lit(False)), segment(escape_control(t), run["role"] == loss_role)),
            )
        )
        return F.concat(head, body, F.array(segment(F.lit(END), F.lit(False))))

    return (
        sorted_turns.withColumn("opens", opens)
        .select("conv_id", runs.alias("runs"))
        .select("conv_id", F.flatten(F.transform("runs", block)).alias("segments"))
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted string, as ``array<struct<role, text>>``."""
    blocks = F.split(formatted, r"<\|im_start\|>")
    fields = F.transform(
        F.slice(blocks, F.lit(2), F.length(formatted)),
        lambda block: F.split(F.substring_index(block, END, 1), r"<\|im_sep\|>"),
    )
    return F.flatten(
        F.transform(
            fields,
            lambda field: F.transform(
                F.slice(field, F.lit(2), F.size(field)),
                lambda text: F.struct(unescape_control(field[0]).alias("role"), unescape_control(text).alias("text")),
            ),
        )
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests read back from :func:`format_conversations` output.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the turns digest
    covers role, newline, text, newline for each turn; the loss digest covers the unescaped texts
    under the loss mask with nothing between them.
    """
    loss_text = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_control(s["text"])), ""
    )
    turns_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss_text", loss_text)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(turns_text, 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
