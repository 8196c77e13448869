"""Conversations as training examples, one for each reply of the assistant.

An example holds all turns up to a reply, in a template that marks where each
turn begins and ends, and only the reply itself is trained on.  Texts that
spell out control strings are escaped, so a text can never open or close a
turn, and the original comes back exactly.  All of it is built from column
expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that common chat templates give a meaning.  None holds its first character twice.
CONTROL = (BEGIN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]")
ASSISTANT = "assistant"

_FIRST = "([" + re.escape("".join(sorted({c[0] for c in CONTROL}))) + "])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escaped(text: Column) -> Column:
    """``text`` with a backslash more after the first character of each control string."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def _header(role: Column) -> Column:
    """``role`` on one line."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _role(header: Column) -> Column:
    return F.replace(F.replace(unescaped(header), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length) from rows (conv_id, turn, role, text).

    Each assistant turn gives one example: ``example`` is its position in the
    conversation, from 1, and the mask covers ``loss_length`` code points of
    ``text`` after the first ``loss_start``.  Turns after the last reply, or
    all of them if there is none, come in one more example without a mask, so
    that no turn is lost.  Turns are ordered by ``turn``, null first, and ties
    by role and text; repeated rows are turns of their own.  Null roles and
    texts count as empty, and rows with a null ``conv_id`` are one
    conversation.  An empty table gives an empty result; other columns are
    ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    marked = F.transform(
        "turns",
        lambda t: F.struct(
            t["role"].alias("role"),
            F.length(escaped(t["text"])).alias("size"),
            F.concat(F.lit(BEGIN), _header(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(CLOSE + "\n")).alias("shown"),
        ),
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1)["role"] == ASSISTANT) | (i == F.size("turns")))
    target = F.get("turns", F.col("example") - 1)
    size = F.when(target["role"] == ASSISTANT, target["size"]).otherwise(0)
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("turns", marked)
        .select("conv_id", "turns", F.explode(ends).alias("example"))
        .select(
            "conv_id",
            "example",
            F.array_join(F.slice("turns", F.lit(1), F.col("example"))["shown"], "").alias("text"),
            size.cast("long").alias("loss_length"),
        )
        .select("conv_id", "example", "text", (F.length("text") - len(CLOSE) - 1 - F.col("loss_length")).alias("loss_start"), "loss_length")
    )


def read_conversations(examples: DataFrame) -> DataFrame:
    """(conv_id, turns, loss_text, formatted_chars) read back from examples.

    ``turns`` is an array of (role, text) and ``loss_text`` everything under
    the masks, in order; ``formatted_chars`` counts all examples.
    """
    loss = F.struct("example", F.expr("substring(text, cast(loss_start + 1 as int), cast(loss_length as int))").alias("text"))
    shown = F.filter(F.split("whole.text", re.escape(CLOSE) + "\n"), lambda x: x != "")

    def turn(x: Column) -> Column:
        header = F.substring_index(x, "\n", 1)
        return F.struct(
            _role(F.substr(header, F.lit(len(BEGIN) + 1))).alias("role"), unescaped(F.substr(x, F.length(header) + 2)).alias("text")
        )

    return (
        examples.groupBy("conv_id")
        .agg(
            F.max(F.struct("example", "text")).alias("whole"),
            F.sort_array(F.collect_list(loss)).alias("loss"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.transform(shown, turn).alias("turns"),
            F.array_join(F.transform("loss", lambda x: unescaped(x["text"])), "").alias("loss_text"),
            "formatted_chars",
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, as counts and digests of the text read back from them."""
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(chat_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
