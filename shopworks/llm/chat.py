"""Chat formatting with prefix-target expansion.

A conversation is written once in a chat template. Every assistant turn is an
example of its own: all preceding turns are context and only that reply is
trainable. Examples are kept as places in the conversation's text, so a long
conversation is not stored once per reply; ``prefix_examples`` writes them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of a turn: before the role, between role and text, after the text.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat templates and tokenizers read as commands: their first character and the rest.
CONTROL = (r"([<\[])", r"(/?s>|/?INST\]|</?SYS>>|\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>)")


def escape(text: Column) -> Column:
    """Put a backslash into every control string, also into those that have some already."""
    return F.regexp_replace(text, CONTROL[0] + r"(\\*)" + CONTROL[1], r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, CONTROL[0] + r"\\(\\*)" + CONTROL[1], "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from (conv_id, turn, role, text).

    Returns ``conv_id``, ``text`` and ``examples``, an array with ``target`` (the
    reply's number among all turns, from 1), ``loss_start`` and ``loss_end``
    (characters of ``text``, from 0, end excluded). The example's context is the
    text before ``loss_start``.

    Turns are ordered by turn, then role and text, nulls first; repeated rows
    stay. Null roles and texts are empty. Rows without ``conv_id`` form one
    conversation. A conversation without a reply has no examples. Other columns
    are not read.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    rows = (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
            .withColumn("number", F.row_number().over(order))
            .withColumn("at", F.coalesce(F.sum(F.length("head") + F.length("body") + len(END)).over(before), F.lit(0))
                        + F.length("head")))
    example = F.struct(F.col("number").alias("target"), F.col("at").alias("loss_start"),
                       (F.col("at") + F.length("body")).alias("loss_end"))
    return (rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("number", F.concat("head", "body", F.lit(END)).alias("piece")))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, example))).alias("examples"))
        .select("conv_id", F.array_join("pieces.piece", "").alias("text"), "examples"))


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Every reply of formatted conversations as a training text of its own.

    Returns ``conv_id``, ``target``, ``text`` (all preceding turns and the reply)
    and the trainable characters ``loss_start`` to ``loss_end``.
    """
    return (conversations.select("conv_id", "text", F.explode("examples").alias("e"))
            .select("conv_id", "e.target", F.substring("text", F.lit(1), (F.col("e.loss_end") + len(END)).cast("int")).alias("text"),
                    "e.loss_start", "e.loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(p, MIDDLE, -1)).alias("text")))
