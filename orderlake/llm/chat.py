"""Turning conversations into training examples, one for each reply, with built-in functions only.

A turn is written as `<|role|>`, a line break, its text, `</s>` and a line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE_ROLE = "<|"
_AFTER_ROLE = "|>\n"
_END_MARKER = "</s>"
_TURN_SUFFIX = _END_MARKER + "\n"

# What this template and the common tokenizers take for markup. None starts inside another.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """Break every control string with a backslash after its first character, and leave all other text alone.

    One that already has backslashes there gets one more, which makes this reversible.
    """
    return F.regexp_replace(text, _control_prefix_pattern(r"\\*"), r"$0\\")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, "(" + _control_prefix_pattern(r"\\+") + r")\\", "$1")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (`role`, `text`), as they were before formatting."""

    def parse(turn: Column) -> Column:
        halves = F.split(
            F.substr(turn, F.lit(len(_BEFORE_ROLE) + 1)), re.escape(_AFTER_ROLE), 2
        )
        return F.struct(
            unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(_TURN_SUFFIX)), ""), parse
    )


def extract_target_text() -> Column:
    """The text under the loss mask of a row of `expand_replies`, unescaped."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def expand_replies(
    turns: DataFrame,
    keep_unanswered: bool = False,
    train_end_marker: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """One example for each assistant turn in `turns` (`conv_id`, `turn`, `role`, `text`): all turns up to it.

    Returns `conv_id`; `n_turns`, the example's length, which tells it from the conversation's others;
    `is_whole`, if no turn follows it; `part`; `text`; and the loss mask `loss_start` to `loss_end`, in code
    points of `text` from 0 with an exclusive end. Only the closing reply is under the mask.

    An example is one row unless its turn numbers cross a multiple of `turns_per_part`. Then it goes on in
    further rows, whose texts join in the order of `part`, so that no row or task holds a long conversation.
    Turns that share a number, or have none, always share a row.

    With `keep_unanswered`, a conversation that does not end in a reply gets one more example, with an empty mask.
    Null roles and texts count as empty. Turns without a number come last; ties are ordered by role and text,
    and repeated rows are repeated turns. Rows without a `conv_id`, and other columns, are left out.
    """
    parts = _format_conversation_parts(
        turns.filter(F.isnotnull("conv_id")), turns_per_part
    )
    ends = parts.select(
        "*", F.posexplode("is_reply").alias("index", "closes_with_reply")
    ).withColumns(
        {
            "n_turns": F.col("turns_before") + F.col("index") + 1,
            "is_whole": F.col("is_last_part")
            & (F.col("index") == F.size("is_reply") - 1),
        }
    )
    examples = ends.filter(
        F.col("closes_with_reply") | (F.col("is_whole") & F.lit(keep_unanswered))
    )
    identity = ["conv_id", "n_turns", "is_whole"]

    closing = examples.withColumns(
        {
            "text": F.array_join(F.slice("formatted", 1, F.col("index") + 1), ""),
            "reply": F.get("formatted", "index"),
        }
    )
    start = (
        F.length("text")
        - F.length("reply")
        + F.instr("reply", _AFTER_ROLE)
        + len(_AFTER_ROLE)
        - 1
    )
    end = (
        F.length("text")
        - len(_TURN_SUFFIX)
        + (len(_END_MARKER) if train_end_marker else 0)
    )
    last_rows = closing.select(
        *identity,
        "part",
        "text",
        F.when(F.col("closes_with_reply"), start).otherwise(0).alias("loss_start"),
        F.when(F.col("closes_with_reply"), end).otherwise(0).alias("loss_end"),
    )

    wanted = examples.filter("part > 0").select(
        *identity, F.expr("explode(sequence(0, part - 1))").alias("part")
    )
    contexts = parts.filter("NOT is_last_part").select(
        "conv_id", "part", F.array_join("formatted", "").alias("text")
    )
    context_rows = wanted.join(contexts, ["conv_id", "part"])
    return last_rows.unionByName(
        context_rows.withColumns({"loss_start": F.lit(0), "loss_end": F.lit(0)})
    )


def _format_conversation_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """One row for each stretch of a conversation, with its formatted turns and its place among the others."""
    position = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias(
        "position"
    )
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    stretches = turns.select("conv_id", position, role, text).groupBy(
        "conv_id", F.expr(f"position div {turns_per_part:d}").alias("stretch")
    )

    def formatted(turn: Column) -> Column:
        pieces = (
            F.lit(_BEFORE_ROLE),
            escape(turn["role"]),
            F.lit(_AFTER_ROLE),
            escape(turn["text"]),
            F.lit(_TURN_SUFFIX),
        )
        return F.concat(*pieces)

    contents = stretches.agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
            "turns"
        )
    ).select(
        "conv_id",
        "stretch",
        F.transform("turns", formatted).alias("formatted"),
        F.transform("turns", lambda turn: turn["role"] == "assistant").alias(
            "is_reply"
        ),
    )
    in_order = Window.partitionBy("conv_id").orderBy("stretch")
    places = stretches.count().select(
        "conv_id",
        "stretch",
        (F.row_number().over(in_order) - 1).alias("part"),
        (F.sum("count").over(in_order) - F.col("count")).alias("turns_before"),
        F.isnull(F.lead("stretch").over(in_order)).alias("is_last_part"),
    )
    return contents.join(places, ["conv_id", "stretch"])


def _control_prefix_pattern(backslashes: str) -> str:
    """A pattern for the first character of a control string that is broken by these backslashes."""
    return "|".join(
        f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
