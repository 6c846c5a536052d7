"""Training dialogues from every speaker's point of view.

A dialogue is rendered once for each speaker: that speaker is the assistant whose turns
are trained on, and all others are users with names. Everything is a DataFrame expression.
The result has one row for each turn and point of view, so it has the same form for dialogues of any
length and grows with turns times speakers. Joined in order, a point of view's texts are its dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ordering import with_row_numbers

#: Marks around a turn in the ChatML format.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
INSTRUCTION_ROLE = "system"
UNNAMED = "unknown"


def _plain(text: Column) -> Column:
    """Keep a turn's own text from looking like the start or end of a turn."""
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "< |")))
    return text


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each dialogue for every one of its speakers, turn by turn.

    Returns ``conv_id``, ``perspective`` (the speaker who is the assistant), ``place`` (the turn's
    place in the dialogue, from 1), ``text`` in ChatML, and ``trained``: the characters
    (first, past) of ``text`` that count in training, which are the perspective's own words and the
    mark that ends its turn, or NULL in a turn of anyone else. System turns stay instructions and have no perspective.

    Turns are ordered by number, then role, then text; identical rows are one
    turn. A null role speaks as ``unknown`` and has no perspective; a null text is
    empty; a null turn number comes first. A turn without a conversation is a
    dialogue of its own. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).distinct()
    speaks = F.col("role") != INSTRUCTION_ROLE
    placed = with_row_numbers(rows.where("conv_id IS NOT NULL"), ["conv_id"], ["turn", "role", "text"], "place")
    speakers = placed.where(speaks).select("conv_id", F.col("role").alias("perspective")).distinct()
    alone = rows.where(F.col("conv_id").isNull() & speaks).withColumns({"place": F.lit(1), "perspective": F.col("role")})
    views = placed.join(speakers, "conv_id").unionByName(alone)

    role, own = F.col("role"), F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    name = F.regexp_replace(F.coalesce(role, F.lit(UNNAMED)), r"[\s<>|]+", "_")
    head = (
        F.when(own, F.lit(f"{TURN_START}assistant\n"))
        .when(role == INSTRUCTION_ROLE, F.lit(f"{TURN_START}system\n"))
        .otherwise(F.concat(F.lit(f"{TURN_START}user name="), name, F.lit("\n")))
    )
    body = F.concat(_plain(F.col("text")), F.lit(TURN_END))
    span = F.struct(F.length(head).alias("first"), F.length(F.concat(head, body)).alias("past"))
    return views.select(
        "conv_id",
        "perspective",
        F.col("place").cast("long").alias("place"),
        F.concat(head, body, F.lit("\n")).alias("text"),
        F.when(own, span).alias("trained"),
    )
