"""Turn pairs of conversations, one preferred over the other, into training records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: its role on a line between markers, its text and an end marker.
TURN_START, TURN_ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """The turns of each conversation in order, each one once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias(name))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(TURN_ROLE_END))


def _segments(turns: Column) -> Column:
    """The turns as pieces of text, each with whether a model is trained on it: what the assistant says and its end marker."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
                F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == TRAINED_ROLE).alias("train")),
            ),
        )
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One record per conversation that both sides have: what they share as ``prompt``, and two masked completions.

    Both inputs hold turns: ``conv_id``, ``turn``, ``role`` and ``text``. The
    prompt is the longest run of turns from the start that are equal in role
    and text on both sides, written once. ``chosen`` and ``rejected`` hold the
    remaining turns as pieces of text in order, each with a ``train`` flag;
    joined to the prompt they give the whole conversation. ``n_prompt_turns``
    counts the shared turns.

    A null role or text counts as empty. Turns without a conversation or a
    number are left out, and a repeated row counts once; different turns of
    one number follow each other by role and text. A conversation that only
    one side has gives no record, and equal ones give two empty completions.
    """
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id")
    said = lambda t: F.struct(t["role"], t["text"])
    same = F.zip_with(F.transform("a", said), F.transform("b", said), lambda x, y: x.eqNullSafe(y))
    shared = F.when(F.array_position(same, False) == 0, F.size("a")).otherwise(F.array_position(same, False) - 1).cast("int")
    rest = lambda turns: F.expr(f"slice({turns}, n_prompt_turns + 1, size({turns}))")
    return pairs.withColumn("n_prompt_turns", shared).select(
        "conv_id",
        "n_prompt_turns",
        F.array_join(F.transform(F.expr("slice(a, 1, n_prompt_turns)"), lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "").alias("prompt"),
        _segments(rest("a")).alias("chosen"),
        _segments(rest("b")).alias("rejected"),
    )
