"""Preference pairs for training on chosen against rejected conversations.

Two conversations over the same pair id are compared turn by turn.  The longest
common prefix of turns is rendered once as the prompt; what follows in each
conversation becomes its completion.  Only assistant turns of a completion are
trained on, so each completion carries the character spans that count for the loss.

Rules for odd rows:

* turns are ordered by ``turn``; repeated turn numbers are ordered by role and text,
  a null turn number comes first;
* a null role or text counts as an empty string, also when turns are compared;
* a pair id that is null or lacks one of its two conversations gives no row;
* if one conversation is a prefix of the other, its completion is empty; equal
  conversations give two empty completions and ``is_tie`` is true;
* a prompt is empty if the very first turns differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|"
TURN_MIDDLE = "|>\n"
TURN_END = "\n<|end|>\n"


def _turn_lists(turns: DataFrame, name: str) -> DataFrame:
    """One row per pair id with its turns in order."""
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return (
        turns.filter(F.col("pair_id").isNotNull())
        .groupBy("pair_id")
        .agg(F.array_sort(F.collect_list(turn)).alias(name))
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(TURN_MIDDLE))


def _rendered(turns: Column) -> Column:
    return F.array_join(
        F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), ""
    )


def _loss_spans(turns: Column) -> Column:
    """Character spans (end exclusive) of the assistant texts, each with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(_head(t))
        end = begin + F.length(t["text"]) + F.lit(len(TURN_END))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(t["role"] == "assistant", F.concat(state["spans"], span))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt, completions and loss spans of each pair of conversations.

    Both inputs have one row per turn with ``pair_id``, ``turn``, ``role`` and ``text``;
    other columns are ignored.  A conversation is one training record, so its turns
    meet in one row.
    """
    both = _turn_lists(chosen, "c").join(_turn_lists(rejected, "r"), "pair_id")
    shorter = F.least(F.size("c"), F.size("r"))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_difference = F.array_position(same, False).cast("int")
    n = F.when(first_difference > 0, first_difference - 1).otherwise(shorter)
    cut = both.withColumn("n_shared", n).select(
        "pair_id",
        "n_shared",
        F.slice("c", F.lit(1), F.col("n_shared")).alias("prompt"),
        F.slice("c", F.col("n_shared") + 1, F.size("c")).alias("c"),
        F.slice("r", F.col("n_shared") + 1, F.size("r")).alias("r"),
    )
    return cut.select(
        "pair_id",
        F.col("n_shared").alias("n_prompt_turns"),
        _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("c")).alias("chosen"),
        _loss_spans(F.col("c")).alias("chosen_loss_spans"),
        _rendered(F.col("r")).alias("rejected"),
        _loss_spans(F.col("r")).alias("rejected_loss_spans"),
        ((F.size("c") == 0) & (F.size("r") == 0)).alias("is_tie"),
    )
