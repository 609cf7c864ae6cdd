"""Formatting of preferred and rejected conversations for preference training.

The turns that both conversations begin with are rendered once, as the prompt.
What follows in each is a completion. Only the assistant's own words count
in training, so each completion comes with the spans where the loss applies.

Turns are ordered by number, then role and text; exact repeats of a turn count
once, and null roles or texts count as empty. A pair without one of its
conversations gets an empty completion on that side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,stop:int>>"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit("\n"))), "")


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _trained_spans(turns: Column, trained_role: str) -> Column:
    """Where the texts of ``trained_role`` lie in the rendered turns, in code points."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_head(turn))
        stop = start + F.char_length(turn["text"])
        spans = F.when(turn["role"] == trained_role, F.array_append(
            state["spans"], F.struct(start.alias("start"), stop.alias("stop")))).otherwise(state["spans"])
        return F.struct((stop + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add,
                       lambda s: s["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant",
                       key: str = "conv_id") -> DataFrame:
    """One row per pair: ``key``, ``n_shared_turns``, ``prompt``, and for either side the
    completion (``chosen``, ``rejected``) with its ``_trained`` spans.

    Both tables hold conversations as rows of ``key``, ``turn``, ``role`` and ``text``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = chosen.select(key, turn.alias("chosen")).unionByName(
        rejected.select(key, turn.alias("rejected")), allowMissingColumns=True)
    pairs = sides.groupBy(key).agg(*(F.sort_array(F.array_distinct(F.collect_list(c))).alias(c)
                                     for c in ("chosen", "rejected")))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("n_shared_turns", F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")))
    after = lambda c: F.slice(c, F.col("n_shared_turns") + 1, F.size(c))
    return (pairs.select(key, "n_shared_turns", F.slice("chosen", F.lit(1), F.col("n_shared_turns")).alias("prompt"),
                         after("chosen").alias("chosen"), after("rejected").alias("rejected"))
            .select(key, "n_shared_turns", _rendered(F.col("prompt")).alias("prompt"),
                    *(x for c in ("chosen", "rejected")
                      for x in (_rendered(F.col(c)).alias(c),
                                _trained_spans(F.col(c), trained_role).alias(f"{c}_trained")))))
