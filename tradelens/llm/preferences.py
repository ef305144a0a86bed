"""Preference pairs for training: one shared prompt, two completions with masks.

All steps are DataFrame expressions on arrays of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEAD, _TAIL = "<|", "<|end|>\n"


def turns_of(conversations: DataFrame) -> DataFrame:
    """conv_id and its turns in order, from rows (conv_id, turn, role, text).

    Copies of a row count once. Rows of one turn that differ are all kept, ordered by role
    and text; null turns come first.
    """
    turns = F.array_sort(F.collect_set(F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))))
    return conversations.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(_HEAD), t["role"], F.lit("|>\n"), t["text"], F.lit(_TAIL))), "")


def _mask(turns: Column) -> Column:
    """Spans (start, end) of the rendered turns, in characters, that are trained on: what the assistant wrote and its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["role"]) + len(_HEAD) + len("|>\n")
        end = begin + F.length(turn["text"]) + len(_TAIL)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step)["spans"]


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Two rows per row of ``pairs`` (pair_id, chosen, rejected: array of (role, text); other columns are ignored).

    The longest run of equal turns at the start of both is the prompt. Returns pair_id, side
    (chosen or rejected), prompt_turns, prompt, completion and mask: the spans of completion
    to train on. Null arrays have no turns; null roles and texts are empty. Pairs without a
    difference have two empty completions; with no common turn the prompt is empty.
    """
    clean = lambda c: F.transform(F.coalesce(F.col(c), F.array()), lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    both = pairs.select("pair_id", clean("chosen").alias("chosen"), clean("rejected").alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)  # the shorter one is padded with nulls
    prompt = both.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0)))
    sides = F.array(*[F.struct(F.lit(c).alias("side"), rest(c).alias("turns")) for c in ("chosen", "rejected")])
    each = prompt.select("pair_id", "prompt_turns", _rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"), F.explode(sides).alias("own"))
    return each.select("pair_id", "own.side", "prompt_turns", "prompt", _rendered(F.col("own.turns")).alias("completion"), _mask(F.col("own.turns")).alias("mask"))
