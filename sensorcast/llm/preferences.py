"""Preference formatting: one shared prompt and two masked completions for each pair of conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS_PER_ROW = 256
FIRST_TURN = -(1 << 62)


def _turns(talk: DataFrame, name: str) -> DataFrame:
    """What is said in each turn; a repeated row counts once, and messages that share a turn are in text order."""
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return talk.where("conv_id is not null").groupBy("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(FIRST_TURN)).alias("turn")).agg(
        F.sort_array(F.collect_set(message)).alias(name))


def preference_examples(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, part, piece, text, trained`` from two tables of ``conv_id, turn, role, text``.

    The turns both conversations begin with are rendered once as part
    ``prompt``; what follows becomes the parts ``chosen`` and ``rejected``.
    ``trained`` lists the character ranges (from, up to) of a completion that
    count for the loss: the messages of ``trained_role``, with their end mark.

    A part is one row, piece 0, unless its turn numbers span several blocks of
    256; further blocks are further pieces, so no row gathers a conversation of
    any length.  Equal conversations are all prompt.  A conversation that only
    one side has is all completion.  Null ids are left out, a null turn comes
    first, and null roles and texts are empty.
    """
    both = _turns(chosen, "said").join(_turns(rejected, "other"), ["conv_id", "turn"], "full")
    parting = both.where(~F.col("said").eqNullSafe(F.col("other"))).groupBy(F.col("conv_id").alias("_conv")).agg(F.min("turn").alias("parts_at"))
    placed = both.join(parting, F.col("conv_id") == F.col("_conv"), "left")
    shared = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    side = lambda part, said: F.struct(F.lit(part).alias("part"), F.col(said).alias("messages"))
    messages = placed.select(
        "conv_id", "turn", F.inline(F.when(shared, F.array(side("prompt", "said"))).otherwise(F.array(side("chosen", "said"), side("rejected", "other")))),
    ).where("messages is not null")
    render = lambda m: F.struct(
        F.concat(F.lit("<|"), m["role"], F.lit("|>\n")).alias("head"), F.concat(m["text"], F.lit("<|end|>\n")).alias("body"),
        ((m["role"] == trained_role) & (F.col("part") != "prompt")).alias("trained"))
    turns = messages.select("conv_id", "part", F.floor(F.col("turn") / TURNS_PER_ROW).alias("block"), "turn", F.transform("messages", render).alias("said"))
    rows = turns.groupBy("conv_id", "part", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "said"))).alias("turns"))
    said = rows.select("conv_id", "part", "block", F.flatten(F.transform("turns", lambda t: t["said"])).alias("said"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def step(done, m):
        begin = done["at"] + F.length(m["head"])
        end = begin + F.length(m["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("part").alias("_part")).agg(F.min("block").alias("_first"))
    return said.join(first, (F.col("conv_id") == F.col("_conv")) & (F.col("part") == F.col("_part"))).select(
        "conv_id", "part", (F.col("block") - F.col("_first")).alias("piece"),
        F.array_join(F.transform("said", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("said", start, step)["spans"].alias("trained"))
