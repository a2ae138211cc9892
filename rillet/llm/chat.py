"""Render multi-party dialogues once from the view of every participant.

For each participant the dialogue is written with that speaker as the
assistant and all others as named users. The masks mark what a model learns to
say: the assistant's own words, and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.scan import Agg, running

#: Turn numbers that one part of a rendered dialogue spans, and rows that one piece of a part has at most.
PART_TURNS = 256
END = "<|end|>\n"


def perspectives(turns: DataFrame, speaker: str = "role", narrator: str = "system") -> DataFrame:
    """One row per dialogue, participant, part of ``PART_TURNS`` turn numbers and piece of it.

    ``conv_id``, ``assistant`` (whose view it is), ``part``, ``piece``,
    ``n_turns``, ``text`` and ``masks``, the spans of ``text`` to learn, in
    characters. A part is one piece, 0, unless turn numbers repeat or are
    missing so often that it has more than ``PART_TURNS`` rows; then it goes on
    in further pieces.

    Every speaker but the ``narrator`` is a participant; the narrator's turns
    are instructions in every view. Turns go by number, then speaker, then
    text; equal rows count once. Turns without a number form a last part, with
    number -1. A null text is empty, a null speaker is the participant
    ``unknown``, and a null ``conv_id`` is a dialogue of its own. ``<|`` in a
    text or name becomes ``< |``, so that no text can pose as a mark.
    """
    safe = lambda c: F.replace(F.coalesce(c.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    turns = turns.select(
        F.struct("conv_id").alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        safe(F.coalesce(F.col(speaker).cast("string"), F.lit("unknown"))).alias("speaker"),
        safe(F.col("text")).alias("text"),
    ).distinct().withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)))
    turns = running(turns, ["conv", "part"], ["turn", "speaker", "text"], [Agg("place", "sum", F.lit(1).cast("long"))])
    turns = turns.withColumn("piece", F.floor((F.col("place") - 1) / PART_TURNS))
    views = turns.where(F.col("speaker") != narrator).select("conv", F.col("speaker").alias("assistant")).distinct()
    own = F.col("speaker") == F.col("assistant")
    head = (
        F.when(own, "<|assistant|>\n")
        .when(F.col("speaker") == narrator, "<|system|>\n")
        .otherwise(F.concat(F.lit("<|user "), "speaker", F.lit("|>\n")))
    )
    said = turns.join(views, "conv").select(
        "conv", "assistant", "part", "piece",
        F.struct(F.col("turn"), F.col("speaker"), F.col("text"), head.alias("head"), own.alias("own")).alias("said"),
    )
    rendered = said.groupBy("conv", "assistant", "part", "piece").agg(F.sort_array(F.collect_list("said")).alias("said"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, end: long>>").alias("masks"))

    def add(state, turn):
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["text"]) + len(END)
        mask = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["masks"], mask)).otherwise(state["masks"]).alias("masks"))

    return rendered.select(
        F.col("conv.conv_id").alias("conv_id"),
        "assistant",
        "part",
        "piece",
        F.size("said").cast("long").alias("n_turns"),
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("text"),
        F.aggregate("said", start, add)["masks"].alias("masks"),
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, rendered for each of their participants."""
    return perspectives(spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet"))
