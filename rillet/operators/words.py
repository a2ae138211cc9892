"""Word counting over text lines: tokens, totals, running counts, first
occurrences and vocabulary growth.

A token is a piece of a line split on a single literal separator with
trailing empty pieces dropped; leading and inner empty pieces are the empty
word. Words are exact strings: case, punctuation and Unicode form are kept.
Frequent words are hot keys, so every per-word step is either a partial
aggregate or the skew-safe scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_keep_inner
from rillet.operators.scan import Agg, running

TOKEN_ORDER = ["arrived_at", "line_id", "pos"]

# Numbers that one array may hold when the counts of a word are listed.
COUNT_BLOCK = 100_000


def tokenize(lines: DataFrame, column: str = "line", sep: str = " ", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (from 1), ``word`` and ``one`` = 1."""
    return lines.select(
        *keep, F.posexplode(split_keep_inner(F.col(column), sep)).alias("_p", "word")
    ).select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word", F.lit(1).alias("one"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct word (partial counts are combined map-side)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, order: Sequence[str] = TOKEN_ORDER,
                       rows_per_chunk: int | None = None) -> DataFrame:
    """Each occurrence with its word's count so far: the n-th occurrence has count n."""
    return running(tokens, ["word"], order, [Agg("count", "sum", F.lit(1).cast("bigint"))], rows_per_chunk)


def count_pairs(tokens: DataFrame) -> DataFrame:
    """Every distinct ``(word, count so far)`` a running count emits: 1 to each word's total.

    Upserting running counts keyed by word and count leaves exactly these
    pairs, so they follow from the totals without ordering anything. The
    numbers of a frequent word are made in blocks, spread over the tasks.
    """
    block = F.lit(COUNT_BLOCK)
    blocks = word_count(tokens).select("word", "count", F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / block))).alias("_b"))
    counts = F.sequence(F.col("_b") * block + 1, F.least((F.col("_b") + 1) * block, "count"))
    return blocks.repartition("word", "_b").select("word", F.explode(counts).alias("count"))


def first_seen(tokens: DataFrame, order: Sequence[str] = TOKEN_ORDER,
               carry: Sequence[str] = ("line_id", "pos")) -> DataFrame:
    """Each distinct word at its first occurrence in ``order``."""
    best = F.min_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    return tokens.groupBy("word").agg(best.alias("_first")).select(
        "word", *[F.col(f"_first.{c}").alias(c) for c in carry]
    )


def first_seen_not_in(tokens: DataFrame, seen: DataFrame, order: Sequence[str] = TOKEN_ORDER) -> DataFrame:
    """First occurrences of words that are not members of ``seen`` (exact strings)."""
    return first_seen(tokens, order).join(seen.select("word"), "word", "left_anti")


def vocabulary_growth(lines: DataFrame, tokens: DataFrame, line_order: Sequence[str] = ("arrived_at", "line_id"),
                      rows_per_chunk: int | None = None) -> DataFrame:
    """Per line: words first seen in it, and the vocabulary size so far.

    First occurrences come from a grouped aggregate, are counted per line,
    joined to every line (blank lines bring none) and summed along the line
    order with the chunked global scan.
    """
    firsts = first_seen(tokens).groupBy("line_id").agg(F.count(F.lit(1)).alias("_new"))
    per_line = lines.select(*line_order).join(firsts, "line_id", "left").withColumn(
        "new_words", F.coalesce(F.col("_new"), F.lit(0)).cast("bigint")
    )
    out = running(per_line, [], list(line_order), [Agg("vocabulary", "sum", F.col("new_words"))], rows_per_chunk)
    return out.select("line_id", "new_words", F.col("vocabulary").cast("bigint"))


def window_word_count(tokens: DataFrame, time: str, size: str, slide: str | None = None) -> DataFrame:
    """Tokens per word and (sliding) window of ``time``; empty windows give nothing."""
    w = F.window(F.col(time), size, slide or size)
    return tokens.groupBy("word", w.alias("_w")).agg(F.count(F.lit(1)).alias("count")).select(
        "word", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "count"
    )
