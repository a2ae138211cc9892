"""Keyed windows: tumbling, sliding and session windows of a time column, and
count windows over a key's rows in order.

Time windows are ``[start, end)``, aligned to the epoch (plus an optional
offset) and only emitted when they hold a row. They group by
``(key, window)``, so a hot key is spread over its windows. There can be about
as many windows as rows: ``tasks`` says over how many partitions they are
dealt, otherwise the session's setting holds for any size of input. Sessions and count windows number rows with the skew-safe scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import ship_package
from rillet.operators.scan import Agg, row_frames, running

#: Result rows of a user's window function that are passed on together.
OUTPUT_ROWS = 10_000


def time_window(df: DataFrame, key: Sequence[str], time: str, size: str, slide: str | None = None,
                offset: str | None = None) -> DataFrame:
    """Assign rows to tumbling (``slide`` None) or sliding windows of ``time``.

    Adds ``window_start`` and ``window_end``; a row appears once per window
    that contains it.
    """
    w = F.window(F.col(time), size, slide or size, offset) if offset else F.window(F.col(time), size, slide or size)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def window_aggregate(df: DataFrame, key: Sequence[str], time: str, size: str, aggs: Sequence[Column],
                     slide: str | None = None, offset: str | None = None, tasks: int | None = None) -> DataFrame:
    """``aggs`` per key and window; the window bounds are returned as columns."""
    w = F.window(F.col(time), size, slide or size, offset) if offset else F.window(F.col(time), size, slide or size)
    placed = df.withColumn("_w", w)
    res = (placed.repartition(tasks, *key, "_w") if tasks else placed).groupBy(*key, "_w").agg(*aggs)
    rest = [c for c in res.columns if c not in key and c != "_w"]
    return res.select(*key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)


def window_count(df: DataFrame, key: Sequence[str], time: str, size: str, slide: str | None = None,
                 offset: str | None = None, tasks: int | None = None) -> DataFrame:
    """Number of rows per key and window (tumbling, sliding or offset)."""
    return window_aggregate(df, key, time, size, [F.count(F.lit(1)).alias("count")], slide, offset, tasks)


def sessions(df: DataFrame, key: Sequence[str], time: str, gap_seconds: float,
             rows_per_chunk: int | None = None, tasks: int | None = None) -> DataFrame:
    """Count per session: a new session starts when a row comes more than
    ``gap_seconds`` after the previous row of its key; rows exactly ``gap``
    apart stay together. A session spans ``[first, last + gap)``.

    Rows of a key in one time slot as long as the gap always share a session,
    so they are first reduced to one row per slot. Only those are put in order:
    the end of the slot before comes from a skew-safe ``lag``, the session
    number from a running count of session starts.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    at = F.unix_micros(time)
    placed = df.withColumn("_slot", at - F.pmod(at, F.lit(max(gap_us, 1))))
    slots = (placed.repartition(tasks, *key, "_slot") if tasks else placed).groupBy(*key, "_slot").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    with_prev = running(slots, key, ["_slot"], [Agg("_prev", "prev", F.col("_last"))], rows_per_chunk, go_on=True)
    starts = with_prev.withColumn("_new", (F.col("_prev").isNull() | (F.col("_first") - F.col("_prev") > gap_us)).cast("bigint"))
    numbered = running(starts, key, ["_slot"], [Agg("_session", "sum", F.col("_new"))], rows_per_chunk)
    return (numbered.repartition(tasks, *key, "_session") if tasks else numbered).groupBy(*key, "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last") + F.lit(gap_us)).alias("session_end"),
        F.sum("_rows").alias("count"),
    ).drop("_session")


def count_tumble(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, size: int = 5,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """One result per ``size`` consecutive rows of a key; a partial tail gives nothing."""
    numbered = running(df, key, order, [Agg("_rn", "sum", F.lit(1).cast("bigint"))], rows_per_chunk)
    return (
        numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / size).cast("bigint") + 1)
        .groupBy(*key, "window_no")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(value).alias(f"avg_{value}"))
        .where(F.col("count") == size)
    )


def count_slide(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, size: int = 5,
                slide: int = 2, rows_per_chunk: int | None = None) -> DataFrame:
    """On every ``slide``-th row of a key, a result over it and up to ``size - 1`` rows before."""
    framed = row_frames(
        df, key, order, size - 1,
        {
            "count": lambda frame, _: F.count(F.lit(1)).over(frame),
            f"avg_{value}": lambda frame, _: F.avg(F.col(value)).over(frame),
        },
        rows_per_chunk, row_number="n",
    )
    return framed.where(F.pmod(F.col("n"), F.lit(slide)) == 0).select(
        *key, "n", F.col("count").cast("bigint"), f"avg_{value}"
    )


def window_apply(df: DataFrame, key: Sequence[str], time: str, size: str,
                 fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterable[tuple]], schema: T.StructType | str) -> DataFrame:
    """Hand every row of each ``(key, window)`` to ``fn(group_key, parts)``.

    ``fn`` gets the grouping values ``(*key, window_start, window_end)`` and
    the window's rows as an iterator of pandas frames, so a window may be
    larger than the memory of a task. It returns an iterable of output rows
    (tuples in the order of ``schema``), which are passed on as they come.
    """
    ship_package(df.sparkSession)
    names = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fieldNames()

    group = [*key, "window_start", "window_end"]
    in_order = time_window(df, key, time, size).repartition(*group).sortWithinPartitions(*group)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        """Each window's rows, in as many parts as there are batches with some of them."""
        for batch in batches:
            number = batch.groupby(group, sort=False, dropna=False).ngroup().to_numpy()
            starts = np.flatnonzero(np.diff(number, prepend=-1))
            values, rest = zip(*(batch[c].iloc[starts] for c in group), strict=True), batch.drop(columns=group)
            for value, start, end in zip(values, starts, [*starts[1:], len(batch)], strict=True):
                yield value, rest.iloc[start:end]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = groupby(parts(batches), key=itemgetter(0))
        rows = chain.from_iterable(fn(value, map(itemgetter(1), same)) for value, same in windows)
        while block := list(islice(rows, OUTPUT_ROWS)):
            yield pd.DataFrame.from_records(block, columns=names)

    return in_order.mapInPandas(run, schema)
