"""Keyed alerts and timers: jumps between successive readings, echo with a
delayed timer, and a resettable "has not fallen" timer.

These are keyed-state programs in a streaming engine. In batch form each is a
composition of a skew-safe ``lag``, running counts and independent segments,
so the result is the same as replaying the rows through the state machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Agg, resolve_rows_per_chunk, running, with_chunks
from rillet.session import materialize, ship_package, tasks_for


def jump_alert(df: DataFrame, key: Sequence[str], value: str, order: Sequence[str], threshold: float = 10.0,
               rows_per_chunk: int | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row by more than ``threshold``.

    Adds ``previous`` and ``current``. A first row never alerts, a difference
    of exactly ``threshold`` does not, and a pair with NaN never alerts.
    """
    framed = running(df, key, order, [Agg("previous", "prev", F.col(value))], rows_per_chunk)
    cur = F.col(value)
    prev = F.col("previous")
    return framed.where(
        prev.isNotNull() & ~F.isnan(prev) & ~F.isnan(cur) & (F.abs(cur - prev) > F.lit(threshold))
    ).withColumn("current", cur)


def delayed_timer(df: DataFrame, key: str, time: str, delay_seconds: float = 5.0,
                  carry: Sequence[str] = ("feed", "msg_offset")) -> DataFrame:
    """Echo each row at once and fire one timer per key and due time.

    Rows become ``kind = 'echo'`` at their own time; each arms a timer due at
    time plus ``delay``, and timers of one key due at the same instant
    collapse into one ``kind = 'timer'`` row. Input that ends fires them all.
    """
    d = int(round(delay_seconds * 1_000_000))
    echo = df.select(F.lit("echo").alias("kind"), F.col(key).alias("id"), F.col(time).alias("at"),
                     *[F.col(c) for c in carry])
    timers = (
        df.select(F.col(key).alias("id"), F.timestamp_micros(F.unix_micros(time) + F.lit(d)).alias("at"))
        .distinct()
        .select(F.lit("timer").alias("kind"), "id", "at", *[F.lit(None).cast(df.schema[c].dataType).alias(c)
                                                            for c in carry])
    )
    return echo.unionByName(timers)


def no_drop_alert(df: DataFrame, key: str, value: str, time: str, order: Sequence[str],
                  horizon_seconds: float = 5.0, rows_per_chunk: int | None = None) -> DataFrame:
    """Alerts when a key's ``value`` has not fallen for ``horizon`` of ``time``.

    Per key in order: a row that finds no timer armed arms one at
    ``time + horizon``; a value strictly lower than the previous row's re-arms
    it; an equal or higher value leaves it. A timer due at or before a row's
    time fires first (``alert_at`` = due time) and disarms; input that ends
    fires what is pending. Comparisons with NaN are false.

    Batch form: a row with a drop, or one that comes ``horizon`` or more after
    its predecessor, always (re-)arms, whatever came before. Those rows cut a
    key into independent segments, whose sorted times are replayed one after
    the other. The last timer of a segment fires when the next segment starts
    at or after it is due, or when there is none; so the time at which the next
    one starts comes at the end of the segment's own times. A segment of more than
    ``rows_per_chunk`` rows, as of a sensor stuck on one value, is cut into
    chunks that are replayed in parallel, see :func:`_long_timers`.
    """
    h = int(round(horizon_seconds * 1_000_000))
    framed = running(df, [key], order, [Agg("_pv", "prev", F.col(value)), Agg("_pt", "prev", F.col(time))],
                     rows_per_chunk, go_on=True)
    t = F.unix_micros(F.col(time))
    starts = framed.withColumn(
        "_cut",
        (
            F.col("_pt").isNull()
            | F.coalesce(~F.isnan(value) & ~F.isnan("_pv") & (F.col(value) < F.col("_pv")), F.lit(False))
            | (t - F.unix_micros(F.col("_pt")) >= F.lit(h))
        ).cast("bigint"),
    ).withColumn("_t", t)
    numbered = running(starts, [key], order, [Agg("_seg", "sum", F.col("_cut"))], rows_per_chunk)
    numbered = materialize(numbered.select(key, "_seg", "_t", "_cut"))
    ship_package(df.sparkSession)
    limit = resolve_rows_per_chunk(df, rows_per_chunk)
    segment, tasks = F.struct(key, "_seg"), tasks_for(numbered, numbered.count())
    # A segment has one cut, its first row.
    more = numbered.where("_cut = 0").repartition(tasks, key, "_seg").groupBy(key, "_seg").count()
    long = materialize(more.where(F.col("count") >= limit).select(segment.alias("_s")))
    own, ended = F.struct("_seg", F.lit(False).alias("_end")), F.struct((F.col("_seg") - 1).alias("_seg"), F.lit(True).alias("_end"))
    times = numbered.select(key, F.inline(F.when(F.col("_cut") == 1, F.array(own, ended)).otherwise(F.array(own))), "_t")
    some_long = not long.isEmpty()
    short = times.join(F.broadcast(long), segment == F.col("_s"), "left_anti") if some_long else times
    in_order = short.repartition(tasks, key, "_seg").sortWithinPartitions(key, "_seg", "_end", "_t")
    kind = df.schema[key].dataType.simpleString()
    fired = in_order.mapInArrow(_replay(key, h), f"`{key}` {kind}, _due bigint")
    if some_long:
        within = times.join(F.broadcast(long), segment == F.col("_s"), "left_semi")
        timers = materialize(_long_timers(within.where("NOT _end").drop("_end"), key, h, limit))
        following = within.where("_end").select(key, "_seg", F.col("_t").alias("_next"))
        last = timers.where("_pending").join(following, [key, "_seg"], "left").where("_next IS NULL OR _next >= _due")
        fired = fired.union(timers.where("NOT _pending").select(key, "_due")).union(last.select(key, "_due"))
    return fired.select(        F.col(key).alias("id"), F.timestamp_micros("_due").alias("alert_at")
    )


def _long_timers(times: DataFrame, key: str, horizon: int, rows_per_chunk: int) -> DataFrame:
    """Timers of long segments, with the chunks of a segment replayed in parallel.

    ``_pending`` is true for the last one of a segment, which fires unless the next segment starts before it is due.

    What a chunk does depends only on when the timer that comes in is due.
    Each chunk first states when the timer that goes out is due, for every
    case of the one that comes in. Going through these short summaries gives
    each chunk its incoming timer, and then all chunks can be replayed.
    """
    # A time counts once: a timer armed at it is due later.
    segments = times.select(F.struct(key, "_seg").alias("_s"), "_t").distinct()
    chunks = with_chunks(segments, ["_s"], ["_t"], rows_per_chunk)
    # Numbers serve as keys of the grouped functions, which then need not know the type of ``key``.
    numbers = materialize(chunks.select("_s").distinct().withColumn("_no", F.monotonically_increasing_id()))
    chunks = materialize(chunks.join(numbers, "_s").select("_no", "__chunk", "_t"))

    def summarise(chunk: pd.DataFrame) -> pd.DataFrame:
        enters, leaves = timer_cases(np.sort(chunk["_t"].to_numpy()), horizon)
        return pd.DataFrame({"_no": chunk["_no"].iloc[0], "__chunk": chunk["__chunk"].iloc[0], "_enter": enters, "_leave": leaves})

    def follow(cases: pd.DataFrame) -> pd.DataFrame:
        due, incoming = None, []
        for number, case in cases.sort_values(["__chunk", "_enter"]).groupby("__chunk"):
            incoming.append((number, due))
            at = 0 if due is None else int(np.searchsorted(case["_enter"], due))
            due = int(case["_leave"].iloc[at]) if at < len(case) else due
        rows = [(cases["_no"].iloc[0], number, came, None) for number, came in incoming]
        rows.append((cases["_no"].iloc[0], None, None, due))
        return pd.DataFrame(rows, columns=["_no", "__chunk", "_in", "_last"]).astype("Int64")

    def fire(chunk: pd.DataFrame) -> pd.DataFrame:
        t, due, fired = np.sort(chunk["_t"].to_numpy()), chunk["_in"].iloc[0], []
        due = t[0] + horizon if pd.isna(due) else int(due)
        while (at := int(np.searchsorted(t, due))) < len(t):
            fired.append(due)
            due = t[at] + horizon
        return pd.DataFrame({"_no": chunk["_no"].iloc[0], "_due": np.array(fired, "int64")})

    cases = chunks.groupBy("_no", "__chunk").applyInPandas(summarise, "_no bigint, __chunk bigint, _enter bigint, _leave bigint")
    known = materialize(cases.groupBy("_no").applyInPandas(follow, "_no bigint, __chunk bigint, _in bigint, _last bigint"))
    entered = chunks.join(known.where("__chunk IS NOT NULL").drop("_last"), ["_no", "__chunk"])
    fired = entered.groupBy("_no", "__chunk").applyInPandas(fire, "_no bigint, _due bigint").withColumn("_pending", F.lit(False))
    last = known.where("__chunk IS NULL").select("_no", F.col("_last").alias("_due"), F.lit(True).alias("_pending"))
    return fired.union(last).join(numbers, "_no").select(F.col("_s")[key].alias(key), "_s._seg", "_due", "_pending")


def timer_cases(times: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """When the timer leaving a chunk is due, by when the one that enters it is due.

    ``times`` are distinct and in order. A timer that enters due up to
    ``enters[i]``, and after the entry before, makes the one that leaves due at
    ``leaves[i]``. A timer due after the last entry passes through unchanged.
    """
    following = np.searchsorted(times, times + horizon)
    # The last row that re-arms the timer, starting from each row: steps are doubled until none is left.
    last = np.where(following < len(times), following, np.arange(len(times)))
    while not np.array_equal(further := last[last], last):
        last = further
    # The timer that enters was armed before the first row, so it is due less than a horizon after it.
    reached = min(len(times), int(np.searchsorted(times, times[0] + horizon)) + 1)
    leaves = times[last[:reached]] + horizon
    ends = np.flatnonzero(np.append(leaves[1:] != leaves[:-1], True))
    return times[ends], leaves[ends]


def _replay(name: str, horizon: int):
    """Timers that fire, from sorted rows of key, segment, whether the row ends the segment, and time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, due, kind = None, None, None
        for batch in batches:
            kind, fired = batch.schema.field(0).type, []
            for key, number, end, time in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if segment != (key, number):
                    if due is not None:
                        fired.append((segment[0], due))
                    segment, due = (key, number), None if end else time + horizon
                elif time >= due:
                    fired.append((key, due))
                    due = None if end else time + horizon
                elif end:
                    due = None
            if fired:
                yield table(fired, kind)
        if due is not None:
            yield table([(segment[0], due)], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [kind, pa.int64()], strict=True)], [name, "_due"])

    return run
