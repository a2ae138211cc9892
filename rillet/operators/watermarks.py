"""Event-time progress over a whole feed in arrival order, and lateness.

A watermark is a prefix maximum of event time along the global arrival
order, less a delay. Computing it with an unpartitioned window would put the
entire feed in one task, so it uses the chunked scan of
:mod:`rillet.operators.scan` with no key: arrival-time chunks are scanned in
parallel and stitched with a small carry table.

The batch forms here advance the watermark after every row, the
deterministic limit of a streaming job whose watermark moves per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Agg, running
from rillet.session import materialize, tasks_for


def _minus_us(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(micros))


def _us(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def watermark_ascending(df: DataFrame, time: str, order: Sequence[str],
                        rows_per_chunk: int | None = None) -> DataFrame:
    """Ascending-timestamp watermark: highest time so far less 1 ms.

    ``out_of_order`` flags rows whose time is below the highest time among
    strictly earlier rows.
    """
    out = running(
        df, [], order,
        [Agg("_max", "max", F.col(time)), Agg("_max_before", "max", F.col(time), exclusive=True)],
        rows_per_chunk,
    )
    return (
        out.withColumn("watermark", _minus_us(F.col("_max"), 1000))
        .withColumn("out_of_order", F.coalesce(F.col(time) < F.col("_max_before"), F.lit(False)))
        .drop("_max", "_max_before")
    )


def watermark_bounded(df: DataFrame, time: str, order: Sequence[str], delay_seconds: float = 2.0,
                      rows_per_chunk: int | None = None, checkpoint: bool = True) -> DataFrame:
    """Bounded-disorder watermark: highest time so far less ``delay``.

    ``watermark_before`` leaves the row out, ``watermark`` includes it, and
    ``behind`` is true when the row's time is below ``watermark_before``.
    Without ``checkpoint``, ``df`` is read several times as it is.
    """
    d = _us(delay_seconds)
    out = running(
        df, [], order,
        [Agg("_max", "max", F.col(time)), Agg("_max_before", "max", F.col(time), exclusive=True)],
        rows_per_chunk, checkpoint,
    )
    return (
        out.withColumn("watermark_before", _minus_us(F.col("_max_before"), d))
        .withColumn("watermark", _minus_us(F.col("_max"), d))
        .withColumn("behind", F.coalesce(F.col(time) < F.col("watermark_before"), F.lit(False)))
        .drop("_max", "_max_before")
    )


def watermark_min_of_feeds(df: DataFrame, time: str, order: Sequence[str], feed: str,
                           delay_seconds: float = 2.0, rows_per_chunk: int | None = None) -> DataFrame:
    """Watermark of several feeds merged: the slowest feed holds it back.

    ``feed_watermark`` is the row's own feed's highest time so far less the
    delay; ``combined`` is the least current watermark of all feeds of ``df``,
    null until every feed has had a row.

    A feed's current maximum is the one that its next rise leaves behind, and
    later rises leave higher ones behind. So the least maximum at a row is the
    least one left behind by any rise after it, or at the end of the input: a
    minimum over the rows that follow, whatever the number of feeds.
    """
    d, never = _us(delay_seconds), -(1 << 63)
    df = materialize(df)
    per_feed = df.groupBy(feed).agg(F.coalesce(F.unix_micros(F.max(time)), F.lit(never)).alias("_last"))
    at_end = per_feed.agg(F.min("_last")).first()[0]
    own = running(
        df, [feed], order,
        [Agg("_max", "max", F.col(time)), Agg("_max_before", "max", F.col(time), exclusive=True)],
        rows_per_chunk, checkpoint=False,
    )
    rises = F.col("_max_before").isNull() & F.col("_max").isNotNull() | (F.col("_max") > F.col("_max_before"))
    left = F.when(rises, F.coalesce(F.unix_micros("_max_before"), F.lit(never)))
    out = running(own.withColumn("_left", left), [], [F.col(c).desc() for c in order],
                  [Agg("_least", "min", F.col("_left"), exclusive=True)], rows_per_chunk)
    least = F.least(F.col("_least"), F.lit(at_end).cast("bigint"))
    return (
        out.withColumn("feed_watermark", _minus_us(F.col("_max"), d))
        .withColumn("combined", F.when(least > never, F.timestamp_micros(least - d)))
        .drop("_max", "_max_before", "_left", "_least")
    )


def classify_lateness(df: DataFrame, time: str, order: Sequence[str], size_seconds: float = 5.0,
                      delay_seconds: float = 2.0, lateness_seconds: float = 2.0, slide_seconds: float | None = None,
                      rows_per_chunk: int | None = None, seen_max_us: int | None = None) -> DataFrame:
    """Class of each row against its event-time window given the watermark.

    ``wm`` is the highest time among strictly earlier rows (all keys) less
    ``delay``. With ``window_end`` the end of the row's window (for sliding
    windows, the latest-ending window that holds the row): ``on_time`` when
    there is no earlier row or ``wm < window_end``; ``late_update`` when
    ``window_end <= wm < window_end + lateness``; ``too_late`` otherwise.
    ``seen_max_us`` carries the highest time of rows that came before ``df``
    (earlier micro-batches of a stream).
    """
    size = _us(size_seconds)
    step = _us(slide_seconds) if slide_seconds else size
    late = _us(lateness_seconds)
    out = running(df, [], order, [Agg("_max_before", "max", F.col(time), exclusive=True)], rows_per_chunk)
    if seen_max_us is not None:
        out = out.withColumn("_max_before", F.greatest("_max_before", F.timestamp_micros(F.lit(seen_max_us))))
    t = F.unix_micros(F.col(time))
    last_start = t - F.pmod(t, F.lit(step))
    wm = F.unix_micros(F.col("_max_before")) - F.lit(_us(delay_seconds))
    end = F.col("_end_us")
    return (
        out.withColumn("_end_us", last_start + F.lit(size))
        .withColumn("window_start", F.timestamp_micros(F.col("_end_us") - F.lit(size)))
        .withColumn("window_end", F.timestamp_micros(end))
        .withColumn("wm", F.timestamp_micros(wm))
        .withColumn(
            "class",
            F.when(F.col("_max_before").isNull() | (wm < end), F.lit("on_time"))
            .when(wm < end + F.lit(late), F.lit("late_update"))
            .otherwise(F.lit("too_late")),
        )
        .drop("_max_before", "_end_us")
    )


def lateness_firings(classified: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Every result of a window count with allowed lateness, corrections included.

    Firing 0 of a ``(key, window)`` is its count of ``on_time`` rows, emitted
    when there is at least one. Each ``late_update`` row then fires again, in
    arrival order, with the on-time rows plus the late rows so far.
    ``too_late`` rows are never counted. Late rows are numbered inside their
    ``(key, window)``, a group no larger than one window of one key.
    """
    from pyspark.sql import Window

    groups = [*key, "window_start", "window_end"]
    counted = materialize(classified.where(F.col("class") != "too_late").select(*dict.fromkeys([*groups, *order]), "class"))
    counted = counted.repartition(tasks_for(counted, counted.count()), *groups)
    on_time = counted.groupBy(*groups).agg(
        F.sum(F.when(F.col("class") == "on_time", 1).otherwise(0)).cast("bigint").alias("_on")
    )
    firing0 = on_time.where(F.col("_on") > 0).select(*groups, F.lit(0).cast("bigint").alias("firing"),
                                                     F.col("_on").alias("count"))
    w = Window.partitionBy(*groups).orderBy(*[F.col(c) for c in order])
    late = (
        counted.where(F.col("class") == "late_update")
        .withColumn("firing", F.row_number().over(w).cast("bigint"))
        .join(on_time, groups)
        .select(*groups, "firing", (F.col("_on") + F.col("firing")).alias("count"))
    )
    return firing0.unionByName(late)


def final_window_counts(classified: DataFrame, key: Sequence[str]) -> DataFrame:
    """Final count per ``(key, window)`` of the rows a late-tolerant window accepts."""
    return (
        classified.where(F.col("class") != "too_late")
        .groupBy(*key, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("count"))
    )
