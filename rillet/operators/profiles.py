"""Summaries of the feeds: arrival delay, per-minute statistics and sketches.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the quantile summary of ``percentile_approx``), which are
partial aggregates with bounded memory per group. Exact quantiles rank rows
with the skew-safe running count instead of collecting a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Agg, running
from rillet.session import materialize


def truncate_seconds(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (independent of time zone)."""
    us = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def exact_quantiles(df: DataFrame, key: Sequence[str], value: str, tiebreak: Sequence[str],
                    quantiles: dict[str, float], rows_per_chunk: int | None = None,
                    checkpoint: bool = True) -> DataFrame:
    """Nearest-rank quantiles per key: the smallest value with at least ``q`` of rows at or below it.

    Rows are ranked by ``(value, tiebreak)`` with the chunked running count;
    the row at rank ``ceil(q * n)`` is the answer. No group is collected.
    """
    key = list(key)
    if checkpoint:
        df = materialize(df)
    ranked = running(df, key, [value, *tiebreak], [Agg("_rank", "sum", F.lit(1).cast("bigint"))], rows_per_chunk,
                     checkpoint=False)
    sizes = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    picks = []
    for name, q in quantiles.items():
        picks.append(
            F.max(F.when(F.col("_rank") == F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1)), F.col(value)))
            .alias(name)
        )
    return ranked.join(sizes, key).groupBy(*key).agg(*picks)


def arrival_delay_profile(readings: DataFrame, hour_seconds: int = 3600) -> DataFrame:
    """Per feed and event-time hour: count, exact p50/p99 and maximum of arrival delay,
    and the number of readings more than 10 seconds late."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("rt")) / F.lit(1_000_000.0)
    d = readings.select("feed", "msg_offset", "rt", "arrived_at").withColumn("delay", delay)
    d = materialize(d.withColumn("hour", truncate_seconds(F.col("rt"), hour_seconds)))
    base = d.groupBy("feed", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("delay").alias("max_delay"),
        F.sum(F.when(F.col("delay") > 10, 1).otherwise(0)).cast("bigint").alias("late_10s"),
    )
    qs = exact_quantiles(d, ["feed", "hour"], "delay", ["msg_offset"], {"p50": 0.5, "p99": 0.99}, checkpoint=False)
    return base.join(qs, ["feed", "hour"]).select("feed", "hour", "n", "p50", "p99", "max_delay", "late_10s")


def minute_summary(readings: DataFrame, key: Sequence[str] = ("source", "id")) -> DataFrame:
    """Per key and event-time minute: count, NaN count, and min/max/mean of the non-NaN temps."""
    clean = F.when(~F.isnan("temp"), F.col("temp"))
    return (
        readings.withColumn("minute", truncate_seconds(F.col("rt"), 60))
        .groupBy(*key, "minute")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.isnan("temp").cast("bigint")).alias("n_nan"),
            F.min(clean).alias("min_temp"),
            F.max(clean).alias("max_temp"),
            F.avg(clean).alias("avg_temp"),
        )
    )


def approx_distinct_per_bucket(tokens: DataFrame, time: str, bucket_seconds: int = 3600,
                               rsd: float = 0.01) -> DataFrame:
    """Per time bucket: exact token count and a HyperLogLog++ estimate of distinct words."""
    return (
        tokens.withColumn("hour", truncate_seconds(F.col(time), bucket_seconds))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_tokens"),
             F.approx_count_distinct("word", rsd).cast("double").alias("est_distinct"))
    )


def approx_quantiles(readings: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per key: count and approximate p50/p90/p99 of the non-NaN values.

    ``percentile_approx`` returns actual values whose rank error is at most
    ``n / accuracy``.
    """
    v = readings.where(~F.isnan(value))
    return v.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(key, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitters(tokens: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Words whose count is at least ``report_share`` of all tokens, with their counts.

    Counts are exact partial aggregates (bounded memory per task, spilled as
    needed), so every word at 1% or more is reported, none below 0.5%, and
    the estimate carries no error. The total joins as a one-row table.
    """
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = tokens.agg(F.count(F.lit(1)).alias("_n")).withColumn("_j", F.lit(1))
    return (
        counts.withColumn("_j", F.lit(1))
        .join(F.broadcast(total), "_j")
        .where(F.col("est_count") >= F.col("_n") * F.lit(report_share))
        .select("word", "est_count")
    )


def feed_quality(raw: DataFrame, fault_value: float = -127.0, late_seconds: float = 10.0) -> DataFrame:
    """Per feed and arrival hour: what the feed delivered and how much of it was usable.

    ``delivered`` counts deliveries, copies included; ``messages`` distinct
    messages and ``redelivered`` the difference. Rejected messages are
    counted by reason; among valid readings, ``nan_temps`` counts NaN,
    ``fault_temps`` the sensors' fault value and ``late`` readings arriving
    more than ``late_seconds`` after their event time. Both sides are partial
    aggregates joined on the small ``(feed, hour)`` key.
    """
    from rillet.sources.feeds import classify_lines, dedupe_messages

    hour = truncate_seconds(F.col("arrived_at"), 3600)
    delivered = raw.groupBy("feed", hour.alias("hour")).agg(F.count(F.lit(1)).alias("delivered"))
    c = classify_lines(dedupe_messages(raw))
    ok = F.col("reason").isNull()
    delay = F.unix_micros("arrived_at") - F.unix_micros("rt")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    stats = c.groupBy("feed", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        n(F.col("reason") == "null_line").alias("null_line"),
        n(F.col("reason") == "too_few_fields").alias("too_few_fields"),
        n(F.col("reason") == "bad_ts").alias("bad_ts"),
        n(F.col("reason") == "bad_temp").alias("bad_temp"),
        n(ok & F.isnan("temp")).alias("nan_temps"),
        n(ok & (F.col("temp") == F.lit(fault_value))).alias("fault_temps"),
        n(ok & (delay > F.lit(int(late_seconds * 1_000_000)))).alias("late"),
    )
    return delivered.join(stats, ["feed", "hour"]).select(
        "feed", "hour", "delivered", "messages", (F.col("delivered") - F.col("messages")).alias("redelivered"),
        "null_line", "too_few_fields", "bad_ts", "bad_temp", "nan_temps", "fault_temps", "late")
