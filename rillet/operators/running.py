"""Per-key running aggregates in a given order: the trace of a keyed stream.

A keyed streaming aggregate emits one result per input row. In batch form that
trace is a prefix aggregate per key, computed here with the skew-safe scan of
:mod:`rillet.operators.scan`. ``order`` is always a list of columns that
orders each key's rows totally (for readings: arrival time, feed, offset).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Agg, row_frames, running


def running_sum(df: DataFrame, key: Sequence[str], value: str, order: Sequence[str], out: str = "total",
                rows_per_chunk: int | None = None) -> DataFrame:
    """Total of ``value`` so far per key (a streaming word count's output)."""
    return running(df, key, order, [Agg(out, "sum", F.col(value))], rows_per_chunk)


def running_count(df: DataFrame, key: Sequence[str], order: Sequence[str], out: str = "ct",
                  rows_per_chunk: int | None = None) -> DataFrame:
    """Number of the key's rows up to and including each row (1, 2, 3, ...)."""
    return running(df, key, order, [Agg(out, "sum", F.lit(1).cast("bigint"))], rows_per_chunk)


def running_max(df: DataFrame, key: Sequence[str], value: str, order: Sequence[str], keep: str,
                rows_per_chunk: int | None = None) -> DataFrame:
    """Highest ``value`` so far, with ``keep`` taken from the key's first row.

    This is what a keyed ``max`` does: it updates one field and leaves the
    other fields of the first record in place. NaN counts as the largest.
    """
    return running(
        df, key, order,
        [Agg(f"max_{value}", "max", F.col(value)), Agg(f"first_{keep}", "first", F.col(keep))],
        rows_per_chunk,
    )


def running_max_by(df: DataFrame, key: Sequence[str], value: str, order: Sequence[str], carry: Sequence[str],
                   rows_per_chunk: int | None = None) -> DataFrame:
    """The whole row with the highest ``value`` so far; ties go to the earliest row.

    The maximum is taken over ``struct(value, reversed order, carried fields)``
    so a later row with an equal value never displaces an earlier one.
    """
    reversed_order = []
    for c in order:
        dtype = df.schema[c].dataType.typeName()
        col = F.unix_micros(F.col(c)) if dtype == "timestamp" else F.col(c).cast("bigint")
        reversed_order.append((-col).alias(f"r_{c}"))
    best = F.struct(F.col(value).alias("v"), *reversed_order, *[F.col(c) for c in carry])
    out = running(df, key, order, [Agg("_best", "max", best)], rows_per_chunk)
    return out.select(
        "*", F.col("_best.v").alias(f"max_{value}"), *[F.col(f"_best.{c}").alias(f"max_{c}") for c in carry]
    ).drop("_best")


def running_reduce_max(df: DataFrame, key: Sequence[str], value: str, order: Sequence[str],
                       rows_per_chunk: int | None = None) -> DataFrame:
    """An adding ``reduce``: highest ``value`` so far, other fields from the row itself."""
    return running(df, key, order, [Agg(f"max_{value}", "max", F.col(value))], rows_per_chunk)


def rolling_rows(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, preceding: int = 3,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Count and mean of ``value`` over each row and up to ``preceding`` rows before it."""
    return row_frames(
        df, key, order, preceding,
        {
            "ct": lambda frame, _: F.count(F.lit(1)).over(frame),
            f"avg_{value}": lambda frame, _: F.avg(F.col(value)).over(frame),
        },
        rows_per_chunk,
    )


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, out: str = "previous",
                  rows_per_chunk: int | None = None) -> DataFrame:
    """The key's previous row's ``value`` (null on the first row), skew-safe ``lag``."""
    return running(df, key, order, [Agg(out, "prev", F.col(value))], rows_per_chunk)


def retract_changelog(df: DataFrame, key: str, order: Sequence[str], value: str,
                      rows_per_chunk: int | None = None) -> DataFrame:
    """Retract/add changelog of the running ``(count, mean of value)`` per key.

    Step ``n`` of a key emits a retract of the aggregate after step ``n - 1``
    and an add of the new one; the first step emits only the add. Because the
    count grows on every row, consecutive aggregates always differ. The
    retracted aggregate is the sum over the rows strictly before, taken in
    the same scan, so the changelog needs no join back to the key.
    """
    scanned = running(
        df, [key], order,
        [
            Agg("step", "sum", F.lit(1).cast("bigint")),
            Agg("_sum", "sum", F.col(value)),
            Agg("_sum_before", "sum", F.col(value), exclusive=True),
        ],
        rows_per_chunk,
    )
    adds = scanned.select(key, "step", F.lit(True).alias("is_add"), F.col("step").alias("ct"),
                          (F.col("_sum") / F.col("step")).alias(f"avg_{value}"))
    retracts = scanned.where(F.col("step") > 1).select(
        key, "step", F.lit(False).alias("is_add"), (F.col("step") - 1).alias("ct"),
        (F.col("_sum_before") / (F.col("step") - 1)).alias(f"avg_{value}"))
    return adds.unionByName(retracts)
