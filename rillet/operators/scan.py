"""Skew-safe running aggregates and bounded row frames over a keyed order.

A plain ``Window.partitionBy(key).orderBy(order)`` sorts each key in one task,
so a key holding a third of all rows becomes one enormous task. The functions
here give the same exact results while splitting hot keys:

1. If no key has more than ``rows_per_chunk`` rows, the plain window is used.
2. Otherwise the rows are range-partitioned by key and the full order, so
   chunks hold about equally many rows however skewed or tied the values are.
   The chunk of each row is written with it.
3. The running aggregate is computed inside each ``(key, chunk)``, which is
   one bounded window partition.
4. Only a key that spans several chunks needs more. Its totals per chunk are
   combined with a window over earlier chunks into a carry-in and folded into
   the local value. Chunks follow the key's order, so there are fewer
   carry-ins than chunks, and they are broadcast.

Only associative aggregates are offered: sum, max, min, first and the
previous row's value (inside a chunk a ``lag``; at a chunk's first row the
last value of the nearest earlier chunk). Longer bounded frames
(``rows BETWEEN k PRECEDING AND CURRENT ROW``) first number the rows of each
key exactly with the running count, then cut the numbered rows into fixed
blocks whose first ``k`` rows see a copy of the previous block's last ``k``
rows. Internally the keys travel as one struct column, which is never null
and compares null fields as equal, so a null key is one key like any other
and every join stays a plain equi-join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import materialize, tasks_for

# Rows per window partition of a hot key; larger keys are split into chunks.
DEFAULT_ROWS_PER_CHUNK = 250_000

# Range partitioning keeps its bounds on the driver, so very large inputs get larger chunks, not more.
MAX_CHUNKS = 10_000

# Session setting that overrides the default chunk size.
ROWS_PER_CHUNK_CONF = "spark.rillet.scan.rowsPerChunk"

_KINDS = ("sum", "max", "min", "first", "prev")


def resolve_rows_per_chunk(df: DataFrame, rows_per_chunk: int | None) -> int:
    """The explicit value, else the session setting, else the default."""
    if rows_per_chunk is not None:
        return int(rows_per_chunk)
    return int(df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK)))


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` of ``expr`` over the key's rows so far.

    ``exclusive`` leaves the current row out (rows strictly before it).
    ``prev`` is the previous row's value (``lag`` by one), null on a key's
    first row.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {self.kind!r}")


def _window_value(kind: str, c: Column, w) -> Column:
    if kind == "sum":
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    return F.first(c).over(w)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry + local, local, carry)
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    return F.coalesce(carry, local)


def with_chunks(df: DataFrame, keys: list[str], order: list[str], rows_per_chunk: int) -> DataFrame:
    """Add ``__chunk``: about ``rows_per_chunk`` rows that follow each other in the order of key and ``order``.

    The bounds come from a sample, which another plan would draw differently,
    so the rows are written with their chunk.
    """
    parts = min(max(1, -(-df.count() // rows_per_chunk)), MAX_CHUNKS)
    placed = df.repartitionByRange(parts, *keys, *order)
    return materialize(placed.withColumn("__chunk", F.spark_partition_id().cast("bigint")))


def _any_hot(df: DataFrame, rows: int, rows_per_chunk: int) -> bool:
    if rows <= rows_per_chunk:
        return False
    return not df.groupBy("__kid").count().where(F.col("count") > rows_per_chunk).isEmpty()


def _local(a: Agg, ordered) -> Column:
    """The aggregate within one window partition; a previous value is wrapped, so that null is a value too."""
    if a.kind == "prev":
        return F.lag(F.struct(a.expr.alias("v")), 1).over(ordered)
    return _window_value(a.kind, a.expr, ordered.rowsBetween(Window.unboundedPreceding, -1 if a.exclusive else 0))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Agg],
    rows_per_chunk: int | None = None,
    checkpoint: bool = True,
    go_on: bool = False,
) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to each row.

    ``order`` must be a total order within the key (unique per row); sums,
    maxima and minima also take descending columns. With no
    keys the whole input is one ordered sequence, always cut into chunks, so
    a global prefix value never runs in a single task. The input is read
    several times, so it is written first unless the caller says it already is.
    With ``go_on``, a next call with the same keys and order scans the rows as
    they were dealt here, and aggregates may use the values of this call.
    """
    keys, order = list(keys), list(order)
    rows_per_chunk = resolve_rows_per_chunk(df, rows_per_chunk)
    if "__kid" not in df.columns:
        if checkpoint:
            df = materialize(df)
        df = df.withColumn("__kid", F.struct(*keys) if keys else F.lit(0))
        rows = df.count()
        if keys and not _any_hot(df, rows, rows_per_chunk):
            df = df.repartition(tasks_for(df, rows), "__kid")
        else:
            df = with_chunks(df, ["__kid"], order, rows_per_chunk)
    elif "__chunk" in df.columns:
        df = materialize(df)
    dealt = ["__kid", "__chunk"]
    if "__chunk" not in df.columns:
        ordered = Window.partitionBy("__kid").orderBy(*order)
        values = {a.name: _local(a, ordered)["v"] if a.kind == "prev" else _local(a, ordered) for a in aggs}
        return df.withColumns(values).drop(*([] if go_on else dealt))

    chunked = df
    ordered = Window.partitionBy(*dealt).orderBy(*order)
    scanned = chunked.repartition(tasks_for(chunked, chunked.count()), *dealt).withColumns({f"__local_{a.name}": _local(a, ordered) for a in aggs})

    # Totals per chunk of the keys that span several, folded over earlier chunks into a carry-in.
    totals = []
    for a in aggs:
        if a.kind == "first":
            totals.append(F.min_by(a.expr, F.struct(*order)).alias(f"__tot_{a.name}"))
        elif a.kind == "prev":
            totals.append(F.max_by(F.struct(a.expr.alias("v")), F.struct(*order)).alias(f"__tot_{a.name}"))
        else:
            totals.append(getattr(F, a.kind)(a.expr).alias(f"__tot_{a.name}"))
    spans = chunked.groupBy("__kid").agg(F.min("__chunk").alias("__from"), F.max("__chunk").alias("__to"))
    split = spans.where("__from < __to").select("__kid")
    per_chunk = chunked.join(F.broadcast(split), "__kid", "left_semi").groupBy("__kid", "__chunk").agg(*totals)
    earlier = Window.partitionBy("__kid").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        "__kid",
        "__chunk",
        *[(F.last(F.col(f"__tot_{a.name}")).over(earlier) if a.kind == "prev"
           else _window_value(a.kind, F.col(f"__tot_{a.name}"), earlier)).alias(f"__carry_{a.name}") for a in aggs],
    )

    out = scanned.join(F.broadcast(carry), ["__kid", "__chunk"], "left")
    for a in aggs:
        if a.kind == "prev":
            value = F.coalesce(F.col(f"__local_{a.name}"), F.col(f"__carry_{a.name}"))["v"]
        else:
            value = _combine(a.kind, F.col(f"__carry_{a.name}"), F.col(f"__local_{a.name}"))
        out = out.withColumn(a.name, value)
    drop = ([] if go_on else dealt) + [f"__local_{a.name}" for a in aggs] + [f"__carry_{a.name}" for a in aggs]
    return out.drop(*drop)


FrameSpec = Callable[[Window, Window], Column]


def row_frames(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    preceding: int,
    columns: dict[str, FrameSpec],
    rows_per_chunk: int | None = None,
    row_number: str = "_rn",
) -> DataFrame:
    """Add columns computed over each row and up to ``preceding`` rows before it.

    Each entry of ``columns`` maps a name to ``fn(frame, ordered)`` where
    ``frame`` is the ``rowsBetween(-preceding, 0)`` window and ``ordered`` the
    same partition and order without a frame (for ``lag``). The row's exact
    position within its key is kept in ``row_number`` (from 1).
    """
    if preceding < 0:
        raise ValueError("preceding must be >= 0")
    keys = list(keys)
    rows_per_chunk = resolve_rows_per_chunk(df, rows_per_chunk)
    block = max(rows_per_chunk, preceding + 1)
    numbered = running(df, keys, order, [Agg(row_number, "sum", F.lit(1).cast("bigint"))], rows_per_chunk)
    # The last rows of a block are copied to the next one, where they only serve as preceding rows.
    last = F.pmod(F.col(row_number) - 1, F.lit(block)) >= block - preceding
    copies = F.when(last, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    numbered = numbered.withColumn("__copy", F.explode(copies))
    numbered = numbered.withColumn("__block", F.floor((F.col(row_number) - 1) / block).cast("bigint") + F.col("__copy"))
    ordered = Window.partitionBy(*keys, "__block").orderBy(row_number)
    frame = ordered.rowsBetween(-preceding, Window.currentRow)
    out = numbered
    for name, fn in columns.items():
        out = out.withColumn(name, fn(frame, ordered))
    return out.where(F.col("__copy") == 0).drop("__block", "__copy")
