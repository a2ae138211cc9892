"""Each message of a stream once, however late a copy of it comes.

A feed numbers its messages, so the messages seen so far are a few ranges of
offsets. Keeping the ranges instead of every message id keeps the state small
on a feed that never ends. Offsets are handled in blocks of fixed size, so no
task sees more than one block of a feed at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import materialize
from rillet.streaming.parts import BatchParts

#: Offsets per block.
BLOCK = 1 << 18


def split_deliveries(batch: DataFrame, seen: DataFrame, feed: Sequence[str] = ("feed",), offset: str = "msg_offset",
                     block: int = BLOCK, rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The messages of ``batch`` that are in no range of ``seen``, each once, and the ranges with them added.

    Ranges have the ``feed`` columns and ``block``, ``low`` and ``high``. Copies
    of a message are equal, so any of them serves. ``rows`` is the size of the
    batch, if it is known.
    """
    feed = list(feed)
    columns = batch.columns
    messages = batch.select(
        *feed, F.floor(F.col(offset) / block).alias("block"), F.col(offset).alias("low"), F.col(offset).alias("high"), F.struct(*columns).alias("message"))
    # Two partitions for each block's worth of messages: a task gets few blocks, however large the batch is.
    tasks = max(2 * -(-(batch.count() if rows is None else rows) // block), batch.sparkSession.sparkContext.defaultParallelism)
    both = messages.unionByName(seen, allowMissingColumns=True).repartition(tasks, *feed, "block")
    # A second copy finds its offset reached by the first.
    by_offset = Window.partitionBy(*feed, "block").orderBy("low", F.col("message").isNotNull())
    earlier = by_offset.rowsBetween(Window.unboundedPreceding, -1)
    both = materialize(both.withColumn("reach", F.max("high").over(earlier)))
    fresh = both.where("message IS NOT NULL AND (reach IS NULL OR reach < low)").select("message.*")
    starts = F.when(F.col("reach").isNull() | (F.col("reach") + 1 < F.col("low")), 1).otherwise(0)
    ranges = both.drop("message").withColumn("_range", F.sum(starts).over(Window.partitionBy(*feed, "block").orderBy("low", "high")
                                                                         .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return fresh, ranges.groupBy(*feed, "block", "_range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_range")


def each_once(spark: SparkSession, out_dir: str, handle: Callable[[DataFrame, int], None], feed: str = "feed int",
              decode: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``handle`` each message only the first time it comes.

    The ranges seen are kept under ``out_dir/seen``; ``feed`` declares the
    columns that name a feed. ``decode`` turns messages into what ``handle``
    gets, one row for each; it runs once, before copies are told apart.
    """
    names = [column.split()[0] for column in feed.split(",")]
    seen = BatchParts(spark, f"{out_dir}/seen", f"{feed}, block long, low long, high long")

    def step(batch: DataFrame, batch_id: int) -> None:
        fresh, ranges = split_deliveries(decode(batch) if decode else batch, seen.latest(before=batch_id), names, rows=batch.count())
        handle(fresh, batch_id)
        seen.write(ranges, batch_id)

    return step
