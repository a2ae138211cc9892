"""Correct the window counts of a live job with the readings it had to set aside.

The table keeps what the live job counted and what came too late in columns of
their own, and ``count`` is their sum. So a repair can be repeated, or made again
after more late readings have come, without counting any reading twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.sinks.stores import KeyedTable

WINDOW = ["id", "window_start", "window_end"]
SCHEMA = "id string, window_start timestamp, window_end timestamp, live_count long, late_count long, count long"


def counts_table(spark: SparkSession, folder: str, live: DataFrame) -> KeyedTable:
    """The live job's counts (``id``, window and ``count``) as a table that can be repaired."""
    seed = live.select(*WINDOW, F.col("count").alias("live_count"), F.lit(0).alias("late_count"), "count")
    return KeyedTable(spark, folder, WINDOW, T.StructType.fromDDL(SCHEMA), seed)


def repair_counts(table: KeyedTable, late: DataFrame) -> DataFrame:
    """Add all readings set aside so far (with ``id`` and window) to the table and return the windows that have any.

    Windows that the live job never counted are inserted.
    """
    found = late.groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("late_count"))
    live = table.read().select(*WINDOW, "live_count")
    live_count = F.coalesce("live_count", F.lit(0))
    corrected = found.join(live, WINDOW, "left").select(*WINDOW, live_count.alias("live_count"), "late_count", (live_count + F.col("late_count")).alias("count"))
    return table.upsert(corrected).where("late_count > 0")
