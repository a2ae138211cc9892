"""Grouped aggregates, distinct groups and SQL over a named view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count_avg(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count and mean of ``value`` per key (partial aggregates combined map-side)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("ct"), F.avg(value).alias(f"avg_{value}"))


def group_count(df: DataFrame, keys: Sequence[str], out: str = "ct") -> DataFrame:
    """Number of rows per composite key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def group_distinct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``keys`` (a GROUP BY without aggregates)."""
    return df.select(*keys).distinct()


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` over it.

    The view is a name for the same plan, batch or streaming, so Catalyst
    optimizes the SQL together with the DataFrame that feeds it.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
