"""Projections, filters, routing and merges of readings and raw messages.

Routing to several outputs is a label column computed once; each output is a
filter on it, so one pass over the input serves every branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_keep_inner


def above(value: Column, threshold: float) -> Column:
    """``value > threshold`` with NaN never passing (Spark orders NaN above all numbers)."""
    return ~F.isnan(value) & (value > F.lit(threshold))


def filter_above(df: DataFrame, value: str, threshold: float = 30.0) -> DataFrame:
    """Rows whose ``value`` exceeds ``threshold``, unchanged."""
    return df.where(above(F.col(value), threshold))


def select_where(df: DataFrame, columns: Sequence[str], predicate: Column) -> DataFrame:
    """Projection and selection; Catalyst pushes the predicate to the scan either way."""
    return df.where(predicate).select(*columns)


def split_high_low(df: DataFrame, value: str, threshold: float = 30.0, label: str = "label") -> DataFrame:
    """Tag each row ``high`` when ``value > threshold`` and ``low`` otherwise (NaN is low)."""
    return df.withColumn(label, F.when(above(F.col(value), threshold), F.lit("high")).otherwise(F.lit("low")))


def select_labels(df: DataFrame, labels: Sequence[str], label: str = "label") -> DataFrame:
    """The rows of one or several branches of a split."""
    return df.where(F.col(label).isin(*labels))


def route_bands(df: DataFrame, value: str, high: float = 30.0, low: float = 20.0,
                whole: Sequence[str] = ("id", "ts", "temp"), keep: Sequence[str] = ("id",)) -> DataFrame:
    """Band each row: ``main`` above ``high``, ``medium`` in ``(low, high]``, ``low`` otherwise.

    Main rows carry the whole record; the side outputs carry only ``keep``,
    the other fields null. NaN goes to ``low``.
    """
    v = F.col(value)
    band = (
        F.when(above(v, high), F.lit("main"))
        .when(above(v, low), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    out = df.withColumn("band", band)
    for c in whole:
        if c not in keep:
            out = out.withColumn(c, F.when(F.col("band") == "main", F.col(c)))
    return out


def connect_high_low(df: DataFrame, value: str, threshold: float = 30.0) -> DataFrame:
    """Merge two differently shaped streams into one schema.

    High rows become ``(id, temp, 'warn')``; low rows ``(id, 'healthy')``
    with no temperature. The two projections are merged with
    ``unionByName(allowMissingColumns=True)``.
    """
    extra = [c for c in ("feed", "msg_offset") if c in df.columns]
    high = df.where(above(F.col(value), threshold)).select(*extra, "id", value, F.lit("warn").alias("status"))
    low = df.where(~above(F.col(value), threshold)).select(*extra, "id", F.lit("healthy").alias("status"))
    return high.unionByName(low, allowMissingColumns=True)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-typed inputs, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def explode_fields(df: DataFrame, column: str, sep: str = ",", pos: str = "pos", out: str = "field") -> DataFrame:
    """One row per piece of ``column`` split on ``sep``, trailing empty pieces dropped.

    ``pos`` counts from 1. A null value gives no row.
    """
    return df.select("*", F.posexplode(split_keep_inner(F.col(column), sep)).alias("_p", out)).withColumn(
        pos, (F.col("_p") + 1).cast("int")
    ).drop("_p")


def first_field(df: DataFrame, column: str, sep: str = ",") -> DataFrame:
    """The text before the first separator (the whole text without one), paired with 1."""
    return df.where(F.col(column).isNotNull()).withColumn(
        "first_field", F.substring_index(F.col(column), sep, 1)
    ).withColumn("one", F.lit(1))


def lateral_split(df: DataFrame, column: str, sep: str = "_") -> DataFrame:
    """Inner lateral join of each row with the pieces of ``column`` and their lengths.

    Pieces follow :func:`explode_fields`; ``length`` counts code points. A row
    whose value yields no piece gives no row.
    """
    return explode_fields(df, column, sep, out="word").withColumn("length", F.length("word").cast("int"))
