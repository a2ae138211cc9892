"""Extension points for a user's own logic, each run as a Spark job.

* :func:`register_scalar` — a vectorized scalar function callable from the
  DataFrame API and from SQL.
* :func:`aggregate_udf` — a user aggregate with ``zero``, ``accumulate``,
  ``merge`` and ``finish``. Accumulation runs per partition over Arrow
  batches (a combiner), so only one small accumulator per key and partition
  is shuffled and a hot key never lands whole in one task.
* :func:`map_with_resource` — map, flat-map or filter with a resource opened
  once per task and always closed.
* :func:`register_table_function` — a Python table function (one row in,
  many out) usable in ``LATERAL`` joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import ship_package


def code_point_length(s: pd.Series) -> pd.Series:
    """Length in Unicode code points; null stays null."""
    return s.str.len().astype("Int32")


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                    return_type: T.DataType) -> Callable[[Column], Column]:
    """Register ``fn`` as a pandas UDF under ``name``; returns the column function."""
    ship_package(spark)
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


class Accumulator(Protocol):
    fields: Sequence[str]

    def zero(self) -> tuple: ...
    def accumulate(self, acc: tuple, values: pd.Series) -> tuple: ...
    def merge(self, a: tuple, b: tuple) -> tuple: ...
    def finish(self, acc: tuple) -> float: ...


class MeanAccumulator:
    """Mean from a ``(sum, count)`` accumulator; a NaN value makes the mean NaN."""

    fields = ("sum", "count")

    def zero(self):
        return (0.0, 0)

    def accumulate(self, acc, values):
        return (acc[0] + float(values.sum(skipna=False)), acc[1] + int(values.count()))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def finish(self, acc):
        return acc[0] / acc[1] if acc[1] else float("nan")


def aggregate_udf(df: DataFrame, key: str, value: str, agg: Accumulator, out: str) -> DataFrame:
    """Group ``df`` by ``key`` and reduce ``value`` with a user accumulator.

    Each task folds its Arrow batches into one accumulator per key; the
    partial accumulators (at most one per key and task) are shuffled by key,
    merged per partition and finished.
    """
    ship_package(df.sparkSession)
    key_type = df.schema[key].dataType
    acc_schema = T.StructType([T.StructField(key, key_type)] +
                              [T.StructField(f"_a{i}", T.DoubleType()) for i in range(len(agg.fields))])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for pdf in batches:
            for k, vals in pdf.groupby(key, sort=False, dropna=False)[value]:
                state[k] = agg.accumulate(state.get(k, agg.zero()), vals)
        if state:
            rows = [(k, *map(float, acc)) for k, acc in state.items()]
            yield pd.DataFrame(rows, columns=acc_schema.fieldNames())

    # Arrow reads NaN in a pandas float column as null, so NaN travels as a flag.
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField(out, T.DoubleType()),
                               T.StructField("__nan", T.BooleanType())])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict = {}
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                k, acc = row[0], tuple(row[1:])
                merged[k] = agg.merge(merged[k], acc) if k in merged else acc
        if merged:
            values = [agg.finish(a) for a in merged.values()]
            yield pd.DataFrame({key: list(merged), out: values,
                                "__nan": [v is not None and v != v for v in values]})

    partials = df.select(key, value).mapInPandas(partial, acc_schema)
    finished = partials.repartition(key).mapInPandas(final, out_schema)
    return finished.select(key, F.when(F.col("__nan"), F.lit(float("nan"))).otherwise(F.col(out)).alias(out))


class TableAccumulator(Protocol):
    def zero(self) -> tuple: ...
    def accumulate(self, acc: tuple, values: pd.Series) -> tuple: ...
    def merge(self, a: tuple, b: tuple) -> tuple: ...
    def emit(self, acc: tuple) -> list[tuple]: ...


class TopN:
    """Table-aggregate accumulator: the ``n`` largest non-NaN values with ranks 1..n."""

    def __init__(self, n: int = 2):
        self.n = n

    def zero(self):
        return ()

    def accumulate(self, acc, values):
        clean = values[values.notna()]
        return tuple(sorted([*acc, *clean.nlargest(self.n).tolist()], reverse=True)[: self.n])

    def merge(self, a, b):
        return tuple(sorted([*a, *b], reverse=True)[: self.n])

    def emit(self, acc):
        return [(v, rank) for rank, v in enumerate(acc, 1)]


def table_aggregate_udf(df: DataFrame, key: str, value: str, agg: TableAccumulator,
                        out_schema: T.StructType) -> DataFrame:
    """Group by ``key`` and turn each group into several rows with a user accumulator.

    As with :func:`aggregate_udf`, each task accumulates its Arrow batches per
    key and only the partial accumulators are shuffled; ``emit`` then turns a
    key's merged accumulator into rows ``(key, *row)`` of ``out_schema``.
    Accumulators travel as pickled bytes, so they may hold any Python value.
    """
    import pickle

    ship_package(df.sparkSession)
    key_type = df.schema[key].dataType
    partial_schema = T.StructType([T.StructField(key, key_type), T.StructField("acc", T.BinaryType())])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for pdf in batches:
            for k, vals in pdf.groupby(key, sort=False, dropna=False)[value]:
                state[k] = agg.accumulate(state.get(k, agg.zero()), vals)
        if state:
            yield pd.DataFrame({key: list(state), "acc": [pickle.dumps(a) for a in state.values()]})

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict = {}
        for pdf in batches:
            for k, blob in zip(pdf[key], pdf["acc"]):
                acc = pickle.loads(blob)
                merged[k] = agg.merge(merged[k], acc) if k in merged else acc
        out = [(k, *row) for k, acc in merged.items() for row in agg.emit(acc)]
        yield pd.DataFrame.from_records(out, columns=out_schema.fieldNames())

    partials = df.select(key, value).mapInPandas(partial, partial_schema)
    return partials.repartition(key).mapInPandas(final, out_schema)


def map_with_resource(df: DataFrame, open_resource: Callable[[], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_resource: Callable[[object], None], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every Arrow batch with one resource per task.

    ``fn`` may return fewer rows (filter), the same (map) or more (flat-map).
    The resource is closed even when the task fails.
    """

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


def register_table_function(spark: SparkSession, name: str, cls: type, return_type: str):
    """Register a Python table function class (``eval`` yields rows) for SQL ``LATERAL`` use."""
    from pyspark.sql.functions import udtf

    ship_package(spark)
    fn = udtf(cls, returnType=return_type)
    spark.udtf.register(name, fn)
    return fn


class SplitPieces:
    """Table function: the pieces of a string split on a separator, with their lengths."""

    def eval(self, text: str, sep: str = "_"):
        if text is None:
            return
        pieces = text.split(sep)
        while pieces and pieces[-1] == "":
            pieces.pop()
        if text == "":
            pieces = [""]
        for p in pieces:
            yield p, len(p)
