"""Running aggregates over a stream, equal to the batch trace.

Each micro-batch is scanned with :func:`rillet.operators.scan.running` and
combined with the per-key state left by earlier batches: one row per key
holding each aggregate's value so far, kept in a keyed table versioned by
batch id. The rows of a batch are written under its batch id and the state
of version ``n`` is built only from version ``n - 1`` and batch ``n``, so a
replayed batch rewrites the same output. Batches must arrive in order, as a
folder stream delivers files or a broker partition delivers messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.scan import Agg, _combine, running
from rillet.sinks.stores import KeyedTable
from rillet.streaming.jobs import start


def _batch_total(a: Agg, order: Sequence[str]):
    if a.kind == "first":
        return F.min_by(a.expr, F.struct(*[F.col(c) for c in order]))
    if a.kind == "prev":
        return F.max_by(a.expr, F.struct(*[F.col(c) for c in order]))
    return getattr(F, a.kind)(a.expr)


def _carry_in(a: Agg, carry, local):
    """A row's value: the batch's own running value joined with the state of earlier batches.

    For ``prev`` the key's first row in the batch takes the last value of
    earlier batches; later rows keep the batch's own previous value.
    """
    if a.kind == "prev":
        return F.when(F.col("__batch_rn") == 1, carry).otherwise(local)
    return _combine(a.kind, carry, local)


def _state_update(a: Agg, carry, batch):
    if a.kind == "prev":
        return batch
    return _combine(a.kind, carry, batch)


def running_stream(spark: SparkSession, stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                   aggs: Sequence[Agg], out_dir: str, columns: Sequence[str]):
    """Start a stream that adds the running ``aggs`` to every row; returns the query and output folder.

    ``columns`` are the input columns kept in the output. Exclusive
    aggregates are not offered here; ``prev`` (the previous row's value)
    is, and carries the last value of a key across batches.
    """
    keys, order = list(keys), list(order)
    occurrences = f"{out_dir}/rows"
    state_holder: dict = {}

    def step(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        local = running(batch, keys, order, [*aggs, Agg("__batch_rn", "sum", F.lit(1).cast("bigint"))])
        if "table" not in state_holder:
            fields = [T.StructField(k, batch.schema[k].dataType) for k in keys]
            fields += [T.StructField(f"__s_{a.name}", local.schema[a.name].dataType) for a in aggs]
            state_holder["table"] = KeyedTable(spark, f"{out_dir}/state", keys, T.StructType(fields))
        state = state_holder["table"]
        carry = state.read(before=version)
        rows = local.join(carry, keys, "left").select(
            *columns, *[_carry_in(a, F.col(f"__s_{a.name}"), F.col(a.name)).alias(a.name) for a in aggs])
        rows.write.mode("overwrite").parquet(f"{occurrences}/batch={batch_id:012d}")
        totals = batch.groupBy(*keys).agg(*[_batch_total(a, order).alias(f"__b_{a.name}") for a in aggs])
        merged = totals.join(carry, keys, "left").select(
            *keys, *[_state_update(a, F.col(f"__s_{a.name}"), F.col(f"__b_{a.name}")).alias(f"__s_{a.name}")
                     for a in aggs])
        state.upsert(merged, version=version)

    writer = (stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{out_dir}/checkpoint")
              .trigger(availableNow=True))
    return start(writer, spark), occurrences
