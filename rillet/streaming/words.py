"""Streaming word count over an inbox of text lines.

Each micro-batch numbers its own occurrences with the skew-safe scan and
adds, per word, the total carried from all earlier batches. The totals are a
keyed table versioned by batch id and the occurrence rows are written under
the batch id, so a replayed batch rewrites the same output from the same
base. Batches must arrive in line order, as a folder stream delivers files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import words as W
from rillet.operators.scan import Agg, running
from rillet.sinks.stores import KeyedTable
from rillet.streaming.jobs import start

_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def running_word_count_stream(spark: SparkSession, lines: DataFrame, out_dir: str):
    """Start the stream; returns the query and the folder of occurrence rows."""
    totals = KeyedTable(spark, f"{out_dir}/totals", ["word"], _TOTALS)
    occurrences = f"{out_dir}/occurrences"

    def step(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        tokens = W.tokenize(batch, "line", " ", keep=("line_id", "arrived_at"))
        local = running(tokens, ["word"], W.TOKEN_ORDER, [Agg("_local", "sum", F.lit(1).cast("bigint"))])
        carry = totals.read(before=version).withColumnRenamed("count", "_carry")
        rows = local.join(carry, "word", "left").select(
            "line_id", "pos", "word", (F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).alias("count"))
        rows.write.mode("overwrite").parquet(f"{occurrences}/batch={batch_id:012d}")
        written = spark.read.parquet(f"{occurrences}/batch={batch_id:012d}")
        totals.upsert(written.groupBy("word").agg(F.max("count").alias("count")), version=version)

    writer = (lines.writeStream.foreachBatch(step).option("checkpointLocation", f"{out_dir}/checkpoint")
              .trigger(availableNow=True))
    return start(writer, spark), occurrences
