"""End-to-end jobs from a message feed to an external store.

Each takes the feed as a DataFrame of messages (``line``, ``feed``,
``msg_offset``, ``arrived_at``), a stream from a broker or a folder, or a
table, and keeps its store current through ``foreachBatch`` when streaming.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import words as W
from rillet.operators.routing import split_high_low
from rillet.sinks.stores import KeyedTable, labelled
from rillet.sources import feeds


def _tokens_of_messages(messages: DataFrame, sep: str) -> DataFrame:
    lines = messages.withColumn("line_id", F.col("msg_offset"))
    return W.tokenize(lines, "line", sep, keep=("line_id", "arrived_at"))


def word_count_to_table(counts: KeyedTable, target: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Running word count of a feed upserted into ``target``.

    ``counts`` holds the job's own totals, which start at zero; each batch
    adds its words to them and upserts the changed words' new totals into
    ``target``, replacing what it stored (words it never sees keep their
    rows). Batch ``n`` reads the snapshots before version ``n + 1`` and
    writes that version of both tables, so a replayed batch counts nothing
    twice. Returns the ``foreachBatch`` function; it can also be called on
    a batch DataFrame once.
    """

    def apply(batch: DataFrame, batch_id: int = 0) -> None:
        version = batch_id + 1
        fresh = W.word_count(_tokens_of_messages(batch, " ")).select("word", F.col("count").alias("ct"))
        before = counts.read(before=version).withColumnRenamed("ct", "old")
        totals = fresh.join(before, "word", "left").select(
            "word", (F.col("ct") + F.coalesce(F.col("old"), F.lit(0))).alias("ct"))
        changed = counts.upsert(totals, version=version).join(fresh.select("word"), "word", "left_semi")
        target.upsert(changed, version=version)

    return apply


def split_readings(messages: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Feed lines parsed into readings, each message once, and labelled ``high`` or ``low``."""
    readings = feeds.parse_readings(messages)
    tagged = split_high_low(readings, "temp", threshold)
    return labelled({"high": tagged.where(F.col("label") == "high").drop("label"),
                     "low": tagged.where(F.col("label") == "low").drop("label")})


def word_count_documents(messages: DataFrame) -> DataFrame:
    """Documents ``(word, count)`` keyed by both, from comma-separated words of a feed."""
    return W.count_pairs(_tokens_of_messages(messages, ",")).withColumn(
        "doc_id", F.concat_ws("_", F.col("word"), F.col("count").cast("string")))


def run_word_count_stream(spark: SparkSession, messages: DataFrame, counts: KeyedTable, target: KeyedTable,
                          checkpoint: str):
    """Start the streaming word count into ``target``; returns the query."""
    from rillet.streaming.jobs import start

    writer = messages.writeStream.foreachBatch(word_count_to_table(counts, target)).option(
        "checkpointLocation", checkpoint)
    return start(writer, spark)
