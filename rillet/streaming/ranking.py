"""The most frequent words of each sliding window of a text feed, kept current as lines arrive.

A micro-batch adds its words' counts per slice of time, and only the windows
that these slices belong to are ranked again, from counts and not from words.
Lines may come in any order.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.words import tokenize
from rillet.streaming.parts import BatchParts


class WordRanking:
    """Ranks the ``n`` most frequent words per window; all it keeps is under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, size_seconds: int = 30, slide_seconds: int = 5, n: int = 10):
        self.spark, self.out_dir, self.n = spark, out_dir, n
        self.size, self.slide = size_seconds * 1_000_000, slide_seconds * 1_000_000
        self.slice = gcd(self.size, self.slide)
        self.counts = BatchParts(spark, f"{out_dir}/counts", "slice long, word string, count long")
        self.ranks = BatchParts(spark, f"{out_dir}/ranks", "start long, rank int, word string, count long, batch long")

    def start(self, lines: DataFrame):
        """Start or resume the job on a stream of text lines; returns its query."""
        writer = lines.writeStream.foreachBatch(self._step).option("checkpointLocation", f"{self.out_dir}/checkpoint").trigger(availableNow=True)
        return start(writer, self.spark)

    def _windows(self, at):
        """Starts of the windows that hold a slice."""
        newest = at - F.pmod(at, F.lit(self.slide))
        return F.filter(F.sequence(newest - self.size + self.slide, newest, F.lit(self.slide)), lambda start: start + self.size > at)

    def _step(self, lines: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("arrived_at")
        tokens = tokenize(lines, keep=("arrived_at",)).select((at - F.pmod(at, F.lit(self.slice))).alias("slice"), "word")
        added = self.counts.write(tokens.groupBy("slice", "word").agg(F.count(F.lit(1)).alias("count")), batch_id)
        touched = added.select("slice").distinct().select(F.explode(self._windows(F.col("slice"))).alias("start")).distinct()
        first, last = touched.agg(F.min("start"), F.max("start")).first()
        # Parts of other times are skipped by the statistics in their files.
        around = self.counts.all(before=batch_id + 1).where(F.col("slice").between(first, (last or 0) + self.size))
        counts = (around.select("word", "count", F.explode(self._windows(F.col("slice"))).alias("start")).join(touched, "start", "left_semi")
                  .groupBy("start", "word").agg(F.sum("count").alias("count")))
        rank = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("count"), "word"))
        ranked = counts.withColumn("rank", rank).where(F.col("rank") <= self.n)
        self.ranks.write(ranked.select("start", "rank", "word", "count", F.lit(batch_id).cast("long").alias("batch")), batch_id)

    def current(self) -> DataFrame:
        """The newest ranking of every window that has a word."""
        ranks = self.ranks.all()
        newest = ranks.groupBy("start").agg(F.max("batch").alias("batch"))
        return ranks.join(newest, ["start", "batch"]).select(
            F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + self.size).alias("window_end"), "rank", "word", "count")
