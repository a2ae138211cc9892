"""A live board with one row per sensor, updated in place from both sensor feeds.

A sensor's row holds all that its next readings need: how many came, the last
nine of them, and the two highest temperatures. Nine readings always reach back
over the latest full group of five. A micro-batch is first reduced to the same
few values per sensor, so the work of an update doesn't depend on how many
readings a sensor has sent before, and a busy sensor is reduced by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.scan import Agg, running
from rillet.session import materialize
from rillet.sinks.stores import KeyedTable
from rillet.sources import feeds
from rillet.streaming.deliveries import each_once

KEY = ["source", "id"]
GROUP = 5
SHORT = 4
_KEPT = 2 * GROUP - 1
_LAST = "array<struct<arrived_at: timestamp, feed: int, msg_offset: bigint, temp: double>>"
SCHEMA = f"source string, id string, ct long, last {_LAST}, top array<double>, jumps long, pauses long"


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


class SensorBoard:
    """Keeps the board under ``out_dir``. ``jump`` is the difference that counts as one, ``silence_seconds`` the pause that does."""

    def __init__(self, spark: SparkSession, out_dir: str, jump: float = 10.0, silence_seconds: float = 5.0):
        self.spark, self.out_dir, self.jump, self.silence = spark, out_dir, jump, round(silence_seconds * 1_000_000)
        self.table = KeyedTable(spark, f"{out_dir}/board", KEY, T.StructType.fromDDL(SCHEMA))

    def start(self, lines: DataFrame, payloads: DataFrame):
        """Start or resume the job on the streams of CSV and JSON messages; returns its query."""
        message = ["feed", "msg_offset", "arrived_at"]
        both = lines.select(F.lit("csv").alias("source"), *message, F.col("line").alias("body")).unionByName(
            payloads.select(F.lit("json").alias("source"), *message, F.col("payload").alias("body")))
        step = each_once(self.spark, self.out_dir, self._step, "source string, feed int", self._decode)
        writer = both.writeStream.foreachBatch(step).option("checkpointLocation", f"{self.out_dir}/checkpoint").trigger(availableNow=True)
        return start(writer, self.spark)

    def _decode(self, messages: DataFrame) -> DataFrame:
        csv = feeds.classify_lines(messages.where("source = 'csv'").withColumnRenamed("body", "line")).withColumn("valid", F.col("reason").isNull())
        json = feeds.classify_json(messages.where("source = 'json'").withColumnRenamed("body", "payload"))
        columns = [*KEY, *feeds.ARRIVAL_ORDER, "temp", "valid"]
        return csv.select(*columns).unionByName(json.select(*columns))

    def _step(self, messages: DataFrame, batch_id: int) -> None:
        readings = messages.where("valid").drop("valid")
        self.table.upsert(self._merged(self._reduced(readings), self.table.read(before=batch_id + 1)), version=batch_id + 1)

    def _changes(self, before: Column, now: Column) -> tuple[Column, Column]:
        """Whether a reading jumps away from the one before, and whether a silence lies between them."""
        jumps = ~F.isnan(before["temp"]) & ~F.isnan(now["temp"]) & (F.abs(now["temp"] - before["temp"]) > self.jump)
        pauses = F.unix_micros(now["arrived_at"]) - F.unix_micros(before["arrived_at"]) >= self.silence
        return tuple(F.coalesce(c.cast("long"), F.lit(0)) for c in (jumps, pauses))

    def _reduced(self, readings: DataFrame) -> DataFrame:
        """The values of a micro-batch per sensor, with its first reading."""
        now = F.struct("arrived_at", "feed", "msg_offset", "temp")
        rows = running(readings.select(*KEY, now.alias("now"), *feeds.ARRIVAL_ORDER), KEY, feeds.ARRIVAL_ORDER, [Agg("before", "prev", F.col("now"))], checkpoint=False)
        jumps, pauses = self._changes(F.col("before"), F.col("now"))
        rows = materialize(rows.select(*KEY, "now", jumps.alias("jumps"), pauses.alias("pauses")))
        sums = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("ct"), F.sum("jumps").alias("jumps"), F.sum("pauses").alias("pauses"), F.min("now").alias("first"))
        by_sensor = Window.partitionBy(*KEY)
        last = (rows.withColumn("_n", F.row_number().over(by_sensor.orderBy(F.desc("now")))).where(F.col("_n") <= _KEPT)
                .groupBy(*KEY).agg(F.array_sort(F.collect_list("now")).alias("last")))
        top = (rows.where(~F.isnan("now.temp")).withColumn("_n", F.row_number().over(by_sensor.orderBy(F.desc("now.temp")))).where("_n <= 2")
               .groupBy(*KEY).agg(F.collect_list("now.temp").alias("top")))
        return sums.join(last, KEY).join(top, KEY, "left")

    def _merged(self, new: DataFrame, old: DataFrame) -> DataFrame:
        """The new values of each sensor put after those that its row holds."""
        old = old.select(*KEY, *(F.col(c).alias(f"_{c}") for c in ("ct", "last", "top", "jumps", "pauses")))
        both = new.join(old, KEY, "left")
        jumps, pauses = self._changes(F.element_at("_last", -1), F.col("first"))
        last = F.concat(F.coalesce("_last", F.array().cast(_LAST)), "last")
        top = F.concat(F.coalesce("_top", F.array().cast("array<double>")), F.coalesce("top", F.array().cast("array<double>")))
        return both.select(
            *KEY,
            (F.col("ct") + F.coalesce("_ct", F.lit(0))).alias("ct"),
            F.slice(last, F.greatest(F.size(last) - _KEPT + 1, F.lit(1)), _KEPT).alias("last"),
            F.slice(F.sort_array(top, asc=False), 1, 2).alias("top"),
            (F.col("jumps") + F.coalesce("_jumps", F.lit(0)) + jumps).alias("jumps"),
            (F.col("pauses") + F.coalesce("_pauses", F.lit(0)) + pauses).alias("pauses"),
        )

    def read(self) -> DataFrame:
        """The board: one row per sensor with its state after all its readings. The last reading counts as a silence."""
        temps = F.col("last.temp")
        newest = F.element_at("last", -1)
        # The latest full group ends as many readings before the last one as the next group has already.
        full = F.slice(temps, F.size("last") - F.pmod("ct", F.lit(GROUP)).cast("int") - GROUP + 1, GROUP)
        return self.table.read().select(
            *KEY, "ct", newest["temp"].alias("last_temp"), newest["arrived_at"].alias("last_at"),
            _mean(F.slice(temps, F.greatest(F.size("last") - SHORT + 1, F.lit(1)), SHORT)).alias("avg4"),
            F.floor(F.col("ct") / GROUP).alias("blocks"), F.when(F.col("ct") >= GROUP, _mean(full)).alias("block_avg"),
            F.get("top", F.lit(0)).alias("top1"), F.get("top", F.lit(1)).alias("top2"), "jumps", (F.col("pauses") + 1).alias("silences"))
