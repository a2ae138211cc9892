"""Reports over the CSV sensor feed that help to run it, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.scan import Agg, running
from rillet.operators.watermarks import classify_lateness
from rillet.plans.readings import ARRIVAL, READINGS_SQL, readings
from rillet.session import materialize, tasks_for

DELAYS = (0, 1, 2, 5, 10, 30, 60, 600, 3600)


def watermark_delay_report(spark: SparkSession, tables_dir: str, delays: Sequence[int] = DELAYS,
                           size_seconds: float = 5.0, lateness_seconds: float = 2.0) -> DataFrame:
    """For each watermark delay in seconds, the readings and windows that a live window count would lose.

    How far the feed is past a reading's window does not depend on the delay,
    so the feed is scanned once for all delays.
    """
    dated = readings(spark, tables_dir).where(F.col("rt").isNotNull())
    seen = classify_lateness(dated, "rt", ARRIVAL, size_seconds, 0.0, lateness_seconds)
    never = F.lit(-(1 << 62))
    past = F.coalesce(F.unix_micros("wm") - F.unix_micros("window_end"), never)
    limits = [(d, int(d * 1_000_000), int((d + lateness_seconds) * 1_000_000)) for d in delays]
    per_window = seen.withColumn("past", past).groupBy("id", "window_end").agg(
        F.count("*").alias("n"), F.min("past").alias("least"), F.max("past").alias("most"),
        *[F.count_if(F.col("past") < due).alias(f"on_{d}") for d, due, _ in limits],
        *[F.count_if(F.col("past") >= end).alias(f"lost_{d}") for d, _, end in limits],
    )

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0))

    rows = [
        F.struct(
            F.lit(d).cast("int").alias("delay_s"),
            total(f"on_{d}").alias("on_time"),
            (total("n") - total(f"on_{d}") - total(f"lost_{d}")).alias("late_update"),
            total(f"lost_{d}").alias("too_late"),
            F.count("*").alias("windows"),
            F.count_if(F.col("most") >= end).alias("short_windows"),
            F.count_if(F.col("least") >= end).alias("lost_windows"),
        )
        for d, _, end in limits
    ]
    return per_window.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def temperature_band_history(spark: SparkSession, tables_dir: str, high: float = 30.0, low: float = 20.0) -> DataFrame:
    """Each sensor's stays in a temperature band by event time: when it came, when it left, and its readings.

    NaN counts as low. A stay lasts until a reading in another band.
    """
    number = ~F.isnan("temp")
    band = F.when(number & (F.col("temp") > high), "high").when(number & (F.col("temp") > low), "medium").otherwise("low")
    order = ["rt", *ARRIVAL]
    banded = readings(spark, tables_dir).where(F.col("rt").isNotNull()).withColumn("band", band)
    compared = running(banded, ["id"], order, [Agg("before", "prev", F.col("band"))], go_on=True)
    changed = compared.withColumn("change", (~F.col("band").eqNullSafe(F.col("before"))).cast("bigint"))
    numbered = running(changed, ["id"], order, [Agg("stay_no", "sum", F.col("change"))])
    numbered = materialize(numbered.select("id", "stay_no", "band", "rt"))
    # There can be about as many stays as readings.
    tasks = tasks_for(numbered, numbered.count())
    stays = materialize(numbered.repartition(tasks, "id", "stay_no").groupBy("id", "stay_no").agg(
        F.first("band").alias("band"), F.min("rt").alias("entered_at"), F.count("*").alias("readings")))
    following = stays.select("id", (F.col("stay_no") - 1).alias("stay_no"), F.col("entered_at").alias("left_at"))
    return stays.repartition(tasks, "id", "stay_no").join(following, ["id", "stay_no"], "left").select(
        "id", "stay_no", "band", "entered_at", "left_at", "readings")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

# Readings and windows lost for each watermark delay: 5 s windows, 2 s lateness.
WATERMARK_DELAY_REPORT_SQL = f"""
WITH r AS (
  SELECT id, ts - ts % 5 AS s, max(ts) OVER (ORDER BY arrived_at, feed, msg_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM ({READINGS_SQL})
), w AS (
  SELECT delay_s, id, s, count(*) AS n,
    count(*) FILTER (WHERE top IS NULL OR top - delay_s < s + 5) AS on_time,
    count(*) FILTER (WHERE top - delay_s >= s + 7) AS too_late
  FROM r, (SELECT unnest([{', '.join(map(str, DELAYS))}])::INTEGER AS delay_s) GROUP BY ALL
)
SELECT delay_s, sum(on_time)::BIGINT AS on_time, sum(n - on_time - too_late)::BIGINT AS late_update,
  sum(too_late)::BIGINT AS too_late, count(*) AS windows, count(*) FILTER (WHERE too_late > 0) AS short_windows,
  count(*) FILTER (WHERE too_late = n) AS lost_windows
FROM w GROUP BY delay_s
"""

# Stays of each sensor in a temperature band, in event-time order.
TEMPERATURE_BAND_HISTORY_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN isnan(temp) OR temp <= 20 THEN 'low' WHEN temp <= 30 THEN 'medium' ELSE 'high' END AS band
  FROM ({READINGS_SQL})
), c AS (
  SELECT *, lag(band) OVER (PARTITION BY id ORDER BY rt, arrived_at, feed, msg_offset) AS before FROM b
), n AS (
  SELECT *, sum(CASE WHEN before = band THEN 0 ELSE 1 END) OVER (
    PARTITION BY id ORDER BY rt, arrived_at, feed, msg_offset ROWS UNBOUNDED PRECEDING)::BIGINT AS stay_no FROM c
), g AS (
  SELECT id, stay_no, any_value(band) AS band, min(rt) AS entered_at, count(*) AS readings FROM n GROUP BY id, stay_no
)
SELECT id, stay_no, band, entered_at, lead(entered_at) OVER (PARTITION BY id ORDER BY stay_no) AS left_at, readings FROM g
"""
