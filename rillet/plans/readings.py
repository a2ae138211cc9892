"""Batch jobs over the CSV sensor feed, each a function of ``(spark, tables_dir)``.

Every job reads the raw feed with its fixed schema, decodes it with
:func:`rillet.sources.feeds.parse_readings` (redelivered copies collapsed,
invalid lines set aside) and applies one operator. Arrival order is
``(arrived_at, feed, msg_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import running as run
from rillet.session import fresh_dir
from rillet.sinks.stores import write_snapshot
from rillet.sources import feeds
from rillet.sources.tables import read_table

ARRIVAL = feeds.ARRIVAL_ORDER


def readings(spark: SparkSession, tables_dir: str, only: Column | None = None) -> DataFrame:
    return feeds.parse_readings(read_table(spark, tables_dir, "reading_lines"), only)


def _tasks(spark: SparkSession, tables_dir: str) -> int:
    return feeds.message_tasks(read_table(spark, tables_dir, "reading_lines"))


def parse_readings(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed readings of the CSV feed; invalid lines are written to the quarantine table instead."""
    reading_parse_errors(spark, tables_dir, quarantine_dir)
    return readings(spark, tables_dir)


def reading_parse_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table: every distinct message that is not a valid reading, with why."""
    errors = feeds.reading_parse_errors(read_table(spark, tables_dir, "reading_lines"))
    return write_snapshot(errors, out_dir or fresh_dir(spark, "reading_errors"))


def dedupe_redelivered(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed as a table that holds each message once, however often it was delivered."""
    return write_snapshot(_messages(spark, tables_dir), out_dir or fresh_dir(spark, "messages"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "reading_lines")
    return feeds.dedupe_messages(raw).select("msg_offset", "feed", "arrived_at", "msg_key", "line")


def running_max_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, after each reading: highest temp so far and the first reading's ts."""
    out = run.running_max(readings(spark, tables_dir), ["id"], "temp", ARRIVAL, keep="ts")
    return out.select("feed", "msg_offset", "id", F.col("first_ts"), F.col("max_temp"))


def running_max_by_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, after each reading: the whole reading with the highest temp so far."""
    out = run.running_max_by(readings(spark, tables_dir), ["id"], "temp", ARRIVAL, carry=["ts"])
    return out.select("feed", "msg_offset", "id", "max_ts", "max_temp")


def running_reduce_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, after each reading: its own ts with the highest temp so far."""
    out = run.running_reduce_max(readings(spark, tables_dir), ["id"], "temp", ARRIVAL)
    return out.select("feed", "msg_offset", "id", "ts", "max_temp")


def cumulative_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the running count of readings in arrival order."""
    out = run.running_count(readings(spark, tables_dir), ["id"], ARRIVAL)
    return out.select("feed", "msg_offset", "id", "ct")


def rolling_count_rows(spark: SparkSession, tables_dir: str, preceding: int = 3) -> DataFrame:
    """Per sensor, count and mean temp over each reading and the ones before it."""
    out = run.rolling_rows(readings(spark, tables_dir), ["id"], ARRIVAL, "temp", preceding)
    return out.select("feed", "msg_offset", "id", F.col("ct").cast("bigint"), "avg_temp")


def rolling_count_event_time(spark: SparkSession, tables_dir: str, preceding: int = 3) -> DataFrame:
    """The same frame in event-time order, arrival breaking ties; nothing dropped."""
    order = ["rt", *ARRIVAL]
    out = run.rolling_rows(readings(spark, tables_dir), ["id"], order, "temp", preceding)
    return out.select("feed", "msg_offset", "id", "rt", F.col("ct").cast("bigint"), "avg_temp")


def retract_changelog_count_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retract/add changelog of per-sensor count and mean temperature."""
    out = run.retract_changelog(readings(spark, tables_dir), "id", ARRIVAL, "temp")
    return out.select("id", "step", "is_add", "ct", "avg_temp")


def top2_temps(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """For each sensor, its ``n`` highest non-NaN temperatures with ranks 1..n.

    ``row_number`` over a descending temperature with a ``rank <= n`` filter is
    planned as a window group limit, so each task keeps only ``n`` rows per
    sensor before the shuffle and a hot sensor costs no more than a cold one.
    """
    from pyspark.sql import Window

    r = readings(spark, tables_dir).where(~F.isnan("temp"))
    w = Window.partitionBy("id").orderBy(F.col("temp").desc())
    return r.select("id", "temp", F.row_number().over(w).alias("rank")).where(F.col("rank") <= n).select(
        "id", F.col("rank").cast("int"), "temp"
    )


def temp_jump_alert(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings whose temperature jumps by more than ``threshold`` from the sensor's previous one."""
    from rillet.operators.alerts import jump_alert

    out = jump_alert(readings(spark, tables_dir), ["id"], "temp", ARRIVAL, threshold)
    return out.select("feed", "msg_offset", "id", "previous", "current")


def _millis(ts):
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(1000)))


def delayed_timer_echo(spark: SparkSession, tables_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    """Echo each reading's sensor at once, plus one timer row per sensor and due time."""
    from rillet.operators.alerts import delayed_timer

    r = readings(spark, tables_dir).withColumn("pt", _millis(F.col("arrived_at")))
    return delayed_timer(r, "id", "pt", delay_seconds).select("kind", "id", "at", "feed", "msg_offset")


def no_drop_alert(spark: SparkSession, tables_dir: str, horizon_seconds: float = 5.0) -> DataFrame:
    """Alerts for sensors whose temperature has not fallen for ``horizon`` of arrival time."""
    from rillet.operators.alerts import no_drop_alert as alert

    return alert(readings(spark, tables_dir), "id", "temp", "arrived_at", ARRIVAL, horizon_seconds)


def watermark_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark of the whole feed assuming ascending event times, and out-of-order readings."""
    from rillet.operators import watermarks as wm

    out = wm.watermark_ascending(readings(spark, tables_dir), "rt", ARRIVAL)
    return out.select("feed", "msg_offset", "rt", "watermark", "out_of_order")


def watermark_bounded(spark: SparkSession, tables_dir: str, delay_seconds: float = 2.0) -> DataFrame:
    """Watermark tolerating ``delay`` of disorder, and the readings that fall behind it."""
    from rillet.operators import watermarks as wm

    out = wm.watermark_bounded(readings(spark, tables_dir), "rt", ARRIVAL, delay_seconds)
    return out.select("feed", "msg_offset", "rt", "watermark_before", "watermark", "behind")


def watermark_min_of_feeds(spark: SparkSession, tables_dir: str, delay_seconds: float = 2.0) -> DataFrame:
    """Per-feed watermarks and the combined one that the slowest feed holds back."""
    from rillet.operators import watermarks as wm

    out = wm.watermark_min_of_feeds(readings(spark, tables_dir), "rt", ARRIVAL, "feed", delay_seconds)
    return out.select("feed", "msg_offset", "rt", "feed_watermark", "combined")


def classified(spark: SparkSession, tables_dir: str, size: float = 5.0, delay: float = 2.0,
               lateness: float = 2.0, slide: float | None = None) -> DataFrame:
    from rillet.operators import watermarks as wm

    return wm.classify_lateness(readings(spark, tables_dir), "rt", ARRIVAL, size, delay, lateness, slide)


def lateness_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as on_time, late_update or too_late for its 5 s event-time window."""
    return classified(spark, tables_dir).select("feed", "msg_offset", "id", "window_end", "class")


def allowed_lateness_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every firing of a 5 s window count with 2 s delay and 2 s allowed lateness."""
    from rillet.operators import watermarks as wm

    out = wm.lateness_firings(classified(spark, tables_dir), ["id"], ARRIVAL)
    return out.select("id", "window_start", "window_end", "firing", "count")


def late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings too late to be counted in their event-time window."""
    c = classified(spark, tables_dir)
    return c.where(F.col("class") == "too_late").select("feed", "msg_offset", "id", "ts", "temp")


def slide_lateness_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings too late for every one of their 30 s windows sliding every 5 s."""
    c = classified(spark, tables_dir, size=30.0, slide=5.0)
    return c.where(F.col("class") == "too_late").select("feed", "msg_offset", "id", "ts", "temp")


def split_readings_feed(spark: SparkSession, tables_dir: str, threshold: float = 30.0,
                        out_dir: str | None = None) -> DataFrame:
    """Parse the feed, quarantine invalid lines and route every reading to a ``high`` or a ``low`` output.

    One write produces both outputs, as folders partitioned by label; the
    result is the two outputs read back.
    """
    from rillet.operators.routing import split_high_low

    folder = out_dir or fresh_dir(spark, "split_readings")
    tagged = split_high_low(parse_readings(spark, tables_dir), "temp", threshold)
    tagged.select("label", "id", "ts", "temp", "feed", "msg_offset").write.mode("overwrite").partitionBy(
        "label").parquet(folder)
    back = spark.read.schema("id string, ts bigint, temp double, feed int, msg_offset bigint, label string") \
        .parquet(folder)
    return back.select("label", "id", "ts", "temp", "feed", "msg_offset")


def route_temperature_bands(spark: SparkSession, tables_dir: str, high: float = 30.0, low: float = 20.0,
                            out_dir: str | None = None) -> DataFrame:
    """Route readings to a main output and medium and low side outputs."""
    from rillet.operators.routing import route_bands

    folder = out_dir or fresh_dir(spark, "temperature_bands")
    banded = route_bands(readings(spark, tables_dir), "temp", high, low)
    banded.select("feed", "msg_offset", "band", "id", "ts", "temp").write.mode("overwrite").partitionBy(
        "band").parquet(folder)
    back = spark.read.schema("feed int, msg_offset bigint, id string, ts bigint, temp double, band string") \
        .parquet(folder)
    return back.select("feed", "msg_offset", "band", "id", "ts", "temp")


def count_avg_per_sensor(spark: SparkSession, tables_dir: str, use_sql: bool = False) -> DataFrame:
    """Count and mean temperature per sensor, by the DataFrame API or by SQL over a view."""
    r = readings(spark, tables_dir)
    if use_sql:
        r.createOrReplaceTempView("readings")
        return spark.sql(COUNT_AVG_SQL)
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("ct"), F.avg("temp").alias("avg_temp"))


# Count and mean temperature per sensor over the view ``readings``.
COUNT_AVG_SQL = "SELECT id, count(*) AS ct, avg(temp) AS avg_temp FROM readings GROUP BY id"


def readings_above_threshold(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Raw feed lines whose temperature exceeds ``threshold``, byte for byte."""
    from rillet.operators.routing import above

    lines = read_table(spark, tables_dir, "reading_lines")
    return feeds.with_lines(lines, above(F.col("temp"), threshold)).select("feed", "msg_offset", "line")


def explode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated field of each distinct raw message."""
    from rillet.operators.routing import explode_fields as explode

    return explode(_messages(spark, tables_dir), "line").select("feed", "msg_offset", "pos", "field")


def first_field_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first comma-separated field of each distinct raw message, paired with 1."""
    from rillet.operators.routing import first_field

    return first_field(_messages(spark, tables_dir), "line").select(
        "feed", "msg_offset", "first_field", "one")


def lateral_split_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading joined laterally with the '_'-separated pieces of its id."""
    from rillet.operators.routing import lateral_split

    return lateral_split(readings(spark, tables_dir), "id").select(
        "feed", "msg_offset", "pos", "id", "word", "length")


def connect_high_low(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Warnings with temperature and healthy ids, merged into one schema."""
    from rillet.operators.routing import connect_high_low as connect

    return connect(readings(spark, tables_dir), "temp", threshold).select(
        "feed", "msg_offset", "id", "temp", "status")


def processing_time_tumble(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Readings per sensor per tumbling window of arrival time."""
    from rillet.operators.windows import window_count

    return window_count(readings(spark, tables_dir), ["id"], "arrived_at", size, tasks=_tasks(spark, tables_dir))


def processing_time_tumble_offset(spark: SparkSession, tables_dir: str, size: str = "5 seconds",
                                  offset: str = "1 second") -> DataFrame:
    """Readings per sensor per arrival-time window shifted by ``offset``."""
    from rillet.operators.windows import window_count

    return window_count(readings(spark, tables_dir), ["id"], "arrived_at", size, offset=offset, tasks=_tasks(spark, tables_dir))


def processing_time_slide(spark: SparkSession, tables_dir: str, size: str = "6 seconds",
                          slide: str = "2 seconds") -> DataFrame:
    """Readings per sensor per sliding window of arrival time."""
    from rillet.operators.windows import window_count

    return window_count(readings(spark, tables_dir), ["id"], "arrived_at", size, slide, tasks=_tasks(spark, tables_dir))


def processing_time_session(spark: SparkSession, tables_dir: str, gap_seconds: float = 5.0) -> DataFrame:
    """Readings per sensor per burst of arrivals closed by ``gap`` of silence."""
    from rillet.operators.windows import sessions

    return sessions(readings(spark, tables_dir), ["id"], "arrived_at", gap_seconds, tasks=_tasks(spark, tables_dir))


def count_tumble_window(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Per sensor, one result per ``size`` consecutive readings."""
    from rillet.operators.windows import count_tumble

    return count_tumble(readings(spark, tables_dir), ["id"], ARRIVAL, "temp", size).select(
        "id", "window_no", "count", "avg_temp")


def count_slide_window(spark: SparkSession, tables_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, on every ``slide``-th reading, a result over the last ``size``."""
    from rillet.operators.windows import count_slide

    return count_slide(readings(spark, tables_dir), ["id"], ARRIVAL, "temp", size, slide)


def _count_rows(key, parts):
    """The window function of :func:`window_apply_count`: one row with the number of readings."""
    return [(*key, sum(map(len, parts)))]


def window_apply_count(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Hand each sensor's arrival-time window to a function that counts its readings."""
    from rillet.operators.windows import window_apply

    r = readings(spark, tables_dir).select("id", "arrived_at", "temp")
    return window_apply(r, ["id"], "arrived_at", size, _count_rows,
                        "id string, window_start timestamp, window_end timestamp, count bigint")


def event_time_tumble_count(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Readings per sensor per tumbling window of event time (nothing dropped)."""
    from rillet.operators.windows import window_count

    return window_count(readings(spark, tables_dir), ["id"], "rt", size, tasks=_tasks(spark, tables_dir))


def event_time_tumble_sum(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Sum of temperature per sensor per event-time window, with the first arrival's ts."""
    from rillet.operators.windows import window_aggregate

    first_ts = F.min_by("ts", F.struct(*[F.col(c) for c in ARRIVAL]))
    return window_aggregate(readings(spark, tables_dir), ["id"], "rt", size,
                            [first_ts.alias("ts"), F.sum("temp").alias("sum_temp")], tasks=_tasks(spark, tables_dir))


def event_time_slide_count(spark: SparkSession, tables_dir: str, size: str = "6 seconds",
                           slide: str = "2 seconds") -> DataFrame:
    """Readings per sensor per sliding event-time window."""
    from rillet.operators.windows import window_count

    return window_count(readings(spark, tables_dir), ["id"], "rt", size, slide, tasks=_tasks(spark, tables_dir))


def event_time_session_count(spark: SparkSession, tables_dir: str, gap_seconds: float = 10.0) -> DataFrame:
    """Readings per sensor per event-time session closed by ``gap`` without readings."""
    from rillet.operators.windows import sessions

    return sessions(readings(spark, tables_dir), ["id"], "rt", gap_seconds, tasks=_tasks(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and hour: how far arrival trails event time."""
    from rillet.operators.profiles import arrival_delay_profile as profile

    return profile(readings(spark, tables_dir))


def approx_temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of temperature per sensor."""
    from rillet.operators.profiles import approx_quantiles

    return approx_quantiles(readings(spark, tables_dir), "id", "temp")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. Each states what one job returns; tests compare the job's
# rows with it.

# Distinct messages of the CSV feed with every field check decoded.
CLASSIFIED_LINES_SQL = r"""
WITH msgs AS (
  SELECT * FROM reading_lines
  QUALIFY row_number() OVER (PARTITION BY feed, msg_offset ORDER BY arrived_at) = 1
), split AS (
  SELECT *, string_split(line, ',') AS f FROM msgs
), trimmed AS (
  SELECT *, trim(f[2], ' ' || chr(9) || chr(13)) AS ts_txt, trim(f[3], ' ' || chr(9) || chr(13)) AS temp_txt
  FROM split
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_txt, '[+-]?[0-9]+') THEN TRY_CAST(ts_txt AS BIGINT) END AS ts_v,
    CASE WHEN temp_txt = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(temp_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(temp_txt AS DOUBLE) END AS temp_v
  FROM trimmed
)
SELECT *,
  CASE WHEN line IS NULL THEN 'null_line'
       WHEN len(f) < 3 THEN 'too_few_fields'
       WHEN ts_v IS NULL THEN 'bad_ts'
       WHEN temp_v IS NULL THEN 'bad_temp' END AS reason
FROM typed
"""

# Typed readings: one row per valid distinct message.
READINGS_SQL = f"""
SELECT f[1] AS id, ts_v AS ts, temp_v AS temp, to_timestamp(ts_v) AS rt, arrived_at, feed, msg_offset
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""

# The quarantine with the first failed check.
READING_ERRORS_SQL = f"""
SELECT feed, msg_offset, arrived_at, line, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

# Running maximum temperature per sensor with the first reading's ts.
RUNNING_MAX_TEMP_SQL = f"""
SELECT feed, msg_offset, id,
  first_value(ts) OVER w AS first_ts,
  max(temp) OVER w AS max_temp
FROM ({READINGS_SQL})
WINDOW w AS (PARTITION BY id ORDER BY arrived_at, feed, msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Running count of readings per sensor in arrival order.
CUMULATIVE_COUNT_SQL = f"""
SELECT feed, msg_offset, id,
  count(*) OVER (PARTITION BY id ORDER BY arrived_at, feed, msg_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ct
FROM ({READINGS_SQL})
"""

# Count and mean over each reading and the three before it, in arrival order.
ROLLING_COUNT_ROWS_SQL = f"""
SELECT feed, msg_offset, id,
  count(*) OVER w AS ct,
  CASE WHEN sum(CASE WHEN isnan(temp) THEN 1 ELSE 0 END) OVER w > 0 THEN 'NaN'::DOUBLE
       ELSE avg(temp) OVER w END AS avg_temp
FROM ({READINGS_SQL})
WINDOW w AS (PARTITION BY id ORDER BY arrived_at, feed, msg_offset ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

# Count and mean temperature per sensor.
COUNT_AVG_PER_SENSOR_SQL = f"""
SELECT id, count(*) AS ct,
  CASE WHEN bool_or(isnan(temp)) THEN 'NaN'::DOUBLE ELSE avg(temp) END AS avg_temp
FROM ({READINGS_SQL}) GROUP BY id
"""

# Two highest non-NaN temperatures per sensor.
TOP2_TEMPS_SQL = f"""
SELECT id, rank::INTEGER AS rank, temp FROM (
  SELECT id, temp, row_number() OVER (PARTITION BY id ORDER BY temp DESC) AS rank
  FROM ({READINGS_SQL}) WHERE NOT isnan(temp)
) WHERE rank <= 2
"""

# Readings per sensor per 5 s tumbling window of event time.
EVENT_TIME_TUMBLE_COUNT_SQL = f"""
SELECT id, to_timestamp(ts - ts % 5) AS window_start, to_timestamp(ts - ts % 5 + 5) AS window_end,
  count(*) AS count
FROM ({READINGS_SQL}) GROUP BY ALL
"""

# Readings per sensor per 5 s tumbling window of arrival time.
PROCESSING_TIME_TUMBLE_SQL = f"""
SELECT id, make_timestamptz(us - us % 5000000) AS window_start,
  make_timestamptz(us - us % 5000000 + 5000000) AS window_end, count(*) AS count
FROM (SELECT id, epoch_us(arrived_at) AS us FROM ({READINGS_SQL})) GROUP BY ALL
"""

# Raw lines of readings above 30 degrees.
READINGS_ABOVE_THRESHOLD_SQL = f"""
SELECT feed, msg_offset, line FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IS NULL AND NOT isnan(temp_v) AND temp_v > 30
"""

# First comma-separated field of each distinct raw message.
FIRST_FIELD_PAIRS_SQL = """
SELECT feed, msg_offset, split_part(line, ',', 1) AS first_field, 1 AS one FROM (
  SELECT * FROM reading_lines
  QUALIFY row_number() OVER (PARTITION BY feed, msg_offset ORDER BY arrived_at) = 1
) WHERE line IS NOT NULL
"""

# Lateness class of each reading: 5 s windows, 2 s delay, 2 s lateness.
LATENESS_CLASSES_SQL = f"""
SELECT feed, msg_offset, id, to_timestamp(ts - ts % 5 + 5) AS window_end,
  CASE WHEN wm IS NULL OR wm < ts - ts % 5 + 5 THEN 'on_time'
       WHEN wm < ts - ts % 5 + 5 + 2 THEN 'late_update'
       ELSE 'too_late' END AS class
FROM (
  SELECT *, max(ts) OVER (ORDER BY arrived_at, feed, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM ({READINGS_SQL})
)
"""

# The distinct messages of the feed, any copy of each.
DEDUPE_REDELIVERED_SQL = """
SELECT msg_offset, feed, arrived_at, msg_key, line FROM reading_lines
QUALIFY row_number() OVER (PARTITION BY feed, msg_offset ORDER BY arrived_at) = 1
"""

# Arrival order of a sensor's readings, as a named window.
_BY_ARRIVAL = "PARTITION BY id ORDER BY arrived_at, feed, msg_offset"

# Whole reading with the highest temperature so far; earliest wins ties.
RUNNING_MAX_BY_TEMP_SQL = f"""
SELECT feed, msg_offset, id, best.ts AS max_ts, best.t AS max_temp FROM (
  SELECT feed, msg_offset, id,
    max({{'t': temp, 'a': -epoch_us(arrived_at), 'f': -feed, 'o': -msg_offset, 'ts': ts}})
      OVER ({_BY_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM ({READINGS_SQL}))
"""

# Own ts with the highest temperature so far.
RUNNING_REDUCE_TEMP_SQL = f"""
SELECT feed, msg_offset, id, ts,
  max(temp) OVER ({_BY_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
FROM ({READINGS_SQL})
"""

# Count and mean over each reading and the three before it in event-time order.
ROLLING_COUNT_EVENT_TIME_SQL = f"""
SELECT feed, msg_offset, id, rt, count(*) OVER w AS ct,
  CASE WHEN sum(CASE WHEN isnan(temp) THEN 1 ELSE 0 END) OVER w > 0 THEN 'NaN'::DOUBLE
       ELSE avg(temp) OVER w END AS avg_temp
FROM ({READINGS_SQL})
WINDOW w AS (PARTITION BY id ORDER BY rt, arrived_at, feed, msg_offset ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

# Jumps of more than 10 degrees between successive readings of a sensor.
TEMP_JUMP_ALERT_SQL = f"""
SELECT feed, msg_offset, id, previous, temp AS current FROM (
  SELECT *, lag(temp) OVER ({_BY_ARRIVAL}) AS previous FROM ({READINGS_SQL}))
WHERE previous IS NOT NULL AND NOT isnan(previous) AND NOT isnan(temp) AND abs(temp - previous) > 10
"""

# One result per 5 consecutive readings of a sensor.
COUNT_TUMBLE_WINDOW_SQL = f"""
SELECT id, window_no, count(*) AS count,
  CASE WHEN bool_or(isnan(temp)) THEN 'NaN'::DOUBLE ELSE avg(temp) END AS avg_temp
FROM (SELECT id, temp, (row_number() OVER ({_BY_ARRIVAL}) - 1) // 5 + 1 AS window_no FROM ({READINGS_SQL}))
GROUP BY id, window_no HAVING count(*) = 5
"""

# On every 2nd reading, count and mean over the last 5.
COUNT_SLIDE_WINDOW_SQL = f"""
SELECT id, n, count AS count, avg_temp FROM (
  SELECT id, row_number() OVER ({_BY_ARRIVAL}) AS n, count(*) OVER w AS count,
    CASE WHEN sum(CASE WHEN isnan(temp) THEN 1 ELSE 0 END) OVER w > 0 THEN 'NaN'::DOUBLE
         ELSE avg(temp) OVER w END AS avg_temp
  FROM ({READINGS_SQL})
  WINDOW w AS ({_BY_ARRIVAL} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
WHERE n % 2 = 0
"""

# Sum of temperature per sensor per 5 s event-time window with the first arrival's ts.
EVENT_TIME_TUMBLE_SUM_SQL = f"""
SELECT id, to_timestamp(ts - ts % 5) AS window_start, to_timestamp(ts - ts % 5 + 5) AS window_end,
  arg_min(ts, {{'a': arrived_at, 'f': feed, 'o': msg_offset}}) AS ts, sum(temp) AS sum_temp
FROM ({READINGS_SQL}) GROUP BY id, ts - ts % 5
"""

# Readings per sensor per 6 s event-time window sliding every 2 s.
EVENT_TIME_SLIDE_COUNT_SQL = f"""
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 6) AS window_end, count(*) AS count
FROM (SELECT id, unnest([ts - ts % 2 - 4, ts - ts % 2 - 2, ts - ts % 2]) AS s FROM ({READINGS_SQL}))
GROUP BY id, s
"""

# Readings per sensor per 5 s arrival-time window shifted by 1 s.
PROCESSING_TIME_TUMBLE_OFFSET_SQL = f"""
SELECT id, make_timestamptz(s) AS window_start, make_timestamptz(s + 5000000) AS window_end, count(*) AS count
FROM (SELECT id, epoch_us(arrived_at) - ((epoch_us(arrived_at) - 1000000) % 5000000) AS s FROM ({READINGS_SQL}))
GROUP BY id, s
"""

# Readings per sensor per 6 s arrival-time window sliding every 2 s.
PROCESSING_TIME_SLIDE_SQL = f"""
SELECT id, make_timestamptz(s) AS window_start, make_timestamptz(s + 6000000) AS window_end, count(*) AS count
FROM (SELECT id, unnest([b - 4000000, b - 2000000, b]) AS s
      FROM (SELECT id, epoch_us(arrived_at) - epoch_us(arrived_at) % 2000000 AS b FROM ({READINGS_SQL})))
GROUP BY id, s
"""


def _sessions_sql(time_us: str, order: str, gap_us: int) -> str:
    return f"""
SELECT id, make_timestamptz(min(t)) AS session_start, make_timestamptz(max(t) + {gap_us}) AS session_end,
  count(*) AS count
FROM (
  SELECT id, t, sum(CASE WHEN prev IS NULL OR t - prev > {gap_us} THEN 1 ELSE 0 END)
    OVER (PARTITION BY id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM (SELECT id, {time_us} AS t, arrived_at, feed, msg_offset, rt,
          lag({time_us}) OVER (PARTITION BY id ORDER BY {order}) AS prev FROM ({READINGS_SQL})))
GROUP BY id, session
"""


# Sessions of arrival time per sensor, closed by 5 s of silence.
PROCESSING_TIME_SESSION_SQL = _sessions_sql("epoch_us(arrived_at)", "arrived_at, feed, msg_offset", 5_000_000)

# Sessions of event time per sensor, closed by 10 s without readings.
EVENT_TIME_SESSION_COUNT_SQL = _sessions_sql("epoch_us(rt)", "rt, arrived_at, feed, msg_offset", 10_000_000)

# One row per comma-separated field, trailing empty fields dropped.
EXPLODE_FIELDS_SQL = f"""
SELECT feed, msg_offset, pos::INTEGER AS pos, parts[pos] AS field FROM (
  SELECT feed, msg_offset, parts, generate_subscripts(parts, 1) AS pos FROM (
    SELECT feed, msg_offset,
      CASE WHEN line = '' THEN ['']
           WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
    FROM ({DEDUPE_REDELIVERED_SQL}) WHERE line IS NOT NULL))
"""

# Each reading joined with the '_'-separated pieces of its id.
LATERAL_SPLIT_IDS_SQL = f"""
SELECT feed, msg_offset, pos::INTEGER AS pos, id, parts[pos] AS word, length(parts[pos])::INTEGER AS length FROM (
  SELECT feed, msg_offset, id, parts, generate_subscripts(parts, 1) AS pos FROM (
    SELECT feed, msg_offset, id,
      CASE WHEN id = '' THEN ['']
           WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS parts
    FROM ({READINGS_SQL})))
"""

# High readings as warnings with temperature, the rest as healthy ids.
CONNECT_HIGH_LOW_SQL = f"""
SELECT feed, msg_offset, id,
  CASE WHEN NOT isnan(temp) AND temp > 30 THEN temp END AS temp,
  CASE WHEN NOT isnan(temp) AND temp > 30 THEN 'warn' ELSE 'healthy' END AS status
FROM ({READINGS_SQL})
"""

# Every reading labelled high or low.
SPLIT_READINGS_FEED_SQL = f"""
SELECT CASE WHEN NOT isnan(temp) AND temp > 30 THEN 'high' ELSE 'low' END AS label, id, ts, temp, feed, msg_offset
FROM ({READINGS_SQL})
"""

# Every reading in its band; side outputs carry only the id.
ROUTE_TEMPERATURE_BANDS_SQL = f"""
SELECT feed, msg_offset, band, id, CASE WHEN band = 'main' THEN ts END AS ts,
  CASE WHEN band = 'main' THEN temp END AS temp
FROM (SELECT *, CASE WHEN NOT isnan(temp) AND temp > 30 THEN 'main'
                     WHEN NOT isnan(temp) AND temp > 20 THEN 'medium' ELSE 'low' END AS band
      FROM ({READINGS_SQL}))
"""

# Length of each reading's id in code points.
SCALAR_UDF_ID_LENGTH_SQL = f"SELECT feed, msg_offset, id, length(id)::INTEGER AS id_length FROM ({READINGS_SQL})"

# Mean temperature per sensor.
AGGREGATE_UDF_AVG_TEMP_SQL = f"SELECT id, avg_temp FROM ({COUNT_AVG_PER_SENSOR_SQL})"

# Readings too late for their 5 s window (2 s delay, 2 s lateness).
LATE_SIDE_OUTPUT_SQL = f"""
SELECT r.feed, r.msg_offset, r.id, r.ts, r.temp
FROM ({READINGS_SQL}) r JOIN ({LATENESS_CLASSES_SQL}) c USING (feed, msg_offset) WHERE c.class = 'too_late'
"""

# Readings too late for all of their 30 s windows sliding every 5 s.
SLIDE_LATENESS_SIDE_OUTPUT_SQL = f"""
SELECT feed, msg_offset, id, ts, temp FROM (
  SELECT *, max(ts) OVER (ORDER BY arrived_at, feed, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM ({READINGS_SQL}))
WHERE wm IS NOT NULL AND wm >= ts - ts % 5 + 30 + 2
"""

# Every firing of a 5 s window count with allowed lateness.
ALLOWED_LATENESS_FIRINGS_SQL = f"""
WITH c AS (
  SELECT r.id, r.ts - r.ts % 5 AS s, r.arrived_at, r.feed, r.msg_offset, k.class
  FROM ({READINGS_SQL}) r JOIN ({LATENESS_CLASSES_SQL}) k USING (feed, msg_offset)
), g AS (
  SELECT id, s, sum(CASE WHEN class = 'on_time' THEN 1 ELSE 0 END) AS on_time FROM c
  WHERE class <> 'too_late' GROUP BY id, s
)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, 0::BIGINT AS firing,
  on_time::BIGINT AS count FROM g WHERE on_time > 0
UNION ALL
SELECT c.id, to_timestamp(c.s), to_timestamp(c.s + 5), f AS firing, (g.on_time + f)::BIGINT AS count
FROM (SELECT *, row_number() OVER (PARTITION BY id, s ORDER BY arrived_at, feed, msg_offset) AS f
      FROM c WHERE class = 'late_update') c JOIN g USING (id, s)
"""

# Watermark assuming ascending event times.
WATERMARK_ASCENDING_SQL = f"""
SELECT feed, msg_offset, rt, make_timestamptz(epoch_us(m) - 1000) AS watermark,
  coalesce(rt < mb, false) AS out_of_order FROM (
  SELECT *, max(rt) OVER (ORDER BY arrived_at, feed, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
    max(rt) OVER (ORDER BY arrived_at, feed, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM ({READINGS_SQL}))
"""

# Watermark with 2 s of tolerated disorder.
WATERMARK_BOUNDED_SQL = f"""
SELECT feed, msg_offset, rt, make_timestamptz(epoch_us(mb) - 2000000) AS watermark_before,
  make_timestamptz(epoch_us(m) - 2000000) AS watermark,
  coalesce(epoch_us(rt) < epoch_us(mb) - 2000000, false) AS behind FROM (
  SELECT *, max(rt) OVER (ORDER BY arrived_at, feed, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
    max(rt) OVER (ORDER BY arrived_at, feed, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM ({READINGS_SQL}))
"""

# Echo rows at processing time (ms) and one timer per sensor and due time.
DELAYED_TIMER_ECHO_SQL = f"""
SELECT 'echo' AS kind, id, make_timestamptz(epoch_us(arrived_at) // 1000 * 1000) AS at, feed, msg_offset
FROM ({READINGS_SQL})
UNION ALL
SELECT DISTINCT 'timer', id, make_timestamptz(epoch_us(arrived_at) // 1000 * 1000 + 5000000), NULL::INTEGER,
  NULL::BIGINT FROM ({READINGS_SQL})
"""

# Retract/add changelog of per-sensor count and mean.
RETRACT_CHANGELOG_COUNT_AVG_SQL = f"""
WITH a AS (
  SELECT id, row_number() OVER w AS step,
    CASE WHEN sum(CASE WHEN isnan(temp) THEN 1 ELSE 0 END) OVER w > 0 THEN 'NaN'::DOUBLE
         ELSE avg(temp) OVER w END AS avg_temp
  FROM ({READINGS_SQL}) WINDOW w AS ({_BY_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, step, true AS is_add, step AS ct, avg_temp FROM a
UNION ALL
SELECT id, step + 1, false, step, avg_temp FROM a
WHERE step < (SELECT max(step) FROM a b WHERE b.id = a.id)
"""

# Count per sensor and second, keyed id_ts.
COUNT_PER_INSTANT_INDEX_UPSERT_SQL = f"""
SELECT id || '_' || ts AS doc_id, id, ts, count(*) AS ct FROM ({READINGS_SQL}) GROUP BY id, ts
"""

# Reading counts per sensor.
SENSOR_COUNT_DB_TABLE_SQL = f"SELECT id, count(*) AS ct FROM ({READINGS_SQL}) GROUP BY id"

# Documents of sensor_1's readings keyed feed_offset.
READINGS_INDEX_APPEND_SQL = f"""
SELECT feed || '_' || msg_offset AS doc_id, id, temp FROM ({READINGS_SQL}) WHERE id = 'sensor_1'
"""

# Id and temperature of sensor_1's readings.
SENSOR_FILTER_TO_CSV_SQL = f"SELECT id, temp FROM ({READINGS_SQL}) WHERE id = 'sensor_1'"

# Each sensor's latest temperature text in arrival order.
LATEST_TEMP_HASH_SQL = f"""
SELECT f[1] AS id, arg_max(f[3], {{'a': arrived_at, 'f': feed, 'o': msg_offset}}) AS temp_text
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL GROUP BY f[1]
"""

# Latest-temperature table after the merge.
LATEST_TEMP_DB_MERGE_SQL = f"""
WITH latest AS (
  SELECT id, arg_max(temp, {{'a': arrived_at, 'f': feed, 'o': msg_offset}}) AS temp FROM ({READINGS_SQL}) GROUP BY id
)
SELECT id, temp FROM latest
UNION ALL
SELECT id, temp FROM sensor_latest WHERE id NOT IN (SELECT id FROM latest)
"""


# Per feed and event-time hour: exact nearest-rank delay quantiles.
ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH d AS (
  SELECT feed, epoch_us(rt) - epoch_us(rt) % 3600000000 AS h, msg_offset,
    (epoch_us(arrived_at) - epoch_us(rt)) / 1000000.0 AS delay FROM ({READINGS_SQL})
), r AS (
  SELECT *, row_number() OVER (PARTITION BY feed, h ORDER BY delay, msg_offset) AS k,
    count(*) OVER (PARTITION BY feed, h) AS n FROM d
)
SELECT feed, make_timestamptz(h) AS hour, n,
  max(delay) FILTER (WHERE k = greatest(ceil(0.5 * n), 1)) AS p50,
  max(delay) FILTER (WHERE k = greatest(ceil(0.99 * n), 1)) AS p99,
  max(delay) AS max_delay, count(*) FILTER (WHERE delay > 10) AS late_10s
FROM r GROUP BY feed, h, n
"""


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and arrival hour: deliveries, copies, rejects by reason, NaN and fault readings, late arrivals."""
    from rillet.operators.profiles import feed_quality

    return feed_quality(read_table(spark, tables_dir, "reading_lines"))


# Per feed and arrival hour: deliveries, rejects by reason and questionable readings.
FEED_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT feed, epoch_us(arrived_at) - epoch_us(arrived_at) % 3600000000 AS h, count(*) AS delivered
  FROM reading_lines GROUP BY ALL
), c AS (
  SELECT feed, epoch_us(arrived_at) - epoch_us(arrived_at) % 3600000000 AS h, count(*) AS messages,
    count(*) FILTER (WHERE reason = 'null_line') AS null_line,
    count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (WHERE reason = 'bad_ts') AS bad_ts,
    count(*) FILTER (WHERE reason = 'bad_temp') AS bad_temp,
    count(*) FILTER (WHERE reason IS NULL AND isnan(temp_v)) AS nan_temps,
    count(*) FILTER (WHERE reason IS NULL AND temp_v = -127.0) AS fault_temps,
    count(*) FILTER (WHERE reason IS NULL AND epoch_us(arrived_at) - ts_v * 1000000 > 10000000) AS late
  FROM ({CLASSIFIED_LINES_SQL}) GROUP BY ALL
)
SELECT feed, make_timestamptz(h) AS hour, delivered, messages, delivered - messages AS redelivered,
  null_line, too_few_fields, bad_ts, bad_temp, nan_temps, fault_temps, late
FROM d JOIN c USING (feed, h)
"""
