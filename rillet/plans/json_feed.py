"""Batch jobs over the JSON sensor feed and over both feeds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.readings import READINGS_SQL, readings
from rillet.session import fresh_dir
from rillet.sinks.stores import write_snapshot
from rillet.sources import feeds
from rillet.sources.tables import read_table


def json_readings_table(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed readings of the JSON feed, ts in epoch milliseconds; other messages go to the quarantine table."""
    json_reading_errors(spark, tables_dir, quarantine_dir)
    return _readings(spark, tables_dir)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.json_readings(read_table(spark, tables_dir, "reading_json"))


def json_reading_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the JSON feed's quarantine table: distinct messages that are not valid readings."""
    errors = feeds.json_reading_errors(read_table(spark, tables_dir, "reading_json"))
    return write_snapshot(errors, out_dir or fresh_dir(spark, "json_errors"))


def union_reading_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds as one stream of readings tagged by source (union all)."""
    return feeds.union_feeds(readings(spark, tables_dir), _readings(spark, tables_dir))


def json_event_time_tumble(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Readings and temperature sum per sensor per event-time window of the JSON feed."""
    from rillet.operators.windows import window_aggregate

    return window_aggregate(_readings(spark, tables_dir), ["id"], "rt", size,
                            [F.count(F.lit(1)).alias("count"), F.sum("temp").alias("sum_temp")])


def sensor_minute_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed source, sensor and event-time minute: counts and temperature statistics."""
    from rillet.operators.profiles import minute_summary

    return minute_summary(union_reading_feeds(spark, tables_dir)).select(
        "source", "id", "minute", "n", "n_nan", "min_temp", "max_temp", "avg_temp")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

# Distinct JSON messages with their validity decided from JSON value types.
CLASSIFIED_JSON_SQL = """
WITH msgs AS (
  SELECT * FROM reading_json
  QUALIFY row_number() OVER (PARTITION BY feed, msg_offset ORDER BY arrived_at) = 1
), typed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END AS t,
    CASE WHEN json_valid(payload) THEN json_type(payload::JSON, '$.id') END AS id_t,
    CASE WHEN json_valid(payload) THEN json_type(payload::JSON, '$.ts') END AS ts_t,
    CASE WHEN json_valid(payload) THEN json_type(payload::JSON, '$.temp') END AS temp_t
  FROM msgs
)
SELECT *, coalesce(t = 'OBJECT' AND id_t = 'VARCHAR' AND ts_t IN ('BIGINT', 'UBIGINT')
                   AND temp_t IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS valid
FROM typed
"""

# Typed readings of the JSON feed.
JSON_READINGS_TABLE_SQL = f"""
SELECT payload::JSON ->> '$.id' AS id, (payload::JSON -> '$.ts')::BIGINT AS ts,
  (payload::JSON -> '$.temp')::DOUBLE AS temp,
  make_timestamptz((payload::JSON -> '$.ts')::BIGINT * 1000) AS rt, arrived_at, feed, msg_offset
FROM ({CLASSIFIED_JSON_SQL}) WHERE valid
"""

# The JSON feed's quarantine.
JSON_READING_ERRORS_SQL = f"SELECT feed, msg_offset, arrived_at, payload FROM ({CLASSIFIED_JSON_SQL}) WHERE NOT valid"

# Readings and temperature sum per sensor per 5 s event-time window of the JSON feed.
JSON_EVENT_TIME_TUMBLE_SQL = f"""
SELECT id, make_timestamptz((ts - ts % 5000) * 1000) AS window_start,
  make_timestamptz((ts - ts % 5000 + 5000) * 1000) AS window_end, count(*) AS count, sum(temp) AS sum_temp
FROM ({JSON_READINGS_TABLE_SQL}) GROUP BY id, ts - ts % 5000
"""

# Both feeds as one table of readings, ts in seconds.
UNION_READING_FEEDS_SQL = f"""
SELECT 'csv' AS source, id, ts, temp, rt, arrived_at, feed, msg_offset FROM ({READINGS_SQL})
UNION ALL
SELECT 'json', id, (ts - ((ts % 1000) + 1000) % 1000) // 1000, temp, rt, arrived_at, feed, msg_offset
FROM ({JSON_READINGS_TABLE_SQL})
"""

# Per source, sensor and event-time minute: counts and non-NaN temperature statistics.
SENSOR_MINUTE_SUMMARY_SQL = f"""
SELECT source, id, make_timestamptz(epoch_us(rt) - epoch_us(rt) % 60000000) AS minute, count(*) AS n,
  sum(CASE WHEN isnan(temp) THEN 1 ELSE 0 END)::BIGINT AS n_nan,
  min(temp) FILTER (WHERE NOT isnan(temp)) AS min_temp, max(temp) FILTER (WHERE NOT isnan(temp)) AS max_temp,
  avg(temp) FILTER (WHERE NOT isnan(temp)) AS avg_temp
FROM ({UNION_READING_FEEDS_SQL}) GROUP BY source, id, epoch_us(rt) - epoch_us(rt) % 60000000
"""
