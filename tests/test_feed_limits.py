"""Limits of the feed decoders and streams: odd numbers, folders of files, late copies, time limits."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.scan import Agg, running
from rillet.plans import readings
from rillet.sinks.stores import append_csv, read_csv
from rillet.sources import feeds
from rillet.sources.tables import READING_LINES

NOON = datetime.datetime(2026, 3, 2, 12)


def lines(spark, *texts):
    return spark.createDataFrame([(n, 0, NOON, None, x) for n, x in enumerate(texts)], READING_LINES)


def test_numbers_at_the_limits(spark):
    lowest = -(2**63)
    got = feeds.parse_readings(lines(spark, f"a,{lowest},1.5", "b,5\n,1", "c,5,1\n", "d,5,1\r")).collect()
    assert sorted((r.id, r.ts, r.rt) for r in got if r.id == "a") == [("a", lowest, None)]
    assert {r.id for r in got} == {"a", "d"}


def test_a_json_message_cannot_close_what_it_is_parsed_in(spark):
    reading = '{"id":"a","ts":1,"temp":2}'
    bodies = [reading, reading + ",1]]", reading + ',"end":1}', reading + "}", reading + "]", f"[{reading}]", f" {reading}\n", None, ""]
    rows = feeds.classify_json(spark.createDataFrame(list(enumerate(bodies)), "n int, payload string"))
    assert sorted(r.n for r in rows.where("valid").collect()) == [0, 6]


def test_a_json_message_is_one_object(spark):
    good = '{"id": "x", "ts": 1000, "temp": 2.5}'
    payloads = [good, good + good, good + " more", good + "," + good, good + "],[1", "[" + good + "]", f" {good}\n", good.replace("1000", str(-(2**63)))]
    rows = spark.createDataFrame([(n, 0, NOON, p) for n, p in enumerate(payloads)], "msg_offset long, feed int, arrived_at timestamp, payload string")
    assert sorted(r.msg_offset for r in feeds.json_readings(rows).collect()) == [0, 6, 7]
    assert feeds.json_reading_errors(rows).count() == 5


def write_feed(path, rows):
    table = pa.table({
        "msg_offset": pa.array([r[0] for r in rows], pa.int64()), "feed": pa.array([0] * len(rows), pa.int32()),
        "arrived_at": pa.array([r[1] for r in rows], pa.timestamp("us", "UTC")), "msg_key": pa.nulls(len(rows), pa.string()),
        "line": [r[2] for r in rows],
    })
    pq.write_table(table, path)


def test_csv_output_keeps_outer_spaces(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("temp", T.DoubleType())])
    append_csv(spark.createDataFrame([(" sensor_1 ", 1.0)], schema), str(tmp_path / "csv"))
    assert read_csv(spark, str(tmp_path / "csv"), schema).first().id == " sensor_1 "


def test_combined_watermark_without_readings(spark, tmp_path):
    write_feed(tmp_path / "reading_lines.parquet", [])
    assert readings.watermark_min_of_feeds(spark, str(tmp_path)).count() == 0


def test_null_order_values_stay_first_in_a_split_key(spark):
    rows = spark.createDataFrame([("k", None if n < 3 else n, n) for n in range(20)], "key string, at long, n long")
    got = running(rows, ["key"], ["at", "n"], [Agg("nth", "sum", F.lit(1))], rows_per_chunk=4)
    assert all(r.nth == r.n + 1 for r in got.collect())


def test_sensor_filter_runs_before_the_shuffle(spark, tmp_path):
    write_feed(tmp_path / "reading_lines.parquet", [(1, NOON, "a,1,1.0")])
    plan = readings.readings(spark, str(tmp_path), F.col("id") == "a")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_tasks_grow_with_the_feed(spark, monkeypatch):
    monkeypatch.setattr(feeds, "MESSAGES_PER_TASK", 10)
    rows = lines(spark, *[f"a,{i},1" for i in range(1000)])
    got = feeds.parse_readings(rows.union(rows))
    assert got.count() == 1000
    assert got.select(F.spark_partition_id()).distinct().count() > 100


def test_a_line_is_split_once(spark):
    rows = feeds.classify_lines(lines(spark, "a,5,1.5")).where("reason IS NULL")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
