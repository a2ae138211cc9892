"""Boundary cases on small hand-built inputs.

All rows here are made up for the tests. Operators run with one or two rows
per chunk, so even these tiny inputs go through the chunk-and-stitch path.
"""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.operators import alerts, running, watermarks, windows, words
from rillet.sources import feeds

ORDER = ["arrived_at", "feed", "msg_offset"]
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def readings(spark, values, key="s"):
    """Readings of one sensor arriving one second apart: ``values`` are (ts, temp)."""
    rows = [(key, ts, temp, T0 + dt.timedelta(seconds=ts), T0 + dt.timedelta(seconds=i), 0, i)
            for i, (ts, temp) in enumerate(values)]
    return spark.createDataFrame(rows, "id string, ts bigint, temp double, rt timestamp, arrived_at timestamp, "
                                       "feed int, msg_offset bigint")


@pytest.mark.parametrize("rpc", [1, 2, 1000])
def test_running_max_forms(spark, rpc):
    df = readings(spark, [(10, 5.0), (20, 9.0), (30, 9.0), (15, 1.0)])
    last = lambda out: out.orderBy(F.col("msg_offset").desc()).first()
    a3 = last(running.running_max(df, ["id"], "temp", ORDER, keep="ts", rows_per_chunk=rpc))
    a4 = last(running.running_max_by(df, ["id"], "temp", ORDER, carry=["ts"], rows_per_chunk=rpc))
    a5 = last(running.running_reduce_max(df, ["id"], "temp", ORDER, rows_per_chunk=rpc))
    assert (a3.first_ts, a3.max_temp) == (10, 9.0)
    assert (a4.max_ts, a4.max_temp) == (20, 9.0)
    assert (a5.ts, a5.max_temp) == (15, 9.0)


@pytest.mark.parametrize("rpc", [1, 2, 1000])
def test_rolling_rows_and_count_windows(spark, rpc):
    df = readings(spark, [(i, 1.0) for i in range(12)])
    ct = [r.ct for r in running.rolling_rows(df, ["id"], ORDER, "temp", 3, rows_per_chunk=rpc)
          .orderBy("msg_offset").collect()][:6]
    assert ct == [1, 2, 3, 4, 4, 4]
    tumble = windows.count_tumble(df, ["id"], ORDER, "temp", 5, rows_per_chunk=rpc).orderBy("window_no").collect()
    assert [(r.window_no, r["count"]) for r in tumble] == [(1, 5), (2, 5)]
    nine = readings(spark, [(i, 1.0) for i in range(9)])
    slide = windows.count_slide(nine, ["id"], ORDER, "temp", 5, 2, rows_per_chunk=rpc).orderBy("n").collect()
    assert [r["count"] for r in slide] == [2, 4, 5, 5]


def test_top_two_ties_and_negatives(spark):
    from pyspark.sql import Window

    df = spark.createDataFrame([("a", 7.0), ("a", 7.0), ("a", 3.0), ("b", -5.0), ("b", -2.0), ("c", float("nan"))],
                               "id string, temp double")
    w = Window.partitionBy("id").orderBy(F.col("temp").desc())
    top = df.where(~F.isnan("temp")).withColumn("rank", F.row_number().over(w)).where("rank <= 2")
    got = sorted((r.id, r.temp, r["rank"]) for r in top.collect())
    assert got == [("a", 7.0, 1), ("a", 7.0, 2), ("b", -5.0, 2), ("b", -2.0, 1)]


def test_offset_and_session_windows(spark):
    df = readings(spark, [(100, 1.0), (101, 1.0)])
    got = windows.window_count(df, ["id"], "rt", "5 seconds", offset="1 second").orderBy("window_start").collect()
    assert [(int(r.window_start.timestamp() - T0.timestamp()), int(r.window_end.timestamp() - T0.timestamp()))
            for r in got] == [(96, 101), (101, 106)]
    sess = readings(spark, [(100, 1.0), (110, 1.0), (121, 1.0)])
    out = windows.sessions(sess, ["id"], "rt", 10.0, rows_per_chunk=1).orderBy("session_start")
    assert [(int(r.session_start.timestamp() - T0.timestamp()), int(r.session_end.timestamp() - T0.timestamp()),
             r["count"]) for r in out.collect()] == [(100, 120, 2), (121, 131, 1)]


def test_jump_alert_and_timers(spark):
    df = readings(spark, [(0, 20.0), (1, 30.0), (2, 40.5), (3, 29.0), (4, float("nan")), (5, 90.0)])
    got = [(r.previous, r.current) for r in alerts.jump_alert(df, ["id"], "temp", ORDER, 10.0, rows_per_chunk=1)
           .orderBy("msg_offset").collect()]
    assert got == [(30.0, 40.5), (40.5, 29.0)]
    timed = readings(spark, [(0, 1.0), (0, 1.0), (3, 1.0)])
    out = alerts.delayed_timer(timed, "id", "rt", 5.0).collect()
    assert sum(r.kind == "echo" for r in out) == 3
    assert sorted(int(r.at.timestamp() - T0.timestamp()) for r in out if r.kind == "timer") == [5, 8]


@pytest.mark.parametrize("rpc", [1, 1000])
def test_no_drop_alert_example(spark, rpc):
    # Arrival times are the event times here: (time, temp) as in the alert's rules.
    rows = [(0, 10.0), (2, 11.0), (4, 9.0), (6, 9.0), (10, 12.0), (12, 13.0)]
    df = spark.createDataFrame(
        [("s", t, v, T0 + dt.timedelta(seconds=t), 0, i) for i, (t, v) in enumerate(rows)],
        "id string, ts bigint, temp double, arrived_at timestamp, feed int, msg_offset bigint")
    out = alerts.no_drop_alert(df, "id", "temp", "arrived_at", ORDER, 5.0, rows_per_chunk=rpc)
    assert sorted(int(r.alert_at.timestamp() - T0.timestamp()) for r in out.collect()) == [9, 15]


def test_lateness_table(spark):
    df = readings(spark, [(100, 1.0), (104, 1.0), (107, 1.0), (103, 1.0), (109, 1.0), (102, 1.0), (106, 1.0)])
    c = watermarks.classify_lateness(df, "rt", ORDER, 5.0, 2.0, 2.0, rows_per_chunk=2)
    assert [r["class"] for r in c.orderBy("msg_offset").collect()] == [
        "on_time", "on_time", "on_time", "late_update", "on_time", "too_late", "on_time"]
    firings = watermarks.lateness_firings(c, ["id"], ORDER).collect()
    got = sorted((int(r.window_start.timestamp() - T0.timestamp()), r.firing, r["count"]) for r in firings)
    assert got == [(100, 0, 2), (100, 1, 3), (105, 0, 3)]
    slide = readings(spark, [(100, 1.0), (112, 1.0), (101, 1.0), (140, 1.0), (102, 1.0)])
    s = watermarks.classify_lateness(slide, "rt", ORDER, 30.0, 2.0, 2.0, slide_seconds=5.0, rows_per_chunk=1)
    assert [r.ts for r in s.where("class = 'too_late'").collect()] == [102]


def test_min_of_feeds(spark):
    rows = [("s", t, 1.0, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=i), i % 2, i)
            for i, t in enumerate([100, 101, 107, 108])]
    df = spark.createDataFrame(rows, "id string, ts bigint, temp double, rt timestamp, arrived_at timestamp, "
                                     "feed int, msg_offset bigint")
    out = watermarks.watermark_min_of_feeds(df, "rt", ORDER, "feed", 2.0, rows_per_chunk=1)
    combined = [None if r.combined is None else int(r.combined.timestamp() - T0.timestamp())
                for r in out.orderBy("msg_offset").collect()]
    assert combined == [None, 98, 99, 105]


def test_parse_rules(spark):
    # Made-up feed lines covering the validity rules.
    lines = ["a,1,2.0,extra", "a,1", "a,x,2.0", " b ,+5, 7.5\r", "c,3,NaN", "c,4,nan", "d,5,35,8", "e,6,",
             "f,99999999999999999999,1", "g,7,1e3", "h,8,.5", "﻿i,9,1", ""]
    raw = spark.createDataFrame([(i, 0, T0, None, l) for i, l in enumerate(lines)] + [(99, 0, T0, None, None)],
                                "msg_offset bigint, feed int, arrived_at timestamp, msg_key string, line string")
    c = {r.msg_offset: r for r in feeds.classify_lines(raw).collect()}
    assert (c[0].id, c[0].ts, c[0].temp, c[0].reason) == ("a", 1, 2.0, None)
    assert c[1].reason == "too_few_fields" and c[2].reason == "bad_ts" and c[12].reason == "too_few_fields"
    assert (c[3].id, c[3].ts, c[3].temp) == (" b ", 5, 7.5)
    assert c[4].reason is None and c[4].temp != c[4].temp
    assert c[5].reason == "bad_temp" and c[7].reason == "bad_temp" and c[8].reason == "bad_ts"
    assert c[6].temp == 35.0 and c[9].temp == 1000.0 and c[10].temp == 0.5
    assert c[11].id == "﻿i" and c[99].reason == "null_line"


def test_tokens_keep_inner_empties(spark):
    df = spark.createDataFrame([(1, "  a  b "), (2, ""), (3, "   "), (4, "x\ty,z\r")], "line_id bigint, line string")
    got = sorted((r.line_id, r.pos, r.word) for r in words.tokenize(df).collect())
    assert got == [(1, 1, ""), (1, 2, ""), (1, 3, "a"), (1, 4, ""), (1, 5, "b"), (2, 1, ""), (4, 1, "x\ty,z\r")]


def test_table_aggregate_top_two_equals_native(spark):
    from pyspark.sql import types as T

    from rillet.functions.udfs import TopN, table_aggregate_udf

    # Made-up temperatures, spread over several partitions.
    df = spark.createDataFrame([("a", 7.0), ("a", 7.0), ("a", 3.0), ("b", -5.0), ("b", -2.0), ("c", float("nan")),
                                ("d", 1.0)], "id string, temp double").repartition(3)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("temp", T.DoubleType()),
                           T.StructField("rank", T.LongType())])
    got = sorted(tuple(r) for r in table_aggregate_udf(df, "id", "temp", TopN(2), schema).collect())
    assert got == [("a", 7.0, 1), ("a", 7.0, 2), ("b", -5.0, 2), ("b", -2.0, 1), ("d", 1.0, 1)]


def test_sql_over_view_and_grouping(spark):
    from rillet.operators.grouping import group_count, group_distinct, sql_over_view

    df = readings(spark, [(1, 2.0), (1, 4.0), (2, 6.0)])
    got = sql_over_view(df, "r", "SELECT id, count(*) AS ct, avg(temp) AS a FROM r GROUP BY id").first()
    assert (got.ct, got.a) == (3, 4.0)
    assert sorted((r.ts, r.ct) for r in group_count(df, ["id", "ts"]).collect()) == [(1, 2), (2, 1)]
    assert group_distinct(df, ["id", "ts"]).count() == 2


def test_json_rules(spark):
    # Made-up payloads covering the JSON validity rules.
    payloads = ['{"id":"a","ts":1000,"temp":1.5}', '{"ts":2000,"temp":3,"id":"b","unit":"C"}',
                '{"id":"c","ts":"3000","temp":1}', '{"id":"d","ts":4000,"temp":"2.5"}', '{"id":"e","ts":5000}',
                '{"id":"f","ts":6000,"temp":null}', '{"id":7,"ts":7000,"temp":1}', '{"id":"g","ts":8.5,"temp":1}',
                '[1,2]', '{"id":"h","ts":9000', None, '{\n  "id": "i",\n  "ts": 10000,\n  "temp": -0.5e1\n}',
                '{"id":"j","ts":9000000000000000000,"temp":1}']
    raw = spark.createDataFrame([(i, 0, T0, p) for i, p in enumerate(payloads)],
                                "msg_offset bigint, feed int, arrived_at timestamp, payload string")
    c = {r.msg_offset: r for r in feeds.classify_json(raw).collect()}
    assert [i for i, r in sorted(c.items()) if r.valid] == [0, 1, 11, 12]
    assert (c[1].id, c[1].ts, c[1].temp) == ("b", 2000, 3.0)
    assert c[11].temp == -5.0 and c[0].rt.timestamp() == 1.0
    assert c[12].rt is None


def test_hot_key_is_split_and_results_stay_exact(spark):
    from pyspark.sql import Window

    from rillet.operators.scan import Agg, with_chunks, running

    # Made-up readings: key "hot" holds a third of all rows, the rest are spread thin.
    rows = [("hot" if i % 3 == 0 else f"k{i % 97}", i, float((i * 37) % 101), T0 + dt.timedelta(seconds=i), 0, i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, ts bigint, temp double, arrived_at timestamp, feed int, "
                                     "msg_offset bigint")
    assert with_chunks(df, ["id"], ORDER, 100).where("id = 'hot'").select("__chunk").distinct().count() >= 10
    got = running(df, ["id"], ORDER, [Agg("n", "sum", F.lit(1).cast("bigint")), Agg("m", "max", F.col("temp")),
                                      Agg("p", "prev", F.col("temp"))], rows_per_chunk=100)
    w = Window.partitionBy("id").orderBy(*ORDER)
    want = df.select("msg_offset", F.row_number().over(w).cast("bigint").alias("n"),
                     F.max("temp").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
                     F.lag("temp").over(w).alias("p"))
    assert got.select("msg_offset", "n", "m", "p").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("msg_offset", "n", "m", "p")).count() == 0


def test_null_key_is_split_like_any_other(spark):
    from rillet.operators.scan import Agg, with_chunks, running

    # Made-up rows whose key is null for half of them.
    rows = [(None if i % 2 else "a", T0 + dt.timedelta(seconds=i), 0, i) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, arrived_at timestamp, feed int, msg_offset bigint")
    keyed = df.withColumn("__kid", F.struct("id"))
    assert with_chunks(keyed, ["__kid"], ORDER, 50).where("id IS NULL").select("__chunk").distinct().count() >= 4
    got = running(df, ["id"], ORDER, [Agg("n", "sum", F.lit(1).cast("bigint"))], rows_per_chunk=50)
    assert sorted(r.n for r in got.where("id IS NULL").collect()) == list(range(1, 201))


def test_chunks_stay_even_on_skewed_and_tied_values(spark):
    from rillet.operators.scan import with_chunks

    # Made-up rows: most share one value, and one lies far off.
    rows = [("s", 10**12 if i == 0 else 7 if i % 10 else i, i) for i in range(4000)]
    chunks = with_chunks(spark.createDataFrame(rows, "id string, at bigint, n bigint"), ["id"], ["at", "n"], 400)
    sizes = [r["count"] for r in chunks.groupBy("__chunk").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 800


def test_no_drop_alert_of_a_sensor_that_never_falls(spark):
    # One long segment: made-up readings of a stuck sensor, one a second.
    df = readings(spark, [(i, 1.0) for i in range(1000)])
    out = alerts.no_drop_alert(df, "id", "temp", "arrived_at", ORDER, 5.0, rows_per_chunk=100)
    assert sorted(int(r.alert_at.timestamp() - T0.timestamp()) for r in out.collect()) == list(range(5, 1001, 5))


def test_counts_of_a_frequent_word_come_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(words, "COUNT_BLOCK", 4)
    tokens = spark.createDataFrame([("a",)] * 9 + [("b",)] * 4, "word string")
    got = sorted((r.word, r["count"]) for r in words.count_pairs(tokens).collect())
    assert got == [("a", n) for n in range(1, 10)] + [("b", n) for n in range(1, 5)]


@pytest.mark.parametrize("step", [1, 7])
def test_long_segments_fire_as_a_replay_in_one_go(spark, step):
    """A stuck sensor, and one whose value only rises, over many chunks; ties in time and uneven steps."""
    pick = random.Random(step)
    times = {"stuck": [], "rising": [], None: []}
    for name, at in times.items():
        now = 0
        for _ in range(400):
            now += pick.choice([0, step, 2 * step, 900_000])
            at.append(now)
    rows = [(name, float(i if name == "rising" else 5), T0 + dt.timedelta(microseconds=t), 0, i) for name, at in times.items() for i, t in enumerate(at)]
    df = spark.createDataFrame(rows, "id string, temp double, arrived_at timestamp, feed int, msg_offset long")
    expected = []
    for name, at in times.items():
        due = at[0] + 5_000_000
        for t in at:
            if t >= due:
                expected.append((name, due))
                due = t + 5_000_000
        expected.append((name, due))
    out = alerts.no_drop_alert(df, "id", "temp", "arrived_at", ORDER, 5.0, rows_per_chunk=37)
    found = [tuple(r) for r in out.selectExpr("id", f"unix_micros(alert_at) - {int(T0.timestamp()) * 1_000_000}").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_chunks_state_the_timer_that_leaves_them():
    pick = random.Random(3)
    for _ in range(200):
        t = np.unique([pick.randrange(60) for _ in range(pick.randrange(1, 30))])
        enters, leaves = alerts.timer_cases(t, 7)
        for due in range(t[0] - 3, t[0] + 8):
            out = due
            for x in t:
                out = x + 7 if x >= out else out
            at = np.searchsorted(enters, due)
            assert out == (leaves[at] if at < len(leaves) else due)


def test_many_feeds_hold_the_watermark_back(spark):
    """The least of all feeds' highest times, compared with a row-by-row count over 150 feeds."""
    pick = random.Random(4)
    rows = [(f, None if pick.random() < 0.1 else pick.randrange(1000)) for _ in range(5) for f in pick.sample(range(150), 150)]
    df = spark.createDataFrame([(f, t, n) for n, (f, t) in enumerate(rows)], "feed int, t long, msg_offset long")
    df = df.selectExpr("feed", "timestamp_seconds(t) AS rt", "timestamp_seconds(msg_offset) AS arrived_at", "msg_offset")
    highest, expected = {}, {}
    for n, (f, t) in enumerate(rows):
        if t is not None:
            highest[f] = max(highest.get(f, t), t)
        expected[n] = min(highest.values()) - 2 if len(highest) == 150 else None
    out = watermarks.watermark_min_of_feeds(df, "rt", ORDER, "feed", 2.0, rows_per_chunk=50)
    assert {r[0]: r[1] for r in out.selectExpr("msg_offset", "unix_seconds(combined)").collect()} == expected


def test_a_window_reaches_the_function_in_parts(spark):
    """A window of more rows than an Arrow batch comes as several frames, and the function may stop early."""
    df = spark.range(2500).selectExpr("IF(id % 5 = 0, NULL, 'a') AS id", "timestamp_seconds(id DIV 2000 * 60) AS at", "id AS n")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "300")
    try:
        def parts(key, frames):
            sizes = [len(f) for f in frames]
            return [(key[0], len(sizes) > 1, sum(sizes))]

        out = windows.window_apply(df, ["id"], "at", "1 minute", parts, "id string, several boolean, count long").collect()
        first = windows.window_apply(df, ["id"], "at", "1 minute", lambda key, frames: [(len(next(frames)) > 0,)], "some boolean").collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.id or "", r["count"]) for r in out) == [("", 100), ("", 400), ("a", 400), ("a", 1600)]
    assert all(r.several for r in out if r["count"] > 600)
    assert len(first) == 4
