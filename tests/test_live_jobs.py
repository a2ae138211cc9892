"""Live jobs with state: any cut of the stream and any redelivery give the result of the batch form."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F
from rillet.plans import readings, text
from rillet.sources import feeds
from rillet.streaming.deliveries import split_deliveries
from rillet.streaming.replay import KeyedLogic, replay

ORDER = feeds.ARRIVAL_ORDER


def line(second, offset, text_):
    return offset, 0, 1_772_409_600_000_000 + round(second * 1_000_000), None, text_


def raw(spark, rows):
    return spark.createDataFrame(rows, "msg_offset long, feed int, at long, msg_key string, line string").select(
        "msg_offset", "feed", F.timestamp_micros("at").alias("arrived_at"), "msg_key", "line")


def seconds(rows, *columns):
    return sorted(tuple((v.timestamp() - 1_772_409_600 if c in columns else v) for c, v in row.asDict().items()) for row in rows)


def test_ranges_of_offsets_tell_new_messages_from_copies(spark):
    seen = spark.createDataFrame([], "feed int, block long, low long, high long")
    for offsets, new in [([3, 4, 4, 9, 21], [3, 4, 9, 21]), ([4, 5, 6, 7, 8, 20, 21], [5, 6, 7, 8, 20]), ([9, 3], []), ([-1, 10], [-1, 10])]:
        batch = spark.createDataFrame([(1, o, "x") for o in offsets], "feed int, msg_offset long, line string")
        fresh, seen = split_deliveries(batch, seen, block=10)
        assert sorted(r.msg_offset for r in fresh.collect()) == new
        assert fresh.columns == batch.columns
    assert sorted((r.low, r.high) for r in seen.collect()) == [(-1, -1), (3, 9), (10, 10), (20, 21)]


def test_blocks_of_a_large_batch_are_dealt_over_many_tasks(spark):
    seen = spark.createDataFrame([], "feed int, block long, low long, high long")
    batch = spark.range(1000).selectExpr("1 AS feed", "id AS msg_offset", "'x' AS line")
    fresh, _ = split_deliveries(batch.union(batch), seen, block=10)
    assert fresh.count() == 1000
    assert len(fresh.inputFiles()) > 50


def test_logic_of_a_user_keeps_state_and_gets_nan(spark):
    class Count(KeyedLogic):
        OUTPUT = "id string, n long, temp double"
        VALUE = "n long"

        def on_row(self, key, time, temp):
            key.value = ((key.value[0] if key.value else 0) + 1,)
            key.emit(key.name, key.value[0], temp)

    rows = feeds.parse_readings(raw(spark, [line(i, i, f"a,{i},{'NaN' if i % 2 else i}") for i in range(25_000)]))
    got = replay(rows, Count(), "id", "rt", ORDER)
    assert got.count() == 25_000
    assert got.agg(F.countDistinct("n"), F.max("n")).first()[:] == (25_000, 25_000)
    assert got.where("isnan(temp) = (n % 2 = 0)").count() == 25_000


def mean(values):
    return sum(values) / len(values)


def board_by_hand(rows):
    sensors = {}
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.feed, r.msg_offset)):
        sensors.setdefault((r.source, r.id), []).append(r)
    board = []
    for key, all_ in sensors.items():
        temps, times = [r.temp for r in all_], [r.arrived_at for r in all_]
        blocks = len(temps) // 5
        top = sorted((t for t in temps if not math.isnan(t)), reverse=True) + [None, None]
        board.append((*key, len(temps), temps[-1], times[-1], mean(temps[-4:]), blocks, mean(temps[blocks * 5 - 5:blocks * 5]) if blocks else None, top[0], top[1],
                      sum(abs(b - a) > 10 for a, b in zip(temps, temps[1:])), 1 + sum((b - a).total_seconds() >= 5 for a, b in zip(times, times[1:]))))
    return board
