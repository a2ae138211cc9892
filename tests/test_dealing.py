"""What a task holds doesn't grow with the feed: rows are dealt over as many partitions as their number asks for."""

import datetime

import pytest
from pyspark.sql import functions as F

from rillet import session
from rillet.plans import outputs, readings, reports
from rillet.operators.alerts import no_drop_alert
from rillet.operators.watermarks import lateness_firings
from rillet.sources import feeds
from rillet.sources.tables import READING_LINES
from rillet.streaming.board import SensorBoard
from rillet.streaming.deliveries import each_once
from rillet.streaming.replay import HotSpell, ReplayStream

NOON = datetime.datetime(2026, 3, 2, 12)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """A made-up feed of 600 messages, with 10 rows to a task."""
    monkeypatch.setattr(feeds, "MESSAGES_PER_TASK", 10)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10, raising=False)
    rows = [(i, 0, NOON + datetime.timedelta(minutes=i), None, f"s{i % 7},{1_772_409_600 + 60 * i},{15 + i % 3 * 10}") for i in range(600)]
    spark.createDataFrame(rows, READING_LINES).write.parquet(f"{tmp_path}/reading_lines.parquet")
    return str(tmp_path)


def dealt(df):
    """Partitions that hold rows of the result."""
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("job", [
    readings.processing_time_slide,
    readings.event_time_tumble_count,
    readings.processing_time_tumble,
    readings.processing_time_tumble_offset,
    readings.processing_time_session,
    readings.event_time_session_count,
])
def test_windows(spark, feed, job):
    assert dealt(job(spark, feed)) > 30


def test_stays_in_a_band(spark, feed):
    got = reports.temperature_band_history(spark, feed)
    assert got.count() == 600
    assert dealt(got) > 30


def test_counts_per_instant(spark, feed):
    assert len(outputs.count_per_instant_index_upsert(spark, feed).inputFiles()) > 30


def test_firings(spark, feed):
    assert dealt(lateness_firings(readings.classified(spark, feed), ["id"], feeds.ARRIVAL_ORDER)) > 30


def test_timers_of_short_segments_need_no_join(spark, feed):
    alerts = no_drop_alert(readings.readings(spark, feed), "id", "temp", "arrived_at", feeds.ARRIVAL_ORDER)
    assert alerts.count() == 600
    assert "Join" not in alerts._jdf.queryExecution().optimizedPlan().toString()


def test_messages_are_decoded_before_copies_are_told_apart(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0, NOON, None, "a,5,1.5"), (1, 0, NOON, None, "a,5,1.5"), (2, 0, NOON, None, "bad")], READING_LINES)
    got = []
    job = ReplayStream(spark, str(tmp_path), HotSpell())
    each_once(spark, str(tmp_path), lambda fresh, _: got.extend(fresh.collect()), decode=job._decode)(rows, 0)
    assert sorted((r.msg_offset, r.id, r.reason) for r in got) == [(1, "a", None), (2, None, "too_few_fields")]


def test_the_board_decodes_both_feeds_at_once(spark, tmp_path):
    rows = spark.createDataFrame([("csv", 0, 1, NOON, "a,5,1.5"), ("json", 0, 1, NOON, '{"id":"b","ts":1,"temp":2}'), ("json", 0, 2, NOON, "{")],
                                 "source string, feed int, msg_offset long, arrived_at timestamp, body string")
    got = SensorBoard(spark, str(tmp_path))._decode(rows).collect()
    assert sorted((r.source, r.msg_offset, r.valid) for r in got) == [("csv", 1, True), ("json", 1, True), ("json", 2, False)]
