"""Physical-plan checks: native jobs stay in the JVM and no window runs unpartitioned."""

import pytest

from rillet.plans import json_feed as J
from rillet.plans import readings as R
from rillet.plans import text as X

from conftest import data_dir

NATIVE = [
    R.parse_readings, R.running_max_temp, R.running_max_by_temp, R.cumulative_count, R.rolling_count_rows,
    R.rolling_count_event_time, R.top2_temps, R.temp_jump_alert, R.watermark_ascending,
    R.watermark_bounded, R.watermark_min_of_feeds, R.lateness_classes, R.allowed_lateness_firings,
    R.slide_lateness_side_output, R.processing_time_session, R.event_time_session_count, R.count_tumble_window,
    R.count_slide_window, R.arrival_delay_profile, R.retract_changelog_count_avg, R.feed_quality_report,
    J.json_readings_table, J.sensor_minute_summary, X.running_word_count, X.vocabulary_growth,
    X.first_seen_words, X.batch_word_count,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_plan(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    # An unpartitioned window gathers its input with a SinglePartition exchange.
    # The only one allowed is a global prefix's carry, taken over the chunk
    # totals (one row per chunk), never over the rows themselves.
    lines = [line.strip() for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "HashAggregate(keys=[" in below and "__chunk" in below and "__tot_" in below, below
