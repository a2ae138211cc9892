"""Jobs against row-by-row Python models of the same semantics.

The models replay each sensor's readings (or each word's tokens) in order,
exactly as a keyed streaming operator would. The session's chunk size is set
very small so that every hot key is split and stitched back together.
"""

import math
from collections import defaultdict

import pandas as pd
import pytest

from rillet.plans import readings as R
from rillet.plans import text as X

from conftest import data_dir, rows, spark_rows

US = 1_000_000


@pytest.fixture(scope="module")
def small(spark):
    spark.conf.set("spark.rillet.scan.rowsPerChunk", "40")
    tables = data_dir("sf0.001")
    pdf = R.readings(spark, tables).toPandas()
    pdf["a_us"] = pdf["arrived_at"].astype("int64") // 1000
    pdf["rt_us"] = pdf["rt"].astype("int64") // 1000
    pdf = pdf.sort_values(["a_us", "feed", "msg_offset"]).reset_index(drop=True)
    yield tables, pdf
    spark.conf.unset("spark.rillet.scan.rowsPerChunk")


def by_id(pdf):
    groups = defaultdict(list)
    for r in pdf.itertuples(index=False):
        groups[r.id].append(r)
    return groups


def gt(a, b):
    """Spark ordering of doubles: NaN is above every number."""
    if math.isnan(a):
        return not math.isnan(b)
    if math.isnan(b):
        return False
    return a > b


def check(spark_df, expected, columns):
    got = spark_rows(spark_df)
    want = rows(pd.DataFrame(expected, columns=columns, dtype=object), columns)
    assert len(got) == len(want)
    assert got == want


def test_running_max_by_temp(spark, small):
    tables, pdf = small
    out = []
    for rs in by_id(pdf).values():
        best = None
        for r in rs:
            if best is None or gt(r.temp, best.temp):
                best = r
            out.append((r.feed, r.msg_offset, r.id, best.ts, best.temp))
    check(R.running_max_by_temp(spark, tables), out, ["feed", "msg_offset", "id", "max_ts", "max_temp"])


def test_running_reduce_and_jump_alert(spark, small):
    tables, pdf = small
    reduce_rows, alerts = [], []
    for rs in by_id(pdf).values():
        m, prev = None, None
        for r in rs:
            m = r.temp if m is None or gt(r.temp, m) else m
            reduce_rows.append((r.feed, r.msg_offset, r.id, r.ts, m))
            if prev is not None and not math.isnan(prev) and not math.isnan(r.temp) and abs(r.temp - prev) > 10:
                alerts.append((r.feed, r.msg_offset, r.id, prev, r.temp))
            prev = r.temp
    check(R.running_reduce_temp(spark, tables), reduce_rows, ["feed", "msg_offset", "id", "ts", "max_temp"])
    check(R.temp_jump_alert(spark, tables), alerts, ["feed", "msg_offset", "id", "previous", "current"])


def test_retract_changelog(spark, small):
    tables, pdf = small
    out = []
    for rs in by_id(pdf).values():
        total, prev = 0.0, None
        for n, r in enumerate(rs, 1):
            total += r.temp
            cur = (n, total / n)
            if prev is not None:
                out.append((r.id, n, False, *prev))
            out.append((r.id, n, True, *cur))
            prev = cur
    check(R.retract_changelog_count_avg(spark, tables), out, ["id", "step", "is_add", "ct", "avg_temp"])


def test_count_windows(spark, small):
    tables, pdf = small
    tumble, slide = [], []
    for rs in by_id(pdf).values():
        temps = [r.temp for r in rs]
        for w in range(len(temps) // 5):
            g = temps[w * 5:(w + 1) * 5]
            tumble.append((rs[0].id, w + 1, 5, sum(g) / 5))
        for n in range(2, len(temps) + 1, 2):
            g = temps[max(0, n - 5):n]
            slide.append((rs[0].id, n, len(g), sum(g) / len(g)))
    check(R.count_tumble_window(spark, tables), tumble, ["id", "window_no", "count", "avg_temp"])
    check(R.count_slide_window(spark, tables), slide, ["id", "n", "count", "avg_temp"])


def test_no_drop_alert(spark, small):
    tables, pdf = small
    h = 5 * US
    out = []
    for rs in by_id(pdf).values():
        due, prev = None, None
        for r in rs:
            if due is not None and due <= r.a_us:
                out.append((r.id, due))
                due = None
            if due is None:
                due = r.a_us + h
            elif prev is not None and not math.isnan(prev) and not math.isnan(r.temp) and r.temp < prev:
                due = r.a_us + h
            prev = r.temp
        if due is not None:
            out.append((rs[0].id, due))
    got = R.no_drop_alert(spark, tables).selectExpr("id", "unix_micros(alert_at) AS alert_at")
    check(got, out, ["id", "alert_at"])


def _sessions(pdf, time_col, gap_us, order):
    out = []
    for rs in by_id(pdf.sort_values(order)).values():
        start = last = None
        n = 0
        for r in rs:
            t = getattr(r, time_col)
            if start is None or t - last > gap_us:
                if start is not None:
                    out.append((r.id, start, last + gap_us, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((rs[0].id, start, last + gap_us, n))
    return out


def test_sessions(spark, small):
    tables, pdf = small
    cols = ["id", "session_start", "session_end", "count"]
    sel = "id, unix_micros(session_start) AS session_start, unix_micros(session_end) AS session_end, count"
    check(R.processing_time_session(spark, tables).selectExpr(*sel.split(", ")),
          _sessions(pdf, "a_us", 5 * US, ["a_us", "feed", "msg_offset"]), cols)
    check(R.event_time_session_count(spark, tables).selectExpr(*sel.split(", ")),
          _sessions(pdf, "rt_us", 10 * US, ["rt_us", "a_us", "feed", "msg_offset"]), cols)


def _classes(pdf, size, slide, delay, late):
    top = None
    out = []
    for r in pdf.itertuples(index=False):
        t = r.rt_us
        end = t - t % slide + size
        wm = None if top is None else top - delay
        if wm is None or wm < end:
            c = "on_time"
        elif wm < end + late:
            c = "late_update"
        else:
            c = "too_late"
        out.append((r, end, c))
        top = t if top is None else max(top, t)
    return out


def test_lateness_jobs(spark, small):
    tables, pdf = small
    classes = _classes(pdf, 5 * US, 5 * US, 2 * US, 2 * US)
    side = [(r.feed, r.msg_offset, r.id, r.ts, r.temp) for r, _, c in classes if c == "too_late"]
    check(R.late_side_output(spark, tables), side, ["feed", "msg_offset", "id", "ts", "temp"])
    on, late_seen, firings = defaultdict(int), defaultdict(int), []
    for r, end, c in classes:
        if c == "on_time":
            on[(r.id, end)] += 1
    for (i, end), n in on.items():
        firings.append((i, end - 5 * US, 0, n))
    for r, end, c in classes:
        if c == "late_update":
            late_seen[(r.id, end)] += 1
            k = late_seen[(r.id, end)]
            firings.append((r.id, end - 5 * US, k, on[(r.id, end)] + k))
    got = R.allowed_lateness_firings(spark, tables).selectExpr(
        "id", "unix_micros(window_start) AS window_start", "firing", "count")
    check(got, firings, ["id", "window_start", "firing", "count"])
    slide_side = [(r.feed, r.msg_offset, r.id, r.ts, r.temp)
                  for r, _, c in _classes(pdf, 30 * US, 5 * US, 2 * US, 2 * US) if c == "too_late"]
    check(R.slide_lateness_side_output(spark, tables), slide_side, ["feed", "msg_offset", "id", "ts", "temp"])


def test_watermark_min_of_feeds(spark, small):
    tables, pdf = small
    feeds = sorted(pdf["feed"].unique())
    top, out = {}, []
    for r in pdf.itertuples(index=False):
        top[r.feed] = max(top.get(r.feed, r.rt_us), r.rt_us)
        combined = min(top.values()) - 2 * US if len(top) == len(feeds) else None
        out.append((r.feed, r.msg_offset, top[r.feed] - 2 * US, combined))
    got = R.watermark_min_of_feeds(spark, tables).selectExpr(
        "feed", "msg_offset", "unix_micros(feed_watermark) AS fw", "unix_micros(combined) AS c")
    check(got, out, ["feed", "msg_offset", "fw", "c"])


def test_arrival_delay_profile(spark, small):
    tables, pdf = small
    pdf = pdf.assign(delay=(pdf["a_us"] - pdf["rt_us"]) / 1e6, hour=pdf["rt_us"] - pdf["rt_us"] % (3600 * US))
    out = []
    for (feed, hour), g in pdf.groupby(["feed", "hour"]):
        d = sorted(g["delay"])
        n = len(d)
        out.append((feed, hour, n, d[max(math.ceil(0.5 * n), 1) - 1], d[max(math.ceil(0.99 * n), 1) - 1],
                    max(d), int(sum(x > 10 for x in d))))
    got = R.arrival_delay_profile(spark, tables).selectExpr(
        "feed", "unix_micros(hour) AS hour", "n", "p50", "p99", "max_delay", "late_10s")
    check(got, out, ["feed", "hour", "n", "p50", "p99", "max_delay", "late_10s"])


@pytest.fixture(scope="module")
def words(spark):
    spark.conf.set("spark.rillet.scan.rowsPerChunk", "40")
    tables = data_dir("sf0.001")
    tok = X.tokens(spark, tables).toPandas()
    tok["a_us"] = tok["arrived_at"].astype("int64") // 1000
    tok = tok.sort_values(["a_us", "line_id", "pos"]).reset_index(drop=True)
    yield tables, tok
    spark.conf.unset("spark.rillet.scan.rowsPerChunk")


def test_running_word_count_and_vocabulary(spark, words):
    tables, tok = words
    seen, out, new_per_line = defaultdict(int), [], defaultdict(int)
    for r in tok.itertuples(index=False):
        if seen[r.word] == 0:
            new_per_line[r.line_id] += 1
        seen[r.word] += 1
        out.append((r.line_id, r.pos, r.word, seen[r.word]))
    check(X.running_word_count(spark, tables), out, ["line_id", "pos", "word", "count"])
    lines = X.lines(spark, tables).select("line_id", "arrived_at").toPandas()
    lines["a_us"] = lines["arrived_at"].astype("int64") // 1000
    vocab, growth = 0, []
    for r in lines.sort_values(["a_us", "line_id"]).itertuples(index=False):
        vocab += new_per_line[r.line_id]
        growth.append((r.line_id, new_per_line[r.line_id], vocab))
    check(X.vocabulary_growth(spark, tables), growth, ["line_id", "new_words", "vocabulary"])


def test_approximate_jobs_within_bounds(spark, words):
    tables, tok = words
    n = len(tok)
    counts = tok["word"].value_counts()
    heavy = {r.word: r.est_count for r in X.approx_heavy_words(spark, tables).collect()}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in heavy
        if c < 0.005 * n:
            assert w not in heavy
    for w, e in heavy.items():
        assert abs(e - counts[w]) <= 0.001 * n
    tok["hour"] = tok["a_us"] - tok["a_us"] % (3600 * US)
    exact = tok.groupby("hour")["word"].nunique()
    for r in X.approx_vocabulary_size(spark, tables).selectExpr("unix_micros(hour) AS h", "est_distinct").collect():
        assert abs(r.est_distinct - exact[r.h]) <= 0.05 * exact[r.h]
