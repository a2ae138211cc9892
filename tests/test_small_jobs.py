"""Sources, user functions and summaries against plain Python, on given tables and small made-up rows."""

import collections
import datetime
import math

from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from rillet.functions import udfs
from rillet.plans import outputs, readings, user_functions
from rillet.sources import files


def test_lines_of_a_large_file_are_numbered_over_its_splits(spark, tmp_path):
    texts = {"a.txt": [f"line {i}" * (i % 7) for i in range(5000)], "b.txt": ["x\r", "", " y ", ""], "c.txt": []}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    (tmp_path / "d.txt").write_bytes("no end\nof line é".encode())
    texts["d.txt"] = ["no end", "of line é"]
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        found = files.read_lines(spark, str(tmp_path))
        assert found.select("file_name").where("file_name LIKE '%a.txt'").rdd.getNumPartitions() > 1
        rows = found.collect()
    finally:
        spark.conf.set(key, old)
    got = collections.defaultdict(dict)
    for row in rows:
        got[row.file_name.rsplit("/", 1)[1]][row.line_no] = row.line
    assert got == {name: dict(enumerate(lines, 1)) for name, lines in texts.items() if lines}


def test_literal_records_and_processing_time(spark):
    rows = files.from_records(spark, [("a", 1), (None, 2)], "id string, n int")
    assert sorted(rows.collect(), key=lambda r: r.n) == [("a", 1), (None, 2)]
    clock = F.lit(datetime.datetime(2026, 3, 2))
    assert {r.pt for r in files.with_processing_time(rows, clock).collect()} == {datetime.datetime(2026, 3, 2)}
    before = datetime.datetime.now() - datetime.timedelta(minutes=1)
    assert files.with_processing_time(rows).where(F.col("pt") > F.lit(before)).count() == 2


def by_sensor(rows):
    sensors = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.feed, r.msg_offset)):
        sensors[r.id].append(r)
    return sensors


def test_latest_reading_index_holds_the_last_reading_as_text(spark):
    src = data_dir("odd")
    got = {r.id: (r.ts, r.temp_value) for r in outputs.latest_reading_index(spark, src).collect()}
    want = {i: (str(rows[-1].ts), rows[-1].temp) for i, rows in by_sensor(readings.readings(spark, src).collect()).items()}
    assert repr(sorted(got.items())) == repr(sorted(want.items()))


def test_window_function_sees_every_reading(spark):
    src = data_dir("odd")
    assert spark_rows(readings.window_apply_count(spark, src)) == spark_rows(readings.processing_time_tumble(spark, src).select("id", "window_start", "window_end", "count"))


def test_approximate_quantiles_lie_near_the_exact_ones(spark):
    src = data_dir("sf0.001")
    temps = {i: sorted(r.temp for r in rows if not math.isnan(r.temp)) for i, rows in by_sensor(readings.readings(spark, src).collect()).items()}
    found = readings.approx_temp_quantiles(spark, src).collect()
    assert {r.id for r in found} >= {i for i, values in temps.items() if values}
    for row in found:
        values = temps[row.id]
        for share, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if values:
                below, up_to = (sum(test(v) for v in values) for test in (lambda v: v < got, lambda v: v <= got))
                slack = 1 + 0.02 * len(values)
                assert below - slack <= share * len(values) <= up_to + slack


def test_a_resource_is_opened_and_closed_once_per_task(spark, tmp_path):
    log = str(tmp_path / "log")

    class Resource:
        def __init__(self):
            self.say("open")

        def say(self, what):
            with open(log, "a") as f:
                f.write(what + "\n")

    def double(resource, frame):
        return frame.assign(n=frame["n"] * 2)

    rows = spark.range(0, 1000, 1, 3).select(F.col("id").alias("n"))
    got = udfs.map_with_resource(rows, Resource, double, lambda r: r.say("close"), "n long").collect()
    assert sorted(r.n for r in got) == list(range(0, 2000, 2))
    with open(log) as f:
        assert collections.Counter(f.read().split()) == {"open": 3, "close": 3}


def test_fault_readings_are_left_out_of_the_calibrated_ones(spark):
    src = data_dir("odd")
    got = user_functions.map_with_resource(spark, src)
    exact = got.where("NOT isnan(temp) AND abs(temp_f - (temp * 9 / 5 + 32)) > 1e-6")
    assert got.count() > 0 and exact.count() == 0 and got.where("temp = -127").count() == 0
