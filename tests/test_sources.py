"""Sources, message decoders, table functions, end-to-end jobs and writers on small made-up inputs."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.udfs import SplitPieces, register_table_function
from rillet.plans import end_to_end
from rillet.sinks.stores import KeyedTable, labelled, write_partitions
from rillet.sources import files

READING = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                        T.StructField("temp", T.DoubleType())])


def test_read_lines_numbers_lines_per_file(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # Made-up text files; the second has no final newline.
    with open(os.path.join(folder, "1.txt"), "w") as f:
        f.write("red green red\nred blue green blue\n")
    with open(os.path.join(folder, "2.txt"), "w") as f:
        f.write("red gold\nred green blue")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in files.read_lines(spark, folder).collect())
    assert got == [("1.txt", 1, "red green red"), ("1.txt", 2, "red blue green blue"),
                   ("2.txt", 1, "red gold"), ("2.txt", 2, "red green blue")]


def test_csv_and_ddl_tables(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\n")
    table = files.csv_table(spark, folder, READING)
    assert table.count() == 2
    ddl = files.ddl_table(spark, "sensor_ddl", folder, "id STRING, ts BIGINT, temp DOUBLE",
                          {"rt": "timestamp_seconds(ts)"})
    row = ddl.where("id = 'sensor_1'").first()
    assert row.rt.timestamp() == 1547718199


def test_message_decoders(spark):
    msgs = spark.createDataFrame([("sensor_1,5,1.5",), ("bad",)], "line string")
    csv = files.csv_messages(msgs, READING).orderBy("line").collect()
    assert (csv[1].id, csv[1].ts, csv[1].temp) == ("sensor_1", 5, 1.5)
    js = spark.createDataFrame([(json.dumps({"id": "a", "ts": 7, "temp": 2.5}),)], "line string")
    row = files.json_messages(js, READING).first()
    assert (row.id, row.ts, row.temp) == ("a", 7, 2.5)
    stamped = files.with_event_time(spark.createDataFrame([(1000,)], "ts bigint"), "ts", "ms").first()
    assert stamped.rt.timestamp() == 1.0


def test_table_function_in_lateral_join(spark):
    register_table_function(spark, "split_pieces", SplitPieces, "word string, length int")
    spark.createDataFrame([("sensor_10",), ("a__",), ("",)], "id string").createOrReplaceTempView("ids")
    got = sorted(tuple(r) for r in spark.sql(
        "SELECT id, word, length FROM ids, LATERAL split_pieces(id, '_')").collect())
    assert got == [("", "", 0), ("a__", "a", 1), ("sensor_10", "10", 2), ("sensor_10", "sensor", 6)]


def test_word_count_job_counts_each_batch_once(spark):
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("ct", T.LongType())])
    counts = KeyedTable(spark, tempfile.mkdtemp(prefix="c-"), ["word"], schema)
    seed = spark.createDataFrame([("red", 99), ("old", 7)], schema)
    target = KeyedTable(spark, tempfile.mkdtemp(prefix="t-"), ["word"], schema, seed=seed)
    apply = end_to_end.word_count_to_table(counts, target)
    batch0 = spark.createDataFrame([(1, "red green red")], "msg_offset bigint, line string").withColumn(
        "arrived_at", F.current_timestamp())
    batch1 = spark.createDataFrame([(2, "red blue")], "msg_offset bigint, line string").withColumn(
        "arrived_at", F.current_timestamp())
    apply(batch0, 0)
    apply(batch1, 1)
    apply(batch1, 1)
    got = sorted(tuple(r) for r in target.read().collect())
    assert got == [("blue", 1), ("green", 1), ("old", 7), ("red", 3)]


def test_split_readings_and_labelled_outputs(spark):
    msgs = spark.createDataFrame([(0, 0, "a,1,31.0"), (0, 1, "b,2,30.0"), (0, 2, "junk")],
                                 "feed int, msg_offset bigint, line string").withColumn("arrived_at", F.current_timestamp())
    got = sorted((r.label, r.id) for r in end_to_end.split_readings(msgs).collect())
    assert got == [("high", "a"), ("low", "b")]
    out = labelled({"x": spark.range(2), "y": spark.range(1)})
    assert sorted(r.label for r in out.collect()) == ["x", "x", "y"]


def test_write_partitions_opens_one_client_per_task(spark):
    class FolderClient:
        """A stand-in for a key-value store client: each task appends its pairs to its own file."""

        def __init__(self, folder):
            self.path = tempfile.mkstemp(dir=folder, suffix=".txt")[1]

        def write(self, rows):
            with open(self.path, "a") as f:
                for r in rows:
                    f.write(f"{r.field}={r.value}\n")

        def close(self):
            pass

    folder = tempfile.mkdtemp(prefix="kv-")
    df = spark.createDataFrame([(f"s{i}", str(i)) for i in range(10)], "field string, value string").repartition(3)
    write_partitions(df, lambda: FolderClient(folder), lambda client, rows: client.write(rows))
    lines = sorted(line.strip() for name in os.listdir(folder) for line in open(os.path.join(folder, name)))
    assert lines == sorted(f"s{i}={i}" for i in range(10))
