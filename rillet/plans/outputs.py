"""Jobs that keep external outputs current: CSV folders, topics, search
indexes, key-value hashes and database tables.

Each job reduces its input to the rows the output needs (one per key where
the output is keyed) and writes them with a sink from
:mod:`rillet.sinks.stores`; the result is the output read back. Output
folders are fresh sub-folders of the session's shared checkpoint folder
unless ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.text import double_text
from rillet.plans.readings import ARRIVAL, readings
from rillet.session import fresh_dir
from rillet.sinks.stores import KeyedTable, Topic, append_csv, latest_per_key, read_csv, typed_documents
from rillet.sources import feeds
from rillet.sources.tables import SENSOR_LATEST, read_table


def sensor_filter_to_csv(spark: SparkSession, tables_dir: str, sensor: str = "sensor_1",
                         out_dir: str | None = None) -> DataFrame:
    """Append ``id,temp`` of one sensor's readings to a folder of headerless CSV files."""
    folder = out_dir or fresh_dir(spark, "sensor_csv")
    rows = readings(spark, tables_dir, F.col("id") == F.lit(sensor)).select("id", "temp")
    append_csv(rows, folder)
    return read_csv(spark, folder, T.StructType([T.StructField("id", T.StringType()),
                                                 T.StructField("temp", T.DoubleType())]))


def csv_message(id_col, temp_col):
    """``id,temp`` with the temperature as text that reads back to the same double."""
    return F.concat(id_col, F.lit(","), double_text(temp_col))


def sensor_filter_to_topic(spark: SparkSession, tables_dir: str, sensor: str = "sensor_1",
                           out_dir: str | None = None) -> DataFrame:
    """Publish one sensor's readings as unkeyed ``id,temp`` messages; the topic read back."""
    topic = Topic(spark, out_dir or fresh_dir(spark, "sensor_topic"))
    rows = readings(spark, tables_dir, F.col("id") == F.lit(sensor))
    topic.write(rows.select(csv_message(F.col("id"), F.col("temp")).alias("value")), batch_id=0)
    back = topic.read()
    return back.select(
        "value",
        F.substring_index("value", ",", 1).alias("id"),
        F.expr("substring(value, length(substring_index(value, ',', 1)) + 2)").cast("double").alias("temp"),
    )


_DOC = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("document", T.StringType())])


def readings_index_append(spark: SparkSession, tables_dir: str, sensor: str = "sensor_1",
                          out_dir: str | None = None) -> DataFrame:
    """One JSON document per reading of one sensor, keyed ``feed_offset`` so replays add nothing."""
    index = KeyedTable(spark, out_dir or fresh_dir(spark, "readings_index"), ["doc_id"], _DOC)
    docs = typed_documents(readings(spark, tables_dir, F.col("id") == F.lit(sensor)), ["feed", "msg_offset"], ["id", "temp"])
    return index.upsert(docs).select("doc_id", F.from_json("document", "id string, temp double").alias("d")).select("doc_id", "d.*")


def count_per_instant_index_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A search index of reading counts per sensor and second, upserted by ``id_ts``."""
    schema = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("id", T.StringType()),
                           T.StructField("ts", T.LongType()), T.StructField("ct", T.LongType())])
    index = KeyedTable(spark, out_dir or fresh_dir(spark, "instant_index"), ["doc_id"], schema)
    # There can be about as many instants as readings.
    tasks = feeds.message_tasks(read_table(spark, tables_dir, "reading_lines"))
    counts = readings(spark, tables_dir).repartition(tasks, "id", "ts").groupBy("id", "ts").agg(F.count(F.lit(1)).alias("ct"))
    docs = counts.withColumn("doc_id", F.concat_ws("_", F.col("id"), F.col("ts").cast("string")))
    return index.upsert(docs)


def sensor_count_db_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A table of reading counts per sensor, upserted by sensor id."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ct", T.LongType())])
    table = KeyedTable(spark, out_dir or fresh_dir(spark, "sensor_counts"), ["id"], schema)
    return table.upsert(readings(spark, tables_dir).groupBy("id").agg(F.count(F.lit(1)).alias("ct")))


def _latest_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = feeds.with_lines(read_table(spark, tables_dir, "reading_lines"))
    r = r.withColumn("temp_text", F.get(F.split(F.col("line"), ",", -1), 2))
    return latest_per_key(r, ["id"], ARRIVAL, ["ts", "temp", "temp_text"])


def latest_temp_hash(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hash ``sensor``: each id to the temperature text of its latest message."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("temp_text", T.StringType())])
    hash_table = KeyedTable(spark, out_dir or fresh_dir(spark, "hash_sensor"), ["id"], schema)
    return hash_table.upsert(_latest_with_lines(spark, tables_dir).select("id", "temp_text"))


def latest_reading_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One document per sensor with its latest reading, all fields as text."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.StringType()),
                           T.StructField("temp", T.StringType())])
    index = KeyedTable(spark, out_dir or fresh_dir(spark, "latest_index"), ["id"], schema)
    latest = latest_per_key(readings(spark, tables_dir), ["id"], ARRIVAL, ["ts", "temp"])
    docs = latest.select("id", F.col("ts").cast("string").alias("ts"), double_text(F.col("temp")).alias("temp"))
    return index.upsert(docs).withColumn("temp_value", F.col("temp").cast("double"))


def latest_temp_db_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each sensor's latest temperature into the existing latest-temperature table."""
    table = KeyedTable(spark, out_dir or fresh_dir(spark, "sensor_latest"), ["id"], SENSOR_LATEST,
                       seed=read_table(spark, tables_dir, "sensor_latest"))
    latest = latest_per_key(readings(spark, tables_dir), ["id"], ARRIVAL, ["temp"])
    return table.upsert(latest)
