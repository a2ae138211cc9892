"""Fixed schemas of the raw inputs and a reader that never infers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Sensor feed: one CSV reading `id,ts,temp` per message.
READING_LINES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Second fleet's feed: one JSON reading per message, ts in epoch milliseconds.
READING_JSON = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Lines of text files dropped into an inbox folder.
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Prior contents of the latest-temperature table.
SENSOR_LATEST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

# Prior contents of the word-count table.
WORD_TOTALS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("ct", T.LongType()),
])

# Members of the set of words passed on by earlier runs.
SEEN_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "reading_lines": READING_LINES,
    "reading_json": READING_JSON,
    "text_lines": TEXT_LINES,
    "sensor_latest": SENSOR_LATEST,
    "word_totals": WORD_TOTALS,
    "seen_words": SEEN_WORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema (no inference, pruning intact)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of new files, for incremental jobs.

    The table is one file or a folder of files called ``<name>.parquet``. New
    files in that folder, or next to it and called ``<name>*.parquet``, are
    picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
