"""Sources: text files, CSV tables, literal records and message feeds.

Every reader takes a fixed schema; nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: ``file_name``, ``line_no`` (from 1) and ``line``.

    A large file is read in several tasks. Lines are numbered within each split
    of a file, and the lines of the splits before it are added. Lines end with a
    line feed; a carriage return before it stays. An empty file has no lines.
    """
    # Within a split, ids rise in the order of the lines.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    sizes = lines.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("file_name", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("file_name", "_split").orderBy("_id"))
    return lines.withColumn("_in_split", number).join(sizes, ["file_name", "_split"]).select(
        "file_name", (F.col("_before") + F.col("_in_split")).alias("line_no"), "line")


def stream_lines_bounded(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as a stream of lines; run it with ``availableNow`` to end it."""
    return spark.readStream.text(path).withColumnRenamed("value", "line")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """An endless feed of lines from files dropped into a watched folder."""
    return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(path)
            .withColumnRenamed("value", "line"))


def from_records(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A typed table from literal records (small lookup data, tests)."""
    return spark.createDataFrame(list(rows), schema)


def csv_table(spark: SparkSession, path: str, schema: T.StructType | str, streaming: bool = False) -> DataFrame:
    """A headerless CSV folder as a typed table (or as a stream of new files).

    Malformed records fail the read, as a declared table format would.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def ddl_table(spark: SparkSession, name: str, path: str, columns: str, computed: dict[str, str] | None = None,
              ) -> DataFrame:
    """A file table declared in SQL, plus a view that adds computed columns.

    ``columns`` is the column list of ``CREATE TABLE``; ``computed`` maps
    new column names to SQL expressions over them (an event time from epoch
    seconds, a processing time from ``current_timestamp()``).
    """
    raw = f"{name}_raw"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {raw} ({columns}) USING csv OPTIONS (path '{path}', header 'false')")
    extra = "".join(f", {expr} AS {col}" for col, expr in (computed or {}).items())
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT *{extra} FROM {raw}")
    return spark.table(name)


def kafka_lines(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """Message values as lines, with partition, offset and broker time for order."""
    from rillet.sinks.stores import read_kafka

    return read_kafka(spark, servers, topic, start)


def csv_messages(messages: DataFrame, schema: T.StructType, column: str = "line") -> DataFrame:
    """One CSV record per message decoded into typed columns; bad records become nulls."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    decoded = F.from_csv(F.col(column), ddl, {"mode": "PERMISSIVE"})
    return messages.select("*", decoded.alias("_rec")).select(
        *[c for c in messages.columns], *[F.col(f"_rec.{f.name}").alias(f.name) for f in schema.fields])


def json_messages(messages: DataFrame, schema: T.StructType, column: str = "line") -> DataFrame:
    """One JSON object per message decoded into typed columns; bad records become nulls."""
    decoded = F.from_json(F.col(column), schema)
    return messages.select("*", decoded.alias("_rec")).select(
        *[c for c in messages.columns], *[F.col(f"_rec.{f.name}").alias(f.name) for f in schema.fields])


def with_processing_time(df: DataFrame, clock: Column | None = None, name: str = "pt") -> DataFrame:
    """Add a processing-time column: a recorded arrival time, or the current time."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def with_event_time(df: DataFrame, column: str = "ts", unit: str = "s", name: str = "rt") -> DataFrame:
    """Add an event-time column from epoch ``column`` in seconds (``s``) or milliseconds (``ms``)."""
    conv = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit]
    return df.withColumn(name, conv(F.col(column)))
