"""Decoding of the raw sensor feeds into typed readings, with a quarantine.

Both feeds are message logs that may redeliver a message as an exact copy, so
every decoder collapses copies by the message identity
``(feed, msg_offset)``. Producer retries repeat a payload under a new offset;
they are distinct messages and stay. Invalid messages never fail a job: each
one is kept aside with the reason it was rejected, and every distinct message
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import parse_double, parse_long
from rillet.session import tasks_for

MESSAGE_KEY = ["feed", "msg_offset"]
ARRIVAL_ORDER = ["arrived_at", "feed", "msg_offset"]

READING_COLUMNS = ["id", "ts", "temp", "rt", "arrived_at", "feed", "msg_offset"]
ERROR_COLUMNS = ["feed", "msg_offset", "arrived_at", "line", "reason"]
JSON_ERROR_COLUMNS = ["feed", "msg_offset", "arrived_at", "payload"]

# Largest magnitudes of epoch seconds and milliseconds that still fit a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775

#: Messages whose copies one task collapses.
MESSAGES_PER_TASK = 500_000


def message_tasks(feed: DataFrame) -> int:
    """Partitions over which jobs deal the messages of the stored table ``feed``."""
    return tasks_for(feed, feed.count(), MESSAGES_PER_TASK)


def dedupe_messages(df: DataFrame, keys: list[str] | None = None, feed: DataFrame | None = None) -> DataFrame:
    """One row per message: redelivered copies are identical, so any copy serves.

    ``feed`` is the stored table that ``df`` was decoded from. Its number of
    rows sets the number of partitions, so that a task collapses about
    ``MESSAGES_PER_TASK`` messages, and holds as many afterwards, however
    large the feed is.
    """
    keys = keys or MESSAGE_KEY
    if feed is not None:
        df = df.repartition(message_tasks(feed), *keys)
    return df.dropDuplicates(keys)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; out-of-range values give null instead of failing."""
    return F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def classify_lines(messages: DataFrame) -> DataFrame:
    """Decode ``id,ts,temp`` lines; ``reason`` is null for a valid reading.

    Fields come from a comma split that keeps trailing empty fields. ``id`` is
    the first field exactly as written; ``ts`` must be a base-10 64-bit integer
    and ``temp`` a decimal number or exactly ``NaN``, each after trimming
    spaces, tabs and carriage returns. Extra fields are ignored.
    """

    def parse(fields: Column) -> Column:
        return F.struct(F.size(fields).alias("_fields"), F.get(fields, 0).alias("id"), parse_long(F.get(fields, 1)).alias("ts"),
                        parse_double(F.get(fields, 2)).alias("temp"))

    # As a generated row, the fields are parsed once however often they are used.
    decoded = F.inline(F.transform(F.transform(F.array("line"), lambda line: F.split(line, ",", -1)), parse))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(F.col("_fields") < 3, F.lit("too_few_fields"))
        .when(F.col("ts").isNull(), F.lit("bad_ts"))
        .when(F.col("temp").isNull(), F.lit("bad_temp"))
    )
    kept = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("id", "ts", "temp")]
    rows = messages.select("*", decoded).withColumn("reason", reason).select(*messages.columns, "reason", *kept)
    return rows.withColumn("rt", seconds_to_timestamp(F.col("ts")))


def parse_readings(reading_lines: DataFrame, only: Column | None = None) -> DataFrame:
    """Typed readings of the CSV feed, one per valid distinct message.

    Copies of a message are identical, so lines are parsed, filtered by the
    condition ``only`` and dropped before the copies are collapsed.
    """
    return dedupe_messages(_valid(reading_lines, only).select(*READING_COLUMNS), feed=reading_lines)


def _valid(reading_lines: DataFrame, only: Column | None) -> DataFrame:
    valid = classify_lines(reading_lines).where(F.col("reason").isNull())
    return valid if only is None else valid.where(only)


def reading_parse_errors(reading_lines: DataFrame) -> DataFrame:
    """Distinct messages of the CSV feed that are not valid readings, with the first failed check."""
    return dedupe_messages(classify_lines(reading_lines).where(F.col("reason").isNotNull()).select(*ERROR_COLUMNS))


def with_lines(reading_lines: DataFrame, only: Column | None = None) -> DataFrame:
    """Readings decoded together with their raw line (for pass-through outputs)."""
    return dedupe_messages(_valid(reading_lines, only).select(*READING_COLUMNS, "line"), feed=reading_lines)


_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def classify_json(messages: DataFrame) -> DataFrame:
    """Decode JSON readings; ``valid`` tells whether the payload is a reading.

    A payload is valid when it is one JSON object whose ``id`` is a JSON
    string, ``ts`` a JSON integer and ``temp`` a JSON number, none of them
    null or quoted. The stored type of each parsed field decides validity; key
    order, extra keys and white space do not matter.
    """

    def parse(payload: Column) -> Column:
        # The parser ignores what follows a value. So the payload is put into an array and into an object, each with
        # a 1 after it. A payload can close one of them itself, but not both.
        in_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(",1]")))
        in_object = F.try_parse_json(F.concat(F.lit('{"payload":'), payload, F.lit(',"end":1}')))
        return F.struct(in_array.alias("a"), in_object.alias("o"))

    def read(parsed: Column) -> Column:
        def field(path: str, kind: str = "variant") -> Column:
            return F.try_variant_get(parsed["a"], f"$[0]{path}", kind)

        alone = (F.try_variant_get(parsed["a"], "$[1]", "int") == 1) & (F.try_variant_get(parsed["o"], "$.end", "int") == 1)
        id_type, ts_type, temp_type = (F.schema_of_variant(field(f".{name}")) for name in ("id", "ts", "temp"))
        number = temp_type.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | temp_type.startswith("DECIMAL")
        valid = alone & F.schema_of_variant(field("")).startswith("OBJECT") & (id_type == "STRING") & ts_type.isin(*_INTEGER_TYPES) & number
        return F.struct(F.coalesce(valid, F.lit(False)).alias("valid"), field(".id", "string").alias("id"),
                        field(".ts", "bigint").alias("ts"), field(".temp", "double").alias("temp"))

    # As a generated row, the parsed payload is computed once however often its fields are used.
    decoded = F.inline(F.transform(F.transform(F.array("payload"), parse), read))
    rows = messages.select("*", decoded)
    kept = {c: F.when(F.col("valid"), F.col(c)) for c in ("id", "ts", "temp")}
    return rows.withColumns(kept).withColumn(
        "rt", F.when(F.col("ts").between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(F.col("ts"))))


def json_readings(reading_json: DataFrame) -> DataFrame:
    """Typed readings of the JSON feed; ``ts`` stays in epoch milliseconds."""
    return dedupe_messages(classify_json(reading_json).where(F.col("valid")).select(*READING_COLUMNS), feed=reading_json)


def json_reading_errors(reading_json: DataFrame) -> DataFrame:
    """Distinct JSON messages that are not valid readings, payload unchanged."""
    return dedupe_messages(classify_json(reading_json).where(~F.col("valid")).select(*JSON_ERROR_COLUMNS))


def union_feeds(csv_readings: DataFrame, json_readings_df: DataFrame) -> DataFrame:
    """Both feeds as one stream of readings tagged by source, ts in epoch seconds.

    Nothing is merged across feeds (union all); JSON milliseconds are divided
    by 1000 rounding down, while ``rt`` keeps each feed's own precision.
    """
    cols = ["source", "id", "ts", "temp", "rt", "arrived_at", "feed", "msg_offset"]
    a = csv_readings.withColumn("source", F.lit("csv")).select(*cols)
    b = (
        json_readings_df.withColumn("source", F.lit("json"))
        .withColumn("ts", F.expr("(ts - pmod(ts, 1000)) div 1000"))
        .select(*cols)
    )
    return a.unionByName(b)
