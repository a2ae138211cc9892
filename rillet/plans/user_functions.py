"""Jobs that run a user's own functions over the readings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import udfs
from rillet.plans.readings import readings

# SQL over the view ``readings`` calling the registered function by name.
ID_LENGTH_SQL = "SELECT feed, msg_offset, id, id_length(id) AS id_length FROM readings"


def scalar_udf_id_length(spark: SparkSession, tables_dir: str, use_sql: bool = False) -> DataFrame:
    """A registered scalar function giving each reading's id length in code points."""
    id_length = udfs.register_scalar(spark, "id_length", udfs.code_point_length, T.IntegerType())
    r = readings(spark, tables_dir)
    if use_sql:
        r.createOrReplaceTempView("readings")
        return spark.sql(ID_LENGTH_SQL)
    return r.select("feed", "msg_offset", "id", id_length(F.col("id")).alias("id_length"))


def aggregate_udf_avg_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per sensor from a user ``(sum, count)`` accumulator."""
    return udfs.aggregate_udf(readings(spark, tables_dir), "id", "temp", udfs.MeanAccumulator(), "avg_temp")


class Calibration:
    """A per-task resource: converts Celsius to Fahrenheit and knows the fault value.

    Opening it stands for loading a calibration table or connecting to a
    lookup service, done once per task rather than once per row.
    """

    FAULT = -127.0

    def __init__(self):
        self.scale, self.offset = 9.0 / 5.0, 32.0
        self.closed = False

    def close(self):
        self.closed = True


def _calibrate(resource: Calibration, pdf: pd.DataFrame) -> pd.DataFrame:
    keep = pdf[(pdf["temp"] != resource.FAULT) & pdf["temp"].notna()].copy()
    keep["temp_f"] = keep["temp"] * resource.scale + resource.offset
    return keep[["feed", "msg_offset", "id", "temp", "temp_f"]]


def map_with_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter out fault readings and add Fahrenheit, with a calibration opened once per task."""
    r = readings(spark, tables_dir).select("feed", "msg_offset", "id", "temp")
    return udfs.map_with_resource(
        r, Calibration, _calibrate, lambda res: res.close(),
        "feed int, msg_offset bigint, id string, temp double, temp_f double",
    )
