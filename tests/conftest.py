import datetime
import math
import os
import sys
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["reading_lines", "reading_json", "text_lines", "sensor_latest", "word_totals", "seen_words"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rillet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-test-ckpt-"))
    yield session
    session.stop()


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.10g}")
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list:
    """Rows collected as Python values, so nulls and NaN stay distinct."""
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, datetime.datetime):
                v = pd.Timestamp(v.replace(tzinfo=datetime.timezone.utc) if v.tzinfo is None else v)
            vals.append(v)
        out.append(tuple(vals))
    return rows(pd.DataFrame(out, columns=df.columns, dtype=object), df.columns)


def duck_rows(tables_dir: str, sql: str, columns) -> list:
    """DuckDB's rows as Python values (nulls and NaN distinct), in ``columns`` order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for rec in cur.fetchall():
        vals = []
        for v in rec:
            if isinstance(v, datetime.datetime):
                v = pd.Timestamp(v.replace(tzinfo=datetime.timezone.utc) if v.tzinfo is None else v)
            vals.append(v)
        out.append(tuple(vals))
    return rows(pd.DataFrame(out, columns=names, dtype=object), columns)
