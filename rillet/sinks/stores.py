"""Sinks: appended CSV folders, message topics and keyed upsert tables.

Each sink has a DataFrame stage (encode, reduce to one row per key) and a
store. The stores here are Spark-written tables in a shared folder, so every
write is a distributed job and a replayed batch is harmless:

* a CSV folder is appended to;
* a topic keeps each batch's messages under the batch id, so writing a batch
  again replaces it instead of duplicating it;
* a keyed table (the model of a database table, a search index or a hash)
  is a series of snapshots. An upsert joins the latest snapshot with the new
  rows on the key (new rows win) and writes the next snapshot; upserting
  the same rows again gives the same table.

Live transports to a message broker, a database or a key-value store are
thin functions at the end of this module; each takes its connection details
as arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Spark's CSV format strips outer spaces of values unless told not to.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def append_csv(df: DataFrame, folder: str) -> None:
    """Append rows as headerless CSV files to ``folder``."""
    df.write.mode("append").options(header="false", **_KEEP_SPACES).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV folder back with a fixed schema."""
    return spark.read.schema(schema).options(header="false", **_KEEP_SPACES).csv(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _list_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            success = st.getPath().suffix("/_SUCCESS")
            if fs.exists(success):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def write_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the newest snapshot of the table in ``folder`` and read it back; older ones stay readable."""
    versions = _list_versions(df.sparkSession, folder, "v=")
    path = f"{folder.rstrip('/')}/v={(versions[-1] if versions else 0) + 1:012d}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Topic:
    """A message topic kept as a folder: one sub-folder of messages per batch.

    Messages have an optional ``key`` and a ``value`` string. Writing a batch
    id again replaces that batch, so a retried batch is delivered once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(self, messages: DataFrame, batch_id: int) -> None:
        cols = [c for c in messages.columns if c != "key"]
        key = F.col("key") if "key" in messages.columns else F.lit(None).cast("string")
        messages.select(key.alias("key"), *cols).write.mode("overwrite").parquet(
            f"{self.folder}/batch={int(batch_id):012d}"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder).drop("batch")


class KeyedTable:
    """A table with a primary key, updated by upserts (insert or replace per key).

    Snapshots live under ``folder/v=<n>``; the newest complete one is current.
    ``seed`` gives the prior contents when the table has no snapshot yet.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str], schema: T.StructType,
                 seed: DataFrame | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.seed = seed

    def _versions(self) -> list[int]:
        return _list_versions(self.spark, self.folder, "v=")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest snapshot, or the newest one older than version ``before``."""
        versions = [v for v in self._versions() if before is None or v < before]
        if versions:
            return self.spark.read.schema(self.schema).parquet(f"{self.folder}/v={versions[-1]:012d}")
        if self.seed is not None:
            return self.seed.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        return self.spark.createDataFrame([], self.schema)

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Insert or replace ``rows`` (one per key) and return the new contents.

        The merge is an anti-join of the base snapshot with the new keys plus
        the new rows, written as a new snapshot. With ``version`` (a stream's
        batch id) the base is the newest snapshot before it and the result is
        written as that version, so a replayed batch rewrites the same
        snapshot from the same base.
        """
        names = [f.name for f in self.schema.fields]
        new = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        versions = self._versions()
        merged = new
        if self.seed is not None or any(version is None or v < version for v in versions):
            merged = self.read(before=version).join(new.select(*self.key), self.key, "left_anti").select(*names).unionByName(new)
        if version is None:
            version = (versions[-1] + 1) if versions else 1
        merged.write.mode("overwrite").parquet(f"{self.folder}/v={version:012d}")
        return self.read()


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The last row of each key in ``order`` (last write wins), as a partial aggregate."""
    best = F.max_by(F.struct(*[F.col(c) for c in fields]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(best.alias("_last")).select(*key, *[F.col(f"_last.{c}").alias(c) for c in fields])


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``value`` (and ``key`` if present) to a broker topic; needs the Kafka connector."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def read_kafka(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """A broker topic as a stream of messages with their partition, offset and time."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .load()
        .select(
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("line"),
            F.col("partition").alias("feed"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
        )
    )


def jdbc_apply(rows: DataFrame, url: str, table: str, properties: dict[str, str], statements: Sequence[str]) -> None:
    """Stage ``rows`` in ``<table>_staging`` and apply them with set-based SQL in one transaction.

    Rows are written in parallel by the executors. ``statements`` run on one
    connection and commit together: a single ``MERGE`` (or the dialect's
    ``INSERT ... ON CONFLICT``), or an ``UPDATE`` from the staging table
    followed by ``INSERT ... WHERE NOT EXISTS`` for databases without an
    upsert. Replaying a batch leaves the table unchanged.
    """
    rows.write.mode("overwrite").jdbc(url, f"{table}_staging", properties=properties)
    jvm = rows.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
        stmt.close()
    finally:
        conn.close()


def update_then_insert_sql(table: str, key: Sequence[str], values: Sequence[str]) -> list[str]:
    """Upsert as two set-based statements, for databases without ``MERGE``."""
    staging = f"{table}_staging"
    match = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{v} = (SELECT s.{v} FROM {staging} s WHERE {match})" for v in values)
    cols = ", ".join([*key, *values])
    return [
        f"UPDATE {table} t SET {sets} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})",
    ]


def merge_sql(table: str, key: Sequence[str], values: Sequence[str]) -> list[str]:
    """Upsert as one standard ``MERGE`` from the staging table."""
    staging = f"{table}_staging"
    match = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    cols = ", ".join([*key, *values])
    vals = ", ".join(f"s.{c}" for c in [*key, *values])
    return [f"MERGE INTO {table} t USING {staging} s ON {match} WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"]


def labelled(outputs: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Several results as one output, each row under its result's label."""
    frames = [df.withColumn(label, F.lit(name)) for name, df in outputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def csv_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows as CSV message values (unkeyed)."""
    return df.select(F.to_csv(F.struct(*[F.col(c) for c in columns]), _KEEP_SPACES).alias("value"))


def text_documents(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Documents whose fields are all strings, with the key as document id."""
    doc = F.to_json(F.create_map(*[x for c in fields for x in (F.lit(c), F.col(c).cast("string"))]))
    return df.select(F.col(key).cast("string").alias("doc_id"), doc.alias("document"))


def typed_documents(df: DataFrame, id_columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Typed JSON documents whose id joins ``id_columns`` with ``_`` (replay-safe ids)."""
    doc_id = F.concat_ws("_", *[F.col(c).cast("string") for c in id_columns])
    return df.select(doc_id.alias("doc_id"), F.to_json(F.struct(*[F.col(c) for c in fields])).alias("document"))


def hash_entries(df: DataFrame, field: str, value: str, order: Sequence[str]) -> DataFrame:
    """Field/value pairs of a hash: the value of each field's last row, as text."""
    last = latest_per_key(df, [field], order, [value])
    return last.select(F.col(field).alias("field"), F.col(value).cast("string").alias("value"))


def write_partitions(df: DataFrame, open_client: Callable[[], object],
                     write_rows: Callable[[object, Iterable], None]) -> None:
    """Write each partition through one client, opened and closed per task.

    For key-value stores and search indexes: ``write_rows(client, rows)``
    sends a partition in bulk (pipelined hash sets, one bulk request).
    """

    def run(rows):
        client = open_client()
        try:
            write_rows(client, rows)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)
