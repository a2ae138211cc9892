"""What a stream keeps between micro-batches: tables with one part per batch.

A part is written under its batch id and counts only when it is complete, and
batch ``n`` reads parts of earlier batches only. So a batch that is replayed
after a failure finds what it found the first time and writes the same part
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.sinks.stores import _list_versions


class BatchParts:
    """A table in ``folder`` with one part per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write or replace the part of a batch and read it back."""
        path = self._path(batch_id)
        rows.write.mode("overwrite").parquet(path)
        return self._read([path])

    def all(self, before: int | None = None) -> DataFrame:
        """The rows of every part, or of those of earlier batches."""
        return self._read([self._path(b) for b in self._ids(before)])

    def latest(self, before: int | None = None) -> DataFrame:
        """The rows of the newest part."""
        return self._read([self._path(b) for b in self._ids(before)[-1:]])

    def _ids(self, before: int | None) -> list[int]:
        return [b for b in _list_versions(self.spark, self.folder, "batch=") if before is None or b < before]

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id:012d}"

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
