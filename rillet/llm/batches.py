"""Helpers shared by the operators that run on Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import ship_package

#: Text bytes handled and returned at a time, so that long documents do not pile up in one batch.
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the named file in the folder of the variable ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes in ``column`` (one row at least)."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_slices(df: DataFrame, column: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``make()`` to slices of every batch; ``make`` runs once per task and may load a model."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in slices(batch, column):
                yield step(part)
        # Python workers live on after a task; give back what its batches took.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, by checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
