"""Session helpers: the settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "rillet", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables, sink outputs and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without one gets a fresh folder of its own, because a
    machine-local folder is not visible to the executors of a real cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rillet-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, one per job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


#: Rows that one task sorts or groups.
ROWS_PER_TASK = 500_000


def tasks_for(df, rows: int, per_task: int | None = None) -> int:
    """Partitions to deal ``rows`` rows over, so that what a task holds doesn't grow with the input."""
    return max(-(-rows // (per_task or ROWS_PER_TASK)), df.sparkSession.sparkContext.defaultParallelism)


def materialize(df):
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared folder.

    Operators that read their input several times (statistics, then the
    scan, then per-chunk totals) call this first, so the input is computed
    once; a lost executor is recovered from the written files rather than by
    recomputing the input, and later reads keep column pruning.
    """
    path = fresh_dir(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per Spark application).

    Functions that run in Python workers are pickled by reference to their
    module, so the workers need the package. It is zipped from its installed
    location and handed to ``addPyFile``, which distributes it to every
    executor, including ones added later.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="rillet-pkg-")
    archive = os.path.join(out_dir, "rillet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
