"""rillet: keyed sensor-reading and word-count analytics on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` functions that compose with
``df.transform``. Order-sensitive operators take their order as columns, so
every result is deterministic, distributable and replayable. Jobs that tie
sources, operators and sinks together live in :mod:`rillet.plans`.
"""

__all__ = ["session", "sources", "functions", "operators", "sinks", "streaming", "plans"]
