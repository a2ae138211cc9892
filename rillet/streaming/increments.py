"""Run a streaming job over a stored feed in bounded increments of arrival time.

A backfill that reads years of messages in one micro-batch needs the memory and
disk of all of them. Delivered in increments, each micro-batch is as large as
on a live day, and the job can stop and resume between any two.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.streaming.jobs import run_to_end


def arrival_cuts(tables: Sequence[DataFrame], time: str, increments: int) -> list[int]:
    """Up to ``increments - 1`` arrival times, in microseconds, that cut the rows of all tables into about equal parts."""
    times = tables[0].select(F.unix_micros(time).alias("t"))
    for table in tables[1:]:
        times = times.unionAll(table.select(F.unix_micros(time)))
    shares = [i / increments for i in range(1, increments)]
    return sorted(set(times.agg(F.percentile_approx("t", shares, 1000)).first()[0] or [])) if shares else []


def run_in_increments(tables: dict[str, DataFrame], time: str, inbox: str, start: Callable[[], object], increments: int = 3) -> None:
    """Deliver the tables to folders ``inbox/<name>.parquet`` piece by piece and run the stream to its end after each.

    ``start`` starts or resumes the job that reads these folders and returns its
    query. Rows that arrive at the same time come in the same increment.
    """
    cuts = arrival_cuts(list(tables.values()), time, increments)
    arrived = F.unix_micros(time)
    for low, high in zip([None, *cuts], [*cuts, None]):
        for name, table in tables.items():
            part = table if low is None else table.where(arrived >= low)
            part = part if high is None else part.where(arrived < high)
            part.write.mode("append").parquet(f"{inbox}/{name}.parquet")
        run_to_end(start())
