"""Run a user's own per-key logic, with state and timers, over a stream in time order.

``KeyedLogic`` is what a user writes: a function for each row and one for each
timer that falls due, with a value and timers of its own per key. Rows reach it
in order of their time, although a stream brings them in order of arrival:
those that a later micro-batch could still overtake are held back until the
watermark passes them, and rows that come behind the watermark go to a side
output. So the rows that the logic emits don't depend on how the stream is cut
into micro-batches, and equal those of ``replay`` over the whole table.

Rows of a key are handed over one by one from a sorted stream of Arrow batches,
so a key may have any number of rows in a micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rillet.operators.watermarks import watermark_bounded
from rillet.session import materialize, ship_package, tasks_for
from rillet.sources import feeds
from rillet.streaming.deliveries import each_once
from rillet.streaming.parts import BatchParts

#: Output rows that a task collects before it hands them on.
_ROWS = 10_000


class Key:
    """What the logic sees of one key. Times are microseconds since the epoch."""

    __slots__ = ("name", "value", "timers", "rows")

    def __init__(self, name, value=None, timers: Sequence[int] = ()):
        self.name, self.value, self.timers, self.rows = name, value, set(timers), []

    def set_timer(self, at: int) -> None:
        """Ask for a call at ``at``; timers of a key at the same time are one."""
        self.timers.add(at)

    def cancel_timer(self, at: int) -> None:
        self.timers.discard(at)

    def emit(self, *row) -> None:
        """Add a row to the output, its values in the order of ``OUTPUT``."""
        self.rows.append(row)


class KeyedLogic:
    """User logic per key. ``OUTPUT`` declares the rows it emits and ``VALUE`` the fields of ``key.value``, a tuple.

    ``key.value`` is None until it is set. With ``TIMERS_FIRST``, a timer due at
    the very time of a row comes before that row, otherwise after it.
    """

    OUTPUT: str
    VALUE: str
    COLUMNS: Sequence[str] = ("temp",)
    TIMERS_FIRST = False

    def on_row(self, key: Key, time: int, *columns) -> None:
        """Called for each row with its ``COLUMNS``."""
        raise NotImplementedError

    def on_timer(self, key: Key, time: int) -> None:
        """Called when a timer falls due; the timer is gone then."""


class HotSpell(KeyedLogic):
    """Alert when a sensor has been above ``threshold`` for ``horizon`` seconds.

    A higher temperature starts a spell unless one is running; any other, NaN
    included, ends it. One row per spell that lasts: when it began, when it had
    lasted long enough, and the last temperature before that.
    """

    OUTPUT = "id string, since timestamp, alert_at timestamp, last_temp double"
    VALUE = "since long, last_temp double"

    def __init__(self, threshold: float = 30.0, horizon_seconds: float = 5.0):
        self.threshold, self.horizon = threshold, round(horizon_seconds * 1_000_000)

    def on_row(self, key: Key, time: int, temp: float) -> None:
        since = key.value[0] if key.value else None
        if temp > self.threshold:
            if since is None:
                since = time
                key.set_timer(time + self.horizon)
        elif since is not None:
            key.cancel_timer(since + self.horizon)
            since = None
        key.value = since, temp

    def on_timer(self, key: Key, time: int) -> None:
        key.emit(key.name, key.value[0], time, key.value[1])


class NoDrop(KeyedLogic):
    """Alert when a sensor's temperature has not fallen for ``horizon`` seconds.

    A reading sets a timer if none is set, and one with a lower temperature than
    the reading before moves it. Comparisons with NaN are false.
    """

    OUTPUT = "id string, alert_at timestamp"
    VALUE = "temp double"
    TIMERS_FIRST = True

    def __init__(self, horizon_seconds: float = 5.0):
        self.horizon = round(horizon_seconds * 1_000_000)

    def on_row(self, key: Key, time: int, temp: float) -> None:
        if not key.timers or temp < key.value[0]:
            key.timers.clear()
            key.set_timer(time + self.horizon)
        key.value = (temp,)

    def on_timer(self, key: Key, time: int) -> None:
        key.emit(key.name, time)


def _steps_schema(logic: KeyedLogic, key_type: str) -> str:
    return f"emitted struct<{_fields(logic.OUTPUT)}>, name {key_type}, value struct<{_fields(logic.VALUE)}>, timers array<bigint>"


def _fields(ddl: str) -> str:
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in T.StructType.fromDDL(ddl).fields)


def _values(column: pa.Array) -> list:
    """The column as a list. Most rows have no old state, so only values that are there are converted."""
    if not column.null_count:
        return column.to_pylist()
    values = [None] * len(column)
    for at, value in zip(np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False)).tolist(), column.drop_null().to_pylist()):
        values[at] = value
    return values


def advance(ready: DataFrame, keys: DataFrame, logic: KeyedLogic, key: str, time: str, order: Sequence[str], until: int | None,
            tasks: int | None = None) -> DataFrame:
    """Hand the ``ready`` rows to the logic, then fire the timers due before ``until`` (all of them if None).

    ``keys`` holds what the logic left of each key before: ``name``, ``value``
    and ``timers``. The result has rows with ``emitted`` output and rows with
    what is left of each key now. Keys are dealt over ``tasks`` partitions, or
    as the session says.
    """
    ship_package(ready.sparkSession)
    kind = ready.schema[key].dataType.simpleString()
    schema = T.StructType.fromDDL(_steps_schema(logic, kind))
    types = [to_arrow_type(f.dataType) for f in schema.fields]
    names = [[f.name for f in schema[c].dataType.fields] for c in ("emitted", "value")]
    first = logic.TIMERS_FIRST

    def fire(state: Key, before: int | None) -> None:
        while state.timers and (before is None or min(state.timers) < before):
            due = min(state.timers)
            state.timers.remove(due)
            logic.on_timer(state, due)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        emitted, keys_, values, timers = zip(*rows)
        structs = [[None if v is None else dict(zip(fields, v)) for v in column] for fields, column in zip(names, (emitted, values))]
        columns = structs[0], keys_, structs[1], timers
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, rows = None, []

        def leave() -> None:
            if state is not None:
                fire(state, until)
                rows.extend((row, None, None, None) for row in state.rows)
                rows.append((None, state.name, state.value, sorted(state.timers)))

        for batch in batches:
            for name, at, value, timers, *columns in zip(*map(_values, batch.columns)):
                if state is None or name != state.name:
                    leave()
                    state = Key(name)
                if at is None:
                    state.value, state.timers = value and tuple(value.values()), set(timers)
                    continue
                if state.timers:
                    fire(state, at + 1 if first else at)
                logic.on_row(state, at, *columns)
                if len(state.rows) >= _ROWS:
                    rows.extend((row, None, None, None) for row in state.rows)
                    state.rows.clear()
                if len(rows) >= _ROWS:
                    yield packed(rows)
                    rows.clear()
        leave()
        if rows:
            yield packed(rows)

    old = keys.select("name", F.lit(None).cast("bigint").alias("at"), "value", "timers")
    new = ready.select(F.col(key).alias("name"), F.unix_micros(time).alias("at"), *order, *(F.col(c).alias(f"_{c}") for c in logic.COLUMNS))
    # What is left of a key has no time and sorts before its rows.
    both = old.unionByName(new, allowMissingColumns=True)
    both = (both.repartition(tasks, "name") if tasks else both.repartition("name")).sortWithinPartitions("name", "at", *order)
    return both.select("name", "at", "value", "timers", *(f"_{c}" for c in logic.COLUMNS)).mapInArrow(run, schema)


def replay(rows: DataFrame, logic: KeyedLogic, key: str, time: str, order: Sequence[str]) -> DataFrame:
    """The rows that the logic emits over a whole table."""
    nothing = rows.sparkSession.createDataFrame([], _steps_schema(logic, rows.schema[key].dataType.simpleString())).drop("emitted")
    return advance(rows, nothing, logic, key, time, order, None).where("emitted IS NOT NULL").select("emitted.*")


class ReplayStream:
    """``KeyedLogic`` over the sensor feed as a stream; all it keeps is under ``out_dir``.

    By ``rt``, readings more than ``delay_seconds`` behind the newest event time
    before them go to the side output, and the others wait until no reading can
    come before them any more. By ``arrived_at``, the stream is in order as it
    comes. Messages delivered again change nothing.
    """

    def __init__(self, spark: SparkSession, out_dir: str, logic: KeyedLogic, time: str = "rt", delay_seconds: float = 2.0):
        self.spark, self.out_dir, self.logic, self.time = spark, out_dir, logic, time
        self.delay = round(delay_seconds * 1_000_000) if time == "rt" else 0
        self.delay_seconds = delay_seconds
        readings = "id string, ts long, temp double, rt timestamp, arrived_at timestamp, feed int, msg_offset long"
        self.steps = BatchParts(spark, f"{out_dir}/steps", _steps_schema(logic, "string"))
        self.held = BatchParts(spark, f"{out_dir}/held", readings)
        self.behind = BatchParts(spark, f"{out_dir}/behind", readings)
        self.progress = BatchParts(spark, f"{out_dir}/progress", "newest long")

    def start(self, messages: DataFrame):
        """Start or resume the job on a stream of raw feed messages; returns its query."""
        step = each_once(self.spark, self.out_dir, self._step, decode=self._decode)
        writer = messages.writeStream.foreachBatch(step).option("checkpointLocation", f"{self.out_dir}/checkpoint").trigger(availableNow=True)
        return start(writer, self.spark)

    def _decode(self, messages: DataFrame) -> DataFrame:
        return feeds.classify_lines(messages).select(*feeds.READING_COLUMNS, "reason")

    def _step(self, messages: DataFrame, batch_id: int) -> None:
        rows = messages.where("reason IS NULL AND rt IS NOT NULL").select(*feeds.READING_COLUMNS)
        before = self.progress.latest(before=batch_id).first()
        if self.time == "rt":
            rows = self._in_time(rows, before and before.newest, batch_id)
        waiting = self.held.latest(before=batch_id).unionByName(rows)
        newest = waiting.agg(F.max(F.unix_micros(self.time))).first()[0]
        newest = max((t for t in (newest, before and before.newest) if t is not None), default=None)
        # Rows before this time are complete; by arrival, all that have come are.
        until = None if newest is None else newest - self.delay + (self.time != "rt")
        ready = F.unix_micros(self.time) < until if until is not None else F.lit(False)
        tasks = tasks_for(waiting, waiting.count())
        left = advance(waiting.where(ready), self._keys(batch_id), self.logic, "id", self.time, feeds.ARRIVAL_ORDER, until or -(1 << 62), tasks)
        self.steps.write(left, batch_id)
        self.held.write(waiting.where(~ready), batch_id)
        self.progress.write(self.spark.createDataFrame([(newest,)], "newest long"), batch_id)

    def _keys(self, before: int | None = None) -> DataFrame:
        return self.steps.latest(before=before).where("emitted IS NULL").drop("emitted")

    def _in_time(self, rows: DataFrame, newest: int | None, batch_id: int) -> DataFrame:
        """Put readings behind the watermark aside and return the others."""
        marked = materialize(watermark_bounded(rows, self.time, feeds.ARRIVAL_ORDER, self.delay_seconds, checkpoint=False))
        late = F.col("behind") if newest is None else F.col("behind") | (F.unix_micros(self.time) < newest - self.delay)
        self.behind.write(marked.where(late).select(*rows.columns), batch_id)
        return marked.where(~late).select(*rows.columns)

    def emitted(self) -> DataFrame:
        """Rows emitted so far."""
        return self.steps.all().where("emitted IS NOT NULL").select("emitted.*")

    def at_the_end(self) -> DataFrame:
        """Rows emitted so far and those that would follow if the feed ended now. The stream can still go on."""
        last = advance(self.held.latest(), self._keys(), self.logic, "id", self.time, feeds.ARRIVAL_ORDER, None)
        return self.emitted().unionByName(last.where("emitted IS NOT NULL").select("emitted.*"))
