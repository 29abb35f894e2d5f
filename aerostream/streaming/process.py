"""The caller's own logic per key, with lasting state and timers, over any stream.

A :class:`KeyedLogic` says what happens when rows of a key arrive and when its
timer rings.  Its state and its timers live in the stream's checkpoint.  Timers run on the
clock of arrival, so a record is never dropped for the time it carries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

ARRIVED = "arrived"


class Step(NamedTuple):
    """What a piece of logic answers."""
    state: tuple | None  # None forgets the key
    rows: pd.DataFrame | dict[str, list] | None = None
    wake_after: float | None = None  # seconds until the timer rings, unless rows arrive before; None sets no timer


class KeyedLogic:
    """Base of the caller's logic; ``state`` and ``output`` are schemas as DDL text.

    Rows come and go as data frames.  Making these takes longer than most logic
    does, so streams with very many keys choose ``frames = False``: rows come and go as a dict with a list of values for
    each column; of the columns of the key, only the value comes.  What the logic gives for a key is then in memory
    until the key's rows of the batch are through.
    """
    state: str
    output: str
    frames = True

    def on_rows(self, key: tuple, rows: pd.DataFrame | dict[str, list], state: tuple | None) -> Step:
        """Rows of the key have arrived; many may come in several portions."""
        raise NotImplementedError

    def on_timer(self, key: tuple, state: tuple) -> Step:
        """No row of the key has come since the timer was set."""
        return Step(state)


class _Processor(StatefulProcessor):
    def __init__(self, logic: KeyedLogic):
        self.logic = logic

    def init(self, handle) -> None:
        self.handle = handle
        self.value = handle.getValueState("state", self.logic.state)

    def _settle(self, step: Step, known: bool, now: int) -> Iterator:
        if known:  # timers go with the state, so a new key has none
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
        if step.state is None:
            self.value.clear()
        else:
            self.value.update(step.state)
            if step.wake_after is not None:
                self.handle.registerTimer(now + int(1000 * step.wake_after))
        if step.rows is not None and len(step.rows):
            yield step.rows if self.logic.frames else Row(**step.rows)

    def handleInputRows(self, key, rows, timerValues) -> Iterator:
        for part in rows:
            if self.logic.frames:
                now, part = int(part[ARRIVED].iloc[0]), part.drop(columns=ARRIVED)
            else:
                now, part = part[ARRIVED], part.asDict()
            state = self.value.get()
            yield from self._settle(self.logic.on_rows(key, part, state), state is not None, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator:
        state = self.value.get()
        if state is not None:
            yield from self._settle(self.logic.on_timer(key, state), True, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


GATHERED = 32 << 20  # bytes of rows that a task puts together at once


def _lists(schema: T.StructType, keys: list[str]) -> T.StructType:
    return T.StructType([f if f.name in keys else T.StructField(f.name, T.ArrayType(f.dataType)) for f in schema])


def _gathered(keys: list[str]):
    """Rows with equal keys put together: one row with the keys and a list for each other column."""
    def pack(part: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(part)
        lists = [name for name in rows.column_names if name not in keys]
        packed = rows.group_by(keys, use_threads=False).aggregate([(name, "list") for name in lists])
        columns = [packed[name if name in keys else f"{name}_list"] for name in rows.column_names]
        yield from pa.Table.from_arrays(columns, rows.column_names).to_batches()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = [], 0
        for batch in batches:
            part.append(batch)
            held += batch.nbytes
            if held >= GATHERED:
                yield from pack(part)
                part, held = [], 0
        if part:
            yield from pack(part)
    return gather


def keyed_process(stream: DataFrame, keys: list[str], logic: KeyedLogic) -> DataFrame:
    """The rows that the logic gives for the stream.

    All rows of a key that arrive in one micro-batch pass through one task in
    portions, so condense frequent keys first.  Start the stream inside :func:`aerostream.streaming.runs.rocksdb`.
    """
    if not logic.frames:
        stream = stream.mapInArrow(_gathered(keys), _lists(stream.schema, keys))
    clock = stream.withColumn("clock", F.current_timestamp()).withWatermark("clock", "0 seconds")
    groups = clock.withColumn(ARRIVED, F.unix_millis("clock")).drop("clock").groupBy(*keys)
    if logic.frames:
        return groups.transformWithStateInPandas(_Processor(logic), logic.output, "Append", "EventTime")
    output = _lists(T.StructType.fromDDL(logic.output), [])
    return groups.transformWithState(_Processor(logic), output, "Append", "EventTime").select(F.inline(F.arrays_zip(*output.names)))


# --- positions seen ----------------------------------------------------------

BLOCK = 1 << 15  # offsets that share one bitmap


class NewPositions(KeyedLogic):
    """Lets each offset of a block pass once; the state is one bit for each offset, however many records had it."""
    state = "seen binary"
    frames = False

    def __init__(self, output: str):
        self.output = output
        self.columns = T.StructType.fromDDL(output).names

    def on_rows(self, key: tuple, rows: dict[str, list], state: tuple | None) -> Step:
        seen = np.frombuffer(state[0], np.uint8).copy() if state else np.zeros(BLOCK // 8, np.uint8)
        place, row = np.unique(np.array(rows["offset"]) % BLOCK, return_index=True)
        bit = np.left_shift(1, place % 8).astype(np.uint8)
        new = seen[place // 8] & bit == 0
        np.bitwise_or.at(seen, place[new] // 8, bit[new])
        passed = row[new].tolist()
        out = {c: [rows[c]] * len(passed) if c in ("topic", "partition") else [rows[c][i] for i in passed] for c in self.columns}
        return Step((seen.tobytes(),), out)


def new_positions(records: DataFrame) -> DataFrame:
    """The records of a stream without those whose (topic, partition, offset) came before, however long ago.

    ``records`` are in record shape.  Times travel as whole microseconds.
    """
    columns = records.columns
    rows = records.withColumns({"timestamp": F.unix_micros("timestamp"), "block": F.floor(F.col("offset") / BLOCK)})
    output = ", ".join(f"{name} {kind}" for name, kind in rows.drop("block").dtypes)
    distinct = keyed_process(rows, ["topic", "partition", "block"], NewPositions(output))
    return distinct.withColumn("timestamp", F.timestamp_micros("timestamp")).select(*columns)


# --- sessions ----------------------------------------------------------------

SPANS = ["start", "end", "records", "deletes"]


def _joined(spans: list[tuple], gap: int) -> list[tuple]:
    """Spans of one key, sorted by start, with those at most ``gap`` apart put together."""
    out: list[tuple] = []
    for span in spans:
        if out and span[0] - out[-1][1] <= gap:
            start, end, records, deletes = out[-1]
            out[-1] = (start, max(end, span[1]), records + span[2], deletes + span[3])
        else:
            out.append(span)
    return out


class Sessions(KeyedLogic):
    """Cuts a key's records into sessions that end where the next record is more than ``gap`` microseconds later.

    Every change is a message: the session as it is now, or with 0 records if it
    has become part of another.  A session is ``closed`` when ``idle`` seconds pass without a record of the
    key; a late record opens it again.  The state keeps one entry per session.
    """
    state = "start array<bigint>, end array<bigint>, records array<bigint>, deletes array<bigint>, revision bigint"
    output = "key string, start bigint, end bigint, records bigint, deletes bigint, closed boolean, revision bigint"
    frames = False

    def __init__(self, gap: int, idle: float):
        self.gap, self.idle = gap, idle

    def _messages(self, key: tuple, sessions: list[tuple], closed: bool, revision: int) -> dict[str, list]:
        n = len(sessions)
        spans = dict(zip(SPANS, map(list, zip(*sessions, strict=True)), strict=False))
        return {"key": [key[0]] * n, **spans, "closed": [closed] * n, "revision": [revision] * n} if n else {}

    def on_rows(self, key: tuple, rows: dict[str, list], state: tuple | None) -> Step:
        before = list(zip(*state[:4], strict=True)) if state else []
        revision = state[4] + 1 if state else 1
        now = _joined(sorted(before + list(zip(*[rows[c] for c in SPANS], strict=True))), self.gap)
        known, starts = set(before), {session[0] for session in now}
        changed = [session for session in now if session not in known]
        gone = [(start, end, 0, 0) for start, end, _, _ in before if start not in starts]
        return Step((*map(list, zip(*now, strict=True)), revision), self._messages(key, changed + gone, False, revision), self.idle)

    def on_timer(self, key: tuple, state: tuple) -> Step:
        last = tuple(column[-1] for column in state[:4])
        return Step((*state[:4], state[4] + 1), self._messages(key, [last], True, state[4] + 1))


def _bursts(gap: int):
    """Records of a batch condensed to spans per key, so that a frequent key is a few rows."""
    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.sort_by([("key", "ascending"), ("start", "ascending")])
                start, end, records, deletes = (rows[c].to_numpy() for c in SPANS)
                new = np.diff(start, prepend=start[0]) > gap
                new[0] = True
                new[1:] |= pc.not_equal(rows["key"][1:], rows["key"][:-1]).to_numpy(zero_copy_only=False)
                first = np.flatnonzero(new)
                spans = [start[first], np.maximum.reduceat(end, first), np.add.reduceat(records, first), np.add.reduceat(deletes, first)]
                yield pa.RecordBatch.from_arrays([rows["key"].take(pa.array(first)), *map(pa.array, spans)], ["key", *SPANS])
    return condense


def session_messages(records: DataFrame, gap_seconds: int = 1800, idle_seconds: float = 1800) -> DataFrame:
    """Messages of :class:`Sessions` over a stream of distinct records; null keys are skipped, deletes count."""
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("timestamp")
    rows = records.where("key IS NOT NULL").select("key", at.alias("start"), at.alias("end"), F.lit(1).cast("bigint").alias("records"),
                                                   F.col("value").isNull().cast("bigint").alias("deletes"))
    condensed = rows.mapInArrow(_bursts(gap), rows.schema).repartition("key")  # so that a key's spans are gathered in one task
    return keyed_process(condensed, ["key"], Sessions(gap, idle_seconds))


def current_sessions(messages: DataFrame) -> DataFrame:
    """One row per session from all messages so far, in any order."""
    last = F.max_by(F.struct("end", "records", "deletes"), "revision").alias("last")
    return (messages.groupBy("key", "start").agg(last).where("last.records > 0")
            .select("key", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("last.end").alias("session_end"),
                    "last.records", "last.deletes"))
