"""Alerts for events that wait in vain for another one, on streams with late events.

An alert is due as soon as the watermark passes its deadline.  Events that arrive later still
count: a late event may withdraw an alert, and a late start gets one if it is due.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

_START = ["seq", "ts_ms", "item"]

#: Columns by name, as arrays.  Most keys have few rows, for which data frames would cost far
#: more than the work itself.
Columns = dict[str, np.ndarray]

_NO_STARTS = {"seq": np.empty(0, np.int64), "ts_ms": np.empty(0, np.int64), "item": np.empty(0, object),
              "alerted": np.empty(0, bool)}
_NO_ENDS = {"seq": np.empty(0, np.int64), "ts_ms": np.empty(0, np.int64)}


def answered(starts: Columns | pd.DataFrame, ends: Columns | pd.DataFrame, limit_ms: int) -> np.ndarray:
    """Whether an end follows each start, by ``ts_ms`` and then ``seq``, in less than ``limit_ms``.

    ``ends`` has the greatest ``seq`` of each ``ts_ms``, sorted by it.
    """
    times = np.append(np.asarray(ends["ts_ms"], np.int64), [np.iinfo(np.int64).max] * 2)
    last = np.append(np.asarray(ends["seq"], np.int64), [-1, -1])
    begun, place = np.asarray(starts["ts_ms"], np.int64), np.asarray(starts["seq"], np.int64)
    at = np.searchsorted(times, begun)
    same = times[at] == begun
    return same & (last[at] > place) | (times[at + same] < begun + limit_ms)


def _rows(columns: Columns, which: np.ndarray) -> Columns:
    return {name: values[which] for name, values in columns.items()}


def _joined(parts: list[Columns]) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


class _Deadlines(StatefulProcessor):
    """A key's starts and ends, for as long as an event may still change an alert."""

    def __init__(self, columns: list[str], limit_ms: int, keep_ms: int):
        self.columns, self.limit_ms, self.keep_ms = columns, limit_ms, keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", "content BINARY")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # Computed columns arrive without their names, and a frame may be empty.
        new = [{name: frame.iloc[:, k].to_numpy() for k, name in enumerate(self.columns)}
               for frame in rows if len(frame)]
        yield from self._advance(key[0], new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(key[0], [], timerValues.getCurrentWatermarkInMs())

    def _advance(self, key, new: list[Columns], watermark: int) -> Iterator[pd.DataFrame]:
        if key is None:
            return
        kept = self.kept.get()
        starts, ends = pickle.loads(kept[0]) if kept else (_NO_STARTS, _NO_ENDS)
        oldest = watermark - self.limit_ms - self.keep_ms
        if new:
            starts, ends = _with_new(starts, ends, new, oldest)

        due = starts["ts_ms"] + self.limit_ms
        open_ = ~answered(starts, ends, self.limit_ms)
        alert = open_ & (due <= watermark)
        changed = alert != starts["alerted"]
        if changed.any():
            out = pd.DataFrame({name: starts[name][changed] for name in _START})
            yield out.assign(key=key, stands=alert[changed])
        starts = {**starts, "alerted": alert}

        starts, ends = (_rows(rows, rows["ts_ms"] > oldest) for rows in (starts, ends))
        times = np.append(starts["ts_ms"], ends["ts_ms"])
        if not len(times):
            self.kept.clear()
            return
        waiting = due[open_ & (due > watermark)]
        self.handle.registerTimer(int(waiting.min() if len(waiting) else times.max() + self.limit_ms + self.keep_ms) + 1)
        self.kept.update((pickle.dumps((starts, ends)),))

    def close(self) -> None:
        pass


def _with_new(starts: Columns, ends: Columns, new: list[Columns], oldest: int) -> tuple[Columns, Columns]:
    """Starts, once per ``seq``, and the last end of each ``ts_ms``, with the new rows after ``oldest``."""
    rows = _joined(new)
    young, begins = rows["ts_ms"] > oldest, rows["starts"].astype(bool)
    begun = _rows({name: rows[name] for name in _START}, young & begins)
    starts = _joined([starts, {**begun, "alerted": np.zeros(len(begun["seq"]), bool)}])
    ends = _joined([ends, _rows({name: rows[name] for name in _NO_ENDS}, young & ~begins)])
    ends = _rows(ends, np.lexsort((ends["seq"], ends["ts_ms"])))
    last = np.ones(len(ends["ts_ms"]), bool)
    last[:-1] = ends["ts_ms"][1:] != ends["ts_ms"][:-1]
    return _rows(starts, np.sort(np.unique(starts["seq"], return_index=True)[1])), _rows(ends, last)


def deadline_alerts(events: DataFrame, key: str, at: str, limit_ms: int, delay_ms: int,
                    keep_ms: int = 86_400_000) -> DataFrame:
    """Starts that no end of their key follows within ``limit_ms``, as a stream.

    ``events`` is a stream with ``key``, ``seq``, ``ts_ms``, ``item`` (carried along), boolean
    ``starts`` and event time ``at``.  Returns ``seq``, ``ts_ms``, ``item``, ``key`` and
    ``stands``: true for an alert, false when a late end withdraws it for good.  The watermark
    is ``delay_ms`` behind; events count until ``keep_ms`` after their deadline.
    """
    # The deadline is computed from a copy of the time, by which Spark drops no late rows.
    timed = events.withWatermark(at, f"{delay_ms} milliseconds").select(
        key, "seq", F.coalesce("ts_ms", F.unix_millis(at)).alias("ts_ms"), "item", "starts")
    return timed.groupBy(key).transformWithStateInPandas(
        _Deadlines(timed.columns, limit_ms, keep_ms),
        f"seq BIGINT, ts_ms BIGINT, item STRING, key {events.schema[key].dataType.simpleString()}, stands BOOLEAN",
        "Append", "EventTime")
