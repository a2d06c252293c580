"""Per-key logic on streams whose rows come out of order, with Spark's own state and timers.

Every key holds back its newest rows for a stated wait and then takes them in order of
arrival position.  A row that is missing or late so delays nothing but its own key, and that
only for the wait.  Rows and positions are kept in Spark's state store, where timers release
and expire them as the watermark moves.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventflow.streaming.runner import run_available, to_parquet

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Arrival time of the row that ends a complete input.
END = "9999-01-01 00:00:00"

#: Rows of a key that are taken at once.
PART = 100_000

#: Takes a key, its next rows in order (without the key, at most ``PART``), and what it returned
#: last (None at first); returns result rows and what it wants back.
Step = Callable[[object, pd.DataFrame, object], tuple[pd.DataFrame, object]]


class _Replay(StatefulProcessor):
    """Runs ``step`` over each key's rows once the watermark has passed their arrival time."""

    def __init__(self, columns: list[str], key: str, order: str, remember_ms: int, step: Step):
        self.columns, self.key, self.order, self.remember_ms, self.step = columns, key, order, remember_ms, step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # One value with everything, as each access is a call to the executor's JVM.
        self.kept = handle.getValueState("kept", "content BINARY")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # Computed columns arrive without their names, and a frame may be empty.
        # The key repeats in every row, and as text it would fill most of the memory.
        new = [frame.set_axis(self.columns, axis=1).drop(columns=self.key) for frame in rows if len(frame)]
        yield from self._advance(key, new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(key, [], timerValues.getCurrentWatermarkInMs())

    def _advance(self, key, new: list[pd.DataFrame], watermark: int) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        kept = self.kept.get()
        held, seen, state = pickle.loads(kept[0]) if kept else (None, np.empty((0, 2), np.int64), None)
        del kept
        if new and len(seen):
            new = [x[~x[self.order].isin(seen[:, 0]) & (x["_at"] > watermark - self.remember_ms)] for x in new]
        if held is not None:
            new = [held, *new]
        if not new:
            return
        rows = pd.concat(new, ignore_index=True)
        new.clear()
        if not rows[self.order].is_monotonic_increasing:
            rows = rows.sort_values(self.order, kind="stable", ignore_index=True)
        place = rows[self.order].to_numpy()
        once = np.ones(len(place), bool)
        once[1:] = place[1:] != place[:-1]
        ready = rows["_at"].to_numpy() <= watermark
        due, held = rows[once & ready], rows[once & ~ready].reset_index(drop=True)
        del rows
        for start in range(0, len(due), PART):
            out, state = self.step(key[0], due.iloc[start:start + PART].reset_index(drop=True), state)
            if len(out):
                yield out
        # The last position stays, so that a key is known for as long as it has state.
        oldest = watermark - self.remember_ms
        if len(due):
            recent = due["_at"].to_numpy() > oldest
            recent[-1] = True
            seen = np.concatenate([seen[seen[:, 1] > oldest], due.loc[recent, [self.order, "_at"]].to_numpy(np.int64)])
        elif len(seen):
            seen = np.concatenate([seen[:-1][seen[:-1, 1] > oldest], seen[-1:]])
        if len(held):
            self.handle.registerTimer(int(held["_at"].min()) + 1)
        self.kept.update((pickle.dumps((held if len(held) else None, seen, state)),))

    def close(self) -> None:
        pass


def replay_in_order(rows: DataFrame, key: str, order: str, at: str, out_schema: str, step: Step,
                    wait_ms: int = 10_000, remember_ms: int = 3_600_000) -> DataFrame:
    """Run ``step`` over every key's rows in ``order``, once each.

    ``rows`` is a stream; ``at`` is the time of arrival, which rises with ``order``.  A row
    waits until the stream has come ``wait_ms`` past it.  One that comes later still counts,
    after those already taken; one whose ``order`` was taken in the last ``remember_ms`` is a
    redelivery and dropped, as is any older one.  Rows without a key only move time on.
    """
    timed = rows.withWatermark(at, f"{wait_ms} milliseconds")
    # The copy is no event time to Spark, which would drop late rows by it.
    timed = timed.withColumn("_at", F.unix_millis(at)).drop(at)
    return timed.groupBy(key).transformWithStateInPandas(
        _Replay(timed.columns, key, order, remember_ms, step), out_schema, "Append", "EventTime")


def run_to_end(rows: DataFrame, root: str, at: str, logic: Callable[[DataFrame], DataFrame],
               finish: bool) -> DataFrame:
    """Run ``logic`` over the rows available now; returns all results so far.

    Progress and results are kept below ``root``.  With ``finish`` the input is complete: time
    moves on past every timer.  ``logic`` must let rows without a key through its watermark.
    """
    spark = rows.sparkSession
    ends = f"{root}/ends"
    spark.createDataFrame([], rows.schema).write.mode("append").parquet(ends)
    out = logic(rows.unionByName(spark.readStream.schema(rows.schema).parquet(ends)))
    with rocksdb_state(spark):
        run_available(to_parquet(out, f"{root}/out", f"{root}/progress"))
        if finish:
            # A row without a key, far ahead of all others.
            end = spark.range(1).select(*[F.lit(END if f.name == at else None).cast(f.dataType).alias(f.name)
                                          for f in rows.schema])
            end.write.mode("append").parquet(ends)
            run_available(to_parquet(out, f"{root}/out", f"{root}/progress"))
    return spark.read.schema(out.schema).parquet(f"{root}/out")


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Run with the state store that timers need, and leave the session as it was."""
    before = spark.conf.get(STORE, None)
    spark.conf.set(STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STORE)
        else:
            spark.conf.set(STORE, before)
