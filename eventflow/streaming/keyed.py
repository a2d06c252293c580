"""Per-key state machines with event-time timers, for streams.

Each function here is the per-key body of ``groupBy(key).applyInPandasWithState``.
State per key stays small: counters, the last event, events that the
watermark has not yet made final, and open items waiting for a deadline.  A
timer (event-time timeout) re-invokes a key when the watermark passes its next
deadline, and every due deadline is handled in that call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _millis(values: pd.Series) -> list[int]:
    """Epoch milliseconds of naive UTC timestamps."""
    return (pd.to_datetime(values).astype("datetime64[ns]").astype("int64") // 1_000_000).tolist()


def _frames(batches: Iterator[pd.DataFrame], needed: str) -> pd.DataFrame | None:
    parts = [p for p in batches if not p.empty and needed in p.columns]
    if not parts:
        return None
    pdf = pd.concat(parts, ignore_index=True)
    return pdf[~pdf["_marker"].fillna(False).astype(bool)]


# --- cumulative count per key on a fixed period --------------------------------

PERIODIC_OUT = "user_name STRING, first_ms BIGINT, k_from BIGINT, k_to BIGINT, pv BIGINT"
PERIODIC_STATE = "first_ms BIGINT, next_k BIGINT, counted BIGINT, pending ARRAY<BIGINT>"


def _periodic(period_ms: int):
    def body(key, batches, state: GroupState):
        user = key[0]
        if user is None:
            return
        if state.exists:
            first, next_k, counted, pending = state.get
            pending = list(pending)
        else:
            first, next_k, counted, pending = None, 1, 0, []
        pdf = _frames(batches, "ts")
        if pdf is not None and len(pdf):
            ms = _millis(pdf["ts"])
            pending.extend(ms)
            low = min(ms)
            if first is None or (next_k == 1 and low < first):
                first = low
        if first is None:
            return
        wm = state.getCurrentWatermarkMs()
        pend = np.sort(np.asarray(pending, dtype="int64"))
        last_k = (wm - 1 - first) // period_ms          # ticks strictly behind the watermark
        out = None
        if last_k >= next_k:
            ks = np.arange(next_k, last_k + 1, dtype="int64")
            upto = np.searchsorted(pend, first + ks * period_ms, side="right")
            # one row per run of ticks with the same count; Spark expands the runs
            starts = np.flatnonzero(np.r_[True, upto[1:] != upto[:-1]])
            ends = np.r_[starts[1:] - 1, len(ks) - 1]
            out = pd.DataFrame({"user_name": user, "first_ms": first, "k_from": ks[starts],
                                "k_to": ks[ends], "pv": counted + upto[starts]})
            counted += int(upto[-1])
            pend = pend[upto[-1]:]
            next_k = int(last_k) + 1
        state.update((int(first), int(next_k), int(counted), pend.tolist()))
        state.setTimeoutTimestamp(int(first + next_k * period_ms))
        if out is not None:
            yield out
    return body


def stream_periodic_counts(rows: DataFrame, delay_ms: int, period_ms: int) -> DataFrame:
    """Per user, the cumulative count at every ``period_ms`` after the first event.

    A tick fires once the watermark is past it, so every event at or before the
    tick that can still arrive has arrived; it counts events with ``ts <= tick``.
    Ticks ``k_from`` to ``k_to`` with the same count are one row, as an idle user has
    thousands of them; ``ticks_of`` gives a row for each.
    """
    w = rows.withWatermark("ts", f"{delay_ms} milliseconds")
    return w.groupBy("user_name").applyInPandasWithState(
        _periodic(period_ms), PERIODIC_OUT, PERIODIC_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def ticks_of(runs: DataFrame, period_ms: int) -> DataFrame:
    """One row per tick of the runs that ``stream_periodic_counts`` returns."""
    ticks = runs.withColumn("_k", F.explode(F.sequence("k_from", "k_to")))
    return ticks.select("user_name",
                        F.timestamp_millis(F.col("first_ms") + F.col("_k") * F.lit(period_ms)).alias("tick_ts"),
                        "pv")


# --- previous action per key -------------------------------------------------------

PREV_OUT = "seq BIGINT, user_id STRING, ts TIMESTAMP, prev_action STRING, action STRING"
PREV_STATE = "last_seq BIGINT, last_action STRING, seen BOOLEAN"


def _previous(key, batches, state: GroupState):
    user = key[0]
    parts = [p for p in batches if not p.empty and "seq" in p.columns]
    if user is None or not parts:
        return
    pdf = pd.concat(parts, ignore_index=True).drop_duplicates("seq").sort_values("seq")
    last_seq, last_action, seen = state.get if state.exists else (None, None, False)
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    if pdf.empty:
        return
    actions = pdf["action"].tolist()
    prev = [last_action if seen else None] + actions[:-1]
    state.update((int(pdf["seq"].iloc[-1]), actions[-1], True))
    yield pd.DataFrame({"seq": pdf["seq"].values, "user_id": user, "ts": pdf["ts"].values,
                        "prev_action": prev, "action": actions})


def stream_previous_action(actions: DataFrame) -> DataFrame:
    """Each action with the same user's previous action in arrival (``seq``) order.

    Repeated deliveries of a ``seq`` are skipped by the per-user state, which
    only keeps the last ``seq`` and action.
    """
    return actions.groupBy("user_id").applyInPandasWithState(
        _previous, PREV_OUT, PREV_STATE, "append", GroupStateTimeout.NoTimeout)
