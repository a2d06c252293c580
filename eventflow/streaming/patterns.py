"""Stateful per-key pattern detection on streams, in event-time order.

Events of a key can arrive out of order within the allowed disorder, so each
key keeps a small buffer of events that are not yet final.  Once the watermark
passes them they are released in ``(ts_ms, seq)`` order and fed to the pattern;
no later event can sort before a released one.  An event-time timeout on the
oldest buffered event re-invokes an idle key when the watermark moves.  State
per key is the buffer plus the last ``n - 1`` released events, so it stays
bounded by the disorder, not by the history.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MATCH_SCHEMA = ("user_id STRING, first_seq BIGINT, first_ts_ms BIGINT, second_ts_ms BIGINT, "
                "third_ts_ms BIGINT, third_seq BIGINT")
STATE_SCHEMA = ("buf_ts ARRAY<BIGINT>, buf_seq ARRAY<BIGINT>, buf_fail ARRAY<BOOLEAN>, "
                "tail_ts ARRAY<BIGINT>, tail_seq ARRAY<BIGINT>, tail_fail ARRAY<BOOLEAN>")


def _three_failures(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    user = key[0]
    if user is None:
        return
    if state.exists:
        s = state.get
        buf = list(zip(s[0], s[1], s[2]))
        tail = list(zip(s[3], s[4], s[5]))
    else:
        buf, tail = [], []
    for pdf in batches:
        if pdf.empty or "ts_ms" not in pdf.columns:
            continue
        pdf = pdf[~pdf["_marker"].fillna(False)]
        buf.extend(zip(pdf["ts_ms"].astype("int64"), pdf["seq"].astype("int64"),
                       (pdf["event_type"] == "fail").fillna(False)))
    wm = state.getCurrentWatermarkMs()
    buf.sort(key=lambda e: (e[0], e[1]))
    ready = [e for e in buf if e[0] <= wm]
    buf = [e for e in buf if e[0] > wm]
    out = []
    for ev in ready:
        tail = (tail + [ev])[-3:]
        if len(tail) == 3 and all(bool(e[2]) for e in tail):
            out.append((user, int(tail[0][1]), int(tail[0][0]), int(tail[1][0]), int(tail[2][0]),
                        int(tail[2][1])))
        tail = tail[-2:]
    state.update((
        [int(e[0]) for e in buf], [int(e[1]) for e in buf], [bool(e[2]) for e in buf],
        [int(e[0]) for e in tail], [int(e[1]) for e in tail], [bool(e[2]) for e in tail]))
    if buf:
        state.setTimeoutTimestamp(int(buf[0][0]))
    if out:
        yield pd.DataFrame(out, columns=["user_id", "first_seq", "first_ts_ms", "second_ts_ms",
                                         "third_ts_ms", "third_seq"])


def stream_three_failures(events: DataFrame, delay_ms: int) -> DataFrame:
    """Matches of three adjacent exact 'fail' events per user in event-time order.

    ``events`` is a stream with ``user_id``, ``seq``, ``event_type``, ``ts_ms``,
    an event-time column ``evt`` and the ``_marker`` flag.
    """
    w = events.withWatermark("evt", f"{delay_ms} milliseconds")
    return w.groupBy("user_id").applyInPandasWithState(
        _three_failures, MATCH_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
