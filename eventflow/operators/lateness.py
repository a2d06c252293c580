"""Late rows under a watermark that follows arrival order.

A row arrives after every row with a smaller arrival position.  The watermark it
meets is the greatest event time seen before it minus the allowed delay; its
window has closed when ``window_end <= watermark``.  This is the per-row rule a
stream applies, replayed exactly on a table: the prefix maximum of event time in
arrival order is a global ordered scan, which runs bucketed so only one summary
row per bucket meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.timefn import add_ms
from eventflow.operators import ordered
from eventflow.operators.windows import with_window


def with_watermark_seen(df: DataFrame, order: str, ts: str | Column, name: str = "max_before",
                        width: int | None = None) -> DataFrame:
    """Add the greatest event time among rows that arrived earlier (null for the first)."""
    value = F.col(ts) if isinstance(ts, str) else ts
    return ordered.max_before(df, [], [order], ordered.seq_bucket(order, width), value, name)


def flag_late(df: DataFrame, order: str, ts: str, size_ms: int, delay_ms: int,
              width: int | None = None) -> DataFrame:
    """Add the tumbling window of ``ts`` and ``late``: its end is at or behind the watermark."""
    seen = with_watermark_seen(with_window(df, ts, size_ms), order, ts, "max_before", width)
    late = F.col("max_before").isNotNull() & (
        F.col("window_end") <= add_ms("max_before", -delay_ms))
    return seen.withColumn("late", F.coalesce(late, F.lit(False)))
