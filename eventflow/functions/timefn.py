"""Time helpers that do not depend on the session time zone.

Window bounds, hours and days are computed on epoch microseconds, so they are
aligned to the epoch in UTC whatever zone the session uses.  Text is parsed
with an explicit UTC offset for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MS = {"s": 1_000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}


def duration_ms(text: str) -> int:
    """'500ms', '5s', '1m', '15m', '1h', '1d' as milliseconds."""
    text = text.strip().lower()
    if text.endswith("ms"):
        return int(text[:-2])
    return int(float(text[:-1]) * MS[text[-1]])


def use_utc(spark: SparkSession) -> None:
    """Render and parse session-zone dependent values in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ts(ts: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    step = size_ms * 1000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def floor_millis(ts_ms: str | Column, size_ms: int) -> Column:
    """Start, as a timestamp, of the interval holding epoch milliseconds."""
    ms = _col(ts_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_date_millis(ts_ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / F.lit(86_400_000)).cast("int"))


def add_ms(ts: str | Column, ms: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(ms * 1000))


def parse_utc(text: str | Column, pattern: str) -> Column:
    """Strictly parse ``text`` in ``pattern`` as a UTC instant; null if invalid.

    The pattern must describe the whole text.  A literal 'Z' offset is appended
    before parsing so the result does not depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(pattern + "X"))


def format_in_zone(ts: str | Column, pattern: str, zone: str = "UTC") -> Column:
    """Text of an instant as wall-clock time in ``zone``.

    Needs a UTC session (see ``use_utc``): the instant is shifted to the zone's
    wall clock and rendered without further conversion.
    """
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), pattern)
