"""Order payment tracking: creates matched with a later pay, timeouts, funnel.

``order_log`` rows that repeat a ``seq`` count once.  Events are keyed by user
(not by order), ordered by ``(ts_ms, seq)``, and only exact 'create' and 'pay'
take part.  A create is paid when the user's first later pay arrives strictly
less than 15 minutes after it; otherwise, including when no pay follows before
the input ends, it times out.  One pay can complete several open creates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefn import floor_millis, use_utc
from eventflow.operators import ordered
from eventflow.operators.machines import Step, replay
from eventflow.operators.patterns import followed_by
from eventflow.sources.tables import once_per, read_table

LIMIT_MS = 15 * 60_000
HOUR_MS = 3_600_000

#: What may happen to an order, as state, event and next state.
ORDER_STEPS: list[Step] = [
    ("new", "create", "open"),
    ("open", "modify", "open"),
    ("open", "pay", "paid"),
    ("open", "cancel", "cancelled"),
]


def pay_outcomes(spark: SparkSession, base_dir: str, within_ms: int = LIMIT_MS) -> DataFrame:
    """Every create with its user's first later pay and whether it came in time."""
    use_utc(spark)
    orders = once_per(read_table(spark, base_dir, "order_log")
                      .select("seq", "user_id", "order_id", "event_type", "ts_ms"))
    et = F.col("event_type")
    return followed_by(orders, ["user_id"], ["ts_ms", "seq"], ordered.millis_bucket("ts_ms"),
                       et == F.lit("create"), et == F.lit("pay"), "ts_ms", within_ms,
                       ["seq", "order_id", "ts_ms"])


def order_pay_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates paid within 15 minutes, with the pay that completed them (label 'payed')."""
    out = pay_outcomes(spark, base_dir).where(F.col("matched"))
    p = F.col("next_end")
    return out.select("user_id", F.col("seq").alias("create_seq"),
                      F.col("order_id").alias("create_order_id"), F.col("ts_ms").alias("create_ts_ms"),
                      p["seq"].alias("pay_seq"), p["order_id"].alias("pay_order_id"),
                      p["ts_ms"].alias("pay_ts_ms"))


def order_pay_timeout(spark: SparkSession, base_dir: str, within_ms: int = LIMIT_MS) -> DataFrame:
    """Creates without a pay in time, as reported on the 'timeout' side output."""
    out = pay_outcomes(spark, base_dir, within_ms).where(~F.col("matched"))
    return out.select("user_id", F.col("seq").alias("create_seq"), "order_id",
                      F.col("ts_ms").alias("create_ts_ms"),
                      (F.col("ts_ms") + F.lit(within_ms)).alias("timeout_ts_ms"))


def order_lifecycle_audit(spark: SparkSession, base_dir: str, transitions: list[Step] = ORDER_STEPS,
                          start: str = "new") -> DataFrame:
    """Order events that the order's state does not allow, such as a second pay.

    ``transitions`` is any table of state, event and next state.  Events are replayed per
    order by time; one that the table lacks is reported and leaves the state as it is.
    """
    use_utc(spark)
    orders = once_per(read_table(spark, base_dir, "order_log")
                      .select("seq", "order_id", "user_id", "ts_ms", "event_type"))
    seen = replay(orders, ["order_id"], ["ts_ms", "seq"], ordered.millis_bucket("ts_ms", HOUR_MS), "event_type",
                  transitions, start)
    return seen.where(~F.col("allowed")).select("seq", "order_id", "user_id", "ts_ms", "event_type", "state")


def order_conversion_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly funnel by the hour of the create: creates, paid in time, timed out."""
    out = pay_outcomes(spark, base_dir)
    return (out.groupBy(floor_millis("ts_ms", HOUR_MS).alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("creates"),
                    F.count(F.when(F.col("matched"), 1)).alias("paid"),
                    F.count(F.when(~F.col("matched"), 1)).alias("timed_out")))


def pay_latency_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of the create: paid creates and their create-to-pay latency (average, max).

    Tracks checkout friction: the 15-minute limit only says whether a pay came
    in time, the latency says how close creates run to it.
    """
    paid = pay_outcomes(spark, base_dir).where(F.col("matched"))
    latency = F.col("next_end")["ts_ms"] - F.col("ts_ms")
    return (paid.groupBy(floor_millis("ts_ms", HOUR_MS).alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("paid"),
                     F.round(F.avg(latency), 3).alias("avg_latency_ms"),
                     F.max(latency).alias("max_latency_ms")))


_OUTCOMES = """WITH o AS (SELECT DISTINCT ON (seq) * FROM order_log WHERE event_type IN ('create', 'pay')),
n AS (SELECT *, min(CASE WHEN event_type = 'pay' THEN [ts_ms, seq] END)
                  OVER (PARTITION BY user_id ORDER BY ts_ms, seq
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
      FROM o),
c AS (SELECT n.user_id, n.seq, n.order_id, n.ts_ms, p.seq AS pay_seq, p.order_id AS pay_order_id,
             p.ts_ms AS pay_ts_ms, coalesce(p.ts_ms - n.ts_ms < 900000, false) AS matched
      FROM n LEFT JOIN o p ON p.seq = n.nxt[2]
      WHERE n.event_type = 'create')"""

ORDER_PAY_MATCH_SQL = f"""{_OUTCOMES}
SELECT user_id, seq AS create_seq, order_id AS create_order_id, ts_ms AS create_ts_ms,
       pay_seq, pay_order_id, pay_ts_ms FROM c WHERE matched"""

ORDER_PAY_TIMEOUT_SQL = f"""{_OUTCOMES}
SELECT user_id, seq AS create_seq, order_id, ts_ms AS create_ts_ms, ts_ms + 900000 AS timeout_ts_ms
FROM c WHERE NOT matched"""

ORDER_CONVERSION_HOURLY_SQL = f"""{_OUTCOMES}
SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour_start, count(*) AS creates,
       count(*) FILTER (WHERE matched) AS paid, count(*) FILTER (WHERE NOT matched) AS timed_out
FROM c GROUP BY ALL"""

PAY_LATENCY_HOURLY_SQL = f"""{_OUTCOMES}
SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour_start, count(*) AS paid,
       round(avg(pay_ts_ms - ts_ms), 3) AS avg_latency_ms, max(pay_ts_ms - ts_ms) AS max_latency_ms
FROM c WHERE matched GROUP BY ALL"""

ORDER_LIFECYCLE_AUDIT_SQL = """WITH RECURSIVE steps(state, event, next_state) AS (VALUES
  ('new', 'create', 'open'), ('open', 'modify', 'open'), ('open', 'pay', 'paid'), ('open', 'cancel', 'cancelled')),
o AS (SELECT DISTINCT ON (seq) * FROM order_log),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, seq) AS i FROM o),
r AS (SELECT n.*, 'new' AS state FROM n WHERE i = 1
      UNION ALL
      SELECT n.*, coalesce(s.next_state, r.state) AS state
      FROM r JOIN n ON n.order_id = r.order_id AND n.i = r.i + 1
      LEFT JOIN steps s ON s.state = r.state AND s.event = r.event_type)
SELECT seq, order_id, user_id, ts_ms, event_type, state FROM r
WHERE NOT EXISTS (SELECT 1 FROM steps s WHERE s.state = r.state AND s.event = r.event_type)"""
