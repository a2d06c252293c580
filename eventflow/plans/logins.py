"""Login monitoring: repeated failed logins per user.

Two detectors read ``login_log`` with redelivered rows (same ``seq``) counted
once.  The pattern detector orders a user's attempts by event time; the state
machine replays them in arrival order, as a per-key state machine would, so the
two can disagree on the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefn import floor_millis, use_utc
from eventflow.operators import ordered
from eventflow.operators.groups import linked_groups
from eventflow.operators.patterns import strict_runs
from eventflow.sources.tables import once_per, read_table

FAIL = "fail"


def logins(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return once_per(read_table(spark, base_dir, "login_log")
                    .select("seq", "user_id", "event_type", "ts_ms"))


def three_failures(events: DataFrame, order: list[str], bucket) -> DataFrame:
    """Every three adjacent exact 'fail' events of a user in ``order``."""
    runs = strict_runs(events, ["user_id"], order, bucket, F.col("event_type") == F.lit(FAIL),
                       3, ["seq", "ts_ms"])
    m = F.col("match")
    return runs.select("user_id", m[0]["seq"].alias("first_seq"), m[0]["ts_ms"].alias("first_ts_ms"),
                       m[1]["ts_ms"].alias("second_ts_ms"), m[2]["ts_ms"].alias("third_ts_ms"),
                       m[2]["seq"].alias("third_seq"))


def login_fail_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three consecutive failed logins of a user in event-time order, with their times."""
    return three_failures(logins(spark, base_dir), ["ts_ms", "seq"], ordered.millis_bucket("ts_ms"))


def login_fail_state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert on the third and every further consecutive failure in arrival order.

    The machine moves Initial -> S1 -> S2 on 'fail', alerts on 'fail' in S2 and
    stays there, and returns to Initial on anything else.  An alert therefore
    fires exactly where the event and the two before it (in arrival order) are
    all 'fail', which is what is computed here.
    """
    found = three_failures(logins(spark, base_dir), ["seq"], ordered.seq_bucket("seq"))
    return found.select("user_id", F.col("third_seq").alias("seq"), F.col("third_ts_ms").alias("ts_ms"))


def orders_after_login_attack(spark: SparkSession, base_dir: str, within_ms: int = 3_600_000,
                              failures: int = 3) -> DataFrame:
    """Orders created within an hour of a login that succeeded right after three failures in a row.

    Such orders may come from stolen accounts.  Each carries the last suspect login before it,
    found in one scan over both logs, so no order is paired with every login of its user.
    """
    log = once_per(read_table(spark, base_dir, "login_log"))
    prev = ordered.previous_rows(log, ["user_id"], ["ts_ms", "seq"], ordered.millis_bucket("ts_ms"),
                                 ["event_type"], failures, "_prev")
    suspect = ((F.col("event_type") == "success") & (F.size("_prev") == failures)
               & F.forall("_prev", lambda e: F.coalesce(e["event_type"] == F.lit(FAIL), F.lit(False))))
    attacks = prev.where(suspect).select("user_id", "ts_ms", "seq", F.struct("ts_ms", "seq", "ip_address").alias("login"),
                                         F.lit(0).alias("kind"), F.lit(None).cast("string").alias("order_id"))
    created = once_per(read_table(spark, base_dir, "order_log")).where("event_type = 'create'").select(
        "user_id", "ts_ms", "seq", F.lit(None).cast(attacks.schema["login"].dataType).alias("login"),
        F.lit(1).alias("kind"), "order_id")
    seen = ordered.max_before(attacks.unionByName(created), ["user_id"], ["ts_ms", "kind", "seq"],
                              ordered.millis_bucket("ts_ms"), F.col("login"), "last")
    last = F.col("last")
    return seen.where((F.col("kind") == 1) & (F.col("ts_ms") - last["ts_ms"] <= within_ms)).select(
        F.col("seq").alias("create_seq"), "user_id", "order_id", F.col("ts_ms").alias("create_ts_ms"),
        last["seq"].alias("login_seq"), last["ts_ms"].alias("login_ts_ms"), last["ip_address"].alias("ip_address"))


def login_fail_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login attempts and exact 'fail' attempts per hour of event time, with their share.

    A monitoring view of brute-force pressure: bursts of failures show up as a
    rising share long before three-in-a-row alerts pile up.
    """
    ev = logins(spark, base_dir)
    fails = F.count(F.when(F.col("event_type") == F.lit(FAIL), 1))
    return (ev.groupBy(floor_millis("ts_ms", 3_600_000).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("attempts"), fails.alias("fails"))
              .withColumn("fail_share", F.round(F.col("fails") / F.col("attempts"), 6)))


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that logged in from common addresses, directly or through other accounts."""
    entered = read_table(spark, base_dir, "login_log").where(F.col("event_type") == F.lit("success"))
    return linked_groups(entered, "user_id", "ip_address").withColumnRenamed("members", "accounts")


_DEDUP = "WITH l AS (SELECT DISTINCT ON (seq) * FROM login_log)"

LOGIN_FAIL_PATTERN_SQL = f"""{_DEDUP},
o AS (SELECT user_id, seq, ts_ms, coalesce(event_type = 'fail', false) AS f,
             lag(seq, 2) OVER w AS s1, lag(ts_ms, 2) OVER w AS t1, lag(ts_ms, 1) OVER w AS t2,
             coalesce(lag(event_type, 2) OVER w = 'fail', false) AS f1,
             coalesce(lag(event_type, 1) OVER w = 'fail', false) AS f2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, s1 AS first_seq, t1 AS first_ts_ms, t2 AS second_ts_ms, ts_ms AS third_ts_ms,
       seq AS third_seq
FROM o WHERE f AND f1 AND f2"""

LOGIN_FAIL_STATE_MACHINE_SQL = f"""{_DEDUP},
o AS (SELECT user_id, seq, ts_ms, coalesce(event_type = 'fail', false) AS f,
             coalesce(lag(event_type, 2) OVER w = 'fail', false) AS f1,
             coalesce(lag(event_type, 1) OVER w = 'fail', false) AS f2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, seq, ts_ms FROM o WHERE f AND f1 AND f2"""

LOGIN_FAIL_RATE_HOURLY_SQL = f"""{_DEDUP}
SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS fails,
       round(count(*) FILTER (WHERE event_type = 'fail') / count(*), 6) AS fail_share
FROM l GROUP BY ALL"""

ORDERS_AFTER_LOGIN_ATTACK_SQL = f"""{_DEDUP},
p AS (SELECT *, lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2, lag(event_type, 3) OVER w AS e3
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
s AS (SELECT * FROM p WHERE event_type = 'success' AND e1 = 'fail' AND e2 = 'fail' AND e3 = 'fail'),
o AS (SELECT DISTINCT ON (seq) * FROM order_log WHERE event_type = 'create'),
m AS (SELECT o.seq AS create_seq, o.user_id, o.order_id, o.ts_ms AS create_ts_ms, s.seq AS login_seq,
             s.ts_ms AS login_ts_ms, s.ip_address,
             row_number() OVER (PARTITION BY o.seq ORDER BY s.ts_ms DESC, s.seq DESC) AS k
      FROM o JOIN s ON o.user_id = s.user_id AND o.ts_ms - s.ts_ms BETWEEN 0 AND 3600000)
SELECT * EXCLUDE (k) FROM m WHERE k = 1"""

LINKED_ACCOUNTS_SQL = """WITH RECURSIVE used AS (
  SELECT DISTINCT user_id, ip_address FROM login_log WHERE event_type = 'success' AND ip_address IS NOT NULL),
pair AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM used a JOIN used b USING (ip_address)),
reached AS (SELECT u, v FROM pair UNION SELECT r.u, p.v FROM reached r JOIN pair p ON r.v = p.u)
SELECT u AS user_id, min(v) AS group_id, count(*) AS accounts FROM reached GROUP BY u HAVING count(*) > 1"""
