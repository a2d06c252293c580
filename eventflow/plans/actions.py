"""User behaviour rules and merged event streams.

A behaviour rule is a pair of consecutive actions.  Rules are versioned by the
time they take effect; an action is tested against the rule in force at its
own time (the latest ``effective_ts`` at or before it, the greater ``rule_id`` on
ties), so the result does not depend on when the rule reached the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefn import use_utc
from eventflow.operators import ordered
from eventflow.operators.joins import as_of_join
from eventflow.sources.tables import once_per, read_table


def match_rules(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Actions whose previous action (by ``seq``) and own action equal the rule in force."""
    prev = ordered.previous_rows(actions, ["user_id"], ["seq"], ordered.seq_bucket("seq"),
                                 ["action"], 1, "_p")
    with_prev = prev.withColumn("prev_action", F.get(F.col("_p"), 0)["action"]).drop("_p")
    ruled = as_of_join(with_prev, "ts", rules, "effective_ts", "rule_id", ["action1", "action2"], "_rule")
    r = F.col("_rule")
    hit = (F.col("prev_action") == r["action1"]) & (F.col("action") == r["action2"])
    return ruled.where(F.coalesce(hit, F.lit(False))).select(
        "seq", "user_id", "ts", r["rule_id"].alias("rule_id"), "prev_action", "action")


def behavior_rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions completing the behaviour rule in force at their time."""
    use_utc(spark)
    actions = once_per(read_table(spark, base_dir, "user_actions"))
    rules = read_table(spark, base_dir, "action_rules")
    return match_rules(actions, rules)


def connect_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login and order events mapped to one record type and merged, duplicates kept."""
    use_utc(spark)
    login = read_table(spark, base_dir, "login_log").select(
        F.lit("login").alias("source"), "seq", "user_id", "event_type", "ts_ms",
        F.lit(None).cast("string").alias("order_id"))
    order = read_table(spark, base_dir, "order_log").select(
        F.lit("order").alias("source"), "seq", "user_id", "event_type", "ts_ms", "order_id")
    return login.unionByName(order)


BEHAVIOR_RULE_MATCH_SQL = """WITH a AS (SELECT DISTINCT ON (seq) * FROM user_actions),
p AS (SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev_action FROM a),
r AS (SELECT p.seq, p.user_id, p.ts, p.prev_action, p.action,
             (SELECT max([epoch_us(effective_ts), rule_id]) FROM action_rules ar
              WHERE ar.effective_ts <= p.ts)[2] AS rule_id
      FROM p)
SELECT r.seq, r.user_id, r.ts, r.rule_id, r.prev_action, r.action
FROM r JOIN action_rules ar ON ar.rule_id = r.rule_id
WHERE r.prev_action = ar.action1 AND r.action = ar.action2"""

CONNECT_UNION_SQL = """SELECT 'login' AS source, seq, user_id, event_type, ts_ms, CAST(NULL AS VARCHAR) AS order_id
FROM login_log
UNION ALL
SELECT 'order' AS source, seq, user_id, event_type, ts_ms, order_id FROM order_log"""
