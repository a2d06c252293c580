"""Payment reconciliation between shop records and provider confirmations.

Per order, shop records (left) and provider confirmations (right) are paired one
to one in ``(ts_ms, left before right, seq)`` order; the provider's status is
not consulted.  Pairs whose times differ by more than the tolerance are late.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefn import use_utc, utc_date_millis
from eventflow.operators.patterns import late_of, pair_records, reconcile, status_of
from eventflow.session import job_dir
from eventflow.sources.tables import read_table, read_table_stream
from eventflow.streaming.runner import run_available, to_parquet

TOLERANCE_MS = 500


def reconcile_table(spark: SparkSession, base_dir: str, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Batch form: one row per matched pair or unpaired record, with its status."""
    use_utc(spark)
    left = read_table(spark, base_dir, "app_payments")
    right = read_table(spark, base_dir, "provider_payments")
    return reconcile(left, right, "order_id", "ts_ms", "seq", tolerance_ms)


def payment_records(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Append new records of both sides to ``<root>/records`` and return all of them.

    Both tables are read as streams.  Progress is kept below ``root``, so a run after a
    stop takes each file once.  ``_side`` is 0 for the shop and 1 for the provider.
    """
    sides = [read_table_stream(spark, base_dir, table, max_files).select(
        "order_id", "ts_ms", "seq", F.lit(side).alias("_side"))
        for side, table in enumerate(["app_payments", "provider_payments"])]
    records = sides[0].unionByName(sides[1])
    run_available(to_parquet(records, f"{root}/records", f"{root}/progress"))
    return spark.read.schema(records.schema).parquet(f"{root}/records")


def payment_reconcile(spark: SparkSession, base_dir: str, tolerance_ms: int = TOLERANCE_MS,
                      root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Shop records and provider confirmations reconciled as two streams keyed by order.

    Each call takes in what arrived since the last one and settles orders over every
    record so far, so a partner may come any time later, and neither late records nor
    the cut into micro-batches change the result.  Records that waited longer than
    ``tolerance_ms`` are written to ``<root>/alerts/run=<time>``; the newest run holds all.
    """
    use_utc(spark)
    root = root or job_dir(spark, "payment_reconcile")
    groups = pair_records(payment_records(spark, base_dir, root, max_files), "order_id", "ts_ms", "seq")
    waits_over(groups, tolerance_ms).write.parquet(f"{root}/alerts/run={time.time_ns()}")
    return groups.select("order_id", status_of(), "left_seq", "right_seq", "left_ts_ms", "right_ts_ms",
                         late_of(tolerance_ms))


def waits_over(groups: DataFrame, tolerance_ms: int) -> DataFrame:
    """Records of ``pair_records`` groups that waited longer than ``tolerance_ms``.

    A wait ends with the next record of the order: the other side pairs with the waiting
    record, the same side replaces it.  That next record is in the group itself or
    opens the order's next run.
    """
    first, last = F.least("left_ts_ms", "right_ts_ms"), F.greatest("left_ts_ms", "right_ts_ms")
    runs = groups.where("_pair = 0").select(
        F.col("order_id").alias("next_order"), F.col("_run_start").alias("next_start"), first.alias("next_ts"))
    after = F.when(F.col("_n") == 1, F.col("_run_start") + 2 * F.col("_pair") + 1)
    shop = F.col("right_ts_ms").isNull() | (F.col("left_ts_ms") <= F.col("right_ts_ms"))
    ended = F.when(F.col("_n") == 2, last).otherwise(F.col("next_ts"))
    return (groups.join(runs, (F.col("order_id") == F.col("next_order")) & (after == F.col("next_start")), "left")
            .where(ended.isNull() | (ended > first + tolerance_ms))
            .select(F.when(shop, "app").otherwise("provider").alias("side"),
                    F.when(shop, F.col("left_seq")).otherwise(F.col("right_seq")).alias("seq"),
                    "order_id", first.alias("ts_ms"), (first + tolerance_ms).alias("alert_ts_ms")))


def payment_wait_alerts(spark: SparkSession, base_dir: str, tolerance_ms: int = TOLERANCE_MS,
                        root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Payment records still without their counterpart ``tolerance_ms`` after their own time."""
    use_utc(spark)
    records = payment_records(spark, base_dir, root or job_dir(spark, "payment_wait_alerts"), max_files)
    return waits_over(pair_records(records, "order_id", "ts_ms", "seq"), tolerance_ms)


def reconcile_daily_summary(spark: SparkSession, base_dir: str,
                            tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Reconciliation outcomes per UTC day of the earlier record, with late matches."""
    r = reconcile_table(spark, base_dir, tolerance_ms)
    first = F.least("left_ts_ms", "right_ts_ms")
    return (r.groupBy(utc_date_millis(first).alias("day"), "status")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.count(F.when(F.col("late"), 1)).alias("late")))


def order_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ledger row per order: its events, shop payments and confirmations, and whether they agree.

    An order is settled if it was paid, recorded and confirmed, unpaid if none of these, and
    in conflict otherwise.  All three tables are summed up in one pass, and only earliest times
    count, so records sent again change nothing.
    """
    use_utc(spark)
    log = read_table(spark, base_dir, "order_log").select(
        "order_id", "ts_ms", F.col("event_type").alias("what"), F.struct("ts_ms", "seq", "user_id").alias("event"))
    app = read_table(spark, base_dir, "app_payments").select("order_id", "ts_ms", F.lit("app record").alias("what"))
    provider = (read_table(spark, base_dir, "provider_payments").where("status = 'success'")
                .select("order_id", "ts_ms", F.lit("confirmation").alias("what")))
    # Orders known only by confirmations that failed have a row too.
    failed = read_table(spark, base_dir, "provider_payments").select("order_id")
    rows = log.unionByName(app, True).unionByName(provider, True).unionByName(failed, True)

    def earliest(what: str, name: str):
        return F.min(F.when((F.col("what") == what) & (F.col("event").isNotNull() == (what in ("create", "pay", "cancel"))),
                            F.col("ts_ms"))).alias(name)

    ledger = rows.groupBy("order_id").agg(
        F.min("event")["user_id"].alias("user_id"), earliest("create", "created_ts_ms"), earliest("pay", "paid_ts_ms"),
        earliest("cancel", "cancelled_ts_ms"), earliest("app record", "app_ts_ms"),
        earliest("confirmation", "confirmed_ts_ms"))
    known = sum((F.col(c).isNotNull().cast("int") for c in ("paid_ts_ms", "app_ts_ms", "confirmed_ts_ms")), F.lit(0))
    state = F.when(known == 3, "settled").when(known == 0, "unpaid").otherwise("conflict")
    return ledger.withColumn("state", state)


PAYMENT_RECONCILE_SQL = """WITH s AS (
  SELECT order_id, ts_ms, seq, 0 AS side FROM app_payments
  UNION ALL SELECT order_id, ts_ms, seq, 1 AS side FROM provider_payments),
o AS (SELECT *, row_number() OVER w AS idx, count(*) OVER (PARTITION BY order_id) AS total,
             CASE WHEN lag(side) OVER w IS NULL OR lag(side) OVER w = side THEN 1 ELSE 0 END AS new_run
      FROM s WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, side, seq)),
r AS (SELECT *, max(CASE WHEN new_run = 1 THEN idx END)
                  OVER (PARTITION BY order_id ORDER BY ts_ms, side, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start FROM o),
g AS (SELECT order_id, run_start, (idx - run_start) // 2 AS pair, count(*) AS n,
             max(CASE WHEN side = 0 THEN seq END) AS left_seq, max(CASE WHEN side = 1 THEN seq END) AS right_seq,
             max(CASE WHEN side = 0 THEN ts_ms END) AS left_ts_ms,
             max(CASE WHEN side = 1 THEN ts_ms END) AS right_ts_ms,
             bool_or(idx < total) AS followed
      FROM r GROUP BY ALL)
SELECT order_id,
       CASE WHEN n = 2 THEN 'matched' WHEN followed THEN 'superseded'
            WHEN left_seq IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
       left_seq, right_seq, left_ts_ms, right_ts_ms,
       n = 2 AND abs(right_ts_ms - left_ts_ms) > 500 AS late
FROM g"""

RECONCILE_DAILY_SUMMARY_SQL = f"""WITH rec AS ({PAYMENT_RECONCILE_SQL})
SELECT CAST(make_timestamp(least(left_ts_ms, right_ts_ms) * 1000) AS DATE) AS day, status,
       count(*) AS records, count(*) FILTER (WHERE late) AS late
FROM rec GROUP BY ALL"""

PAYMENT_WAIT_ALERTS_SQL = """WITH s AS (
  SELECT 'app' AS side, seq, order_id, ts_ms FROM app_payments
  UNION ALL SELECT 'provider', seq, order_id, ts_ms FROM provider_payments),
o AS (SELECT *, row_number() OVER w AS idx, lead(ts_ms) OVER w AS next_ts,
             coalesce(lag(side) OVER w = side, true) AS new_run
      FROM s WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, side, seq)),
r AS (SELECT *, max(idx) FILTER (WHERE new_run) OVER (PARTITION BY order_id ORDER BY idx) AS run_start FROM o)
SELECT side, seq, order_id, ts_ms, ts_ms + 500 AS alert_ts_ms
FROM r WHERE (idx - run_start) % 2 = 0 AND (next_ts IS NULL OR next_ts > ts_ms + 500)"""

ORDER_SETTLEMENT_SQL = """WITH i AS (
  SELECT order_id FROM order_log UNION SELECT order_id FROM app_payments UNION SELECT order_id FROM provider_payments),
o AS (SELECT order_id, arg_min(user_id, (ts_ms, seq)) AS user_id, min(ts_ms) FILTER (event_type = 'create') AS c,
             min(ts_ms) FILTER (event_type = 'pay') AS p, min(ts_ms) FILTER (event_type = 'cancel') AS x
      FROM order_log GROUP BY order_id),
a AS (SELECT order_id, min(ts_ms) AS a FROM app_payments GROUP BY order_id),
f AS (SELECT order_id, min(ts_ms) AS f FROM provider_payments WHERE status = 'success' GROUP BY order_id)
SELECT i.order_id, user_id, c AS created_ts_ms, p AS paid_ts_ms, x AS cancelled_ts_ms, a AS app_ts_ms, f AS confirmed_ts_ms,
       CASE WHEN p IS NOT NULL AND a IS NOT NULL AND f IS NOT NULL THEN 'settled'
            WHEN p IS NULL AND a IS NULL AND f IS NULL THEN 'unpaid' ELSE 'conflict' END AS state
FROM i LEFT JOIN o USING (order_id) LEFT JOIN a USING (order_id) LEFT JOIN f USING (order_id)"""
