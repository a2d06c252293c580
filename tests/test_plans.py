"""Physical plans: columns pruned and filters pushed into the scans, no Python
in the batch jobs, and no task holding a hot key's rows alone."""

import pytest
from pyspark.sql import functions as F

from eventflow.operators import ordered
from eventflow.plans import clicks, lines, logins, orders, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(clicks.minute_pv_uv(spark, tiny))
    assert "ReadSchema: struct<seq:bigint,user_name:string,url:string,ts:timestamp>" in plan
    assert "ingest_ts" not in plan and "channel" not in plan


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(lines.member_filter(spark, tiny))
    assert "PushedFilters: [IsNotNull(port), EqualTo(port,7002)]" in plan


@pytest.mark.parametrize("job", [clicks.minute_pv_uv, clicks.previous_click, clicks.click_sessions,
                                 logins.login_fail_pattern, orders.order_pay_match, words.tokenize_lines,
                                 words.count_window_word_sum])
def test_batch_jobs_run_without_python(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_hot_key_is_spread_over_tasks(spark):
    # one key holds half of all rows
    rows = spark.range(0, 40_000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")))
        .alias("k"))
    out = ordered.running_count(rows, ["k"], ["seq"], ordered.seq_bucket("seq", 1000), "n")
    per_task = (out.where(F.col("k") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect())
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) < 20_000
    hot = out.where(F.col("k") == "hot").agg(F.max("n"), F.count(F.lit(1))).first()
    assert hot[0] == hot[1] == 20_000
