"""Jobs that write results: read back what they wrote and compare with the
in-memory result."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from eventflow.plans import cdc, clicks, lines, orders, outputs, words
from eventflow.sinks.tables import read_keyed
from eventflow.sinks.topics import read_topic
from eventflow.testing import spark_rows


def test_labelled_order_outputs(spark, tiny, tmp_path):
    out = str(tmp_path / "orders")
    outputs.run_order_outputs(spark, tiny, out)
    back = spark.read.parquet(out)
    payed = back.where("label = 'payed'").drop("label", "create_ts_ms", "timeout_ts_ms", "order_id")
    assert payed.count() == orders.order_pay_match(spark, tiny).count()
    assert back.where("label = 'timeout'").count() == orders.order_pay_timeout(spark, tiny).count()


def test_routes_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "routes")
    outputs.run_member_routes(spark, odd, out)
    names = sorted(os.listdir(out))
    assert {"route=chosen", "route=others", "route=rejected"} <= set(names)
    assert spark.read.parquet(out).count() == lines.side_output_routes(spark, odd).count()
    filt = str(tmp_path / "filter")
    outputs.run_member_filter(spark, odd, filt)
    back = spark.read.parquet(filt)
    rejected = lines.side_output_routes(spark, odd).where("route = 'rejected'").count()
    assert back.where("label = 'quarantine'").count() == rejected
    assert back.where("label = 'kept'").count() == lines.member_filter(spark, odd).count()


def test_timed_word_quarantine_and_late_output(spark, odd, tmp_path):
    out = str(tmp_path / "words")
    outputs.run_timed_word_parse(spark, odd, out)
    back = spark.read.parquet(out)
    parsed = lines.timed_word_parse(spark, odd)
    assert back.where("label = 'quarantine'").count() == parsed.where("rejected").count()
    assert back.where("label = 'parsed'").count() == parsed.where("not rejected").count()
    late = str(tmp_path / "late")
    outputs.run_late_click_flags(spark, odd, late)
    flags = spark.read.parquet(late)
    assert flags.where("label = 'late'").count() == clicks.late_click_flags(spark, odd).where("late").count()


def test_account_and_cdc_copies(spark, odd, tmp_path):
    out = str(tmp_path / "acc")
    outputs.run_account_lines(spark, odd, out)
    assert spark.read.parquet(f"{out}/tables/accounts").count() == lines.account_line_insert(spark, odd).count()
    assert spark.read.parquet(f"{out}/labelled").where("label = 'quarantine'").count() > 0
    out = str(tmp_path / "cdc")
    outputs.run_cdc_after_image_copy(spark, odd, out)
    n = cdc.cdc_after_image_copy(spark, odd).count()
    assert spark.read.parquet(f"{out}/tables/log_info_copy").count() == n
    logged = spark.read.parquet(f"{out}/labelled")
    assert logged.where("label = 'log'").count() == n
    assert logged.where("label = 'quarantine'").count() > 0


def test_encoded_changes_published_to_topic(spark, tiny, tmp_path):
    root = str(tmp_path / "topics")
    outputs.run_changelog_encode(spark, tiny, "ods.log_info", root)
    back = read_topic(spark, "ods.log_info", root).select(
        F.col("key").cast("long").alias("seq"), F.col("partition").alias("kafka_partition"), "value")
    assert spark_rows(back) == spark_rows(cdc.changelog_encode(spark, tiny))


def test_single_word_count_file_round_trip(spark, tiny, tmp_path):
    src = tmp_path / "in.txt"
    rows = [r.value for r in spark.read.parquet(f"{tiny}/text_lines.parquet").orderBy("line_id").collect()]
    src.write_text("".join(v + "\n" for v in rows), encoding="utf-8")
    target = tmp_path / "counts.txt"
    outputs.word_count_files(spark, str(src), str(target), "word_raw")
    got = {}
    for line in target.read_text(encoding="utf-8").splitlines():
        word, count = line.rsplit(" ", 1)
        got[word] = int(count)
    want = {r.word: r["count"] for r in words.jar_word_count(spark, tiny).collect()}
    assert got == want and "" in got


def test_packaged_word_count_needs_both_paths(tmp_path):
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    res = subprocess.run([sys.executable, "-m", "eventflow.plans.word_count_main", str(tmp_path)],
                         capture_output=True, text=True, env=env)
    assert res.returncode != 0 and "output" in res.stderr


def test_keyed_table_merge_is_idempotent_and_grows(spark, tiny, tmp_path):
    table = str(tmp_path / "report")
    all_clicks = spark.read.parquet(f"{tiny}/click_log.parquet")
    cut = all_clicks.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    clicks.refresh_minute_report(spark, all_clicks.where(F.col("seq") <= cut), table)
    clicks.refresh_minute_report(spark, all_clicks, table, since_seq=cut)
    first = spark_rows(read_keyed(spark, table).select("window_start", "window_end", "pv", "uv"))
    clicks.refresh_minute_report(spark, all_clicks, table, since_seq=cut)
    second = spark_rows(read_keyed(spark, table).select("window_start", "window_end", "pv", "uv"))
    assert first == second == spark_rows(clicks.minute_pv_uv(spark, tiny))
