"""Streaming jobs over the raw tables, run to the end of the available input.

Each job reads its table as a file stream, applies exact arrival-order
lateness in an ``ArrivalGate``, and computes its result with Spark's stateful
streaming operators.  All progress lives below one job folder, so running the
same job folder again after new files arrive, or after a failure, continues
where it stopped.  For a bounded input the gate's ``finish`` marker closes the
last windows; the result returned is the sink's committed content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefn import use_utc
from eventflow.functions.tokenize import tokens
from eventflow.operators.changelog import decode, parse_envelopes
from eventflow.operators.joins import as_of_join
from eventflow.plans.lines import parse_timed_words
from eventflow.plans.words import WORD_PORT, token_rows
from eventflow.session import job_dir
from eventflow.sources.tables import port_lines, read_table_stream
from eventflow.streaming import gate as gates
from eventflow.streaming.arrival import (stream_count_groups, stream_fail_alerts, stream_first_value,
                                         stream_history, stream_previous, stream_running_count)
from eventflow.streaming.closing import stream_window_sums
from eventflow.streaming.deadlines import deadline_alerts
from eventflow.streaming.keyed import stream_periodic_counts, stream_previous_action, ticks_of
from eventflow.streaming.patterns import stream_three_failures
from eventflow.streaming.runner import run_available, to_parquet
from eventflow.streaming.sequence import read_in_order
from eventflow.streaming.timed import replay_in_order, run_to_end
from eventflow.streaming.windows import stream_pv_uv, stream_sliding_top_n, stream_window_join

DAY_MS = 86_400_000


def gated_clicks(spark: SparkSession, base_dir: str, root: str, rule, cols: list[str],
                 max_files: int | None = None, finish: bool = True,
                 split: str | None = None) -> tuple[gates.ArrivalGate, DataFrame]:
    """Run the click stream through an arrival gate; returns the gate and the input schema.

    Redelivered clicks (same ``seq``) are dropped by the gate, exactly and
    without a watermark.
    """
    use_utc(spark)
    src = read_in_order(spark, base_dir, "click_log", root, max_files, finish=finish).select(*cols)
    gate = gates.ArrivalGate(f"{root}/gate", "seq", "ts", rule, once=True, split=split)
    run_available(src.writeStream.foreachBatch(gate)
                  .option("checkpointLocation", f"{root}/gate_progress"))
    return gate, src.schema


def _finish(spark: SparkSession, gate: gates.ArrivalGate, schema, ahead_ms: int) -> None:
    seen = gate.seen_before(spark, gates.MARKER_BATCH)
    if seen is not None:
        marker = spark.range(1).select(
            F.timestamp_micros(F.unix_micros(F.lit(seen)) + F.lit(ahead_ms * 1000))).first()[0]
        gate.finish(spark, schema, marker)


def _window_report(spark: SparkSession, base_dir: str, name: str, size_ms: int, delay_ms: int,
                   every_row: bool, root: str | None, finish: bool, max_files: int | None) -> DataFrame:
    root = root or job_dir(spark, name)
    gate, schema = gated_clicks(spark, base_dir, root, gates.window_closed(size_ms, delay_ms),
                                ["seq", "user_name", "url", "ts"], max_files, finish)
    if finish:
        _finish(spark, gate, schema, DAY_MS)
    report = stream_pv_uv(gate.stream_accepted(spark, schema), "ts", size_ms, delay_ms,
                          every_row=every_row)
    run_available(to_parquet(report, f"{root}/report", f"{root}/report_progress"))
    return spark.read.parquet(f"{root}/report").select("window_start", "window_end", "pv", "uv")


def stream_minute_pv_uv(spark: SparkSession, base_dir: str, root: str | None = None,
                        finish: bool = True, max_files: int | None = None) -> DataFrame:
    """One-minute views and visitors, 5 s watermark; each window emitted once when it closes.

    With ``root`` the job continues from the progress kept there; ``finish``
    declares the input complete and closes the last windows.
    """
    return _window_report(spark, base_dir, "stream_minute_pv_uv", 60_000, 5_000, False,
                          root, finish, max_files)


def stream_click_pv_uv_window(spark: SparkSession, base_dir: str, root: str | None = None,
                              finish: bool = True, max_files: int | None = None) -> DataFrame:
    """3-second views and visitors with no allowed disorder; every click counts."""
    return _window_report(spark, base_dir, "stream_click_pv_uv_window", 3_000, 0, True,
                          root, finish, max_files)


def stream_click_window_join(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Web and app clicks of one user in the same 5-second window, joined as they arrive."""
    root = job_dir(spark, "stream_click_window_join")
    gate, schema = gated_clicks(spark, base_dir, root, gates.window_closed(size_ms, 0),
                                ["seq", "user_name", "url", "ts", "channel"], split="channel")
    rows = gate.stream_accepted(spark, schema).where(F.col("user_name").isNotNull())
    web = rows.where(F.col("channel") == "web").select(
        "user_name", "ts", F.col("seq").alias("web_seq"), F.col("url").alias("web_url"))
    app = rows.where(F.col("channel") == "app").select(
        "user_name", "ts", F.col("seq").alias("app_seq"), F.col("url").alias("app_url"))
    pairs = stream_window_join(web, app, "ts", size_ms, 0, ["user_name"])
    out = pairs.select(F.col("window")["start"].alias("window_start"), "user_name", "web_seq",
                       "app_seq", "web_url", "app_url")
    run_available(to_parquet(out, f"{root}/pairs", f"{root}/pairs_progress"))
    return spark.read.parquet(f"{root}/pairs")


def stream_top_urls(spark: SparkSession, base_dir: str, n: int = 3, size_ms: int = 60_000,
                    slide_ms: int = 5_000) -> DataFrame:
    """Top URLs per one-minute window sliding every 5 s, no allowed disorder.

    A click counts in each of its windows that was still open when it arrived,
    so a late click may still count in later windows.
    """
    root = job_dir(spark, "stream_top_urls")
    gate, schema = gated_clicks(spark, base_dir, root, gates.never(), ["seq", "url", "ts"])
    _finish(spark, gate, schema, DAY_MS)
    rows = gate.stream_accepted(spark, schema)
    per = size_ms // slide_ms
    us = F.unix_micros("ts")
    pane = us - F.pmod(us, F.lit(slide_ms * 1000))
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)),
                         lambda j: F.timestamp_micros(pane - j * F.lit(slide_ms * 1000)))
    pairs = (rows.withColumn("window_start", F.explode(starts))
                 .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start")
                                                              + F.lit(size_ms * 1000)))
                 .where(F.coalesce(F.col("window_end") > F.col("max_before"), F.lit(True))))
    top = stream_sliding_top_n(pairs, "url", size_ms, n)
    run_available(to_parquet(top, f"{root}/top", f"{root}/top_progress"))
    return spark.read.parquet(f"{root}/top").select("window_start", "window_end", "rank", "url", "pv")


def gated_table(spark: SparkSession, base_dir: str, table: str, root: str, rule, cols: list,
                time_col, max_files: int | None = None, finish: bool = True):
    """Run a table's stream, with ``evt`` as event time, through an arrival gate."""
    use_utc(spark)
    src = read_in_order(spark, base_dir, table, root, max_files, finish=finish).select(*cols, time_col.alias("evt"))
    gate = gates.ArrivalGate(f"{root}/gate", "seq", "evt", rule, once=True)
    run_available(src.writeStream.foreachBatch(gate)
                  .option("checkpointLocation", f"{root}/gate_progress"))
    return gate, src.schema


def stream_login_fail_pattern(spark: SparkSession, base_dir: str, delay_ms: int = 3_000,
                              root: str | None = None, finish: bool = True,
                              max_files: int | None = None) -> DataFrame:
    """Three consecutive failed logins per user in event-time order, 3 s of allowed disorder.

    Attempts more than 3 s behind the latest attempt seen before them are
    dropped; the rest are ordered per user as the watermark makes them final.
    """
    root = root or job_dir(spark, "stream_login_fail_pattern")
    gate, schema = gated_table(spark, base_dir, "login_log", root, gates.behind(delay_ms),
                               ["seq", "user_id", "event_type", "ts_ms"], F.timestamp_millis("ts_ms"),
                               max_files, finish)
    if finish:
        _finish(spark, gate, schema, DAY_MS)
    matches = stream_three_failures(gate.stream_accepted(spark, schema), delay_ms)
    run_available(to_parquet(matches, f"{root}/matches", f"{root}/matches_progress"))
    return spark.read.parquet(f"{root}/matches")


def stream_periodic_user_pv(spark: SparkSession, base_dir: str, period_ms: int = 10_000,
                            delay_ms: int = 5_000, root: str | None = None, finish: bool = True,
                            max_files: int | None = None) -> DataFrame:
    """Cumulative views per user, fired by event-time timers every 10 s from the first click.

    Clicks more than ``delay_ms`` behind the latest click seen are dropped; a
    tick fires once the watermark passes it.  At the end of a bounded input the
    ticks up to the latest event time fire.
    """
    root = root or job_dir(spark, "stream_periodic_user_pv")
    gate, schema = gated_clicks(spark, base_dir, root, gates.behind(delay_ms),
                                ["seq", "user_name", "ts"], max_files, finish)
    if finish:
        _finish(spark, gate, schema, delay_ms + 1)
    runs = stream_periodic_counts(gate.stream_accepted(spark, schema), delay_ms, period_ms)
    run_available(to_parquet(runs, f"{root}/ticks", f"{root}/ticks_progress"))
    return ticks_of(spark.read.schema(runs.schema).parquet(f"{root}/ticks"), period_ms)


def stream_order_timeout(spark: SparkSession, base_dir: str, limit_ms: int = 15 * 60_000,
                         delay_ms: int = 5_000, root: str | None = None, finish: bool = True,
                         max_files: int | None = None, keep_ms: int = DAY_MS) -> DataFrame:
    """Timeouts of order creates, emitted as soon as event time passes the 15-minute deadline.

    Time runs ``delay_ms`` behind the latest event.  A pay that arrives later withdraws the
    alerts it answers, and a late create gets its alert if none came.  The result holds the
    alerts that stand.  Events count until ``keep_ms`` after their deadline; with ``finish``
    every open create of a bounded input times out.
    """
    use_utc(spark)
    root = root or job_dir(spark, "stream_order_timeout")
    kind = F.col("event_type")
    events = (read_table_stream(spark, base_dir, "order_log", max_files).where(kind.isin("create", "pay"))
              .select("user_id", "seq", "ts_ms", F.col("order_id").alias("item"), (kind == "create").alias("starts"),
                      F.timestamp_millis("ts_ms").alias("evt")))
    alerts = run_to_end(events, root, "evt", lambda e: deadline_alerts(
        e, "user_id", "evt", limit_ms, delay_ms, keep_ms), finish)
    # An alert that was withdrawn never comes back.
    standing = alerts.groupBy("seq", "ts_ms", "item", "key").agg(F.bool_and("stands").alias("stands")).where("stands")
    return standing.select(F.col("key").alias("user_id"), F.col("seq").alias("create_seq"),
                           F.col("item").alias("order_id"), F.col("ts_ms").alias("create_ts_ms"),
                           (F.col("ts_ms") + limit_ms).alias("timeout_ts_ms"))


def match_with_current_rules(rules_path: str, out: str):
    """``foreachBatch`` body: match actions against the rules as stored right now.

    The rules table is read again for every micro-batch, so rules added while
    the job runs apply from the next batch on, without a restart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rules = spark.read.parquet(rules_path)
        ruled = as_of_join(batch, "ts", rules, "effective_ts", "rule_id", ["action1", "action2"], "_r")
        r = F.col("_r")
        hit = F.coalesce((F.col("prev_action") == r["action1"]) & (F.col("action") == r["action2"]),
                         F.lit(False))
        matches = ruled.where(hit).select("seq", "user_id", "ts", r["rule_id"].alias("rule_id"),
                                          "prev_action", "action")
        matches.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def stream_rule_refresh(spark: SparkSession, base_dir: str, rules_path: str | None = None,
                        root: str | None = None, max_files: int | None = None,
                        finish: bool = False) -> DataFrame:
    """Behaviour-rule matches on a stream of actions, with rules re-read every micro-batch."""
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, "stream_rule_refresh")
    rules_path = rules_path or f"{base_dir}/action_rules.parquet"
    actions = read_in_order(spark, base_dir, "user_actions", root, max_files, finish=finish)
    with_prev = stream_previous_action(actions)
    run_available(with_prev.writeStream.foreachBatch(match_with_current_rules(rules_path, f"{root}/matches"))
                  .option("checkpointLocation", f"{root}/progress"))
    return spark.read.parquet(f"{root}/matches").drop("batch")


def stream_changelog_pv_uv(spark: SparkSession, base_dir: str, size_ms: int = 60_000,
                           delay_ms: int = 5_000, root: str | None = None, finish: bool = True,
                           max_files: int | None = None) -> DataFrame:
    """Per-minute views and visitors over a change feed, retractions applied to open windows.

    Each change becomes signed row images (+1 insert, -1 retraction).  Images
    whose minute has closed under the 5 s watermark when they arrive are
    dropped.  Per window and account the weights are summed first; an account
    is a visitor when its sum is positive, and views are the summed weights of
    images with a URL.
    """
    use_utc(spark)
    root = root or job_dir(spark, "stream_changelog_pv_uv")
    raw = read_in_order(spark, base_dir, "row_changes", root, max_files, finish=finish)
    parsed = parse_envelopes(raw)
    keep = (F.col("parsed") & (F.col("source_db") == "webapp") & (F.col("source_table") == "log_info"))
    images = decode(parsed.where(keep))
    images = images.withColumn("order_key", F.col("seq") * 2 + (F.col("weight") + 1) / 2)
    images = images.withColumn("order_key", F.col("order_key").cast("long")).where(
        F.col("login_time").isNotNull())
    gate = gates.ArrivalGate(f"{root}/gate", "order_key", "login_time",
                             gates.window_closed(size_ms, delay_ms), once=True)
    run_available(images.writeStream.foreachBatch(gate).option("checkpointLocation", f"{root}/gate_progress"))
    schema = images.schema
    if finish:
        _finish(spark, gate, schema, DAY_MS)
    rows = gate.stream_accepted(spark, schema).withWatermark("login_time", f"{delay_ms} milliseconds")
    real = ~F.col("_marker")
    per_user = rows.groupBy(F.window("login_time", f"{size_ms} milliseconds").alias("window"),
                            F.col("user_account").alias("_u")).agg(
        F.sum(F.when(real, F.col("weight")).otherwise(0)).alias("_w"),
        F.sum(F.when(real & F.col("click_url").isNotNull(), F.col("weight")).otherwise(0)).alias("_v"),
        F.count(F.when(real, 1)).alias("_rows"))
    per_window = per_user.groupBy("window").agg(
        F.sum("_v").alias("pv"), F.count(F.when((F.col("_w") > 0) & F.col("_u").isNotNull(), 1)).alias("uv"),
        F.sum("_rows").alias("_rows"))
    out = per_window.select(F.col("window")["start"].alias("window_start"),
                            F.col("window")["end"].alias("window_end"),
                            F.col("pv").cast("long"), F.col("uv").cast("long"), "_rows")
    run_available(to_parquet(out, f"{root}/report", f"{root}/report_progress"))
    return spark.read.parquet(f"{root}/report").where(F.col("_rows") > 0).drop("_rows")


# --- per-user state in arrival order, on streams ----------------------------------

def _named_click_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None,
                        finish: bool) -> DataFrame:
    use_utc(spark)
    src = read_in_order(spark, base_dir, "click_log", root, max_files, finish=finish)
    return src.where(F.col("user_name").isNotNull())


def stream_running_click_count(spark: SparkSession, base_dir: str, root: str | None = None,
                               max_files: int | None = None,
                               finish: bool = False) -> DataFrame:
    """Running click count per user, one row per incoming click."""
    finish = finish or root is None
    root = root or job_dir(spark, "stream_running_click_count")
    rows = _named_click_stream(spark, base_dir, root, max_files, finish=finish).select("seq", "user_name")
    return stream_running_count(rows, root, "user_name", ["seq"], "running_count")


def stream_live_click_count(spark: SparkSession, base_dir: str, root: str | None = None,
                            max_files: int | None = None, finish: bool = False, wait_ms: int = 10_000) -> DataFrame:
    """Running click count per user for live displays, one row per click.

    A click that is late or missing holds back only its own user, for ``wait_ms`` of arrival
    time.  With ``root`` the job continues from the progress kept there; ``finish``, or no
    ``root``, declares the input complete and counts what still waits.
    """
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, "stream_live_click_count")
    rows = read_table_stream(spark, base_dir, "click_log", max_files).select("seq", "user_name", "ingest_ts")

    def step(user, clicks, count):
        counts = range((count or 0) + 1, (count or 0) + len(clicks) + 1)
        return clicks[["seq"]].assign(user_name=user, running_count=counts), counts[-1]

    return run_to_end(rows, root, "ingest_ts", lambda clicks: replay_in_order(
        clicks, "user_name", "seq", "ingest_ts", "seq BIGINT, user_name STRING, running_count BIGINT", step, wait_ms),
        finish)


def stream_previous_click(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files: int | None = None,
                          finish: bool = False) -> DataFrame:
    """Each incoming click with the same user's previous click (value state per user)."""
    finish = finish or root is None
    root = root or job_dir(spark, "stream_previous_click")
    rows = _named_click_stream(spark, base_dir, root, max_files, finish=finish).select("seq", "user_name", "url", "ts")
    return stream_previous(rows, root, "user_name", "seq", ["seq", "url", "ts"])


def stream_click_history(spark: SparkSession, base_dir: str, max_items: int = 10,
                         root: str | None = None, max_files: int | None = None,
                         finish: bool = False) -> DataFrame:
    """Each incoming click with the user's last ``max_items`` URLs (list state per user)."""
    finish = finish or root is None
    root = root or job_dir(spark, "stream_click_history")
    rows = _named_click_stream(spark, base_dir, root, max_files, finish=finish).select("seq", "user_name", "url")
    return stream_history(rows, root, "user_name", "seq", "url", max_items)


def stream_running_reduce_click(spark: SparkSession, base_dir: str, root: str | None = None,
                                max_files: int | None = None,
                                finish: bool = False) -> DataFrame:
    """Reducing state per user on a stream: first URL with each click's own time."""
    finish = finish or root is None
    root = root or job_dir(spark, "stream_running_reduce_click")
    rows = _named_click_stream(spark, base_dir, root, max_files, finish=finish).select("seq", "user_name", "url", "ts")
    return stream_first_value(rows, root, "user_name", "seq", "url", "ts")


def stream_login_fail_state_machine(spark: SparkSession, base_dir: str, root: str | None = None,
                                    max_files: int | None = None,
                                    finish: bool = False) -> DataFrame:
    """Login state machine per user on a stream, in arrival order."""
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, "stream_login_fail_state_machine")
    rows = read_in_order(spark, base_dir, "login_log", root, max_files, finish=finish).select(
        "seq", "user_id", "event_type", "ts_ms")
    return stream_fail_alerts(rows, root, "user_id", "seq")


# --- word windows on the word socket's stream -------------------------------------
# With ``root`` a run continues from the progress kept there and leaves the newest windows
# open for lines still to come; ``finish``, or no ``root``, declares the input complete.

def _gated_lines(spark: SparkSession, base_dir: str, root: str, max_files: int | None,
                 finish: bool) -> DataFrame:
    """The word socket's lines as a stream, through a gate that only tracks time (no lateness)."""
    use_utc(spark)
    lines = port_lines(read_in_order(spark, base_dir, "socket_lines", root, max_files, "line_id", finish=finish),
                       WORD_PORT).select("line_id", "ingest_ts", "value")
    gate = gates.ArrivalGate(f"{root}/gate", "line_id", "ingest_ts", gates.never(), once=True)
    run_available(lines.writeStream.foreachBatch(gate).option("checkpointLocation", f"{root}/gate_progress"))
    if finish:
        _finish(spark, gate, lines.schema, DAY_MS)
    return gate.stream_accepted(spark, lines.schema).withWatermark("ingest_ts", "0 seconds")


def _words_of(lines: DataFrame, variant: str) -> DataFrame:
    """One row per token.  A line without any, such as the gate's marker, keeps a row without ``pos``."""
    return lines.select("ingest_ts", F.posexplode_outer(tokens("value", variant)).alias("pos", "word"))


def _word_windows(spark: SparkSession, base_dir: str, name: str, variant: str, size_ms: int, slide_ms: int, total: str,
                  root: str | None, max_files: int | None, finish: bool) -> DataFrame:
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, name)
    lines = port_lines(read_in_order(spark, base_dir, "socket_lines", root, max_files, "line_id", finish=finish),
                       WORD_PORT).select("ingest_ts", "value")
    return stream_window_sums(lines, f"{root}/windows", lambda rows: token_rows(rows, variant), "word", "ingest_ts",
                              size_ms, slide_ms, total, finish)


def stream_tumbling_ingest_word_sum(spark: SparkSession, base_dir: str, root: str | None = None,
                                    max_files: int | None = None, finish: bool = False) -> DataFrame:
    """Word totals per 5-second window of arrival time, on the line stream."""
    return _word_windows(spark, base_dir, "stream_tumbling_ingest_word_sum", "space",
                         5_000, 5_000, "total", root, max_files, finish)


def stream_sliding_ingest_word_sum(spark: SparkSession, base_dir: str, root: str | None = None,
                                   max_files: int | None = None, finish: bool = False) -> DataFrame:
    """Word totals per 15-second window sliding every 5 seconds of arrival time, on the stream."""
    return _word_windows(spark, base_dir, "stream_sliding_ingest_word_sum", "space",
                         15_000, 5_000, "total", root, max_files, finish)


def stream_sliding_word_count(spark: SparkSession, base_dir: str, root: str | None = None,
                              max_files: int | None = None, finish: bool = False) -> DataFrame:
    """Whitespace-token counts per 5-second window sliding every second, on the stream."""
    return _word_windows(spark, base_dir, "stream_sliding_word_count", "whitespace",
                         5_000, 1_000, "count", root, max_files, finish)


def stream_session_ingest_word_sum(spark: SparkSession, base_dir: str, root: str | None = None,
                                   max_files: int | None = None, finish: bool = False) -> DataFrame:
    """Word totals per burst (5 s gap in arrival time) with streaming session windows."""
    finish = finish or root is None
    root = root or job_dir(spark, "stream_session_ingest_word_sum")
    rows = _words_of(_gated_lines(spark, base_dir, root, max_files, finish), "space")
    sessions = rows.groupBy(F.session_window("ingest_ts", "5 seconds").alias("s"), "word").agg(
        F.count("pos").alias("total"))
    out = sessions.select("word", F.col("s")["start"].alias("session_start"),
                          F.col("s")["end"].alias("session_end"), "total")
    run_available(to_parquet(out, f"{root}/out", f"{root}/out_progress"))
    return spark.read.schema(out.schema).parquet(f"{root}/out").where(F.col("total") > 0)


def stream_count_window_word_sum(spark: SparkSession, base_dir: str, size: int = 10,
                                 root: str | None = None, max_files: int | None = None,
                                 finish: bool = False) -> DataFrame:
    """Totals over every ``size`` occurrences of a word, emitted when a group completes."""
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, "stream_count_window_word_sum")
    lines = port_lines(
        read_in_order(spark, base_dir, "socket_lines", root, max_files, "line_id", finish=finish), WORD_PORT)
    return stream_count_groups(token_rows(lines.select("line_id", "value"), "space"), root, "word", ["line_id", "pos"],
                               size)


def stream_json_word_event_count(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                                 delay_ms: int = 2_000, root: str | None = None,
                                 max_files: int | None = None, finish: bool = False) -> DataFrame:
    """Word counts per 5-second event-time window on the JSON line stream, 2 s of disorder.

    Unreadable lines are left out (see ``lines.parse_timed_words``), late lines
    are dropped by the gate, and each window is emitted once when it closes.
    """
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, "stream_json_word_event_count")
    raw = read_in_order(spark, base_dir, "timed_words", root, max_files, "line_id", finish=finish).select(
        "line_id", "value")
    parsed = parse_timed_words(raw).where(~F.col("rejected")).select("line_id", "event_ts", "word")
    gate = gates.ArrivalGate(f"{root}/gate", "line_id", "event_ts", gates.window_closed(size_ms, delay_ms), once=True)
    run_available(parsed.writeStream.foreachBatch(gate).option("checkpointLocation", f"{root}/gate_progress"))
    if finish:
        _finish(spark, gate, parsed.schema, DAY_MS)
    rows = gate.stream_accepted(spark, parsed.schema).withWatermark("event_ts", f"{delay_ms} milliseconds")
    counts = rows.groupBy(F.window("event_ts", f"{size_ms} milliseconds").alias("window"), "word").agg(
        F.count(F.when(~F.col("_marker"), 1)).alias("count"))
    out = counts.select(F.col("window")["start"].alias("window_start"),
                        F.col("window")["end"].alias("window_end"), "word", "count")
    run_available(to_parquet(out, f"{root}/out", f"{root}/out_progress"))
    return spark.read.schema(out.schema).parquet(f"{root}/out").where(F.col("count") > 0)


# --- reference SQL (DuckDB): the final content each stream reaches ----------------

def _gated_sql(delay_us: int, size_us: int) -> str:
    return f"""WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log),
m AS (SELECT *, epoch_us(ts) - epoch_us(ts) % {size_us} AS ws,
             max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM c),
a AS (SELECT * FROM m WHERE mb IS NULL OR ws + {size_us} > mb - {delay_us})"""


STREAM_MINUTE_PV_UV_SQL = f"""{_gated_sql(5_000_000, 60_000_000)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(url) AS pv, count(DISTINCT user_name) AS uv FROM a GROUP BY ALL"""

STREAM_CLICK_PV_UV_WINDOW_SQL = f"""{_gated_sql(0, 3_000_000)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, count(*) AS pv,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
FROM a GROUP BY ALL"""

STREAM_CLICK_WINDOW_JOIN_SQL = f"""{_gated_sql(0, 5_000_000)}
SELECT make_timestamp(x.ws) AS window_start, x.user_name, x.seq AS web_seq, y.seq AS app_seq,
       x.url AS web_url, y.url AS app_url
FROM a x JOIN a y ON x.ws = y.ws AND x.user_name = y.user_name
WHERE x.channel = 'web' AND y.channel = 'app'"""

STREAM_TOP_URLS_SQL = """WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log),
m AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM c),
p AS (SELECT url, mb, epoch_us(ts) - epoch_us(ts) % 5000000 - j * 5000000 AS ws
      FROM m, range(0, 12) t(j) WHERE url IS NOT NULL),
g AS (SELECT ws, url, count(*) AS pv FROM p WHERE mb IS NULL OR ws + 60000000 > mb GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY pv DESC, url) AS INTEGER) AS rank FROM g)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, rank, url, pv
FROM r WHERE rank <= 3"""

STREAM_LOGIN_FAIL_PATTERN_SQL = """WITH l AS (SELECT DISTINCT ON (seq) * FROM login_log),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM l),
a AS (SELECT * FROM m WHERE mb IS NULL OR ts_ms >= mb - 3000),
o AS (SELECT user_id, seq, ts_ms, coalesce(event_type = 'fail', false) AS f,
             lag(seq, 2) OVER w AS s1, lag(ts_ms, 2) OVER w AS t1, lag(ts_ms, 1) OVER w AS t2,
             coalesce(lag(event_type, 2) OVER w = 'fail', false) AS f1,
             coalesce(lag(event_type, 1) OVER w = 'fail', false) AS f2
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, s1 AS first_seq, t1 AS first_ts_ms, t2 AS second_ts_ms, ts_ms AS third_ts_ms, seq AS third_seq
FROM o WHERE f AND f1 AND f2"""
