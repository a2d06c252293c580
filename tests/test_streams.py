"""Streaming jobs reach the same final content however the input is cut into
micro-batches and when the job is stopped and resumed in between."""

import datetime
import os
import time

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin
from pyspark.sql.streaming import StreamingQuery

from eventflow.plans import clicks, streams, words
from eventflow.streaming import gate as gates
from eventflow.testing import diff, duckdb_rows, spark_rows


def _split_clicks(src_dir, dst_dir, parts):
    """Write the clicks as ``parts`` files in arrival order, one after another."""
    os.makedirs(os.path.join(dst_dir, "click_log.parquet"))
    table = duckdb.sql(f"SELECT * FROM '{src_dir}/click_log.parquet' ORDER BY seq").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        paths.append((os.path.join(dst_dir, "click_log.parquet", f"part-{i:04d}.parquet"),
                      table.slice(i * step, step)))
    return paths


def _write(path_and_table):
    path, table = path_and_table
    pq.write_table(table, path)
    time.sleep(0.05)


def test_minute_report_survives_restart_and_batch_cuts(spark, tiny, tmp_path):
    base = str(tmp_path / "in")
    files = _split_clicks(tiny, base, 4)
    root = str(tmp_path / "job")
    for f in files[:2]:
        _write(f)
    streams.stream_minute_pv_uv(spark, base, root=root, finish=False, max_files=1)
    for f in files[2:]:
        _write(f)
    got = spark_rows(streams.stream_minute_pv_uv(spark, base, root=root, finish=True, max_files=1))
    want = duckdb_rows(streams.STREAM_MINUTE_PV_UV_SQL, tiny)
    assert got == want, diff(got, want)


def test_three_second_report_in_many_batches(spark, odd, tmp_path):
    base = str(tmp_path / "in")
    for f in _split_clicks(odd, base, 5):
        _write(f)
    got = spark_rows(streams.stream_click_pv_uv_window(spark, base, root=str(tmp_path / "job"),
                                                       max_files=1))
    want = duckdb_rows(streams.STREAM_CLICK_PV_UV_WINDOW_SQL, odd)
    assert got == want, diff(got, want)


def test_window_join_and_top_urls(spark, tiny):
    for job, sql in [(streams.stream_click_window_join, streams.STREAM_CLICK_WINDOW_JOIN_SQL),
                     (streams.stream_top_urls, streams.STREAM_TOP_URLS_SQL)]:
        got = spark_rows(job(spark, tiny))
        want = duckdb_rows(sql, tiny)
        assert got == want, diff(got, want)


def test_window_join_of_odd_clicks(spark, odd):
    got = spark_rows(streams.stream_click_window_join(spark, odd))
    want = duckdb_rows(streams.STREAM_CLICK_WINDOW_JOIN_SQL, odd)
    assert got == want, diff(got, want)


def test_window_join_reads_each_click_for_one_side_only(spark, tiny, monkeypatch):
    read, wait = [], StreamingQuery.awaitTermination

    def awaited(self, *args):
        wait(self, *args)
        read.append(sum(p.numInputRows for p in self.recentProgress))
    monkeypatch.setattr(StreamingQuery, "awaitTermination", awaited)
    streams.stream_click_window_join(spark, tiny)
    assert 0 < read[-1] <= clicks.clicks(spark, tiny).count()


def test_gate_state_is_taken_from_the_batch(spark, tmp_path, monkeypatch):
    """Rows made up for the test: a repeat, a missing time, old rows, and a stop before the state was saved."""
    def rows(*values):
        return spark.createDataFrame([(i, m and datetime.datetime(2024, 1, 1, 0, m)) for i, m in values],
                                     "seq BIGINT, ts TIMESTAMP")
    gate = gates.ArrivalGate(str(tmp_path), "seq", "ts", gates.behind(60_000))
    paths, read, rename = [], DataFrameReader.parquet, gates._rename
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, path: paths.append(path) or read(self, path))
    gate(rows((1, 9), (2, None), (2, None), (3, 5)), 0)
    more = rows((3, 5), (4, 7), (5, None))
    with monkeypatch.context() as stop:
        stop.setattr(gates, "_rename", lambda s, a, b: None if b.endswith("state/batch=1") else rename(s, a, b))
        gate(more, 1)
    assert gate._state_row(spark, 2)["last_order"] == 3
    gate(more, 1)
    gate(rows(), 2)
    assert all("/state/" in path for path in paths)
    assert tuple(gate._state_row(spark, 3)) == (datetime.datetime(2024, 1, 1, 0, 9), 5)
    assert sorted(r.seq for r in spark.read.parquet(gate.accepted).collect()) == [1, 2, 5]
    assert sorted(r.seq for r in spark.read.parquet(gate.rejected).collect()) == [3, 4]


def test_periodic_stream_equals_batch_when_nothing_is_late(spark, tiny):
    from eventflow.plans import clicks
    day = 86_400_000
    got = spark_rows(streams.stream_periodic_user_pv(spark, tiny, delay_ms=day))
    want = spark_rows(clicks.periodic_user_pv(spark, tiny))
    assert got == want, diff(got, want)


def test_periodic_stream_keeps_idle_ticks_together(spark, tiny, tmp_path):
    """An idle user's ticks repeat one count, which is stored once."""
    ticks = streams.stream_periodic_user_pv(spark, tiny, root=str(tmp_path)).count()
    assert spark.read.parquet(f"{tmp_path}/ticks").count() < ticks / 10


def test_order_timeout_stream_equals_batch_when_nothing_is_late(spark, tiny):
    from eventflow.plans import orders
    got = spark_rows(streams.stream_order_timeout(spark, tiny, delay_ms=86_400_000))
    want = spark_rows(orders.order_pay_timeout(spark, tiny))
    assert got == want, diff(got, want)


def test_word_sums_resume_without_double_counting(spark, tiny, tmp_path):
    from eventflow.plans import words
    base = str(tmp_path / "in")
    os.makedirs(os.path.join(base, "socket_lines.parquet"))
    table = duckdb.sql(f"SELECT * FROM '{tiny}/socket_lines.parquet' ORDER BY line_id").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    half = table.num_rows // 2
    root = str(tmp_path / "job")
    _write((os.path.join(base, "socket_lines.parquet", "a.parquet"), table.slice(0, half)))
    words.checkpointed_word_sum(spark, base, root=root)
    words.checkpointed_word_sum(spark, base, root=root)   # a rerun with nothing new changes nothing
    _write((os.path.join(base, "socket_lines.parquet", "b.parquet"), table.slice(half)))
    got = spark_rows(words.checkpointed_word_sum(spark, base, root=root))
    want = duckdb_rows(words.CHECKPOINTED_WORD_SUM_SQL, tiny)
    assert got == want, diff(got, want)


def test_changelog_stream_applies_retractions(spark, tmp_path):
    import datetime as dt
    import json

    from eventflow.sources.tables import SCHEMAS

    def env(op, before, after):
        row = (lambda r: None if r is None else dict(zip(["id", "user_account", "login_time", "click_url"], r)))
        return json.dumps({"before": row(before), "after": row(after),
                           "source": {"db": "webapp", "table": "log_info"}, "op": op, "ts_ms": 1})
    t = "2023-06-16T10:00:{:02d}Z".format
    # made-up change feed of a small login table
    feed = [("c", None, (1, "u1", t(5), "/a")), ("c", None, (2, "u1", t(10), "/b")),
            ("c", None, (3, "u2", t(20), None)), ("c", None, (4, "u3", t(30), "/a")),
            ("d", (4, "u3", t(30), "/a"), None),
            ("u", (2, "u1", t(10), "/b"), (2, "u1", "2023-06-16T10:01:00Z", "/b"))]
    now = dt.datetime(2023, 6, 16, 11)
    rows = [(i + 1, "cdc.webapp.log_info", i % 4, i // 4, now, env(*c)) for i, c in enumerate(feed)]
    base = str(tmp_path)
    spark.createDataFrame(rows, SCHEMAS["row_changes"]).write.parquet(f"{base}/row_changes.parquet")
    got = sorted((r.window_start, r.pv, r.uv) for r in streams.stream_changelog_pv_uv(spark, base).collect())
    ten = dt.datetime(2023, 6, 16, 10, 0)
    assert got == [(ten, 1, 2), (ten + dt.timedelta(minutes=1), 1, 1)]


def test_change_report_pipeline_resumes(spark, odd, tmp_path):
    from eventflow.plans import cdc
    base = str(tmp_path / "in")
    os.makedirs(os.path.join(base, "row_changes.parquet"))
    table = duckdb.sql(f"SELECT * FROM '{odd}/row_changes.parquet' ORDER BY seq").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    third = table.num_rows // 3
    root = str(tmp_path / "job")
    for i in range(3):
        part = table.slice(i * third, third if i < 2 else table.num_rows)
        _write((os.path.join(base, "row_changes.parquet", f"p{i}.parquet"), part))
        got = spark_rows(cdc.cdc_pv_uv_report(spark, base, root=root, max_files=1))
    want = duckdb_rows(cdc.CDC_PV_UV_REPORT_SQL, odd)
    assert got == want, diff(got, want)


def _newest_alerts(spark, root):
    return spark.read.parquet(f"{root}/alerts/{max(os.listdir(f'{root}/alerts'))}")


def test_reconcile_stream_alerts_then_settles(spark, tmp_path):
    from eventflow.plans import payments
    from eventflow.sources.tables import SCHEMAS
    base = str(tmp_path / "in")
    spark.createDataFrame([(1, "t-31", "app", 500), (2, "t-32", "web", 4_000), (3, "t-33", "app", 6_000)],
                          SCHEMAS["app_payments"]).write.parquet(f"{base}/app_payments.parquet")
    spark.createDataFrame([(1, "t-31", "gateway_a", "success", 2_600),
                           (2, "t-32", "gateway_b", "success", 4_300)],
                          SCHEMAS["provider_payments"]).write.parquet(f"{base}/provider_payments.parquet")
    root = str(tmp_path / "job")
    final = payments.payment_reconcile(spark, base, root=root)
    got = sorted((r.order_id, r.status, r.late) for r in final.collect())
    assert got == [("t-31", "matched", True), ("t-32", "matched", False), ("t-33", "left_only", False)]
    # t-31 was confirmed, but only after 2.1 s
    alerts = _newest_alerts(spark, root).collect()
    assert sorted((r.order_id, r.side, r.alert_ts_ms) for r in alerts) == [("t-31", "app", 1_000), ("t-33", "app", 6_500)]


def test_keyed_streams_equal_tables_across_batches(spark, odd, tmp_path):
    from eventflow.plans import clicks, logins
    base = str(tmp_path / "in")
    for f in _split_clicks(odd, base, 4):
        _write(f)
    os.makedirs(os.path.join(base, "login_log.parquet"))
    table = duckdb.sql(f"SELECT * FROM '{odd}/login_log.parquet' ORDER BY seq").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    half = table.num_rows // 2
    _write((os.path.join(base, "login_log.parquet", "a.parquet"), table.slice(0, half)))
    _write((os.path.join(base, "login_log.parquet", "b.parquet"), table.slice(half)))
    cases = [(streams.stream_running_click_count, clicks.RUNNING_CLICK_COUNT_SQL),
             (streams.stream_previous_click, clicks.PREVIOUS_CLICK_SQL),
             (streams.stream_click_history, clicks.CLICK_HISTORY_SQL),
             (streams.stream_running_reduce_click, clicks.RUNNING_REDUCE_CLICK_SQL),
             (streams.stream_login_fail_state_machine, logins.LOGIN_FAIL_STATE_MACHINE_SQL)]
    for job, sql in cases:
        got = spark_rows(job(spark, base, root=str(tmp_path / job.__name__), max_files=1))
        want = duckdb_rows(sql, odd)
        assert got == want, (job.__name__, diff(got, want))


def test_word_window_streams_across_batches(spark, tiny, tmp_path):
    from eventflow.plans import lines, words
    base = str(tmp_path / "in")
    for name in ("socket_lines", "timed_words"):
        os.makedirs(os.path.join(base, f"{name}.parquet"))
        table = duckdb.sql(f"SELECT * FROM '{tiny}/{name}.parquet' ORDER BY line_id").arrow()
        if hasattr(table, "read_all"):
            table = table.read_all()
        third = table.num_rows // 3 + 1
        for i in range(3):
            _write((os.path.join(base, f"{name}.parquet", f"p{i}.parquet"), table.slice(i * third, third)))
    cases = [(streams.stream_tumbling_ingest_word_sum, words.TUMBLING_INGEST_WORD_SUM_SQL),
             (streams.stream_session_ingest_word_sum, words.SESSION_INGEST_WORD_SUM_SQL),
             (streams.stream_count_window_word_sum, words.COUNT_WINDOW_WORD_SUM_SQL),
             (streams.stream_json_word_event_count, lines.JSON_WORD_EVENT_COUNT_SQL)]
    for job, sql in cases:
        got = spark_rows(job(spark, base, root=str(tmp_path / job.__name__), max_files=1, finish=True))
        want = duckdb_rows(sql, tiny)
        assert got == want, (job.__name__, diff(got, want))


def test_reconcile_stream_in_batches_with_restart(spark, odd, tmp_path):
    """Files of mixed times, one per batch, with a stop in between and default settings."""
    from eventflow.plans import payments
    base, root = str(tmp_path / "in"), str(tmp_path / "job")
    tables = ("app_payments", "provider_payments")
    for name in tables:
        os.makedirs(os.path.join(base, f"{name}.parquet"))
    for part in range(3):
        for name in tables:
            duckdb.sql(f"COPY (SELECT * FROM '{odd}/{name}.parquet' WHERE hash(seq) % 3 = {part}) "
                       f"TO '{base}/{name}.parquet/p{part}.parquet'")
        if part:
            final = payments.payment_reconcile(spark, base, root=root, max_files=1)
    for got, sql in [(final, payments.PAYMENT_RECONCILE_SQL),
                     (_newest_alerts(spark, root), payments.PAYMENT_WAIT_ALERTS_SQL)]:
        got, want = spark_rows(got), duckdb_rows(sql, odd)
        assert got == want, diff(got, want)


def test_redeliveries_in_later_batches_count_once(spark, tiny, tmp_path):
    base = str(tmp_path / "in")
    os.makedirs(os.path.join(base, "click_log.parquet"))
    table = duckdb.sql(f"SELECT * FROM '{tiny}/click_log.parquet' ORDER BY seq").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    half = table.num_rows // 2
    first, second = table.slice(0, half), table.slice(half)
    again = first.slice(0, 200)          # copies delivered again with the next file
    import pyarrow as pa
    _write((os.path.join(base, "click_log.parquet", "a.parquet"), first))
    _write((os.path.join(base, "click_log.parquet", "b.parquet"), pa.concat_tables([again, second])))
    got = spark_rows(streams.stream_minute_pv_uv(spark, base, root=str(tmp_path / "job"), max_files=1))
    want = duckdb_rows(streams.STREAM_MINUTE_PV_UV_SQL, tiny)
    assert got == want, diff(got, want)


def _mixed_files(src_dir, dst_dir, table, parts):
    """Write a table as files that each hold rows from its whole range, some delivered again later."""
    os.makedirs(os.path.join(dst_dir, f"{table}.parquet"))
    for k in range(parts):
        again = f"OR seq % 50 = {k}" if k else ""
        duckdb.sql(f"COPY (SELECT * FROM '{src_dir}/{table}.parquet' WHERE hash(seq) % {parts} = {k} {again}) "
                   f"TO '{dst_dir}/{table}.parquet/part-{k}.parquet'")


def test_files_of_mixed_order_lose_nothing(spark, tiny, tmp_path):
    base = str(tmp_path / "in")
    _mixed_files(tiny, base, "click_log", 4)
    for job, sql in [(streams.stream_running_click_count, clicks.RUNNING_CLICK_COUNT_SQL),
                     (streams.stream_minute_pv_uv, streams.STREAM_MINUTE_PV_UV_SQL),
                     (clicks.buffered_click_batches, clicks.BUFFERED_CLICK_BATCHES_SQL)]:
        got = spark_rows(job(spark, f"file:{base}", max_files=1))
        want = duckdb_rows(sql, tiny)
        assert got == want, diff(got, want)


def _written_plans(monkeypatch):
    """Optimized plans of the folders written from now on, by folder name."""
    plans, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plans[os.path.basename(path)] = self._df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return plans


def test_withheld_clicks_are_found_without_numbering_whole_rows_again(spark, tiny, monkeypatch):
    plans = _written_plans(monkeypatch)
    assert clicks.buffered_click_batches(spark, tiny).count() > 0
    assert "Window" in plans["released"] and "Window" not in plans["pending"]


def test_groups_of_odd_clicks_are_released_across_batches(spark, tmp_path):
    """Clicks made up for the test: repeats, missing users and URLs, no channel, a rare channel."""
    schema = "seq BIGINT, user_name STRING, url STRING, ts TIMESTAMP, ingest_ts TIMESTAMP, channel STRING"
    at = datetime.datetime(2024, 1, 1)
    channel = {0: None, 1: "app", 2: "web", 3: "web", 4: "web"}
    rows = [(i, None if i % 3 else "ann", None if i % 4 else "/a", at, at, "tv" if i == 7 else channel[i % 5])
            for i in range(1, 61)]
    base, root = str(tmp_path / "in"), str(tmp_path / "job")
    for part in (rows[:20] + rows[5:9], rows[15:22], rows[20:60]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/click_log.parquet")
        got = clicks.buffered_click_batches(spark, base, size=4, root=root).collect()
    want = []
    for name in ("app", "web", "tv"):
        own = [r for r in rows if r[5] == name]
        want += [(name, i // 4, *r[:4]) for i, r in enumerate(own[:len(own) // 4 * 4])]
    assert sorted(map(tuple, got), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])


def test_rows_after_missing_positions_come_when_the_input_is_complete(spark, tiny, tmp_path):
    """Old rows have expired and one was deleted; a kept job waits for it until told it is complete."""
    base, root = str(tmp_path / "gaps"), str(tmp_path / "job")
    rows = spark.read.parquet(f"{tiny}/click_log.parquet").where("seq > 5 and seq != 50")
    rows.write.parquet(f"{base}/click_log.parquet")
    want = sorted(clicks.running_click_count(spark, base).select("seq", "user_name", "running_count").collect())
    assert sorted(streams.stream_running_click_count(spark, base).collect()) == want
    assert streams.stream_running_click_count(spark, base, root=root).count() == 0
    for _ in range(2):
        assert sorted(streams.stream_running_click_count(spark, base, root=root, finish=True).collect()) == want


def test_word_windows_go_on_after_a_stop(spark, tiny, tmp_path):
    """Each stream runs over half of its table, stops, and loses nothing of the other half."""
    from eventflow.plans import lines, words
    base = str(tmp_path / "in")
    cases = [(streams.stream_tumbling_ingest_word_sum, words.TUMBLING_INGEST_WORD_SUM_SQL),
             (streams.stream_session_ingest_word_sum, words.SESSION_INGEST_WORD_SUM_SQL),
             (streams.stream_json_word_event_count, lines.JSON_WORD_EVENT_COUNT_SQL)]
    for half in range(2):
        for table in ("socket_lines", "timed_words"):
            rows = spark.read.parquet(f"{tiny}/{table}.parquet")
            middle = rows.approxQuantile("line_id", [0.5], 0)[0]
            rows.where(f"(line_id > {middle}) = {bool(half)}").write.mode("append").parquet(f"{base}/{table}.parquet")
        for job, sql in cases:
            got = spark_rows(job(spark, base, root=str(tmp_path / job.__name__), finish=half == 1))
            if half:
                want = duckdb_rows(sql, tiny)
                assert got == want, (job.__name__, diff(got, want))


def _lines_far_on(spark, tiny, base):
    """The lines of a socket that has already sent billions of them."""
    lines = spark.read.parquet(f"{tiny}/socket_lines.parquet")
    lines.withColumn("line_id", lines.line_id + 10**15).write.parquet(f"{base}/socket_lines.parquet")


@pytest.mark.parametrize("job, sql", [
    (streams.stream_session_ingest_word_sum, words.SESSION_INGEST_WORD_SUM_SQL),
    (streams.stream_sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    (streams.stream_sliding_ingest_word_sum, words.SLIDING_INGEST_WORD_SUM_SQL),
    (streams.stream_tumbling_ingest_word_sum, words.TUMBLING_INGEST_WORD_SUM_SQL),
    (streams.stream_count_window_word_sum, words.COUNT_WINDOW_WORD_SUM_SQL),
])
def test_word_streams_take_very_high_line_numbers(spark, tiny, tmp_path, job, sql):
    base = str(tmp_path / "in")
    _lines_far_on(spark, tiny, base)
    got = spark_rows(job(spark, base))
    want = duckdb_rows(sql.replace("socket_lines", f"read_parquet('{base}/socket_lines.parquet/*.parquet')"), base, ())
    assert got == want, diff(got, want)


@pytest.mark.parametrize("job, sql", [
    (streams.stream_sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    (streams.stream_sliding_ingest_word_sum, words.SLIDING_INGEST_WORD_SUM_SQL),
    (streams.stream_tumbling_ingest_word_sum, words.TUMBLING_INGEST_WORD_SUM_SQL),
])
def test_word_windows_need_no_state_store(spark, tiny, job, sql):
    """A state store would hold every window of a first run over a large table at once."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "no.such.StateStore")
    try:
        got = spark_rows(job(spark, tiny))
    finally:
        spark.conf.set(provider, before)
    want = duckdb_rows(sql, tiny)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("job", [
    streams.stream_running_reduce_click,
    words.running_word_count,
    streams.stream_click_history,
    streams.stream_previous_click,
])
def test_no_key_is_loaded_into_python_as_a_whole(spark, tiny, monkeypatch, job):
    def refuse(*args, **kwargs):
        raise AssertionError("all new rows of a key meet in one Python process")
    monkeypatch.setattr(PandasGroupedOpsMixin, "applyInPandasWithState", refuse)
    assert job(spark, tiny).count() > 0


def test_a_missing_position_is_given_up_after_the_wait(spark, tiny, tmp_path):
    from eventflow.streaming.sequence import InOrder
    rows = spark.createDataFrame([(k,) for k in (1, 2, 4, 5)], "seq long")
    stage, patient = (InOrder(str(tmp_path / name), "seq", wait_s=s) for name, s in (("short", 0), ("long", 1000)))
    for batch, more in enumerate([rows, rows.where("seq = 5"), rows.where("seq = 5")]):
        stage(more, batch)
        patient(more, batch)
    assert sorted(r.seq for r in spark.read.parquet(f"{stage.root}/rows").collect()) == [1, 2, 4, 5]
    assert sorted(r.seq for r in spark.read.parquet(f"{patient.root}/rows").collect()) == [1, 2]


def test_a_missing_click_holds_back_only_its_user(spark, tmp_path):
    """Made-up clicks: u1's second click comes with the next file, u2's within the wait."""
    base, root = str(tmp_path / "in"), str(tmp_path / "job")

    def arrive(*clicks):
        spark.createDataFrame([(seq, user, second) for seq, user, second in clicks], "seq long, user_name string, s int") \
             .selectExpr("seq", "user_name", "cast(null as string) url", "timestamp_seconds(1000 + s) ts",
                         "timestamp_seconds(1000 + s) ingest_ts", "'web' channel") \
             .coalesce(1).write.mode("append").parquet(f"{base}/click_log.parquet")

    def counted(**more):
        rows = streams.stream_live_click_count(spark, base, root=root, **more).collect()
        return sorted((r.user_name, r.seq, r.running_count) for r in rows)

    arrive((1, "u1", 0), (3, "u1", 2), (4, "u2", 3), (9, "u2", 25), (5, None, 30), (1, "u1", 0))
    assert counted() == [("u1", 1, 1), ("u1", 3, 2), ("u2", 4, 1)]
    arrive((2, "u1", 1), (8, "u2", 24), (3, "u1", 2), (10, "u3", 50))
    late = [("u1", 1, 1), ("u1", 2, 3), ("u1", 3, 2), ("u2", 4, 1), ("u2", 8, 2), ("u2", 9, 3)]
    assert counted() == late
    assert counted(finish=True) == [*late, ("u3", 10, 1)]


def test_late_pays_withdraw_order_timeouts(spark, odd, tmp_path):
    """Files of mixed times, one at a time: in the end the alerts are those of the whole table."""
    from eventflow.plans import orders
    base, root = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(os.path.join(base, "order_log.parquet"))
    for part in range(2):
        duckdb.sql(f"COPY (SELECT * FROM '{odd}/order_log.parquet' WHERE hash(seq) % 2 = {part}) "
                   f"TO '{base}/order_log.parquet/p{part}.parquet'")
        got = spark_rows(streams.stream_order_timeout(spark, base, root=root, finish=part == 1, keep_ms=10**9))
    want = duckdb_rows(orders.ORDER_PAY_TIMEOUT_SQL, odd)
    assert got == want, diff(got, want)


def test_answered_equals_a_direct_search():
    import random

    import pandas as pd

    from eventflow.streaming.deadlines import answered
    rng = random.Random(8)
    for _ in range(300):
        seqs = rng.sample(range(100), 12)
        starts, ends = ([(s, rng.randint(0, 20)) for s in part] for part in (seqs[:6], seqs[6:rng.randint(6, 12)]))
        last = pd.DataFrame(ends, columns=["seq", "ts_ms"]).groupby("ts_ms", as_index=False)["seq"].max()
        want = [any((t, s) > (begun, place) and t < begun + 5 for s, t in ends) for place, begun in starts]
        assert answered(pd.DataFrame(starts, columns=["seq", "ts_ms"]), last, 5).tolist() == want


class _State:
    """State and timers of one key, for a stateful step that is called directly."""

    def __init__(self):
        self.content, self.timers = None, []

    def get(self):
        return self.content

    def update(self, content):
        self.content = content

    def clear(self):
        self.content = None

    def registerTimer(self, at):
        self.timers.append(at)

    def getValueState(self, *_):
        return self


def test_deadlines_that_wait_cost_no_data_frames(monkeypatch):
    import numpy as np
    import pandas as pd

    from eventflow.streaming.deadlines import _Deadlines
    state, step = _State(), _Deadlines(["key", "seq", "ts_ms", "item", "starts"], 100, 1000)
    step.init(state)
    rows = {"seq": [3, 1, 2, 1], "ts_ms": [30, 10, 20, 10], "item": ["c", "a", None, "a"],
            "starts": [True, True, False, True]}
    new = [{name: np.array(values, object if name == "item" else None) for name, values in rows.items()}]
    with monkeypatch.context() as patched:
        patched.setattr(pd.DataFrame, "__init__", lambda *_, **__: pytest.fail("a data frame for a few rows"))
        assert list(step._advance("u", new, 0)) == []
        assert list(step._advance("u", [], 120)) == []
    assert state.timers == [131, 131]
    out = next(step._advance("u", [], 131))
    assert out.to_dict("records") == [{"seq": 3, "ts_ms": 30, "item": "c", "key": "u", "stands": True}]


def test_a_busy_key_is_replayed_in_parts():
    import numpy as np
    import pandas as pd

    from eventflow.streaming.timed import PART, _Replay
    state, sizes = _State(), []

    def step(key, rows, count):
        sizes.append(len(rows))
        count = (count or 0) + len(rows)
        return rows[["seq"]].assign(user=key, count=count), count

    class Now:
        def getCurrentWatermarkInMs(self):
            return self.at

    now, n = Now(), 2 * PART + 5
    replay = _Replay(["user", "seq", "_at"], "user", "seq", 1000, step)
    replay.init(state)
    seq = np.random.default_rng(3).permutation(n)
    frames = [pd.DataFrame({"user": "u", "seq": part, "_at": part + 1}) for part in np.array_split(seq, 30)]
    now.at = 0
    assert list(replay.handleInputRows(("u",), iter([*frames, frames[4]]), now)) == []
    assert len(state.content[0]) < 20 * n, "the key is not kept with every row"
    now.at = n
    out = pd.concat(replay.handleExpiredTimer(("u",), now, None))
    assert out["seq"].tolist() == list(range(n))
    assert sizes == [PART, PART, 5] and out["count"].iloc[-1] == n
    assert list(replay.handleInputRows(("u",), iter([frames[0]]), now)) == [], "all redelivered or too old"
