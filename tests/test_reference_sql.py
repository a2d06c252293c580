"""Every job with reference SQL returns exactly what DuckDB returns for it,
on the smallest scale and on the table copy with nulls and repeated rows."""

import pytest

from eventflow.plans import (actions, cdc, clicks, corrections, history, lines, logins, orders, payments, visits,
                             words)
from eventflow.testing import diff, duckdb_rows, spark_rows

CASES = [
    (clicks.minute_pv_uv, clicks.MINUTE_PV_UV_SQL),
    (clicks.five_second_pv, clicks.FIVE_SECOND_PV_SQL),
    (clicks.click_pv_uv_window, clicks.CLICK_PV_UV_WINDOW_SQL),
    (clicks.hourly_url_pv_uv, clicks.HOURLY_URL_PV_UV_SQL),
    (clicks.daily_top_urls, clicks.DAILY_TOP_URLS_SQL),
    (clicks.top_urls_sliding, clicks.TOP_URLS_SLIDING_SQL),
    (clicks.click_window_join, clicks.CLICK_WINDOW_JOIN_SQL),
    (clicks.running_click_count, clicks.RUNNING_CLICK_COUNT_SQL),
    (clicks.running_map_count, clicks.RUNNING_MAP_COUNT_SQL),
    (clicks.running_reduce_click, clicks.RUNNING_REDUCE_CLICK_SQL),
    (clicks.previous_click, clicks.PREVIOUS_CLICK_SQL),
    (clicks.click_history, clicks.CLICK_HISTORY_SQL),
    (clicks.buffered_click_batches, clicks.BUFFERED_CLICK_BATCHES_SQL),
    (clicks.click_sessions, clicks.CLICK_SESSIONS_SQL),
    (clicks.checkout_funnel_daily, clicks.CHECKOUT_FUNNEL_DAILY_SQL),
    (clicks.periodic_user_pv, clicks.PERIODIC_USER_PV_SQL),
    (clicks.late_click_flags, clicks.LATE_CLICK_FLAGS_SQL),
    (clicks.late_click_rate_hourly, clicks.LATE_CLICK_RATE_HOURLY_SQL),
    (logins.login_fail_pattern, logins.LOGIN_FAIL_PATTERN_SQL),
    (logins.login_fail_state_machine, logins.LOGIN_FAIL_STATE_MACHINE_SQL),
    (logins.login_fail_rate_hourly, logins.LOGIN_FAIL_RATE_HOURLY_SQL),
    (orders.pay_latency_hourly, orders.PAY_LATENCY_HOURLY_SQL),
    (orders.order_pay_match, orders.ORDER_PAY_MATCH_SQL),
    (orders.order_pay_timeout, orders.ORDER_PAY_TIMEOUT_SQL),
    (orders.order_lifecycle_audit, orders.ORDER_LIFECYCLE_AUDIT_SQL),
    (orders.order_conversion_hourly, orders.ORDER_CONVERSION_HOURLY_SQL),
    (payments.payment_reconcile, payments.PAYMENT_RECONCILE_SQL),
    (payments.payment_wait_alerts, payments.PAYMENT_WAIT_ALERTS_SQL),
    (payments.reconcile_daily_summary, payments.RECONCILE_DAILY_SUMMARY_SQL),
    (actions.behavior_rule_match, actions.BEHAVIOR_RULE_MATCH_SQL),
    (actions.connect_union, actions.CONNECT_UNION_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.file_word_count, words.FILE_WORD_COUNT_SQL),
    (words.jar_word_count, words.JAR_WORD_COUNT_SQL),
    (words.tumbling_ingest_word_sum, words.TUMBLING_INGEST_WORD_SUM_SQL),
    (words.sliding_ingest_word_sum, words.SLIDING_INGEST_WORD_SUM_SQL),
    (words.sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    (words.session_ingest_word_sum, words.SESSION_INGEST_WORD_SUM_SQL),
    (words.count_window_word_sum, words.COUNT_WINDOW_WORD_SUM_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.checkpointed_word_sum, words.CHECKPOINTED_WORD_SUM_SQL),
    (lines.side_output_routes, lines.SIDE_OUTPUT_ROUTES_SQL),
    (lines.member_filter, lines.MEMBER_FILTER_SQL),
    (lines.account_line_insert, lines.ACCOUNT_LINE_INSERT_SQL),
    (lines.timed_word_parse, lines.TIMED_WORD_PARSE_SQL),
    (lines.json_word_event_count, lines.JSON_WORD_EVENT_COUNT_SQL),
    (cdc.changelog_decode, cdc.CHANGELOG_DECODE_SQL),
    (cdc.cdc_table_snapshot, cdc.CDC_TABLE_SNAPSHOT_SQL),
    (cdc.cdc_change_counts_minute, cdc.CDC_CHANGE_COUNTS_MINUTE_SQL),
    (cdc.cdc_after_image_copy, cdc.CDC_AFTER_IMAGE_COPY_SQL),
    (cdc.cdc_pv_uv_report, cdc.CDC_PV_UV_REPORT_SQL),
    (cdc.topic_publish, cdc.TOPIC_PUBLISH_SQL),
    (history.cdc_row_history, history.CDC_ROW_HISTORY_SQL),
    (history.cdc_continuity_check, history.CDC_CONTINUITY_CHECK_SQL),
    (visits.visitor_retention_daily, visits.VISITOR_RETENTION_DAILY_SQL),
    (visits.peak_visits_hourly, visits.PEAK_VISITS_HOURLY_SQL),
    (visits.related_pages, visits.RELATED_PAGES_SQL),
    (logins.orders_after_login_attack, logins.ORDERS_AFTER_LOGIN_ATTACK_SQL),
    (payments.order_settlement, payments.ORDER_SETTLEMENT_SQL),
    (corrections.minute_report_correction, corrections.MINUTE_REPORT_CORRECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    got = spark_rows(job(spark, base))
    want = duckdb_rows(sql, base)
    assert got == want, diff(got, want)


NARROW = [
    (clicks.previous_click, clicks.PREVIOUS_CLICK_SQL),
    (clicks.click_history, clicks.CLICK_HISTORY_SQL),
    (clicks.running_reduce_click, clicks.RUNNING_REDUCE_CLICK_SQL),
    (clicks.buffered_batches_table, clicks.BUFFERED_CLICK_BATCHES_SQL),
    (clicks.click_sessions, clicks.CLICK_SESSIONS_SQL),
    (clicks.checkout_funnel_daily, clicks.CHECKOUT_FUNNEL_DAILY_SQL),
    (clicks.periodic_user_pv, clicks.PERIODIC_USER_PV_SQL),
    (clicks.late_click_flags, clicks.LATE_CLICK_FLAGS_SQL),
    (logins.login_fail_pattern, logins.LOGIN_FAIL_PATTERN_SQL),
    (orders.order_pay_timeout, orders.ORDER_PAY_TIMEOUT_SQL),
    (payments.reconcile_table, payments.PAYMENT_RECONCILE_SQL),
    (actions.behavior_rule_match, actions.BEHAVIOR_RULE_MATCH_SQL),
    (words.count_window_word_sum, words.COUNT_WINDOW_WORD_SUM_SQL),
    (history.cdc_row_history, history.CDC_ROW_HISTORY_SQL),
    (logins.orders_after_login_attack, logins.ORDERS_AFTER_LOGIN_ATTACK_SQL),
]


@pytest.mark.parametrize("job,sql", NARROW, ids=[j.__name__ for j, _ in NARROW])
def test_narrow_buckets_give_the_same_answer(spark, tiny, job, sql):
    """With tiny scan buckets nearly every row sits at a bucket edge."""
    spark.conf.set("eventflow.scan.seqBucketWidth", "37")
    spark.conf.set("eventflow.scan.timeBucketMs", "20000")
    try:
        got = spark_rows(job(spark, tiny))
    finally:
        spark.conf.unset("eventflow.scan.seqBucketWidth")
        spark.conf.unset("eventflow.scan.timeBucketMs")
    want = duckdb_rows(sql, tiny)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("listed", [1, 3, 12])
def test_pages_of_long_visits_are_related_without_listing_pairs(spark, odd, listed):
    got = spark_rows(visits.related_pages(spark, odd, listed=listed))
    want = duckdb_rows(visits.RELATED_PAGES_SQL, odd)
    assert got == want, diff(got, want)
