"""Jobs on small hand-built tables with known answers, including edge cases.

Each test writes its rows as ``<table>.parquet`` files in a fresh folder and
runs the job on that folder, exactly as on real inputs.  Users, orders, IPs
and change rows below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from eventflow.plans import actions, cdc, clicks, logins, orders, payments, words
from eventflow.sources.tables import SCHEMAS

def ts(ms):
    """Naive UTC time, as the session (set to UTC) returns timestamps."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.fixture
def tables(spark, tmp_path):
    def write(**named):
        for name, rows in named.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_word_count(spark, tables):
    base = tables(text_lines=[(1, "f.txt", "Plum pear"), (2, "f.txt", "plum, fig: plum!")])
    got = rows_of(words.file_word_count(spark, base), "word", "count")
    assert got == [("fig", 1), ("pear", 1), ("plum", 3)]


def test_tokenizer_edges(spark, tables):
    base = tables(text_lines=[(1, "f", " a  b  "), (2, "f", ""), (3, "f", "   "),
                              (4, "f", " A  b "), (5, "f", "Café 你好 x_1"), (6, "f", "a\tb \t")])
    t = words.tokenize_lines(spark, base).collect()
    by = {}
    for r in sorted(t, key=lambda r: (r.line_id, r.variant, r.pos)):
        by.setdefault((r.line_id, r.variant), []).append(r.token)
    assert by[(1, "space")] == ["", "a", "", "b"]
    assert by[(2, "space")] == [""] and by[(2, "word_raw")] == [""] and (2, "word") not in by
    assert (3, "space") not in by and (3, "word_raw") not in by
    assert (3, "whitespace") not in by
    assert by[(4, "word_raw")] == ["", "a", "b"] and by[(4, "word")] == ["a", "b"]
    assert by[(5, "word")] == ["caf", "x_1"]
    assert by[(6, "whitespace")] == ["a", "b"] and by[(6, "space")] == ["a\tb", "\t"]


# mara's success arrives late but happened early; odin's happened before the last failure.
LOGINS = [(1, "mara", "10.3.0.7", "fail", 50_000), (2, "mara", None, "fail", 58_000),
          (3, "odin", "10.3.0.9", "fail", 61_000), (4, "mara", "10.3.0.7", "success", 52_000),
          (5, "mara", "10.3.0.7", "fail", 59_000), (6, "odin", "10.3.0.9", "fail", 64_000),
          (7, "mara", "10.3.0.8", "fail", 60_000), (8, "odin", None, "fail", 70_000),
          (9, "odin", "10.3.0.9", "success", 66_000)]


def test_login_detectors_disagree(spark, tables):
    base = tables(login_log=LOGINS + [LOGINS[0]])  # one redelivered row
    pattern = rows_of(logins.login_fail_pattern(spark, base), "user_id", "first_ts_ms",
                      "second_ts_ms", "third_ts_ms")
    assert pattern == [("mara", 58_000, 59_000, 60_000)]
    machine = rows_of(logins.login_fail_state_machine(spark, base), "user_id", "ts_ms")
    assert machine == [("odin", 70_000)]


def test_four_failures_give_two_alerts(spark, tables):
    base = tables(login_log=[(i, "u", None, "fail", 1000 * i) for i in range(1, 5)]
                  + [(5, "u", None, "FAIL", 6000), (6, "u", None, "fail", 7000), (7, "u", None, None, 8000)])
    assert len(logins.login_fail_state_machine(spark, base).collect()) == 2
    assert len(logins.login_fail_pattern(spark, base).collect()) == 2


def test_order_timeouts(spark, tables):
    rows = [(1, "kai", "b-17", "create", 40_000), (2, "kai", "b-17", "pay", 700_000),
            (3, "lou", "b-18", "create", 90_000), (4, "lou", "b-18", "cancel", 95_000),
            # a pay exactly at the limit times out
            (5, "mio", "b-19", "create", 5_000), (6, "mio", "b-19", "pay", 905_000),
            # one pay closes two open creates
            (7, "nia", "b-20", "create", 1_000), (8, "nia", "b-21", "create", 2_000),
            (9, "nia", "b-21", "pay", 3_000)]
    base = tables(order_log=rows)
    paid = rows_of(orders.order_pay_match(spark, base), "create_order_id", "pay_order_id")
    assert paid == [("b-17", "b-17"), ("b-20", "b-21"), ("b-21", "b-21")]
    late = rows_of(orders.order_pay_timeout(spark, base), "order_id", "timeout_ts_ms")
    assert late == [("b-18", 990_000), ("b-19", 905_000)]
    funnel = orders.order_conversion_hourly(spark, base).collect()
    assert sum(r.creates for r in funnel) == 5 and sum(r.paid for r in funnel) == 3


def test_payment_reconcile(spark, tables):
    base = tables(
        app_payments=[(1, "t-81", "web", 7_000), (2, "t-82", "mini", 9_400), (3, "t-83", "app", 12_000),
                      (4, "t-85", "app", 100), (5, "t-85", "app", 200)],
        provider_payments=[(1, "t-81", "gateway_a", "success", 7_300),
                           (2, "t-82", "gateway_b", "success", 8_200),
                           (3, "t-84", "gateway_b", None, 50),
                           (4, "t-85", "gateway_a", "fail", 300)])
    got = rows_of(payments.payment_reconcile(spark, base), "order_id", "status", "left_seq",
                  "right_seq", "late")
    assert got == [("t-81", "matched", 1, 1, False), ("t-82", "matched", 2, 2, True),
                   ("t-83", "left_only", 3, None, False), ("t-84", "right_only", None, 3, False),
                   ("t-85", "matched", 5, 4, False), ("t-85", "superseded", 4, None, False)]


@pytest.mark.parametrize("first,second,expected", [
    (0, 0, ["jon"]),
    (0, 2500, ["ines", "jon"]),
    (9000, 9000, []),
])
def test_rule_in_force(spark, tables, first, second, expected):
    acts = [(1, "ines", "browse", ts(500)), (2, "ines", "cart", ts(1500)),
            (3, "jon", "browse", ts(4000)), (4, "jon", "logout", ts(5200))]
    rules = [(1, "browse", "cart", ts(first)), (2, "browse", "logout", ts(second))]
    base = tables(user_actions=acts, action_rules=rules)
    got = sorted(r.user_id for r in actions.behavior_rule_match(spark, base).collect())
    assert got == expected


CLICKS = [(1, "u1", "/a", ts(1000), ts(1000), "web"), (2, "u1", "/b", ts(2000), ts(2000), "app"),
          (3, "u2", "/a", ts(2999), ts(2999), "web"), (4, "u2", "/a", ts(3000), ts(3000), "app"),
          (5, "u1", "/c", ts(21000), ts(21000), "web")]


def test_click_windows_and_periodic(spark, tables):
    base = tables(click_log=CLICKS + [CLICKS[1]])
    w = rows_of(clicks.click_pv_uv_window(spark, base), "window_start", "pv", "uv")
    assert w == [(ts(0), 3, 2), (ts(3000), 1, 1), (ts(21000), 1, 1)]
    p = rows_of(clicks.periodic_user_pv(spark, base), "user_name", "tick_ts", "pv")
    assert p == [("u1", ts(11000), 2), ("u1", ts(21000), 3), ("u2", ts(12999), 2)]
    reduce_ = rows_of(clicks.running_reduce_click(spark, base), "user_name", "url", "ts")
    assert [r for r in reduce_ if r[0] == "u1"] == [("u1", "/a", ts(1000)), ("u1", "/a", ts(2000)),
                                                    ("u1", "/a", ts(21000))]
    pairs = rows_of(clicks.click_window_join(spark, base), "user_name", "web_seq", "app_seq")
    assert pairs == [("u1", 1, 2), ("u2", 3, 4)]


def _envelope(op, before, after):
    def row(r):
        return None if r is None else dict(zip(["id", "user_account", "login_time", "click_url"], r))
    return json.dumps({"before": row(before), "after": row(after),
                       "source": {"db": "webapp", "table": "log_info"}, "op": op, "ts_ms": 1})


def test_change_feed_report(spark, tables):
    t = "2023-06-16T10:00:{:02d}Z".format
    feed = [("c", None, (1, "u1", t(5), "/a")), ("c", None, (2, "u1", t(10), "/b")),
            ("c", None, (3, "u2", t(20), None)), ("c", None, (4, "u3", t(30), "/a")),
            ("d", (4, "u3", t(30), "/a"), None),
            ("u", (2, "u1", t(10), "/b"), (2, "u1", "2023-06-16T10:01:00Z", "/b"))]
    rows = [(i + 1, "cdc.webapp.log_info", i % 4, i // 4, ts(1000 + i), _envelope(*c))
            for i, c in enumerate(feed)]
    rows.append((7, "cdc.webapp.log_info", 3, 1, ts(9000), '{"before": null, "after": {"id": 9'))  # truncated
    base = tables(row_changes=rows)
    report = rows_of(cdc.cdc_pv_uv_report(spark, base), "window_start", "pv", "uv")
    ten = dt.datetime(2023, 6, 16, 10, 0)
    assert report == [(ten, 1, 2), (ten + dt.timedelta(minutes=1), 1, 1)]
    copied = cdc.cdc_after_image_copy(spark, base).collect()
    assert len(copied) == 5
    assert {r.login_time for r in copied} >= {"2023-06-16 10:00:05", "2023-06-16 10:01:00"}
    snap = rows_of(cdc.cdc_table_snapshot(spark, base), "id", "user_account")
    assert snap == [(1, "u1"), (2, "u1"), (3, "u2")]
    weights = rows_of(cdc.changelog_decode(spark, base), "seq", "weight")
    assert weights == [(1, 1), (2, 1), (3, 1), (4, 1), (5, -1), (6, -1), (6, 1)]
