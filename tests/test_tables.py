"""Keyed tables against a dictionary, over many merges."""

import os
import random

import duckdb

from eventflow.plans.clicks import minute_pv_uv
from eventflow.plans.corrections import minute_report_correction
from eventflow.plans.streams import STREAM_MINUTE_PV_UV_SQL
from eventflow.sinks import tables
from eventflow.sinks.tables import live_folders, merge_keyed, read_keyed


def files(table):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


def test_many_merges_equal_a_dictionary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    rng, table, expected = random.Random(3), str(tmp_path / "table"), {}
    assert read_keyed(spark, table) is None
    for merge in range(7):
        rows = {(rng.choice(["a", "b", None]), rng.randint(0, 9)): (rng.random(), rng.random() < 0.3)
                for _ in range(0 if merge == 4 else 12)}
        merge_keyed(spark, spark.createDataFrame([(*k, *v) for k, v in rows.items()], "k string, n int, v double, gone boolean"),
                    table, ["k", "n"], delete="gone", parts=3)
        expected |= {k: v for k, (v, _) in rows.items()}
        for k, (_, gone) in rows.items():
            if gone:
                del expected[k]
        assert {(r.k, r.n): r.v for r in read_keyed(spark, table).collect()} == expected
    assert max(map(len, live_folders(spark, table).values())) <= 4


def test_a_small_merge_touches_no_other_file(spark, tmp_path):
    table = str(tmp_path / "table")
    merge_keyed(spark, spark.range(1000).selectExpr("id", "id * 2 AS v"), table, ["id"])
    before = files(table)
    merge_keyed(spark, spark.range(7, 8).selectExpr("id", "-1L AS v"), table, ["id"])
    after = files(table)
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert read_keyed(spark, table).agg({"v": "sum"}).first()[0] == 999_000 - 14 - 1


def test_an_empty_merge_makes_an_empty_table(spark, tmp_path):
    merge_keyed(spark, spark.range(0), str(tmp_path / "table"), ["id"])
    assert read_keyed(spark, str(tmp_path / "table")).collect() == []


def test_corrections_complete_the_published_report(spark, tiny, tmp_path):
    con, report = duckdb.connect(), str(tmp_path / "report")
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW click_log AS SELECT * FROM '{tiny}/click_log.parquet'")
    published = spark.createDataFrame(con.sql(STREAM_MINUTE_PV_UV_SQL).df())
    merge_keyed(spark, published, report, ["window_start"])
    assert minute_report_correction(spark, tiny, report=report).count()
    merged = read_keyed(spark, report).select("window_start", "window_end", "pv", "uv").collect()
    assert sorted(merged) == sorted(minute_pv_uv(spark, tiny).select("window_start", "window_end", "pv", "uv").collect())
