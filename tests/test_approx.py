"""The hourly visitor estimate stays within 5% of the exact count in every hour
and does not depend on how often a visitor repeats."""

from pyspark.sql import functions as F

from eventflow.plans import clicks


def test_estimate_within_bound(spark, tiny, odd):
    for base in (tiny, odd):
        est = {r.window_start: (r.pv, r.uv_estimate) for r in clicks.approx_hourly_uv(spark, base).collect()}
        exact = {r.window_start: (r.pv, r.uv) for r in clicks.hourly_url_pv_uv(spark, base)
                 .groupBy("window_start").agg(F.sum("pv").alias("pv")).join(
                     clicks.clicks(spark, base, "user_name", "ts")
                     .groupBy(F.timestamp_micros(F.unix_micros("ts") - F.unix_micros("ts") % 3_600_000_000)
                              .alias("window_start"))
                     .agg(F.count_distinct("user_name").alias("uv")), "window_start", "right").collect()}
        assert set(est) == set(exact)
        for hour, (pv, uv) in exact.items():
            assert est[hour][0] == (pv or 0)
            assert abs(est[hour][1] - uv) <= 0.05 * uv


def test_estimate_ignores_repeats(spark, tiny, tmp_path):
    rows = spark.read.parquet(f"{tiny}/click_log.parquet")
    more = rows.unionByName(rows.withColumn("seq", F.col("seq") + 10_000_000))
    more.write.parquet(str(tmp_path / "click_log.parquet"))
    a = {r.window_start: r.uv_estimate for r in clicks.approx_hourly_uv(spark, tiny).collect()}
    b = {r.window_start: r.uv_estimate for r in clicks.approx_hourly_uv(spark, str(tmp_path)).collect()}
    assert a == b
