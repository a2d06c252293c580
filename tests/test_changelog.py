"""Change envelopes: parsing back an encoded change gives the change exactly,
and unreadable values are quarantined, not dropped silently."""

from pyspark.sql import functions as F

from eventflow.operators import changelog
from eventflow.plans import cdc
from eventflow.testing import spark_rows


def test_encode_parse_round_trip(spark, odd):
    selected = cdc.change_feed_select(spark, odd)
    encoded = cdc.changelog_encode(spark, odd)
    back = changelog.parse_envelopes(encoded).select("seq", "op", "before", "after")
    assert spark_rows(back) == spark_rows(selected)
    assert {r.kafka_partition for r in encoded.collect()} == {0, 1, 2, 3}
    wrong = encoded.where(F.col("kafka_partition") != F.pmod("seq", F.lit(4))).count()
    assert wrong == 0


def test_quarantine_holds_every_unparsed_value(spark, odd):
    raw = spark.read.parquet(f"{odd}/row_changes.parquet")
    parsed = changelog.parse_envelopes(raw)
    assert changelog.quarantined(raw).count() == parsed.where(~F.col("parsed")).count() > 0
    selected = cdc.change_feed_select(spark, odd)
    assert selected.count() == selected.select("seq").distinct().count()
