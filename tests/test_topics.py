"""Topic jobs over records that arrive bit by bit, with stops between them."""

import json

import pytest

from eventflow.plans import cdc, words
from eventflow.sinks.jdbc import merge_statement, mysql_statement
from eventflow.sources.tables import SCHEMAS


@pytest.fixture
def arrive(spark, tmp_path):
    """Appends records ``(partition, offset, id)`` to the captured topic; an id of None is unreadable."""
    def write(*records):
        rows = [(10 * offset + part, cdc.SOURCE_TOPIC, part, offset, None, "{cut" if i is None else json.dumps(
            {"op": "c", "before": None, "after": {"id": i}, "source": {"db": cdc.DB, "table": cdc.TABLE}}))
            for part, offset, i in records]
        spark.createDataFrame(rows, SCHEMAS["row_changes"]).write.mode("append").parquet(
            str(tmp_path / "row_changes.parquet"))
    return write


def positions(df):
    return sorted((r.kafka_partition, r.kafka_offset) for r in df.collect())


def test_copy_resumes_and_takes_in_new_partitions(spark, arrive, tmp_path):
    arrivals, seen = [[(0, 0, 1), (1, 0, None)], [(0, 1, 2)], [], [(1, 1, 3), (5, 0, 4)]], []
    for records in arrivals:
        if records:
            arrive(*records)
        seen += [r[:2] for r in records]
        assert positions(cdc.topic_copy(spark, str(tmp_path), root=str(tmp_path / "copy"))) == sorted(seen)


def test_change_feed_begins_at_its_first_start(spark, arrive, tmp_path):
    feed = lambda: cdc.stream_change_feed(spark, str(tmp_path), str(tmp_path / "feed"))
    arrive((0, 0, 1), (0, 1, 2), (1, 7, 3))
    assert positions(feed()) == []
    arrive((0, 2, 4), (1, 8, None), (3, 0, 5))
    assert positions(feed()) == [(0, 2), (3, 0)]
    arrive((1, 9, 6))
    assert positions(feed()) == [(0, 2), (1, 9), (3, 0)] and {r.after.id for r in feed().collect()} == {4, 5, 6}
    unreadable = spark.read.parquet(str(tmp_path / "feed/out")).where("label = 'quarantine'").collect()
    assert [(r.kafka_offset, r.unreadable) for r in unreadable] == [(8, "{cut")]


def test_a_running_copy_takes_in_what_arrives(spark, arrive, tmp_path):
    arrive((0, 0, 1))
    query = cdc.keep_topic_copy(spark, str(tmp_path), str(tmp_path / "copy"), every_ms=200)
    try:
        query.processAllAvailable()
        arrive((0, 1, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert positions(spark.read.parquet(str(tmp_path / "copy/out"))) == [(0, 0), (0, 1)]


def test_word_sums_go_to_a_database_table(spark, tiny, tmp_path, monkeypatch):
    """The target and its properties reach the upsert; no database is involved."""
    sent = []
    monkeypatch.setattr("eventflow.streaming.wordsum.upsert",
                        lambda batch, *target: sent.append((batch.count(), target)))
    words.keep_word_sums(spark, tiny, str(tmp_path), jdbc={"url": "jdbc:mysql://db/shop", "table": "sums"})
    expected = words.checkpointed_word_sum(spark, tiny).count()
    assert sent == [(expected, ("jdbc:mysql://db/shop", "sums", ["word"], None))]


def test_upsert_statements():
    assert mysql_statement("sums", "new", ["word"], ["word", "total"]) == (
        "INSERT INTO sums (word, total) SELECT s.word, s.total FROM new s ON DUPLICATE KEY UPDATE total = s.total")
    assert mysql_statement("seen", "new", ["word"], ["word"]).endswith("UPDATE word = s.word")
    assert merge_statement("sums", "new", ["word"], ["word", "total"]) == (
        "MERGE INTO sums t USING new s ON t.word = s.word WHEN MATCHED THEN UPDATE SET total = s.total "
        "WHEN NOT MATCHED THEN INSERT (word, total) VALUES (s.word, s.total)")
