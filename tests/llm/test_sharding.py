"""Shards hold every row once, have near equal sizes and keep copies together."""

import random
import zlib
from collections import defaultdict

from eventflow.llm.sharding import assign_shards, write_shards


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(3)
    texts = [None, "", "é"] + ["copy " * 20] * 1500 + ["x" * rng.randrange(400) + str(i) for i in range(3000)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (7, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = assign_shards(docs, 4).collect()
    expected = sorted((i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == expected
    slots, sizes, copies = defaultdict(list), defaultdict(int), set()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        if r.text_crc32 == zlib.crc32(texts[5].encode()):
            copies.add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) < 1.05 * min(sizes.values())
    assert len(copies) <= 2
    assert assign_shards(docs.limit(0), 4).count() == 0


def test_written_shards_hold_the_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}" * (i % 9), i * 2) for i in range(300)], "doc_id long, text string, n int")
    write_shards(docs.selectExpr("*", "'old' AS shard"), 3, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, back.select(*docs.columns).collect())) == sorted(map(tuple, docs.collect()))
