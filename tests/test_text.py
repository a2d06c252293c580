"""Line scans of text folders keep every character and number lines across splits."""

import os

from eventflow.sources.text import scan_text_folder


def test_line_numbers_across_many_splits(spark, tmp_path):
    folder = tmp_path / "docs"
    (folder / "a b+c").mkdir(parents=True)
    lines = [f"line {i}\twith tab \r and cr " + "x" * (i % 37) for i in range(3000)]
    lines[5] = ""
    lines[6] = "   "
    (folder / "a b+c" / "big.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "small.txt").write_text("only\n\nlast\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.option("recursiveFileLookup", "true").text(str(folder)).rdd.getNumPartitions() > 10
        got = scan_text_folder(spark, str(folder))
        rows = sorted((r.file_name, r.line_no, r.value) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted([(os.path.join("a b+c", "big.txt"), i + 1, v) for i, v in enumerate(lines)]
                  + [("small.txt", 1, "only"), ("small.txt", 2, ""), ("small.txt", 3, "last")])
    assert rows == want
