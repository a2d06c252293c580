"""Plain text files: numbered line scans of a folder, and line streams of a folder.

Lines end at '\\n' only; every other character, carriage returns and tabs
included, stays in the line.  Files are read in splits by many tasks.  Line
numbers come from each line's position inside its split (the split's rows are
read in order) plus the number of lines in the earlier splits of the same
file, which is a small per-split summary; no file is ever gathered in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import ordered
from eventflow.streaming.runner import run_available, to_parquet


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().toString().rstrip("/") + "/"


def scan_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file below ``folder``: file_name, line_no, value.

    ``file_name`` is the path relative to ``folder``; ``line_no`` starts at 1.
    """
    prefix = _qualified(spark, folder)
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
           .select("value", F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos")))
    # paths in the metadata are URIs: drop scheme and authority, decode escapes
    # and keep '+' literal
    def plain(uri):
        bare = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
        return F.url_decode(F.replace(bare, F.lit("+"), F.lit("%2B")))
    path, start = plain(F.col("_path")), plain(F.lit(prefix))
    named = raw.withColumn("file_name", F.substring(path, F.length(start) + 1, 1 << 30))
    numbered = ordered.running_count(named, ["file_name"], ["_split", "_pos"], F.col("_split"), "line_no")
    return numbered.select("file_name", "line_no", "value")


def stream_text_folder(spark: SparkSession, folder: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, line_sep: str = "\n") -> None:
    """Copy the lines of files arriving in ``folder`` to a Parquet folder, once each.

    The file source remembers in ``checkpoint`` which files it has read, and
    the file sink commits each batch once, so stopping and restarting between
    (or during) files neither skips nor repeats a file.
    """
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    run_available(to_parquet(lines, out, checkpoint))
