"""Jobs that write their results: labelled and routed outputs, quarantine of
unreadable input, database tables, topics and text files.

Each job computes with the functions of the other plan modules and writes
below an output root (or to a database / topic when one is given).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventflow.operators import changelog
from eventflow.plans import cdc, clicks, lines, orders, words
from eventflow.sinks import jdbc as jdbc_sink
from eventflow.sinks.files import write_labelled, write_routes, write_single_text
from eventflow.sinks.tables import append_rows
from eventflow.sinks.topics import publish
from eventflow.sources.tables import port_lines, read_table


def run_order_outputs(spark: SparkSession, base_dir: str, out: str) -> None:
    """Matched creates under label 'payed' and timed-out creates under 'timeout'."""
    write_labelled(orders.order_pay_match(spark, base_dir), out, "payed")
    write_labelled(orders.order_pay_timeout(spark, base_dir), out, "timeout")


def run_member_routes(spark: SparkSession, base_dir: str, out: str, route_name: str = "vale") -> None:
    """Member lines written to one output per route: 'chosen', 'others' and 'rejected'."""
    write_routes(lines.side_output_routes(spark, base_dir, route_name), out)


def run_member_filter(spark: SparkSession, base_dir: str, out: str, keep_name: str = "vale") -> None:
    """Kept member records under 'kept'; malformed lines, as received, under 'quarantine'."""
    write_labelled(lines.member_filter(spark, base_dir, keep_name), out, "kept")
    bad = lines.member_lines(spark, base_dir).where(~F.col("ok")).select("line_id")
    raw = port_lines(read_table(spark, base_dir, "socket_lines"), lines.MEMBER_PORT)
    write_labelled(raw.join(bad, "line_id", "left_semi").select("line_id", "value"), out, "quarantine")


def run_late_click_flags(spark: SparkSession, base_dir: str, out: str) -> None:
    """All click flags under 'flags' and the late clicks again under 'late'."""
    flags = clicks.late_click_flags(spark, base_dir)
    write_labelled(flags, out, "flags")
    write_labelled(flags.where("late"), out, "late")


def run_timed_word_parse(spark: SparkSession, base_dir: str, out: str) -> None:
    """Readable word lines under 'parsed'; rejected lines, as received, under 'quarantine'."""
    raw = read_table(spark, base_dir, "timed_words").select("line_id", "value")
    parsed = lines.parse_timed_words(raw)
    write_labelled(parsed.where(~F.col("rejected")).select("line_id", "event_ts", "word"), out, "parsed")
    write_labelled(parsed.where("rejected").select("line_id", "value"), out, "quarantine")


def run_account_lines(spark: SparkSession, base_dir: str, out: str,
                      jdbc: dict | None = None) -> None:
    """Append accepted account lines (user_account, login_time) to the accounts table.

    With ``jdbc`` (``url``, ``table``, optional ``properties``) rows are
    inserted into that database table in batches; otherwise into the Parquet
    table ``<out>/tables/accounts``.  Rejected lines go to ``<out>/labelled``
    under 'quarantine'.
    """
    parsed = lines.account_lines(spark, base_dir)
    rows = parsed.where("ok").select("user_account", "login_time")
    if jdbc:
        jdbc_sink.append(rows, jdbc["url"], jdbc["table"], jdbc.get("properties"))
    else:
        append_rows(rows, f"{out}/tables/accounts")
    raw = port_lines(read_table(spark, base_dir, "socket_lines"), lines.ACCOUNT_PORT)
    bad = parsed.where(~F.col("ok")).select("line_id")
    write_labelled(raw.join(bad, "line_id", "left_semi").select("line_id", "value"), f"{out}/labelled",
                   "quarantine")


def run_cdc_after_image_copy(spark: SparkSession, base_dir: str, out: str,
                             jdbc: dict | None = None, zone: str = "UTC") -> None:
    """Fan the flattened after images out to a table and a labelled log; quarantine bad values.

    The rows are computed once and persisted, then written to both outputs.
    """
    rows = cdc.cdc_after_image_copy(spark, base_dir, zone).persist()
    try:
        table_rows = rows.select("user_account", "login_time", "click_url")
        if jdbc:
            jdbc_sink.append(table_rows, jdbc["url"], jdbc["table"], jdbc.get("properties"))
        else:
            append_rows(table_rows, f"{out}/tables/log_info_copy")
        write_labelled(rows, f"{out}/labelled", "log")
    finally:
        rows.unpersist()
    raw = read_table(spark, base_dir, "row_changes")
    write_labelled(changelog.quarantined(raw), f"{out}/labelled", "quarantine")


def run_changelog_encode(spark: SparkSession, base_dir: str, topic: str, root: str | None = None,
                         options: dict[str, str] | None = None, partitions: int = 4) -> None:
    """Publish the typed changes as envelopes to a topic, partition chosen by ``seq``."""
    env = cdc.changelog_encode(spark, base_dir, partitions)
    publish(env.select(F.col("seq").cast("string").alias("key"), "value",
                       F.col("kafka_partition").alias("partition")), topic, root, options)


def word_count_files(spark: SparkSession, input_path: str, output_path: str,
                     variant: str = "word") -> None:
    """Count the words of the text files at ``input_path`` into one text file 'word count'."""
    text = spark.read.option("lineSep", "\n").text(input_path)
    write_single_text(words.count_words(text, variant), output_path, ["word", "count"])
