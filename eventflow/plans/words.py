"""Word counts over text lines: batch totals, running totals and windows.

Lines come from ``text_lines`` (files) or from the word socket of
``socket_lines`` (port 7001), where ``ingest_ts`` is the arrival time.  Each
job names its tokenizer variant (see ``eventflow.functions.tokenize``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.timefn import add_ms, use_utc
from eventflow.functions.tokenize import VARIANTS, tokens
from eventflow.operators import ordered
from eventflow.operators.windows import count_groups, gap_sessions, sliding_sums, with_window
from eventflow.session import job_dir
from eventflow.sinks.tables import read_keyed
from eventflow.sources.tables import port_lines, read_table, read_table_stream
from eventflow.streaming.arrival import stream_running_count
from eventflow.streaming.sequence import read_in_order
from eventflow.streaming.wordsum import keyed_totals_to_table

WORD_PORT = 7001


def token_rows(lines: DataFrame, variant: str, text: str = "value") -> DataFrame:
    """One row per token: the line's other columns, ``pos`` (0-based) and ``word``."""
    others = [c for c in lines.columns if c != text]
    return lines.select(*others, F.posexplode(tokens(text, variant)).alias("pos", "word"))


def count_words(lines: DataFrame, variant: str) -> DataFrame:
    """Total occurrences per distinct token (partial counts are combined per task first)."""
    return token_rows(lines.select("value"), variant).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return port_lines(read_table(spark, base_dir, "socket_lines"), WORD_PORT)


# --- text files ----------------------------------------------------------------

def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line's tokens under each of the four tokenizer variants."""
    lines = read_table(spark, base_dir, "text_lines").select("line_id", "value")
    per_variant = F.array(*[F.struct(F.lit(v).alias("variant"), tokens("value", v).alias("tokens"))
                            for v in VARIANTS])
    exploded = lines.select("line_id", F.explode(per_variant).alias("v"))
    return exploded.select("line_id", F.col("v")["variant"].alias("variant"),
                           F.posexplode(F.col("v")["tokens"]).alias("pos", "token"))


def file_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-folded word counts over all lines, empty tokens dropped."""
    return count_words(read_table(spark, base_dir, "text_lines"), "word")


def jar_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-folded word counts that keep the empty leading token of a line."""
    return count_words(read_table(spark, base_dir, "text_lines"), "word_raw")


# --- arrival-time windows over the word socket ---------------------------------

def tumbling_ingest_word_sum(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Word totals per 5-second tumbling window of arrival time."""
    t = token_rows(word_lines(spark, base_dir).select("ingest_ts", "value"), "space")
    w = with_window(t, "ingest_ts", size_ms)
    return w.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("total"))


def sliding_ingest_word_sum(spark: SparkSession, base_dir: str, size_ms: int = 15_000,
                            slide_ms: int = 5_000) -> DataFrame:
    """Word totals per 15-second window sliding every 5 seconds of arrival time."""
    t = token_rows(word_lines(spark, base_dir).select("ingest_ts", "value"), "space")
    return sliding_sums(t, ["word"], "ingest_ts", size_ms, slide_ms, "total").select(
        "window_start", "window_end", "word", "total")


def sliding_word_count(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                       slide_ms: int = 1_000) -> DataFrame:
    """Word counts per 5-second window sliding every second, whitespace tokens."""
    t = token_rows(word_lines(spark, base_dir).select("ingest_ts", "value"), "whitespace")
    return sliding_sums(t, ["word"], "ingest_ts", size_ms, slide_ms, "count").select(
        "window_start", "window_end", "word", "count")


def session_ingest_word_sum(spark: SparkSession, base_dir: str, gap_ms: int = 5_000) -> DataFrame:
    """Word totals per burst: a word's session ends after 5 s without that word."""
    t = token_rows(word_lines(spark, base_dir).select("line_id", "ingest_ts", "value"), "space")
    s = gap_sessions(t, ["word"], "ingest_ts", ["ingest_ts", "line_id", "pos"], gap_ms)
    return (s.groupBy("word", "session_no")
             .agg(F.min("ingest_ts").alias("session_start"),
                  add_ms(F.max("ingest_ts"), gap_ms).alias("session_end"),
                  F.count(F.lit(1)).alias("total"))
             .select("word", "session_start", "session_end", "total"))


# --- occurrence order over the word socket -------------------------------------

def count_window_word_sum(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Totals over every ``size`` consecutive occurrences of a word; partial groups withheld."""
    t = token_rows(word_lines(spark, base_dir).select("line_id", "value"), "space")
    g = count_groups(t, ["word"], ["line_id", "pos"], ordered.seq_bucket("line_id"), size)
    return (g.groupBy("word", "group_no")
             .agg(F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
                  F.count(F.lit(1)).alias("total")))


def running_totals(lines: DataFrame, skip_line: str | None = "the") -> DataFrame:
    """Per word occurrence, the word's running total in (line_id, pos) order."""
    if skip_line is not None:
        lines = lines.where(F.col("value") != F.lit(skip_line))
    t = token_rows(lines.select("line_id", "value"), "space")
    out = ordered.running_count(t, ["word"], ["line_id", "pos"], ordered.seq_bucket("line_id"), "total")
    return out.select("line_id", F.col("pos").cast("int"), "word", "total")


def running_word_count(spark: SparkSession, base_dir: str, skip_line: str = "the",
                       root: str | None = None, max_files: int | None = None,
                       finish: bool = False) -> DataFrame:
    """A word's new running total after each of its occurrences; skip-literal lines ignored.

    Runs as a stream over the word socket's lines: the count of every word is
    kept, and every incoming occurrence yields one row with the new total.
    ``running_totals`` is the same computation for a table.
    """
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, "running_word_count")
    lines = port_lines(
        read_in_order(spark, base_dir, "socket_lines", root, max_files, "line_id", finish=finish), WORD_PORT)
    if skip_line is not None:
        lines = lines.where(F.col("value") != F.lit(skip_line))
    occurrences = token_rows(lines.select("line_id", "value"), "space")
    return stream_running_count(occurrences, root, "word", ["line_id", "pos"], "total")


def keep_word_sums(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                   every_ms: int | None = None, jdbc: dict | None = None) -> StreamingQuery | None:
    """Keep per-word totals up to date, in the keyed table ``<root>/table`` or a database table.

    Running again with the same ``root`` continues from the saved progress.  With
    ``every_ms`` the job keeps running, saves its progress at that interval and
    returns the running query.  ``jdbc`` names a database table (see ``streaming.wordsum``).
    """
    use_utc(spark)
    lines = port_lines(read_table_stream(spark, base_dir, "socket_lines", max_files), WORD_PORT)
    tokens = token_rows(lines.select("value"), "space")
    return keyed_totals_to_table(tokens, "word", f"{root}/table", f"{root}/progress", every_ms, jdbc)


def checkpointed_word_sum(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Per-word totals kept in a keyed table by a resumable streaming word count."""
    root = root or job_dir(spark, "word_sums")
    keep_word_sums(spark, base_dir, root, max_files)
    return read_keyed(spark, f"{root}/table").select("word", "total")


# --- reference SQL (DuckDB) ------------------------------------------------------

def _split_sql(text: str, sep: str) -> str:
    """DuckDB expression splitting ``text`` at regex ``sep`` by the tokenizer rules."""
    stripped = f"regexp_replace({text}, '(?:{sep})+$', '')"
    return (f"(CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '{sep}') END)")


_WORD_LINES = "(SELECT * FROM socket_lines WHERE port = 7001)"

FILE_WORD_COUNT_SQL = rf"""SELECT w AS word, count(*) AS count
FROM (SELECT unnest({_split_sql("lower(value)", r"[^A-Za-z0-9_]+")}) AS w FROM text_lines) WHERE w <> ''
GROUP BY ALL"""

JAR_WORD_COUNT_SQL = rf"""SELECT w AS word, count(*) AS count
FROM (SELECT unnest({_split_sql("lower(value)", r"[^A-Za-z0-9_]+")}) AS w FROM text_lines) GROUP BY ALL"""

TUMBLING_INGEST_WORD_SUM_SQL = f"""WITH t AS (SELECT epoch_us(ingest_ts) AS us, unnest({_split_sql("value", r" ")}) AS word
                FROM {_WORD_LINES})
SELECT make_timestamp(us - us % 5000000) AS window_start, make_timestamp(us - us % 5000000 + 5000000) AS window_end,
       word, count(*) AS total FROM t GROUP BY ALL"""

SLIDING_INGEST_WORD_SUM_SQL = f"""WITH t AS (SELECT epoch_us(ingest_ts) AS us, unnest({_split_sql("value", r" ")}) AS word
                FROM {_WORD_LINES}),
w AS (SELECT us - us % 5000000 - j * 5000000 AS ws, word FROM t, range(0, 3) r(j))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, word, count(*) AS total
FROM w GROUP BY ALL"""

SLIDING_WORD_COUNT_SQL = f"""WITH t AS (SELECT epoch_us(ingest_ts) AS us,
                       unnest({_split_sql("value", r"[ \t\n\x0B\f\r]")}) AS word FROM {_WORD_LINES}),
w AS (SELECT us - us % 1000000 - j * 1000000 AS ws, word FROM t, range(0, 5) r(j))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word, count(*) AS count
FROM w GROUP BY ALL"""

SESSION_INGEST_WORD_SUM_SQL = f"""WITH t AS (SELECT line_id, epoch_us(ingest_ts) AS us,
                       unnest({_split_sql("value", r" ")}) AS word, generate_subscripts({_split_sql("value", r" ")}, 1) AS pos
                FROM {_WORD_LINES}),
p AS (SELECT *, lag(us) OVER (PARTITION BY word ORDER BY us, line_id, pos) AS pu FROM t),
s AS (SELECT *, sum(CASE WHEN pu IS NULL OR us - pu > 5000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY word ORDER BY us, line_id, pos ROWS UNBOUNDED PRECEDING) AS sn FROM p)
SELECT word, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000) AS session_end,
       count(*) AS total FROM s GROUP BY word, sn"""

COUNT_WINDOW_WORD_SUM_SQL = f"""WITH t AS (SELECT line_id, unnest({_split_sql("value", r" ")}) AS word,
                       generate_subscripts({_split_sql("value", r" ")}, 1) AS pos FROM {_WORD_LINES}),
n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS rn,
             count(*) OVER (PARTITION BY word) AS cnt FROM t)
SELECT word, CAST((rn - 1) // 10 AS BIGINT) AS group_no, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, count(*) AS total
FROM n WHERE ((rn - 1) // 10 + 1) * 10 <= cnt GROUP BY ALL"""

RUNNING_WORD_COUNT_SQL = f"""WITH t AS (SELECT line_id, unnest({_split_sql("value", r" ")}) AS word,
                       CAST(generate_subscripts({_split_sql("value", r" ")}, 1) - 1 AS INTEGER) AS pos
                FROM {_WORD_LINES} WHERE value <> 'the')
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS total
FROM t"""

CHECKPOINTED_WORD_SUM_SQL = f"""SELECT word, count(*) AS total
FROM (SELECT unnest({_split_sql("value", r" ")}) AS word FROM {_WORD_LINES}) GROUP BY ALL"""

TOKENIZE_LINES_SQL = rf"""WITH v AS (
  SELECT line_id, 'space' AS variant, {_split_sql("value", r" ")} AS toks FROM text_lines
  UNION ALL SELECT line_id, 'whitespace', {_split_sql("value", r"[ \t\n\x0B\f\r]")} FROM text_lines
  UNION ALL SELECT line_id, 'word_raw', {_split_sql("lower(value)", r"[^A-Za-z0-9_]+")} FROM text_lines
  UNION ALL SELECT line_id, 'word', list_filter({_split_sql("lower(value)", r"[^A-Za-z0-9_]+")}, lambda x: x <> '') FROM text_lines)
SELECT line_id, variant, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM v"""
