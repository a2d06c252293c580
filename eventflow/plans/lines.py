"""Parsing of raw socket and JSON lines, with routing of unreadable input.

Malformed lines never stop a job: they are routed to a ``rejected`` output or
flagged for quarantine, and every readable line goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefn import parse_utc, use_utc
from eventflow.functions.tokenize import fields
from eventflow.operators.lateness import flag_late
from eventflow.sources.tables import port_lines, read_table

MEMBER_PORT = 7002
ACCOUNT_PORT = 7003


def parse_pairs(lines: DataFrame, sep: str, first: str, second: str) -> DataFrame:
    """Split each line at ``sep``; lines with fewer than two fields get ``ok = false``.

    The first two fields are kept as text, untrimmed; further fields are ignored.
    """
    f = fields("value", sep)
    ok = F.size(f) >= 2
    return lines.select("*", ok.alias("ok"),
                        F.when(ok, F.get(f, 0)).alias(first),
                        F.when(ok, F.get(f, 1)).alias(second)).drop("value")


def route(df: DataFrame, chosen: Column) -> Column:
    """'rejected' for unparsed rows, 'chosen' where ``chosen`` holds, else 'others'."""
    return (F.when(~F.col("ok"), "rejected")
             .when(F.coalesce(chosen, F.lit(False)), "chosen")
             .otherwise("others"))


def member_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    lines = port_lines(read_table(spark, base_dir, "socket_lines"), MEMBER_PORT)
    return parse_pairs(lines.select("line_id", "value"), ",", "user_name", "user_numb")


def side_output_routes(spark: SparkSession, base_dir: str, route_name: str = "vale") -> DataFrame:
    """Every member line with its route: 'chosen', 'others' or 'rejected'."""
    m = member_lines(spark, base_dir)
    r = route(m, F.col("user_name") == F.lit(route_name))
    return m.select("line_id", r.alias("route"), "user_name", "user_numb")


def member_filter(spark: SparkSession, base_dir: str, keep_name: str = "vale") -> DataFrame:
    """Parsed member lines of exactly one named member."""
    m = member_lines(spark, base_dir)
    return m.where(F.col("ok") & (F.col("user_name") == F.lit(keep_name))).select(
        "line_id", "user_name", "user_numb")


def account_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account login lines split at single spaces, with ``ok`` for accepted lines."""
    use_utc(spark)
    lines = port_lines(read_table(spark, base_dir, "socket_lines"), ACCOUNT_PORT)
    return parse_pairs(lines.select("line_id", "value"), " ", "user_account", "login_time")


def account_line_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted account lines: the rows appended to the accounts table."""
    return account_lines(spark, base_dir).where("ok").select("line_id", "user_account", "login_time")


# --- JSON word lines -------------------------------------------------------------

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
_EXACT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _json_text(v: Column, path: str) -> Column:
    """Field at ``path`` of a parsed JSON value if it is a JSON string, else null."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def parse_timed_words(lines: DataFrame) -> DataFrame:
    """Add ``event_ts``, ``word`` and ``rejected`` to JSON word lines.

    A line is accepted when it is a JSON object whose ``time`` is a string in
    exactly ``yyyy-MM-dd HH:mm:ss`` (24-hour clock, a real date and time, read
    as UTC) and whose ``word`` is a string.  JSON is parsed once per line into a
    variant so field types are checked, not coerced.
    """
    v = F.try_parse_json("value")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    text = _json_text(v, "$.time")
    ts = F.when(text.rlike(_EXACT_TIME), parse_utc(text, TIME_PATTERN))
    word = _json_text(v, "$.word")
    ok = is_object & ts.isNotNull() & word.isNotNull()
    return lines.select("*", F.when(ok, ts).alias("event_ts"), F.when(ok, word).alias("word"),
                        (~ok).alias("rejected"))


def timed_word_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every JSON word line with its event time and word, or flagged as rejected."""
    use_utc(spark)
    lines = read_table(spark, base_dir, "timed_words").select("line_id", "value")
    return parse_timed_words(lines).select("line_id", "event_ts", "word", "rejected")


def json_word_event_count(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                          delay_ms: int = 2_000) -> DataFrame:
    """Word counts per 5-second event-time window; late and rejected lines left out.

    The watermark follows line arrival (``line_id``) over readable lines only.
    """
    parsed = timed_word_parse(spark, base_dir).where(~F.col("rejected"))
    flagged = flag_late(parsed, "line_id", "event_ts", size_ms, delay_ms)
    return (flagged.where(~F.col("late"))
                   .groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count")))


_MEMBERS = r"""WITH m AS (
  SELECT line_id, f, len(f) >= 2 AS ok FROM (
    SELECT line_id, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
    FROM socket_lines WHERE port = 7002))"""

SIDE_OUTPUT_ROUTES_SQL = f"""{_MEMBERS}
SELECT line_id, CASE WHEN NOT ok THEN 'rejected' WHEN f[1] = 'vale' THEN 'chosen' ELSE 'others' END AS route,
       CASE WHEN ok THEN f[1] END AS user_name, CASE WHEN ok THEN f[2] END AS user_numb FROM m"""

MEMBER_FILTER_SQL = f"""{_MEMBERS}
SELECT line_id, f[1] AS user_name, f[2] AS user_numb FROM m WHERE ok AND f[1] = 'vale'"""

ACCOUNT_LINE_INSERT_SQL = r"""WITH a AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
  FROM socket_lines WHERE port = 7003)
SELECT line_id, f[1] AS user_account, f[2] AS login_time FROM a WHERE len(f) >= 2"""

_TIMED = r"""WITH p AS (
  SELECT line_id, value, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS obj
  FROM timed_words),
q AS (SELECT line_id,
             CASE WHEN obj AND json_type(value, '$.time') = 'VARCHAR' THEN value->>'$.time' END AS t,
             CASE WHEN obj AND json_type(value, '$.word') = 'VARCHAR' THEN value->>'$.word' END AS w FROM p),
r AS (SELECT line_id, w,
             CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts FROM q),
v AS (SELECT line_id, ts IS NOT NULL AND w IS NOT NULL AS ok, ts, w FROM r)"""

TIMED_WORD_PARSE_SQL = f"""{_TIMED}
SELECT line_id, CASE WHEN ok THEN ts END AS event_ts, CASE WHEN ok THEN w END AS word, NOT ok AS rejected FROM v"""

JSON_WORD_EVENT_COUNT_SQL = f"""{_TIMED},
m AS (SELECT epoch_us(ts) AS us, w,
             max(epoch_us(ts)) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM v WHERE ok)
SELECT make_timestamp(us - us % 5000000) AS window_start, make_timestamp(us - us % 5000000 + 5000000) AS window_end,
       w AS word, count(*) AS count
FROM m WHERE mb IS NULL OR us - us % 5000000 + 5000000 > mb - 2000000 GROUP BY ALL"""
