"""Click-stream reports: windowed page views and visitors, top URLs, per-user
running state, sessions, periodic counts, lateness monitoring and buffering.

Every job reads ``click_log`` below ``base_dir`` and counts a redelivered row
(same ``seq``) once.  Jobs keyed by user ignore rows without a user name and
compare names exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.timefn import add_ms, floor_ts, use_utc, utc_date
from eventflow.operators import ordered
from eventflow.operators.lateness import flag_late
from eventflow.operators.windows import (count_groups, gap_sessions, pv_uv, sliding_sums,
                                         top_n, with_window)
from eventflow.session import job_dir
from eventflow.sinks.tables import merge_keyed, read_keyed
from eventflow.sources.tables import once_per, read_table
from eventflow.streaming.buffers import GroupRelease, released_groups
from eventflow.streaming.runner import run_available
from eventflow.streaming.sequence import read_in_order

MINUTE = 60_000
HOUR = 3_600_000


def clicks(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Deduplicated clicks with only the columns a job needs."""
    use_utc(spark)
    wanted = list(dict.fromkeys(("seq",) + cols))
    return once_per(read_table(spark, base_dir, "click_log").select(*wanted))


def named_clicks(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Deduplicated clicks of known users."""
    return clicks(spark, base_dir, "user_name", *cols).where(F.col("user_name").isNotNull())


# --- windowed page views and visitors -------------------------------------

def minute_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views (rows with a URL) and distinct known visitors per minute of event time."""
    c = clicks(spark, base_dir, "user_name", "url", "ts")
    return pv_uv(c, "ts", MINUTE).select("window_start", "window_end", "pv", "uv")


def five_second_pv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deprecated 5-second report: views per window with a constant visitor count of 1."""
    c = with_window(clicks(spark, base_dir, "url", "ts"), "ts", 5_000)
    return (c.groupBy("window_start", "window_end")
             .agg(F.count("url").alias("pv"), F.lit(1).cast("long").alias("uv")))


def click_pv_uv_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """3-second windows counting every click; a missing user is one more visitor."""
    c = clicks(spark, base_dir, "user_name", "ts")
    return pv_uv(c, "ts", 3_000, every_row=True).select("window_start", "window_end", "pv", "uv")


def hourly_url_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct known visitors per URL and hour."""
    c = clicks(spark, base_dir, "user_name", "url", "ts").where(F.col("url").isNotNull())
    return pv_uv(c, "ts", HOUR, by=["url"]).select("window_start", "url", "pv", "uv")


def approx_hourly_uv(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Hourly views with a mergeable HLL estimate of distinct visitors.

    The per-hour sketch is built by partial aggregation, so only one fixed-size
    sketch per hour and task is shuffled however many clicks an hour holds.
    ``lg_k = 14`` gives a relative standard error near 0.8%; small hours are
    counted exactly by the sketch's list mode.
    """
    c = with_window(clicks(spark, base_dir, "user_name", "url", "ts"), "ts", HOUR)
    return (c.groupBy("window_start")
             .agg(F.count("url").alias("pv"),
                  F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("uv_estimate")))


# --- top URLs ----------------------------------------------------------------

def daily_top_urls(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most visited URLs of each UTC day."""
    c = clicks(spark, base_dir, "url", "ts").where(F.col("url").isNotNull())
    daily = c.groupBy(utc_date("ts").alias("day"), "url").agg(F.count(F.lit(1)).alias("pv"))
    return top_n(daily, ["day"], "url", "pv", n).select("day", F.col("rank").cast("int"), "url", "pv")


def top_urls_sliding(spark: SparkSession, base_dir: str, n: int = 3,
                     size_ms: int = MINUTE, slide_ms: int = 5_000) -> DataFrame:
    """The ``n`` most visited URLs per one-minute window sliding every 5 seconds."""
    c = clicks(spark, base_dir, "url", "ts").where(F.col("url").isNotNull())
    counts = sliding_sums(c, ["url"], "ts", size_ms, slide_ms, "pv")
    return top_n(counts, ["window_start"], "url", "pv", n).select(
        "window_start", "window_end", F.col("rank").cast("int"), "url", "pv")


# --- window join -------------------------------------------------------------

def window_pairs(c: DataFrame, size_ms: int) -> DataFrame:
    """Every web/app click pair of one user inside one tumbling window."""
    w = with_window(c, "ts", size_ms)
    web = w.where(F.col("channel") == "web").select(
        "window_start", "user_name", F.col("seq").alias("web_seq"), F.col("url").alias("web_url"))
    app = w.where(F.col("channel") == "app").select(
        "window_start", "user_name", F.col("seq").alias("app_seq"), F.col("url").alias("app_url"))
    return web.join(app, ["window_start", "user_name"]).select(
        "window_start", "user_name", "web_seq", "app_seq", "web_url", "app_url")


def click_window_join(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Web and app clicks of the same user paired within 5-second windows."""
    return window_pairs(named_clicks(spark, base_dir, "url", "ts", "channel"), size_ms)


# --- per-user running state in arrival order ---------------------------------

def running_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running click count per user after every click, in arrival order."""
    c = named_clicks(spark, base_dir)
    out = ordered.running_count(c, ["user_name"], ["seq"], ordered.seq_bucket("seq"), "running_count")
    return out.select("seq", "user_name", "running_count")


def running_map_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map state keyed by the user's own name: the count under that entry after every click."""
    c = named_clicks(spark, base_dir)
    out = ordered.running_count(c, ["user_name"], ["seq"], ordered.seq_bucket("seq"), "map_count")
    return out.select("seq", "user_name", "map_count")


def running_reduce_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reducing state: the user's first URL together with this click's own time."""
    c = named_clicks(spark, base_dir, "url", "ts")
    out = ordered.first_values(c, ["user_name"], ["seq"], ordered.seq_bucket("seq"), ["url"], "_first")
    return out.select("seq", "user_name", F.col("_first")["url"].alias("url"), "ts")


def previous_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the same user's previous click in arrival order."""
    c = named_clicks(spark, base_dir, "url", "ts")
    out = ordered.previous_rows(c, ["user_name"], ["seq"], ordered.seq_bucket("seq"),
                                ["seq", "url", "ts"], 1, "_p")
    p = F.get(F.col("_p"), 0)
    return out.select("seq", "user_name", "url", "ts", p["seq"].alias("prev_seq"),
                      p["url"].alias("prev_url"), p["ts"].alias("prev_ts"))


def click_history(spark: SparkSession, base_dir: str, max_items: int = 10) -> DataFrame:
    """Each click with the user's last ``max_items`` URLs so far, oldest first."""
    c = named_clicks(spark, base_dir, "url")
    out = ordered.previous_rows(c, ["user_name"], ["seq"], ordered.seq_bucket("seq"),
                                ["url"], max_items - 1, "_p")
    history = F.concat(F.transform("_p", lambda x: x["url"]), F.array(F.col("url")))
    return out.select("seq", "user_name", history.alias("history"))


def buffered_batches_table(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Batch form: clicks of complete groups of ``size`` per channel, in arrival order."""
    c = clicks(spark, base_dir, "user_name", "url", "ts", "channel")
    out = count_groups(c, ["channel"], ["seq"], ordered.seq_bucket("seq"), size)
    return out.select("channel", "group_no", "seq", "user_name", "url", "ts")


def buffered_click_batches(spark: SparkSession, base_dir: str, size: int = 10,
                           root: str | None = None, max_files: int | None = None,
                           finish: bool = False) -> DataFrame:
    """Clicks released to the sink only in complete groups of ``size`` per channel.

    Runs as a stream: the last incomplete group of each channel is withheld in
    the job's state and released with later clicks, also after a restart from
    the same ``root``.
    """
    use_utc(spark)
    finish = finish or root is None
    root = root or job_dir(spark, "buffered_click_batches")
    src = read_in_order(spark, base_dir, "click_log", root, max_files, finish=finish).select(
        "channel", "seq", "user_name", "url", "ts")
    release = GroupRelease(f"{root}/buffer", "channel", "seq", size, src.schema, once=True)
    run_available(src.writeStream.foreachBatch(release).option("checkpointLocation", f"{root}/progress"))
    return released_groups(spark, release, ["channel", "group_no", "seq", "user_name", "url", "ts"])


# --- sessions and periodic counts in event time -------------------------------

def click_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 30 * MINUTE) -> DataFrame:
    """Per-user sessions closed after 30 minutes without a click."""
    c = named_clicks(spark, base_dir, "url", "ts")
    s = gap_sessions(c, ["user_name"], "ts", ["ts", "seq"], gap_ms)
    return (s.groupBy("user_name", "session_no")
             .agg(F.min("ts").alias("session_start"),
                  add_ms(F.max("ts"), gap_ms).alias("session_end"),
                  F.count(F.lit(1)).alias("clicks"),
                  F.count_distinct("url").alias("distinct_urls"))
             .select("user_name", "session_start", "session_end", "clicks", "distinct_urls"))


def checkout_funnel_daily(spark: SparkSession, base_dir: str, gap_ms: int = 30 * MINUTE) -> DataFrame:
    """Visits per UTC day, those that open the cart, and those that go on to the checkout.

    A visit is a session of ``click_sessions`` and counts on the day it begins.  It goes
    on to the checkout if a checkout click is later than its first cart click.
    """
    c = named_clicks(spark, base_dir, "url", "ts")
    page = F.substring_index("url", "?", 1)
    visits = (gap_sessions(c, ["user_name"], "ts", ["ts", "seq"], gap_ms)
              .groupBy("user_name", "session_no")
              .agg(F.min("ts").alias("start"), F.min(F.when(page == "/cart", F.col("ts"))).alias("cart"),
                   F.max(F.when(page == "/checkout", F.col("ts"))).alias("checkout")))
    return (visits.groupBy(utc_date("start").alias("day"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count("cart").alias("cart_visits"),
                 F.count_if(F.col("checkout") > F.col("cart")).alias("checkout_visits")))


def periodic_user_pv(spark: SparkSession, base_dir: str, period_ms: int = 10_000) -> DataFrame:
    """Cumulative views per user at every 10 s tick after the user's first click.

    Ticks run from the first click ``F`` at ``F + k * period`` up to the latest
    event time of the table, idle or not.  A click at ``ts`` first counts at
    tick ``k = max(1, ceil((ts - F) / period))``.  Clicks are counted per tick
    where they land, the running total is taken over those (few) ticks only,
    and each total is then repeated, with a narrow explode, over the ticks up
    to the user's next change: the large output is generated without a join or
    a sort.
    """
    log = read_table(spark, base_dir, "click_log")
    horizon = log.agg(F.max("ts")).first()[0]
    # Redelivered clicks don't change the first time, so it needs no second pass over single clicks.
    first = log.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.min("ts").alias("_first"))
    step = F.lit(period_ms * 1000)
    delta = F.unix_micros("ts") - F.unix_micros("_first")
    per_tick = (named_clicks(spark, base_dir, "user_name", "ts").drop("seq").join(first, "user_name")
                .groupBy("user_name", "_first", F.greatest(F.lit(1), F.ceil(delta / step)).alias("_k"))
                .agg(F.count(F.lit(1)).alias("_n")))
    last_k = F.floor((F.unix_micros(F.lit(horizon).cast("timestamp")) - F.unix_micros("_first")) / step)
    by_tick = Window.partitionBy("user_name").orderBy("_k")
    changes = per_tick.select(
        "user_name", "_first", "_k",
        F.sum("_n").over(by_tick.rowsBetween(Window.unboundedPreceding, 0)).alias("pv"),
        F.coalesce(F.lead("_k").over(by_tick) - 1, last_k).alias("_until"))
    ticks = changes.where(F.col("_k") <= F.col("_until")).withColumn(
        "_t", F.explode(F.sequence(F.col("_k"), F.col("_until"))))
    return ticks.select("user_name",
                        F.timestamp_micros(F.unix_micros("_first") + F.col("_t") * step).alias("tick_ts"),
                        F.col("pv").cast("long"))


# --- lateness ----------------------------------------------------------------

def late_click_flags(spark: SparkSession, base_dir: str, size_ms: int = MINUTE,
                     delay_ms: int = 5_000) -> DataFrame:
    """Per click: its one-minute window and whether it arrived after the window closed."""
    c = clicks(spark, base_dir, "ts")
    flagged = flag_late(c, "seq", "ts", size_ms, delay_ms)
    return flagged.select("seq", "window_start", "late")


def late_click_rate_hourly(spark: SparkSession, base_dir: str, size_ms: int = MINUTE,
                           delay_ms: int = 5_000) -> DataFrame:
    """Clicks and late clicks per hour of event time."""
    c = clicks(spark, base_dir, "ts")
    flagged = flag_late(c, "seq", "ts", size_ms, delay_ms)
    return (flagged.groupBy(floor_ts("ts", HOUR).alias("hour_start"))
                   .agg(F.count(F.lit(1)).alias("clicks"),
                        F.count(F.when(F.col("late"), 1)).alias("late_clicks")))


# --- report table kept up to date -------------------------------------------------

def refresh_minute_report(spark: SparkSession, click_rows: DataFrame, table: str,
                          since_seq: int | None = None) -> str:
    """Recompute the minute windows touched by clicks after ``since_seq`` and merge them.

    ``click_rows`` holds every click seen so far.  Only windows that received
    a click with ``seq > since_seq`` (all windows when ``since_seq`` is None) are
    recomputed, from all of their clicks, and merged into ``table`` keyed by
    ``window_start``: new windows are inserted, changed ones replaced.  One
    window size per table.
    """
    c = with_window(once_per(click_rows.select("seq", "user_name", "url", "ts")), "ts", MINUTE)
    if since_seq is not None:
        touched = c.where(F.col("seq") > F.lit(since_seq)).select("window_start").distinct()
        c = c.join(touched, "window_start", "left_semi")
    report = (c.groupBy("window_start", "window_end")
               .agg(F.count("url").alias("pv"), F.count_distinct("user_name").alias("uv")))
    return merge_keyed(spark, report, table, ["window_start"])


def click_report_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The per-minute report table after merging the windows of all clicks."""
    use_utc(spark)
    table = table or job_dir(spark, "minute_report")
    refresh_minute_report(spark, read_table(spark, base_dir, "click_log"), table)
    return read_keyed(spark, table).select("window_start", "window_end", "pv", "uv")


# --- reference SQL (DuckDB) stating what the jobs above return ----------------
# Each text runs over views named after the raw tables.  Time arithmetic is on
# epoch microseconds so windows are epoch-aligned in UTC.

_DEDUP = "WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)"


def _win(us: int) -> str:
    return (f"make_timestamp(epoch_us(ts) - epoch_us(ts) % {us}) AS window_start, "
            f"make_timestamp(epoch_us(ts) - epoch_us(ts) % {us} + {us}) AS window_end")


MINUTE_PV_UV_SQL = f"""{_DEDUP}
SELECT {_win(60_000_000)}, count(url) AS pv, count(DISTINCT user_name) AS uv
FROM c GROUP BY ALL"""

FIVE_SECOND_PV_SQL = f"""{_DEDUP}
SELECT {_win(5_000_000)}, count(url) AS pv, CAST(1 AS BIGINT) AS uv
FROM c GROUP BY ALL"""

CLICK_PV_UV_WINDOW_SQL = f"""{_DEDUP}
SELECT {_win(3_000_000)}, count(*) AS pv,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
FROM c GROUP BY ALL"""

HOURLY_URL_PV_UV_SQL = f"""{_DEDUP}
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS window_start, url,
       count(*) AS pv, count(DISTINCT user_name) AS uv
FROM c WHERE url IS NOT NULL GROUP BY ALL"""

DAILY_TOP_URLS_SQL = f"""{_DEDUP},
d AS (SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, url, count(*) AS pv
      FROM c WHERE url IS NOT NULL GROUP BY ALL),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY pv DESC, url ASC) AS INTEGER) AS rank,
             url, pv FROM d)
SELECT day, rank, url, pv FROM r WHERE rank <= 10"""

TOP_URLS_SLIDING_SQL = f"""{_DEDUP},
p AS (SELECT url, epoch_us(ts) - epoch_us(ts) % 5000000 AS pane FROM c WHERE url IS NOT NULL),
w AS (SELECT pane - j * 5000000 AS ws, url FROM p, range(0, 12) t(j)),
g AS (SELECT ws, url, count(*) AS pv FROM w GROUP BY ALL),
r AS (SELECT ws, url, pv,
             CAST(row_number() OVER (PARTITION BY ws ORDER BY pv DESC, url ASC) AS INTEGER) AS rank FROM g)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, rank, url, pv
FROM r WHERE rank <= 3"""

CLICK_WINDOW_JOIN_SQL = f"""{_DEDUP},
w AS (SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS window_start
      FROM c WHERE user_name IS NOT NULL)
SELECT a.window_start, a.user_name, a.seq AS web_seq, b.seq AS app_seq, a.url AS web_url, b.url AS app_url
FROM w a JOIN w b ON a.window_start = b.window_start AND a.user_name = b.user_name
WHERE a.channel = 'web' AND b.channel = 'app'"""

RUNNING_CLICK_COUNT_SQL = f"""{_DEDUP}
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM c WHERE user_name IS NOT NULL"""

RUNNING_MAP_COUNT_SQL = RUNNING_CLICK_COUNT_SQL.replace("AS running_count", "AS map_count")

RUNNING_REDUCE_CLICK_SQL = f"""{_DEDUP}
SELECT seq, user_name, first_value(url) OVER (PARTITION BY user_name ORDER BY seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS url, ts
FROM c WHERE user_name IS NOT NULL"""

PREVIOUS_CLICK_SQL = f"""{_DEDUP}
SELECT seq, user_name, url, ts,
       lag(seq) OVER w AS prev_seq, lag(url) OVER w AS prev_url, lag(ts) OVER w AS prev_ts
FROM c WHERE user_name IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY seq)"""

CLICK_HISTORY_SQL = f"""{_DEDUP}
SELECT seq, user_name, list(url) OVER (PARTITION BY user_name ORDER BY seq
                                       ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS history
FROM c WHERE user_name IS NOT NULL"""

BUFFERED_CLICK_BATCHES_SQL = f"""{_DEDUP},
n AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY seq) AS rn,
             count(*) OVER (PARTITION BY channel) AS total FROM c)
SELECT channel, CAST((rn - 1) // 10 AS BIGINT) AS group_no, seq, user_name, url, ts
FROM n WHERE ((rn - 1) // 10 + 1) * 10 <= total"""

CLICK_SESSIONS_SQL = f"""{_DEDUP},
p AS (SELECT *, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) AS prev_ts
      FROM c WHERE user_name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000
                         THEN 1 ELSE 0 END) OVER (PARTITION BY user_name ORDER BY ts, seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
      FROM p)
SELECT user_name, make_timestamp(min(epoch_us(ts))) AS session_start,
       make_timestamp(max(epoch_us(ts)) + 1800000000) AS session_end,
       count(*) AS clicks, count(DISTINCT url) AS distinct_urls
FROM s GROUP BY user_name, sn"""

CHECKOUT_FUNNEL_DAILY_SQL = f"""{_DEDUP},
p AS (SELECT user_name, ts, seq, regexp_extract(url, '^[^?]*') AS page,
             coalesce(ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) > INTERVAL 30 MINUTE, true) AS opens
      FROM c WHERE user_name IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_name ORDER BY ts, seq) AS visit FROM p),
f AS (SELECT *, min(ts) FILTER (WHERE page = '/cart') OVER (PARTITION BY user_name, visit) AS cart FROM s),
v AS (SELECT min(ts) AS start, bool_or(cart IS NOT NULL) AS in_cart,
             coalesce(bool_or(page = '/checkout' AND ts > cart), false) AS in_checkout
      FROM f GROUP BY user_name, visit)
SELECT CAST(make_timestamp(epoch_us(start)) AS DATE) AS day, count(*) AS visits,
       count(*) FILTER (WHERE in_cart) AS cart_visits, count(*) FILTER (WHERE in_checkout) AS checkout_visits
FROM v GROUP BY ALL"""

PERIODIC_USER_PV_SQL = f"""{_DEDUP},
h AS (SELECT max(epoch_us(ts)) AS hz FROM click_log),
u AS (SELECT user_name, min(epoch_us(ts)) AS f FROM c WHERE user_name IS NOT NULL GROUP BY ALL),
k AS (SELECT c.user_name, greatest(1, CAST(ceil((epoch_us(c.ts) - u.f) / 10000000.0) AS BIGINT)) AS k,
             count(*) AS n
      FROM c JOIN u USING (user_name) GROUP BY ALL),
t AS (SELECT u.user_name, u.f, g.k FROM u, h,
             LATERAL (SELECT unnest(range(1, CAST((h.hz - u.f) // 10000000 AS BIGINT) + 1)) AS k) g)
SELECT t.user_name, make_timestamp(t.f + t.k * 10000000) AS tick_ts,
       CAST(sum(coalesce(k.n, 0)) OVER (PARTITION BY t.user_name ORDER BY t.k
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS pv
FROM t LEFT JOIN k ON t.user_name = k.user_name AND t.k = k.k"""

LATE_CLICK_FLAGS_SQL = f"""{_DEDUP},
m AS (SELECT seq, epoch_us(ts) - epoch_us(ts) % 60000000 AS ws,
             max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM c)
SELECT seq, make_timestamp(ws) AS window_start,
       coalesce(mb IS NOT NULL AND ws + 60000000 <= mb - 5000000, false) AS late
FROM m"""

LATE_CLICK_RATE_HOURLY_SQL = f"""{_DEDUP},
m AS (SELECT epoch_us(ts) AS t, epoch_us(ts) - epoch_us(ts) % 60000000 AS ws,
             max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM c)
SELECT make_timestamp(t - t % 3600000000) AS hour_start, count(*) AS clicks,
       count(*) FILTER (WHERE mb IS NOT NULL AND ws + 60000000 <= mb - 5000000) AS late_clicks
FROM m GROUP BY ALL"""

CLICK_REPORT_UPSERT_SQL = MINUTE_PV_UV_SQL
