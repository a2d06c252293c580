"""Reports on visits: what is seen together, how many run at once, and who comes back.

A visit is a session of ``clicks.click_sessions``: a user's clicks with no gap of more than
30 minutes.  Clicks without a user belong to no visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.timefn import utc_date
from eventflow.operators import ordered
from eventflow.operators.windows import gap_sessions
from eventflow.plans.clicks import _DEDUP, CLICK_SESSIONS_SQL, HOUR, MINUTE, named_clicks
from eventflow.session import job_dir

#: Most pages of a visit whose pairs are listed one by one.
LISTED_PAGES = 500


def visitor_retention_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many click on each later day."""
    days = named_clicks(spark, base_dir, "ts").select("user_name", utc_date("ts").alias("day")).distinct()
    cohorts = (days.groupBy("user_name").agg(F.min("day").alias("first_day"), F.collect_list("day").alias("days"))
               .select("first_day", F.explode("days").alias("day"))
               .groupBy("first_day", "day").agg(F.count("*").alias("active_visitors")))
    new = F.max(F.when(F.col("day") == F.col("first_day"), F.col("active_visitors")))
    return cohorts.select("first_day", "day", new.over(Window.partitionBy("first_day")).alias("new_visitors"),
                          "active_visitors")


def peak_visits_hourly(spark: SparkSession, base_dir: str, gap_ms: int = 30 * MINUTE) -> DataFrame:
    """The most visits in progress at one moment of each hour, and when that was first reached.

    A visit lasts until ``gap_ms`` after its last click, that instant excluded.
    """
    c = named_clicks(spark, base_dir, "ts")
    visits = (gap_sessions(c, ["user_name"], "ts", ["ts", "seq"], gap_ms).groupBy("user_name", "session_no")
              .agg(F.unix_micros(F.min("ts")).alias("start"), (F.unix_micros(F.max("ts")) + gap_ms * 1000).alias("end")))
    hour = HOUR * 1000
    # A visit counts up where it begins and down where it ends; hours in between only get a mark.
    first, last = F.expr(f"start div {hour} + 1"), F.expr(f"(end - 1) div {hour}")
    hours = F.when(first <= last, F.transform(F.sequence(first, last), lambda h: F.struct(
        (h * hour).alias("at"), F.lit(0).cast("long").alias("change"))))
    steps = F.concat(F.array(F.struct(F.col("start").alias("at"), F.lit(1).cast("long").alias("change")),
                             F.struct(F.col("end").alias("at"), F.lit(-1).cast("long").alias("change"))),
                     F.coalesce(hours, F.array()))
    changes = visits.select(F.inline(steps)).groupBy("at").agg(F.sum("change").alias("change"))
    running = ordered.running_sum(changes, [], ["at"], F.expr(f"at div {hour}"), F.col("change"), "visits")
    peak = F.max(F.struct("visits", (-F.col("at")).alias("at")))
    return (running.where("visits > 0").groupBy(F.expr(f"at div {hour}").alias("hour")).agg(peak.alias("peak"))
            .select(F.timestamp_micros(F.col("hour") * hour).alias("hour_start"),
                    F.col("peak")["visits"].alias("peak_visits"),
                    F.timestamp_micros(-F.col("peak")["at"]).alias("peak_ts")))


def related_pages(spark: SparkSession, base_dir: str, n: int = 10, gap_ms: int = 30 * MINUTE,
                  listed: int = LISTED_PAGES) -> DataFrame:
    """For every page the ``n`` other pages most often seen in the same visit.

    Pairs are listed for visits of up to ``listed`` pages.  Longer visits, such as a crawler's,
    would give pairs by the square of their pages.  There, pages of exactly the same long visits
    form a class: all its pages are seen with another page equally often, so per class only the
    ``n + 1`` pages that rank first can matter.  Pages are numbered in name order meanwhile.
    """
    root = job_dir(spark, "related-pages")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    visit = ["user_name", "session_no"]
    c = named_clicks(spark, base_dir, "url", "ts")
    seen = save(gap_sessions(c, ["user_name"], "ts", ["ts", "seq"], gap_ms).where("url is not null")
                .select(*visit, F.substring_index("url", "?", 1).alias("page")).distinct(), "seen")
    names = save(seen.select("page").distinct().orderBy("page").withColumn("id", F.monotonically_increasing_id()), "names")
    sizes = seen.groupBy(*visit).agg(F.count("*").alias("pages")).where("pages > 1")
    pages = seen.join(sizes, visit).join(names, "page").select(*visit, "id", "pages")

    signed = (pages.where(F.col("pages") > listed).groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct(*visit))).alias("visits")))
    signed = save(signed, "signed")
    classes = save(signed.groupBy("visits").agg(F.min("id").alias("class")), "classes")
    members = save(signed.join(classes, "visits").select("id", "class"), "members")
    stays = classes.select("class", F.inline("visits"))
    shared = save(stays.join(stays.withColumnRenamed("class", "other"), visit)
                  .groupBy("class", "other").agg(F.count("*").alias("shared")), "shared")
    first = _first(members.select("class", F.col("id").alias("related")), n + 1, "class", "related")
    likely = _first(shared.join(first.withColumnRenamed("class", "other"), "other"), n + 1,
                    "class", F.desc("shared"), "related")
    long_visits = members.join(likely, "class").where("id <> related").select("id", "related", F.col("shared").alias("visits"))

    page = F.struct("id", "class")
    lists = (pages.where(F.col("pages") <= listed).join(members, "id", "left")
             .groupBy(*visit).agg(F.sort_array(F.collect_list(page)).alias("all")))
    pairs = (lists.select("all", F.posexplode("all").alias("i", "a"))
             .select("a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("b"))
             .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"),
                      F.col("a.class").alias("class"), F.col("b.class").alias("other"))
             .agg(F.count("*").alias("listed")))
    visits = F.col("listed") + F.coalesce("shared", F.lit(0))
    both = F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("related"), visits.alias("visits")),
                            F.struct(F.col("b").alias("id"), F.col("a").alias("related"), visits.alias("visits"))))
    order = ["id", F.desc("visits"), "related"]
    short_visits = _first(pairs.join(shared, ["class", "other"], "left").select(both), n, *order)

    # A pair found on both sides has its full count among the listed ones.
    found = short_visits.union(long_visits).groupBy("id", "related").agg(F.max("visits").alias("visits"))
    return (_first(found, n, *order, rank="rank").join(names, "id")
            .join(names.toDF("related_page", "related"), "related").select("page", "rank", "related_page", "visits"))


def _first(rows: DataFrame, n: int, by: str, *order: str | Column, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows of each ``by`` in ``order``, numbered if ``rank`` is given."""
    no = rank or "_no"
    found = rows.withColumn(no, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(no) <= n)
    return found if rank else found.drop(no)


VISITOR_RETENTION_DAILY_SQL = """WITH d AS (
  SELECT DISTINCT user_name, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM click_log WHERE user_name IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_name) AS first_day FROM d)
SELECT first_day, day, (SELECT count(DISTINCT user_name) FROM f g WHERE g.first_day = f.first_day) AS new_visitors,
       count(*) AS active_visitors FROM f GROUP BY first_day, day"""

PEAK_VISITS_HOURLY_SQL = f"""WITH v AS (
  SELECT epoch_us(session_start) AS s, epoch_us(session_end) AS e FROM ({CLICK_SESSIONS_SQL})),
h AS (SELECT DISTINCT unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM v),
t AS (SELECT h, h * 3600000000 AS t FROM h UNION SELECT s // 3600000000, s FROM v),
n AS (SELECT h, t, (SELECT count(*) FROM v WHERE s <= t AND t < e) AS n FROM t)
SELECT make_timestamp(h * 3600000000) AS hour_start, max(n) AS peak_visits,
       make_timestamp(CAST(arg_min(t, (-n, t)) AS BIGINT)) AS peak_ts FROM n GROUP BY h"""

RELATED_PAGES_SQL = f"""{_DEDUP},
p AS (SELECT *, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) AS prev_ts FROM c WHERE user_name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY ts, seq) AS sn FROM p),
g AS (SELECT DISTINCT user_name, sn, split_part(url, '?', 1) AS page FROM s WHERE url IS NOT NULL),
r AS (SELECT a.page, b.page AS related_page, count(*) AS visits
      FROM g a JOIN g b ON a.user_name = b.user_name AND a.sn = b.sn AND a.page <> b.page GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY visits DESC, related_page) AS rank FROM r)
SELECT page, CAST(rank AS INTEGER) AS rank, related_page, visits FROM k WHERE rank <= 10"""
