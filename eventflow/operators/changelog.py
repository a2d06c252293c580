"""Change-feed envelopes: parse, select, decode to signed rows, encode, reduce.

An envelope is JSON text ``{"before": ROW|null, "after": ROW|null,
"source": {"db", "table"}, "op": "c|r|u|d", "ts_ms": ...}``.  Each value is
parsed once into a variant; values that do not parse are flagged for
quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.timefn import use_utc

# Row image of the captured log_info table, as typed columns.
ROW_FIELDS = ("id", "user_account", "login_time", "click_url")
ROW_TEXT = "struct<id: bigint, user_account: string, login_time: string, click_url: string>"
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ssX"          # e.g. 2023-06-16T10:00:05Z
ISO_UTC_OUT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _typed_image(raw: Column) -> Column:
    """Row image with ``login_time`` as a UTC instant; null stays null."""
    return F.when(raw.isNotNull(), F.struct(
        raw["id"].alias("id"), raw["user_account"].alias("user_account"),
        F.try_to_timestamp(raw["login_time"], F.lit(ISO_UTC)).alias("login_time"),
        raw["click_url"].alias("click_url")))


def parse_envelopes(raw: DataFrame, value: str = "value") -> DataFrame:
    """Add ``parsed`` plus ``op``, ``source_db``, ``source_table``, ``ts_ms``,
    ``before`` and ``after`` (typed row images) to raw change records."""
    v = F.try_parse_json(value)
    parsed = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return raw.select(
        "*", parsed.alias("parsed"),
        F.try_variant_get(v, "$.op", "string").alias("op"),
        F.try_variant_get(v, "$.source.db", "string").alias("source_db"),
        F.try_variant_get(v, "$.source.table", "string").alias("source_table"),
        F.try_variant_get(v, "$.ts_ms", "bigint").alias("ts_ms"),
        _typed_image(F.try_variant_get(v, "$.before", ROW_TEXT)).alias("before"),
        _typed_image(F.try_variant_get(v, "$.after", ROW_TEXT)).alias("after"))


def select_changes(raw: DataFrame, db: str, table: str, start_seq: int | None = None) -> DataFrame:
    """Parsed changes of one captured table, one per ``seq``, from ``start_seq`` on."""
    p = parse_envelopes(raw)
    keep = F.col("parsed") & (F.col("source_db") == F.lit(db)) & (F.col("source_table") == F.lit(table))
    if start_seq is not None:
        keep = keep & (F.col("seq") >= F.lit(start_seq))
    return p.where(keep).dropDuplicates(["seq"])


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw change records whose value does not parse."""
    return parse_envelopes(raw).where(~F.col("parsed")).drop(
        "parsed", "op", "source_db", "source_table", "ts_ms", "before", "after")


def decode(changes: DataFrame) -> DataFrame:
    """Signed row images: ``before`` at weight -1 and ``after`` at +1, nulls skipped."""
    images = F.filter(F.array(
        F.struct(F.lit(-1).alias("weight"), F.col("before").alias("img")),
        F.struct(F.lit(1).alias("weight"), F.col("after").alias("img"))),
        lambda x: x["img"].isNotNull())
    e = changes.select("seq", F.explode(images).alias("x"))
    return e.select("seq", F.col("x")["weight"].alias("weight"),
                    *[F.col("x")["img"][f].alias(f) for f in ROW_FIELDS])


def _image_text(img: Column) -> Column:
    return F.when(img.isNotNull(), F.struct(
        img["id"].alias("id"), img["user_account"].alias("user_account"),
        F.date_format(img["login_time"], ISO_UTC_OUT).alias("login_time"),
        img["click_url"].alias("click_url")))


def encode(changes: DataFrame, partitions: int = 4) -> DataFrame:
    """Envelopes as JSON text with a partition chosen by ``seq`` (round robin).

    Needs a UTC session for the time text (see ``use_utc``).
    """
    env = F.struct(_image_text(F.col("before")).alias("before"),
                   _image_text(F.col("after")).alias("after"),
                   F.col("op").alias("op"), F.col("seq").alias("seq"))
    return changes.select(
        "seq", F.pmod(F.col("seq"), F.lit(partitions)).cast("int").alias("kafka_partition"),
        F.to_json(env, {"ignoreNullFields": "false"}).alias("value"))


def latest_images(changes: DataFrame) -> DataFrame:
    """Current content of the captured table: the newest change per id, deletes removed.

    The newest change per id is found with a partial ``max_by`` aggregate, so a
    row changed very often does not gather its changes in one task.
    """
    img = F.coalesce(F.col("after"), F.col("before"))
    keyed = changes.select(img["id"].alias("id"), "seq", "op", "after")
    newest = keyed.groupBy("id").agg(F.max_by(F.struct("op", "after"), "seq").alias("n"))
    alive = newest.where(F.col("n")["after"].isNotNull() & (F.col("n")["op"] != F.lit("d")))
    a = F.col("n")["after"]
    return alive.select("id", *[a[f].alias(f) for f in ROW_FIELDS[1:]])


def after_image_rows(changes: DataFrame, zone: str = "UTC") -> DataFrame:
    """Flattened after images (deletes skipped): login time as local text, account, URL."""
    a = F.col("after")
    use_utc(changes.sparkSession)
    local = F.date_format(F.from_utc_timestamp(a["login_time"], zone), "yyyy-MM-dd HH:mm:ss")
    return changes.where(a.isNotNull()).select(
        "seq", local.alias("login_time"), a["user_account"].alias("user_account"),
        a["click_url"].alias("click_url"))
