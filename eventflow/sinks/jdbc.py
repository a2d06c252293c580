"""Database tables over JDBC: batched appends and keyed upserts.

Appends use Spark's JDBC writer, which inserts in batches of ``batchsize``
rows from every task in parallel; failed tasks are retried by Spark
(``spark.task.maxFailures``), so appends are at least once.  Upserts first
write the rows to a staging table of their own, then run one statement inside the
database, retried a few times; running the same upsert twice leaves the same content.
The statement is ``MERGE``, or for MySQL and MariaDB, which lack it, an insert that
updates on duplicate keys.
The database, URL and credentials are the caller's; none are built in.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

BATCH_ROWS = 1000
RETRIES = 5


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           batch_rows: int = BATCH_ROWS) -> None:
    """Insert all rows into ``table`` in batches of ``batch_rows``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    df.write.jdbc(url, table, mode="append", properties=props)


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """Standard ``MERGE`` replacing rows of ``target`` by key from ``staging``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{c} = s.{c}" for c in values)
    cols = ", ".join(columns)
    src = ", ".join(f"s.{c}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {update}" if values else ""
    return (f"MERGE INTO {target} t USING {staging} s ON {on}{matched} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({src})")


def mysql_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """The same for MySQL and MariaDB, by the unique key that ``target`` has on ``keys``."""
    values = [c for c in columns if c not in keys] or keys
    cols, src = ", ".join(columns), ", ".join(f"s.{c}" for c in columns)
    update = ", ".join(f"{c} = s.{c}" for c in values)
    return f"INSERT INTO {target} ({cols}) SELECT {src} FROM {staging} s ON DUPLICATE KEY UPDATE {update}"


def _execute(df: DataFrame, url: str, sql: str, properties: dict[str, str]) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    for attempt in range(RETRIES):
        try:
            conn = jvm.java.sql.DriverManager.getConnection(url, props)
            try:
                conn.createStatement().executeUpdate(sql)
            finally:
                conn.close()
            return
        except Exception:
            if attempt == RETRIES - 1:
                raise
            time.sleep(0.2 * (attempt + 1))


def upsert(df: DataFrame, url: str, table: str, keys: Sequence[str],
           properties: dict[str, str] | None = None, batch_rows: int = BATCH_ROWS) -> None:
    """Insert or replace rows of ``table`` by ``keys`` (one row per key in ``df``).

    A missing table is created, except in MySQL and MariaDB: there it must exist and have a
    primary or unique key on ``keys``, by which the database finds the rows to replace.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    df.write.jdbc(url, staging, mode="errorifexists", properties=props)
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        statement = mysql_statement(table, staging, keys, df.columns)
    else:
        df.limit(0).write.jdbc(url, table, mode="append", properties=props)
        statement = merge_statement(table, staging, keys, df.columns)
    try:
        _execute(df, url, statement, props)
    finally:
        _execute(df, url, f"DROP TABLE {staging}", props)
