"""Resumable keyed running sums written to a keyed table.

The running totals are Spark's own streaming aggregate in update mode, whose
state and source offsets live in the checkpoint.  Each micro-batch's changed
totals replace the previous values in the target table (a merge by key), so
replaying a batch after a failure writes the same totals again and no word is
counted twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.sinks.jdbc import upsert
from eventflow.sinks.tables import merge_keyed
from eventflow.streaming.runner import run


def keyed_totals_to_table(tokens: DataFrame, key: str, table: str, checkpoint: str,
                          every_ms: int | None = None, jdbc: dict | None = None) -> StreamingQuery | None:
    """Maintain ``(key, total)`` in ``table`` from a stream of key occurrences.

    With ``jdbc`` (``url``, ``table`` and optional ``properties``) totals are
    upserted into a database table instead, in batches (see ``sinks.jdbc``).
    ``every_ms`` keeps the job running, saving progress at that interval; the
    running query is returned.
    """
    totals = tokens.groupBy(key).agg(F.count(F.lit(1)).alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if jdbc:
            upsert(batch, jdbc["url"], jdbc["table"], [key], jdbc.get("properties"))
        else:
            merge_keyed(batch.sparkSession, batch, table, [key])

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    return run(writer, every_ms)
