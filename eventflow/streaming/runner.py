"""Running streaming queries, to the end of the available data or on and on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, path: str | None = None) -> None:
    """Start with the available-now trigger and wait until all input is processed.

    Progress is kept in the writer's checkpoint location, so running again
    later processes only what arrived since, and a restart after a failure
    neither loses nor repeats committed output.
    """
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run(writer: DataStreamWriter, every_ms: int | None = None) -> StreamingQuery | None:
    """Process what is available and return nothing, or keep running and return the running query.

    With ``every_ms`` new input is taken in, and progress saved, at that interval.
    """
    if every_ms is None:
        return run_available(writer)
    return writer.trigger(processingTime=f"{every_ms} milliseconds").start()


def to_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """Exactly-once file sink: the sink's own log lists committed files."""
    return (df.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", checkpoint).option("path", path))
