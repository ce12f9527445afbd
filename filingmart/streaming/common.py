"""Shared pieces of the streaming jobs: where they keep state, how they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from filingmart import session


# Layout version of the streaming jobs' checkpoints and sinks.  Raise it when
# a job's plan or state changes so it starts fresh instead of resuming from
# an incompatible checkpoint.
STATE_VERSION = 3


def stream_root(spark: SparkSession, data_root: str, name: str) -> str:
    return f"{session.warehouse_root(spark, data_root)}/streams/v{STATE_VERSION}/{name}"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop; safe to call again later."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append a stateless stream to Parquet files, each micro-batch exactly once."""
    writer = df.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_caught_up(writer, checkpoint, path)
