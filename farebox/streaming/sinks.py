"""Helpers for idempotent ``foreachBatch`` sinks and stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; a replayed batch rewrites
    its own partitions with the same rows."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its sources, re-raising failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")


def trip_file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int = 4
) -> DataFrame:
    """Rows of trip files as they arrive below ``path`` (any folder depth),
    oldest file first, a few files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        .parquet(path)
    )
