"""Sinks: session views for downstream SQL and write-once folders for results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name``, replacing an earlier result, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet and return the written table.

    Writing with ``errorifexists`` guarantees a result never lands over the table it was read
    from; the returned DataFrame reads the files back, so later steps see exactly what was kept.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
