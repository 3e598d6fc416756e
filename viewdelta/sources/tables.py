"""Opening base tables and stored results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table; with ``schema`` the file's schema is not trusted or inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_tables(spark: SparkSession, sources: Mapping[str, str]) -> dict[str, DataFrame]:
    """Open every ``name -> path`` source lazily; nothing is scanned until a job runs."""
    return {name: read_table(spark, path) for name, path in sources.items()}


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (all rows) and ``column_count``.

    Each count is a separate global aggregate (partial counts per task, one final row), stacked
    with a union; only the column count comes from the schema.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
