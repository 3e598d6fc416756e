"""Change logs: one row per create, update or delete of a module row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

UPDATE_TS = "UpdateTimestamp"
LOAD_TS = "load_ts"


def change_log_schema(key_col: str) -> StructType:
    """Declared schema of a change log: the module key, when it changed, when it landed."""
    return StructType([
        StructField(key_col, StringType(), True),
        StructField(UPDATE_TS, TimestampNTZType(), True),
        StructField(LOAD_TS, TimestampNTZType(), True),
    ])


def read_change_log(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """Read a change log with its declared schema (no inference, extra columns ignored)."""
    return spark.read.schema(change_log_schema(key_col)).parquet(path)
