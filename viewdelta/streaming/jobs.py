"""Change logs read as streams, in landing order, with progress kept in checkpoints.

Each log is a file stream (one Parquet file or a landing folder of files, processed in arrival
order) read with its declared schema. Results go to exactly-once file sinks or to
``foreachBatch`` writers that are idempotent per batch id, so a restart from the same
checkpoint neither repeats nor loses a micro-batch. Every job keeps its checkpoint and results in
one folder per data set and cutoff: a later call reads only what has landed since.
``Trigger.AvailableNow`` drains what has landed and stops, which suits scheduled refreshes.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewdelta.functions.keys import seconds_between, ts_literal
from viewdelta.plans.procurement import LOG_OF, MODULE_KEYS, MODULES, STORED_VIEW, Procurement
from viewdelta.plans.refresh import _now, refreshed_view
from viewdelta.session import path_exists, state_dir
from viewdelta.sources.changes import LOAD_TS, UPDATE_TS, change_log_schema

STREAM_COLUMNS = ["table_name", "key", UPDATE_TS, LOAD_TS]


def change_stream(spark: SparkSession, path: str, key_col: str, table_name: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """One change log as a stream of ``table_name, key, UpdateTimestamp, load_ts``."""
    reader = spark.readStream.schema(change_log_schema(key_col))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select(F.lit(table_name).alias("table_name"), F.col(key_col).alias("key"),
                                       UPDATE_TS, LOAD_TS)


def change_streams(spark: SparkSession, sources: Mapping[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """All logs as one stream; ``sources`` maps table name to path."""
    out = None
    for table, path in sources.items():
        s = change_stream(spark, path, MODULE_KEYS[table], table, files_per_trigger)
        out = s if out is None else out.unionByName(s)
    return out


def log_sources(data_dir: str) -> dict[str, str]:
    """Stream sources for the three logs stored as ``<data_dir>/<log>.parquet``, a file or a folder.

    A file stream takes a plain path for a folder; as a pattern it may name a single file too.
    """
    return {t: f"{data_dir.rstrip('/')}/{LOG_OF[t]}.parque[t]" for t in MODULES}


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "append") -> None:
    """Drain the stream into a Parquet sink (exactly once through the sink's metadata log)."""
    q = (df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).trigger(availableNow=True).start())
    q.awaitTermination()


def changes_since_stream(changes: DataFrame, cutoff: str) -> DataFrame:
    """``(table_name, key)`` of every change at or after the cutoff; null keys and repeats kept."""
    return changes.where(F.col(UPDATE_TS) >= ts_literal(cutoff)).select("table_name", "key")


def seed_keys_stream(changes: DataFrame, cutoff: str) -> DataFrame:
    """Each changed ``(table_name, key)`` once over the whole stream (seen keys kept as state)."""
    return changes.where((F.col(UPDATE_TS) >= ts_literal(cutoff)) & F.col("key").isNotNull()) \
        .select("table_name", "key").dropDuplicates(["table_name", "key"])


def late_alerts_stream(changes: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Rows landing more than ``max_lag_hours`` after they happened, each distinct row once.

    Every late row seen stays in the state: one log may lag behind another by weeks, so a
    watermark over all of them would drop rows. Only late rows get that far.
    """
    lag_hours = seconds_between(UPDATE_TS, LOAD_TS) / F.lit(3600.0)
    late = changes.where(F.col("key").isNotNull() & F.col(UPDATE_TS).isNotNull() & (lag_hours > max_lag_hours))
    return late.dropDuplicates(STREAM_COLUMNS).withColumn("lag_hours", lag_hours)


def drained(df: DataFrame, state: str) -> DataFrame:
    """All rows that the stream has given so far, after it has read what is new since the last call."""
    run_to_sink(df, f"{state}/out", f"{state}/checkpoint")
    spark = df.sparkSession
    if not path_exists(spark, f"{state}/out"):  # no file has landed yet
        return spark.createDataFrame([], df.schema)
    return spark.read.schema(df.schema).parquet(f"{state}/out")


def stream_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes at or after the cutoff from the log streams, as ``(table_name, key)`` rows."""
    src = Procurement(spark, data_dir)
    return drained(changes_since_stream(change_streams(spark, log_sources(data_dir)), src.cutoff),
                   state_dir(spark, "stream_changes_since", src.data_dir, src.cutoff))


def stream_seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changed keys from the log streams, each emitted once."""
    src = Procurement(spark, data_dir)
    return drained(seed_keys_stream(change_streams(spark, log_sources(data_dir)), src.cutoff),
                   state_dir(spark, "stream_seed_keys", src.data_dir, src.cutoff))


def stream_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows that landed more than a day after they happened."""
    return drained(late_alerts_stream(change_streams(spark, log_sources(data_dir))),
                   state_dir(spark, "stream_late_alerts", data_dir.rstrip("/")))


def hourly_volume_stream(changes: DataFrame) -> DataFrame:
    """Rows per log and hour of change time; state holds one count per (log, hour)."""
    return (changes.where(F.col(UPDATE_TS).isNotNull())
            .groupBy("table_name", F.window(UPDATE_TS, "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select("table_name", F.col("w.start").alias("window_start"), "n_rows"))


def run_volume(changes: DataFrame, updates_dir: str, checkpoint: str) -> None:
    """Drain the hourly counts in update mode; each batch's changed windows land in their own folder.

    A replayed batch overwrites its own folder, so the writes are idempotent per batch id.
    """
    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    q = (hourly_volume_stream(changes).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_volume(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest count of every (log, hour) across the written updates."""
    updates = spark.read.parquet(updates_dir)
    newest = Window.partitionBy("table_name", "window_start").orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(newest)).where("_r = 1") \
        .select("table_name", "window_start", F.col("n_rows").cast("bigint"))


def stream_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly change volume per log, late rows counted in the hour they happened."""
    run = state_dir(spark, "stream_change_volume", data_dir.rstrip("/"))
    run_volume(change_streams(spark, log_sources(data_dir)), f"{run}/updates", f"{run}/checkpoint")
    return current_volume(spark, f"{run}/updates")


class StreamingRefresh:
    """Apply each micro-batch of changes to the stored contract_view.

    Each attempt at a batch writes to a new folder below ``<state_dir>/views`` and is committed by
    a marker in ``<state_dir>/commits``. A batch reads the newest committed version (the original
    stored result before the first) and the tables as they are then; one that is committed already
    is not applied again. Applying the batches one after another gives the same rows as one refresh
    over all their changes.
    """

    def __init__(self, spark: SparkSession, src: Procurement, stored_path: str, state_dir: str, cutoff: str):
        self.spark, self.src, self.stored_path = spark, src, stored_path
        self.state_dir, self.cutoff = state_dir, cutoff

    def last_commit(self) -> tuple[int, str]:
        """Number and path of the newest committed version; -1 and the stored result if there is none."""
        row = None
        if path_exists(self.spark, f"{self.state_dir}/commits"):
            commits = self.spark.read.schema("batch_id bigint, path string").parquet(f"{self.state_dir}/commits")
            row = commits.orderBy(F.col("batch_id").desc()).first()
        return (row["batch_id"], row["path"]) if row else (-1, self.stored_path)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last_id, last_path = self.last_commit()
        if batch_id <= last_id:
            return
        seeds = batch.where((F.col(UPDATE_TS) >= ts_literal(self.cutoff)) & F.col("key").isNotNull()) \
            .select("table_name", "key").distinct()
        if seeds.isEmpty():
            return
        out = refreshed_view(self.src, self.spark.read.parquet(last_path), seeds, _now())
        path = f"{self.state_dir}/views/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        out.write.parquet(path)
        marker = self.spark.createDataFrame([(batch_id, path)], "batch_id bigint, path string")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.state_dir}/commits/batch={batch_id}")

    def run(self, changes: DataFrame, checkpoint: str) -> DataFrame:
        q = (changes.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return self.spark.read.parquet(self.last_commit()[1])


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep contract_view fresh from the log streams, one refreshed version per micro-batch."""
    src = Procurement(spark, data_dir)
    run = state_dir(spark, "streaming_refresh", src.data_dir, src.cutoff)
    job = StreamingRefresh(spark, src, src.path(STORED_VIEW), run, src.cutoff)
    return job.run(change_streams(spark, log_sources(data_dir)), f"{run}/checkpoint")
