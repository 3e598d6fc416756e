"""Jobs over the three change logs: seeds, windows, late rows, quality and sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.functions.keys import is_canonical_uuid, seconds_between, ts_literal
from viewdelta.operators.changes import (accumulate_keys as _accumulate, changes_since as _since,
                                         collect_changes as _collect, late_keys, window_filter)
from viewdelta.operators.ranking import top_k_per_group
from viewdelta.plans.procurement import CONTRACTS, MODULE_KEYS, MODULES, VIEW_WORKFLOW, Procurement
from viewdelta.session import new_output_dir
from viewdelta.sources.changes import LOAD_TS, UPDATE_TS
from viewdelta.sources.sinks import write_new


def stacked_logs(src: Procurement) -> DataFrame:
    """All three logs as ``table_name, key, UpdateTimestamp, load_ts`` (declared schemas)."""
    out = None
    for table, (log, key_col) in src.logs().items():
        part = log.select(F.lit(table).alias("table_name"), F.col(key_col).alias("key"), UPDATE_TS, LOAD_TS)
        out = part if out is None else out.unionByName(part)
    return out


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null changed keys per module table since the last successful refresh."""
    return Procurement(spark, data_dir).seeds()


def changes_since(spark: SparkSession, data_dir: str, since: str | None = None,
                  until: str = "2025-11-30 00:00:00") -> DataFrame:
    """Contract log keys with ``since <= UpdateTimestamp < until`` (since defaults to the cutoff)."""
    src = Procurement(spark, data_dir)
    return _since(src.log(CONTRACTS), MODULE_KEYS[CONTRACTS], since or src.cutoff, until)


def collect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row since the cutoff as a bag of ``(table_name, key)``, null keys kept."""
    src = Procurement(spark, data_dir)
    return _collect(src.logs(), src.cutoff)


def accumulate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed keys plus keys of changes made before the cutoff that landed after it."""
    src = Procurement(spark, data_dir)
    return _accumulate(src.seeds(), late_keys(src.logs(), src.cutoff))


def bad_reason():
    """Why a log row cannot be used, or null: 'null_key', 'null_timestamp', 'malformed_key'."""
    return (F.when(F.col("key").isNull(), "null_key")
            .when(F.col(UPDATE_TS).isNull(), "null_timestamp")
            .when(~is_canonical_uuid("key"), "malformed_key"))


def change_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean seeds since the cutoff from well-formed log rows; bad rows are quarantined.

    Writes ``change_quarantine`` (bad rows with a reason each) and ``clean_seeds`` to new folders
    and returns the clean seeds: ``table_name, key, last_update, n_changes``.
    """
    src = Procurement(spark, data_dir)
    logs = stacked_logs(src).withColumn("reason", bad_reason())
    logs.where(F.col("reason").isNotNull()).write.parquet(new_output_dir(spark, "change_quarantine"))
    good = logs.where(F.col("reason").isNull() & window_filter(UPDATE_TS, src.cutoff))
    seeds = good.groupBy("table_name", "key").agg(F.max(UPDATE_TS).alias("last_update"),
                                                  F.count(F.lit(1)).alias("n_changes"))
    return write_new(seeds, new_output_dir(spark, "clean_seeds"))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log rows that changed before the cutoff but landed at or after it, with their lag."""
    src = Procurement(spark, data_dir)
    cut = ts_literal(src.cutoff)
    late = stacked_logs(src).where(F.col("key").isNotNull() & (F.col(UPDATE_TS) < cut) & (F.col(LOAD_TS) >= cut))
    return late.select("table_name", "key", UPDATE_TS, LOAD_TS).distinct() \
        .withColumn("lag_seconds", seconds_between(UPDATE_TS, LOAD_TS))


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log compacted to one row per key (whole log), written as a compacted table."""
    src = Procurement(spark, data_dir)
    compact = stacked_logs(src).where(F.col("key").isNotNull()).groupBy("table_name", "key").agg(
        F.count(F.lit(1)).alias("n_changes"), F.min(UPDATE_TS).alias("first_update"),
        F.max(UPDATE_TS).alias("last_update"), F.max(LOAD_TS).alias("last_load"))
    return write_new(compact, new_output_dir(spark, "compacted_change_log"))


def change_frequency_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most often changed keys per log since the cutoff (ties: key ascending)."""
    src = Procurement(spark, data_dir)
    counts = stacked_logs(src).where(F.col("key").isNotNull() & window_filter(UPDATE_TS, src.cutoff)) \
        .groupBy("table_name", "key").agg(F.count(F.lit(1)).alias("n_changes"))
    top = top_k_per_group(counts, "table_name", MODULES, k, [F.col("n_changes").desc(), F.col("key").asc()])
    return top.select("table_name", "rank", "key", "n_changes")


def change_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health row per log: nulls, repeats, malformed and unknown keys, late rows."""
    src = Procurement(spark, data_dir)
    logs = stacked_logs(src)
    cut = ts_literal(src.cutoff)
    base = logs.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col(UPDATE_TS).isNull()).alias("null_timestamps"),
        F.count_if(F.col("key").isNotNull() & ~is_canonical_uuid("key")).alias("malformed_keys"),
        F.count_if((F.col(UPDATE_TS) < cut) & (F.col(LOAD_TS) >= cut)).alias("late_rows"))
    distinct_rows = logs.distinct().groupBy("table_name").agg(F.count(F.lit(1)).alias("_distinct"))
    existing = None
    for t in MODULES:
        part = src.table(t).select(F.lit(t).alias("table_name"), F.col(MODULE_KEYS[t]).alias("key"))
        existing = part if existing is None else existing.unionByName(part)
    unknown = (logs.where(F.col("key").isNotNull() & is_canonical_uuid("key")).select("table_name", "key")
               .distinct().join(existing, ["table_name", "key"], "left_anti")
               .groupBy("table_name").agg(F.count(F.lit(1)).alias("unknown_keys")))
    names = spark.createDataFrame([(t,) for t in MODULES], "table_name string")
    out = names.join(base, "table_name", "left").join(distinct_rows, "table_name", "left") \
        .join(unknown, "table_name", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("table_name", z("rows").alias("rows"), z("null_keys").alias("null_keys"),
                      z("null_timestamps").alias("null_timestamps"),
                      (z("rows") - z("_distinct")).alias("repeated_rows"),
                      z("malformed_keys").alias("malformed_keys"), z("unknown_keys").alias("unknown_keys"),
                      z("late_rows").alias("late_rows"))


def changes_per_run_window(spark: SparkSession, data_dir: str, workflow: str = VIEW_WORKFLOW) -> DataFrame:
    """Log rows and distinct keys inside each succeeded run's window, zero counts included.

    The range condition ``since_ts <= UpdateTimestamp < until_ts`` is evaluated as an equi-join
    on calendar day (each window is listed once per day it covers) followed by the exact range
    filter, so neither side is broadcast blindly and no pairs are built beyond one day.
    """
    src = Procurement(spark, data_dir)
    runs = src.table("refresh_runs").where((F.col("workflow_name") == workflow) & (F.col("status") == "succeeded"))
    days = runs.select("run_id", "since_ts", "until_ts",
                       F.explode(F.sequence(F.to_date("since_ts"), F.to_date("until_ts"))).alias("_day"))
    logs = stacked_logs(src).where(F.col(UPDATE_TS).isNotNull()).withColumn("_day", F.to_date(UPDATE_TS))
    hits = logs.join(days, "_day").where((F.col(UPDATE_TS) >= F.col("since_ts")) & (F.col(UPDATE_TS) < F.col("until_ts")))
    counts = hits.groupBy("run_id", "table_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                                      F.count_distinct("key").alias("n_keys"))
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in MODULES])).alias("table_name"))
    return grid.join(counts, ["run_id", "table_name"], "left").select(
        "run_id", "table_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_keys"))


def approx_seed_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct changed keys per log since the cutoff."""
    src = Procurement(spark, data_dir)
    rows = stacked_logs(src).where(F.col("key").isNotNull() & window_filter(UPDATE_TS, src.cutoff))
    est = rows.groupBy("table_name").agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))
    names = spark.createDataFrame([(t,) for t in MODULES], "table_name string")
    return names.join(est, "table_name", "left").select(
        "table_name", F.coalesce(F.col("approx_keys"), F.lit(0.0)).alias("approx_keys"))


def change_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of landing delay (seconds) per log."""
    src = Procurement(spark, data_dir)
    lag = stacked_logs(src).where(F.col(UPDATE_TS).isNotNull()).withColumn(
        "lag", seconds_between(UPDATE_TS, LOAD_TS))
    q = lag.groupBy("table_name").agg(F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("table_name", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
