"""Change-log streams survive a restart: no row twice, none lost, whatever the batch boundaries."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from conftest import data_dir
from oracle_compare import bag
from viewdelta.operators.changes import collect_changes
from viewdelta.plans.procurement import LOG_OF, MODULE_KEYS, MODULES, Procurement
from viewdelta.sources.changes import change_log_schema
from viewdelta.streaming import jobs
from viewdelta.streaming.jobs import (change_streams, changes_since_stream, current_volume, drained, late_alerts_stream,
                                      run_to_sink, run_volume, seed_keys_stream)


def landing(spark, src, root):
    """Landing folders built by the test: each log split into three files by landing time."""
    folders, parts = {}, {}
    for t in MODULES:
        log = src.log(t)
        q = log.selectExpr("percentile_approx(load_ts, array(0.33, 0.66)) AS q").first()["q"]
        cuts = [(None, q[0]), (q[0], q[1]), (q[1], None)]
        parts[t] = []
        for i, (lo, hi) in enumerate(cuts):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("load_ts") > F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("load_ts") <= F.lit(hi))
            out = os.path.join(root, "parts", t, str(i))
            log.where(cond).coalesce(1).write.parquet(out)
            parts[t].append(out)
        folders[t] = os.path.join(root, "landing", t)
        os.makedirs(folders[t])
    return folders, parts


def deliver(parts, folders, index):
    for t, outs in parts.items():
        for f in os.listdir(outs[index]):
            if f.endswith(".parquet"):
                os.link(os.path.join(outs[index], f), os.path.join(folders[t], f"{index}-{f}"))


def test_stream_sinks_across_restarts(spark):
    d = data_dir("sf0.001")
    src = Procurement(spark, d)
    root = tempfile.mkdtemp(prefix="viewdelta-streams-")
    folders, parts = landing(spark, src, root)
    sources = {t: folders[t] for t in MODULES}
    sinks = {name: (os.path.join(root, name, "out"), os.path.join(root, name, "ckpt"))
             for name in ("changes", "seeds", "volume")}
    for i in range(3):
        deliver(parts, folders, i)
        stream = change_streams(spark, sources, files_per_trigger=1)
        run_to_sink(changes_since_stream(stream, src.cutoff), *sinks["changes"])
        run_to_sink(seed_keys_stream(change_streams(spark, sources, files_per_trigger=1), src.cutoff), *sinks["seeds"])
        run_volume(change_streams(spark, sources, files_per_trigger=1), *sinks["volume"])
    got = spark.read.parquet(sinks["changes"][0])
    assert bag(got.collect()) == bag(collect_changes(src.logs(), src.cutoff).collect())
    seeds = spark.read.parquet(sinks["seeds"][0])
    assert seeds.count() == seeds.distinct().count() == src.seeds().count()
    volume = {(r["table_name"], r["window_start"]): r["n_rows"] for r in current_volume(spark, sinks["volume"][0]).collect()}
    logs = None
    for t in MODULES:
        part = src.log(t).select(F.lit(t).alias("table_name"), "UpdateTimestamp")
        logs = part if logs is None else logs.unionByName(part)
    expected = logs.where(F.col("UpdateTimestamp").isNotNull()).groupBy(
        "table_name", F.date_trunc("hour", "UpdateTimestamp").alias("w")).count().collect()
    assert volume == {(r["table_name"], r["w"]): r["count"] for r in expected}


def test_logs_stored_as_folders_give_the_same_rows_and_later_calls_resume(spark):
    d = data_dir("sf0.001")
    src = Procurement(spark, d)
    root = tempfile.mkdtemp(prefix="viewdelta-folders-")
    for name in ("refresh_runs", "contract_view", *MODULES):
        os.symlink(src.path(name), os.path.join(root, f"{name}.parquet"))
    for t in MODULES:
        src.log(t).repartition(3).write.parquet(os.path.join(root, f"{LOG_OF[t]}.parquet"))
    for job in (jobs.stream_changes_since, jobs.stream_late_alerts, jobs.stream_change_volume):
        rows = bag(job(spark, d).collect())
        assert rows and bag(job(spark, root).collect()) == rows
    before = jobs.stream_changes_since(spark, root).count()
    key = MODULE_KEYS["project_documents"]
    # A change made up for the test; the next call reads only the file it is in.
    new = spark.createDataFrame([("made-up", datetime(2026, 1, 1), datetime(2026, 1, 2))], change_log_schema(key))
    new.coalesce(1).write.mode("append").parquet(os.path.join(root, "project_changes.parquet"))
    after = jobs.stream_changes_since(spark, root)
    assert after.count() == before + 1 and after.where("key = 'made-up'").count() == 1


def test_late_alerts_keep_rows_of_a_log_that_lags_by_weeks(spark):
    root = tempfile.mkdtemp(prefix="viewdelta-alerts-")
    stream = {}
    for t, day in (("project_documents", 28), ("supplier_profiles", 10)):
        stream[t] = os.path.join(root, t)
        os.makedirs(stream[t])
    for t, day in (("project_documents", 28), ("supplier_profiles", 10)):  # changes made up for the test
        row = (t, datetime(2025, 11, day - 5), datetime(2025, 11, day))
        spark.createDataFrame([row, row], change_log_schema(MODULE_KEYS[t])).write.mode("append").parquet(stream[t])
        found = drained(late_alerts_stream(change_streams(spark, stream)), os.path.join(root, "state"))
    assert sorted((r.table_name, r.lag_hours) for r in found.collect()) == [
        ("project_documents", 120.0), ("supplier_profiles", 120.0)]
