"""Incremental refresh equals a full recompute; the streaming refresh equals the batch one."""

import os
import tempfile
from datetime import timedelta
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from oracle_compare import bag
from viewdelta.operators.changes import stacked
from viewdelta.operators.closure import propagate
from viewdelta.operators.graph import Link
from viewdelta.operators.workflow import WorkflowStep
from viewdelta.plans import refresh
from viewdelta.plans.procurement import MODULE_KEYS, MODULES, STORED_VIEW, VIEW_COLUMNS, Procurement
from viewdelta.sources.changes import change_log_schema
from viewdelta.streaming.jobs import StreamingRefresh, change_streams

KEYS = {"project": ["p_id"], "supplier": ["s_id"], "contract": ["c_id"]}
LINKS = [Link("project", ["p_sup"], "supplier", ["s_id"]), Link("project", ["p_id"], "contract", ["c_proj"])]
COLS = ["p_id", "p_sup", "p_v", "s_id", "s_v", "c_id", "c_proj", "c_v"]
STORED_KEYS = {"project": "p_id", "supplier": "s_id", "contract": "c_id"}


def steps(second_how):
    return [WorkflowStep("ps", "project", ("p_sup",), "supplier", ("s_id",), "left"),
            WorkflowStep("psc", "ps", ("p_id",), "contract", ("c_proj",), second_how)]


def frames(spark, projects, suppliers, contracts):
    return {"project": spark.createDataFrame(projects, "p_id string, p_sup string, p_v int"),
            "supplier": spark.createDataFrame(suppliers, "s_id string, s_v int"),
            "contract": spark.createDataFrame(contracts, "c_id string, c_proj string, c_v int")}


def changed(before, after):
    """Keys whose row was inserted, deleted or altered between two versions of a table."""
    b, a = {r[0]: r for r in before}, {r[0]: r for r in after}
    return {k for k in set(a) | set(b) if a.get(k) != b.get(k)}


ids = st.sampled_from(["1", "2", "3", "4"])
project_rows = st.lists(st.tuples(st.sampled_from(["P1", "P2", "P3"]), st.one_of(st.none(), st.sampled_from(["S1", "S2", "S9"])),
                                  st.integers(0, 2)), max_size=4, unique_by=lambda r: r[0])
supplier_rows = st.lists(st.tuples(st.sampled_from(["S1", "S2"]), st.integers(0, 2)), max_size=2, unique_by=lambda r: r[0])
contract_rows = st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3"]), st.one_of(st.none(), st.sampled_from(["P1", "P2", "P9"])),
                                   st.integers(0, 2)), max_size=4, unique_by=lambda r: r[0])


def test_refresh_job_is_idempotent_and_records_runs(spark):
    d = data_dir("sf0.001")
    state = tempfile.mkdtemp(prefix="viewdelta-refresh-")
    first = refresh.ViewRefresh(spark, d, state).run()
    rows1 = bag(first.select(*VIEW_COLUMNS).collect())
    second = refresh.ViewRefresh(spark, d, state).run()
    assert bag(second.select(*VIEW_COLUMNS).collect()) == rows1
    runs = spark.read.parquet(os.path.join(state, "runs"))
    statuses = sorted((r["run_id"], r["status"]) for r in runs.collect())
    first_id = statuses[0][0]
    assert statuses == [(first_id, "running"), (first_id, "succeeded"),
                        (first_id + 1, "running"), (first_id + 1, "succeeded")]
    second_window = runs.where(f"run_id = {first_id + 1} AND status = 'succeeded'").first()
    first_window = runs.where(f"run_id = {first_id} AND status = 'succeeded'").first()
    assert second_window["since_ts"] == first_window["until_ts"]


def split_logs(spark, src, root):
    """Write each log as two landing files (earlier and later halves by landing time)."""
    sources = {}
    for t in MODULES:
        log, key = src.log(t), None
        folder = os.path.join(root, t)
        median = log.selectExpr("percentile_approx(load_ts, 0.5) AS m").first()["m"]
        log.where(F.col("load_ts") <= F.lit(median)).coalesce(1).write.parquet(os.path.join(folder, "a"))
        log.where(F.col("load_ts") > F.lit(median)).coalesce(1).write.parquet(os.path.join(folder, "b"))
        sources[t] = folder
    return sources


def test_streaming_refresh_matches_batch_refresh_across_restart(spark):
    d = data_dir("sf0.001")
    src = Procurement(spark, d)
    root = tempfile.mkdtemp(prefix="viewdelta-stream-")
    # Landing folders built by the test: each log split into two files by landing time.
    folders = split_logs(spark, src, os.path.join(root, "logs"))
    landing = {t: os.path.join(root, "landing", t) for t in MODULES}
    for t, folder in folders.items():
        os.makedirs(landing[t])
        for part in sorted(os.listdir(os.path.join(folder, "a"))):
            if part.endswith(".parquet"):
                os.link(os.path.join(folder, "a", part), os.path.join(landing[t], "a-" + part))
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "checkpoint")
    job = StreamingRefresh(spark, src, src.path(STORED_VIEW), state, src.cutoff)
    job.run(change_streams(spark, landing, files_per_trigger=1), ckpt)
    for t, folder in folders.items():
        for part in sorted(os.listdir(os.path.join(folder, "b"))):
            if part.endswith(".parquet"):
                os.link(os.path.join(folder, "b", part), os.path.join(landing[t], "b-" + part))
    restarted = StreamingRefresh(spark, src, src.path(STORED_VIEW), state, src.cutoff)
    out = restarted.run(change_streams(spark, landing, files_per_trigger=1), ckpt)
    batch = refresh.refreshed_view(src, src.table(STORED_VIEW), None, "2030-01-01 00:00:00")
    expected = bag(batch.select(*VIEW_COLUMNS).collect())
    assert bag(out.select(*VIEW_COLUMNS).collect()) == expected
    # A stop between the commit and the stream's own record makes Spark hand over the batch again.
    last_id, last_path = restarted.last_commit()
    restarted.apply(all_changes(src), last_id)
    assert restarted.last_commit() == (last_id, last_path)
    assert bag(spark.read.parquet(last_path).select(*VIEW_COLUMNS).collect()) == expected


def all_changes(src):
    return stacked(src.logs(), lambda log, k: log.select(F.col(k).alias("key"), "UpdateTimestamp", "load_ts"))


def test_refresh_applies_changes_that_land_after_the_run(spark):
    d = data_dir("sf0.001")
    src = Procurement(spark, d)
    root = tempfile.mkdtemp(prefix="viewdelta-late-")
    tables = ["contract_view", "refresh_runs", *MODULES, "supplier_changes", "contract_changes"]
    for name in tables:
        os.symlink(src.path(name), os.path.join(root, f"{name}.parquet"))
    log = os.path.join(root, "project_changes.parquet")
    src.log("project_documents").write.parquet(log)
    state = os.path.join(root, "state")
    first = refresh.ViewRefresh(spark, root, state).run()
    until = spark.read.parquet(os.path.join(state, "runs")).where("status = 'succeeded'").first()["until_ts"]
    # Made up: a project outside the first refresh changed before the end of its window and landed later.
    key = MODULE_KEYS["project_documents"]
    kept = first.where(F.col(key).isNotNull()).where("refreshed_at < '2026-01-01'").select(key).orderBy(key).first()[0]
    row = [(kept, until - timedelta(days=3), until + timedelta(days=2))]
    spark.createDataFrame(row, change_log_schema(key)).write.mode("append").parquet(log)
    second = refresh.ViewRefresh(spark, root, state).run()
    assert first.where(F.col(key) == kept).agg(F.max("refreshed_at")).first()[0] \
        < second.where(F.col(key) == kept).agg(F.min("refreshed_at")).first()[0]
