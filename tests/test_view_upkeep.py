"""Jobs that keep contract_view and other workflows' results up to date, over the given tables."""

import tempfile
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle_compare import bag
from viewdelta.operators.changes import readable_keys, recent_changes
from viewdelta.operators.closure import propagate_once, shared_rows
from viewdelta.operators.workflow import WorkflowStep
from viewdelta.plans import ( components, direct_refresh, join_candidates, refresh,
                             supplier_report, view_history)
from viewdelta.plans.procurement import BASE_KEYS, STORED_VIEW, VIEW_COLUMNS, P, Procurement

DATA = data_dir("sf0.001")


def without_time(df):
    return bag(df.select(*VIEW_COLUMNS).collect())


def test_component_index_equals_labels_of_current_rows(spark):
    """Keys that a change reached have the labels that the current rows give them."""
    index = {(r[0], r[1]): r[2] for r in components.component_index(spark, DATA).collect()}
    fresh = {(r[0], r[1]): r[2] for r in components.row_components(spark, DATA).collect()}
    src = Procurement(spark, DATA)
    graph = components.IndexedTables(src.modules(), components.KEYS, components.VIEW_LINKS,
                                     components.stored_components(src.table(STORED_VIEW), components.STORED_KEYS))
    reached = {tuple(r) for r in graph.closure(readable_keys(recent_changes(src.logs(), src.cutoff))).collect()}
    assert set(fresh) <= set(index) and reached & set(fresh)
    assert all((index.get(k) == fresh.get(k)) for k in reached)


def test_feed_turns_the_old_table_into_the_new_one(spark):
    src = Procurement(spark, DATA)
    update = refresh.ViewUpdate(src, src.table(STORED_VIEW))
    rows = defaultdict(int, without_time(src.table(STORED_VIEW)))
    for r in update.feed().collect():
        rows[tuple(r)[:-2]] += r["n"] if r["operation"] == "insert" else -r["n"]
    assert {k: n for k, n in rows.items() if n} == dict(without_time(update.table("2030-01-01 00:00:00")))
    state = tempfile.mkdtemp(prefix="viewdelta-feed-")
    for _ in range(2):
        refresh.ViewRefresh(spark, DATA, state, with_feed=True).run()
    runs = sorted(r[0] for r in spark.read.parquet(f"{state}/runs").where("status = 'succeeded'").select("run_id").collect())
    assert [spark.read.parquet(f"{state}/feeds/run-{i}").isEmpty() for i in runs] == [False, True]


def test_direct_refresh_rebuilds_touched_projects_only(spark):
    src = Procurement(spark, DATA)
    stored, seeds = src.table(STORED_VIEW), src.seeds()
    touched = {r[0] for r in direct_refresh.touched_projects(src, stored, seeds).collect()}
    full = [tuple(r) for r in refresh.full_view(src).collect() if r[P + "id"] in touched]
    kept = [tuple(r) for r in stored.select(*VIEW_COLUMNS).collect() if r[P + "id"] not in touched]
    assert touched and without_time(direct_refresh.direct_refresh(spark, DATA)) == bag(full + kept)


def test_shared_rows_are_those_of_results_that_no_later_step_reads(spark):
    steps = [WorkflowStep("ab", "a", ("b",), "b", ("id",), "inner"), WorkflowStep("abc", "ab", ("c",), "c", ("cid",), "left")]
    tables = {"a": spark.createDataFrame([(1, 7, 5), (2, 7, 6), (3, 8, None)], "aid int, b int, c int"),
              "b": spark.createDataFrame([(7,), (9,)], "id int"), "c": spark.createDataFrame([(5,), (4,)], "cid int")}
    rows = {}
    for r in shared_rows(tables, {"a": "aid", "b": "id", "c": "cid"}, steps).collect():
        rows.setdefault((r.link_id, bytes(r.value)), set()).add(r.table_name + r.key)
    assert {step for step, _ in rows} == {1}
    assert sorted(map(sorted, rows.values())) == [["a1", "b7", "c5"], ["a2", "b7"], ["a3"], ["b9"], ["c4"]]


def test_join_candidates_equal_sets_of_values(spark):
    src = Procurement(spark, DATA)
    columns = {(t, f.name): [r[0] for r in src.table(t).select(f.name).collect() if r[0] is not None]
               for t in BASE_KEYS for f in src.table(t).schema if f.dataType.simpleString() == "string"}
    want = {}
    for (t, c), values in columns.items():
        for key in BASE_KEYS.items():
            held = set(columns[key])
            if (t, c) != key and held & set(values):
                want[(t, c, *key)] = (len(set(values)), len(held & set(values)), sum(v in held for v in values))
    got = {(r.from_table, r.from_column, r.to_table, r.to_column): (r.distinct_values, r.matched_values, r.matched_rows)
           for r in join_candidates.join_candidates(spark, DATA).collect()}
    assert got == want


def test_history_holds_the_table_of_every_day(spark):
    """Each day's table equals what a direct refresh of the day before it gives."""
    src = Procurement(spark, DATA)
    job = view_history.ViewHistory(spark, DATA, tempfile.mkdtemp(prefix="viewdelta-history-"))
    versions = job.run().collect()
    changes = recent_changes(src.logs(), src.cutoff).withColumn("day", F.to_date("load_ts")).where("key IS NOT NULL").cache()
    days = sorted(r[0] for r in changes.select("day").distinct().collect())
    copies = lambda df: Counter({tuple(r)[:-1]: r["n"] for r in df.select(*VIEW_COLUMNS, "n").collect()})
    table, path = src.table(STORED_VIEW), tempfile.mkdtemp(prefix="viewdelta-days-")
    for day in days:
        seeds = readable_keys(changes.where(F.col("day") == F.lit(day)))
        direct_refresh.directly_refreshed(src, table, seeds, "2030-01-01 00:00:00")[0].write.parquet(f"{path}/{day}")
        table = spark.read.parquet(f"{path}/{day}")
        want = without_time(table)
        assert want == copies(job.as_of(day))
        assert want == Counter({tuple(r)[:12]: r["n"] for r in versions if (r["valid_from"] is None or r["valid_from"] <= day)
                                and (r["valid_to"] is None or r["valid_to"] > day)})
    assert len(days) > 2 and copies(job.as_of(days[0] - timedelta(days=1))) == without_time(src.table(STORED_VIEW))
    again = view_history.ViewHistory(spark, DATA, job.state_dir)  # nothing has landed since
    assert bag(again.run().collect()) == bag(versions) and again.own_runs().count() == 1


def test_supplier_report_follows_the_feed(spark):
    src = Procurement(spark, DATA)
    stored = src.table(STORED_VIEW)
    report = lambda view: {tuple(r)[:2]: tuple(r)[2:4] for r in supplier_report.supplier_report(view).collect()}
    old, new = report(stored), report(refresh.ViewUpdate(src, stored).table("2030-01-01 00:00:00"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in supplier_report.supplier_report_refresh(spark, DATA).collect()}
    assert got == {line: (*counts, old.get(line) != counts) for line, counts in new.items()}
    assert {changed for *_, changed in got.values()} == {False, True}


def test_supplier_report_counts_what_is_left(spark):
    """A project that keeps one of two rows still counts; a line without rows is told apart from one with nulls."""
    schema = ", ".join(f"{c} string" for c in (*supplier_report.LINE, *supplier_report.COUNTED.values()))
    view = spark.createDataFrame([("s", "open", "p", "c"), ("s", "open", "p", "d"), ("t", None, "q", None), (None, None, None, None)], schema)
    feed = spark.createDataFrame([("s", "open", "p", "c", "delete", 1), ("t", None, "q", None, "delete", 1),
                                  ("u", None, "q", None, "insert", 2)], schema + ", operation string, n long")
    got = supplier_report.updated_report(supplier_report.supplier_report(view), view, feed).collect()
    assert {tuple(r) for r in got} == {("s", "open", 1, 1, 1, True), ("t", None, 0, 0, 0, True), ("u", None, 1, 0, 2, True),
                                       (None, None, 0, 0, 1, False)}
