"""Change propagation and refresh jobs for ``contract_view``.

``contract_view`` is ``project_documents`` left join ``supplier_profiles`` on the project's
supplier, then left join ``contract_details`` on the contract's project. Seeds are the keys the
three change logs recorded since the last successful refresh; the closure of the seeds is the
set of keys whose result rows may have changed.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewdelta import session
from viewdelta.functions.keys import ts_literal
from viewdelta.operators.changes import accumulate_keys, late_keys, stacked
from viewdelta.operators.closure import closure_incidence, expand, propagate as _propagate
from viewdelta.operators.component_index import IndexedTables, stored_components
from viewdelta.operators.refresh import (apply_refresh as _apply, bag_difference, change_feed, impacted_rows as _impacted,
                                         touched_rows)
from viewdelta.operators.workflow import evaluate_steps
from viewdelta.plans.procurement import (C, CONTRACTS, MODULE_KEYS, MODULES, P, PROJECTS, REFRESHED_AT, S,
                                         STORED_VIEW, SUPPLIERS, VIEW_COLUMNS, VIEW_LINKS, VIEW_STEPS,
                                         VIEW_WORKFLOW, Procurement)
from viewdelta.plans.workflows import workflow_links, workflow_steps
from viewdelta.session import new_output_dir, output_root, path_exists
from viewdelta.sources.changes import LOAD_TS, UPDATE_TS
from viewdelta.sources.sinks import publish as _publish, write_new

KEYS = {t: [c] for t, c in MODULE_KEYS.items()}
# Key columns of the stored contract_view per module table.
STORED_KEYS = {PROJECTS: P + "id", SUPPLIERS: S + "id", CONTRACTS: C + "id"}


def _now() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")


def view_closure(src: Procurement, links=VIEW_LINKS, with_stored: bool = False, with_hops: bool = False,
                 seeds: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Closure of the changed keys under ``links`` (optionally also stored co-occurrence)."""
    tables = {t: src.table(t) for t in {n for l in links for n in (l.left, l.right)}}
    seeds = src.seeds() if seeds is None else seeds
    if with_stored:
        stored = src.table(STORED_VIEW) if stored is None else stored
        return _propagate(tables, KEYS, links, seeds, stored=stored, stored_keys=STORED_KEYS,
                          with_hops=with_hops)
    return _propagate(tables, KEYS, links, seeds, with_hops=with_hops)


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every module key a change since the last refresh can reach, published as ``impacted_keys``.

    The links come from the newest valid ``contract_view`` workflow document, the cutoff from
    the last successful run in ``refresh_runs``, the seeds from the three change logs.
    """
    src = Procurement(spark, data_dir)
    links = workflow_links(src, VIEW_WORKFLOW)
    return _publish(view_closure(src, links), "impacted_keys")


def publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impacted keys as downstream SQL sees them under the name ``impacted_keys``."""
    refresh_impact(spark, data_dir)
    return spark.sql("SELECT table_name, key FROM impacted_keys")


def propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure of the changed keys over the contract_view links, both directions, transitively."""
    return view_closure(Procurement(spark, data_dir))


def propagate_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure that also follows keys sharing a stored contract_view row (former partners)."""
    return view_closure(Procurement(spark, data_dir), with_stored=True)


def impact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impacted key with the fewest link hops from any changed key."""
    return view_closure(Procurement(spark, data_dir), with_hops=True)


def closure_hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per table at each distance from the seeds, with running totals."""
    d = impact_distance(spark, data_dir)
    counts = d.groupBy("hops", "table_name").agg(F.count(F.lit(1)).alias("n_keys"))
    running = Window.partitionBy("table_name").orderBy("hops").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("hops", "table_name", "n_keys",
                         F.sum("n_keys").over(running).cast("bigint").alias("cumulative_keys"))


def self_link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier changes propagated through the supplier_tree self join, parent to child and back."""
    src = Procurement(spark, data_dir)
    links = workflow_links(src, "supplier_tree")
    seeds = src.seeds(tables=(SUPPLIERS,))
    out = _propagate({SUPPLIERS: src.table(SUPPLIERS)}, KEYS, links, seeds)
    return out.where(F.col("table_name") == SUPPLIERS).select(F.col("key").alias(S + "id"))


def composite_link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and contract changes propagated through the two-column matched_supplier link."""
    src = Procurement(spark, data_dir)
    links = workflow_links(src, "matched_supplier")
    seeds = src.seeds(tables=(PROJECTS, CONTRACTS))
    return _propagate({PROJECTS: src.table(PROJECTS), CONTRACTS: src.table(CONTRACTS)}, KEYS, links, seeds)


def impact_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every impacted key, which change logs reach it (one closure pass, scoped per log)."""
    src = Procurement(spark, data_dir)
    tables = src.modules()
    seeds = src.seeds().withColumn("scope", F.col("table_name"))
    inc = closure_incidence(tables, KEYS, VIEW_LINKS)
    reached = expand(seeds, inc)
    flags = [F.max((F.col("scope") == t).cast("int")).cast("boolean").alias(name) for t, name in
             ((PROJECTS, "from_project_changes"), (SUPPLIERS, "from_supplier_changes"),
              (CONTRACTS, "from_contract_changes"))]
    return reached.groupBy("table_name", "key").agg(*flags)


def refresh_stats_frame(src: Procurement, closure: DataFrame) -> DataFrame:
    """Per module table: seed keys, impacted keys, impacted rows, total rows, skipped share."""
    spark = src.spark
    rows = None
    for t in MODULES:
        part = src.table(t).select(F.lit(t).alias("table_name"), F.col(MODULE_KEYS[t]).alias("key"))
        rows = part if rows is None else rows.unionByName(part)
    members = closure.select("table_name", "key")
    total = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("total_rows"))
    hit = rows.join(members, ["table_name", "key"], "left_semi").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("impacted_rows"))
    n_seed = src.seeds().groupBy("table_name").agg(F.count(F.lit(1)).alias("seed_keys"))
    n_imp = members.groupBy("table_name").agg(F.count(F.lit(1)).alias("impacted_keys"))
    names = spark.createDataFrame([(t,) for t in MODULES], "table_name string")
    out = names
    for part in (n_seed, n_imp, hit, total):
        out = out.join(part, "table_name", "left")
    counts = ("seed_keys", "impacted_keys", "impacted_rows", "total_rows")
    out = out.select("table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    share = F.when(F.col("total_rows") > 0, F.lit(1.0) - F.col("impacted_rows") / F.col("total_rows"))
    return out.withColumn("skipped_share", share.cast("double"))


def refresh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per module table: seed keys, impacted keys and rows, total rows and the share skipped."""
    src = Procurement(spark, data_dir)
    return refresh_stats_frame(src, view_closure(src))


def refresh_mode(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Incremental or full: fall back to a full recompute when the closure covers too much."""
    stats = refresh_stats(spark, data_dir)
    tot = stats.agg(F.sum("impacted_rows").cast("bigint").alias("impacted_rows"),
                    F.sum("total_rows").cast("bigint").alias("total_rows"))
    share = F.when(F.col("total_rows") > 0, F.col("impacted_rows") / F.col("total_rows")).cast("double")
    return tot.select("impacted_rows", "total_rows", share.alias("impacted_share"),
                      F.lit(float(threshold)).alias("threshold"),
                      F.when(share > threshold, "full").otherwise("incremental").alias("mode"))


def full_view(src: Procurement) -> DataFrame:
    """contract_view recomputed over every current row (a bag: repeated projects repeat)."""
    return evaluate_steps(src.modules(), VIEW_STEPS).select(*VIEW_COLUMNS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute contract_view from all current rows and write it to a new folder."""
    src = Procurement(spark, data_dir)
    return write_new(full_view(src), new_output_dir(spark, "contract_view_full"))


def impacted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract_view rows to recompute: joined from base tables restricted to the closure."""
    src = Procurement(spark, data_dir)
    return _impacted(src.modules(), KEYS, VIEW_STEPS, view_closure(src), VIEW_COLUMNS)


FULL_CHAIN_COLUMNS = [P + "id", P + "supplier_id", S + "id", S + "name", C + "id", C + "project_id",
                      C + "supplier_id"]


def impacted_rows_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impacted rows of the full_chain workflow's first two steps (left, then full join)."""
    src = Procurement(spark, data_dir)
    steps = workflow_steps(src, "full_chain")[:2]
    return _impacted(src.modules(), KEYS, steps, view_closure(src), FULL_CHAIN_COLUMNS)


class ViewUpdate:
    """What the changes to some keys do to a stored contract_view.

    ``index`` says which keys share stored rows, directly or through others, if the refresh that made them has
    left one (see :meth:`next_index`). Without one, it is worked out only if seeds are numbered by ``run``.
    """

    def __init__(self, src: Procurement, stored: DataFrame, seeds: DataFrame | None = None, index: DataFrame | None = None):
        self.src, self.index = src, index
        self.stored = stored.select(*VIEW_COLUMNS, REFRESHED_AT)
        if index is None and (seeds is None or "run" not in seeds.columns):
            self.closure = view_closure(src, with_stored=True, seeds=seeds, stored=self.stored)
        else:
            self.closure = self.graph.closure(src.seeds() if seeds is None else seeds)
        self.fresh = _impacted(src.modules(), KEYS, VIEW_STEPS, self.closure, VIEW_COLUMNS)

    @cached_property
    def graph(self) -> IndexedTables:
        index = stored_components(self.stored, STORED_KEYS) if self.index is None else self.index
        return IndexedTables(self.src.modules(), KEYS, VIEW_LINKS, index)

    def table(self, refreshed_at: str) -> DataFrame:
        """Stored rows that the closure does not touch plus fresh rows for the closure."""
        return _apply(self.stored, self.fresh, self.closure, STORED_KEYS, refreshed_at)

    def feed(self) -> DataFrame:
        """The rows inserted and deleted, found from the touched rows alone."""
        return change_feed(touched_rows(self.stored, STORED_KEYS, self.closure), self.fresh, VIEW_COLUMNS)

    def next_index(self) -> DataFrame:
        return self.graph.updated(self.closure)


def refreshed_view(src: Procurement, stored: DataFrame, seeds: DataFrame | None, refreshed_at: str) -> DataFrame:
    """The stored contract_view brought up to date with the changed keys."""
    return ViewUpdate(src, stored, seeds).table(refreshed_at)


def apply_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the impacted rows of the stored contract_view and write the result to a new folder."""
    src = Procurement(spark, data_dir)
    out = refreshed_view(src, src.table(STORED_VIEW), None, _now())
    return write_new(out, new_output_dir(spark, "contract_view_applied"))


RUN_SCHEMA = ("run_id bigint, workflow_name string, status string, since_ts timestamp_ntz, "
              "until_ts timestamp_ntz, started_at timestamp_ntz, finished_at timestamp_ntz, output_path string")


class ViewRefresh:
    """A restartable refresh of contract_view with its own append-only run log.

    Run records go to ``<state_dir>/runs`` next to the given ``refresh_runs`` history; each
    refreshed table goes to a new folder ``<state_dir>/views/run-<id>``. The cutoff advances
    only through a ``succeeded`` record, written after the table is complete, so a stop at any
    point leaves the previous table and window in force and a rerun recomputes the same rows.
    ``with_feed`` also writes what each run inserted and deleted, to ``<state_dir>/feeds/run-<id>``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str | None = None, with_feed: bool = False):
        self.with_feed = with_feed
        self.spark = spark
        self.src = Procurement(spark, data_dir)
        if state_dir is None:
            state_dir = session.state_dir(spark, "contract_view_refresh", self.src.data_dir)
        self.state_dir = state_dir
        self.runs_dir = f"{state_dir}/runs"

    def own_runs(self) -> DataFrame:
        if path_exists(self.spark, self.runs_dir):
            return self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_dir)
        return self.spark.createDataFrame([], RUN_SCHEMA)

    def history(self) -> DataFrame:
        given = self.src.table("refresh_runs").withColumn("output_path", F.lit(None).cast("string"))
        return given.select(*[c.split()[0] for c in RUN_SCHEMA.split(", ")]).unionByName(self.own_runs())

    def _record(self, run_id, status, since, until, started, finished, path):
        row = self.spark.createDataFrame([(run_id, VIEW_WORKFLOW, status, since, until, started, finished, path)],
                                         "run_id bigint, workflow_name string, status string, since_ts string, "
                                         "until_ts string, started_at string, finished_at string, output_path string")
        row = row.select("run_id", "workflow_name", "status",
                         *[F.col(c).cast("timestamp_ntz") for c in ("since_ts", "until_ts", "started_at", "finished_at")],
                         "output_path")
        row.coalesce(1).write.mode("append").parquet(self.runs_dir)

    def newest_change(self, cutoff: str, started: str) -> str:
        """End of the window: the newest change that has landed, not before ``cutoff``.

        The clock would be too late, since changes take days to land. A change dated after
        its landing or after the start of the run doesn't move the end beyond those.
        """
        times = stacked(self.src.logs(), lambda log, _: log.select(UPDATE_TS, LOAD_TS))
        newest = F.least(F.max(UPDATE_TS), F.max(LOAD_TS), ts_literal(started))
        return times.agg(F.greatest(newest, ts_literal(cutoff)).cast("string").alias("t")).first()["t"]

    def run(self) -> DataFrame:
        # The run history is metadata, one row per run: the newest successful run, its output
        # and the next run id come back in one small query.
        ok = (F.col("workflow_name") == VIEW_WORKFLOW) & (F.col("status") == "succeeded")
        summary = self.history().agg(
            F.max(F.when(ok, F.col("until_ts"))).cast("string").alias("cutoff"),
            F.max_by(F.col("output_path"), F.when(ok & F.col("output_path").isNotNull(),
                                                  F.struct("until_ts", "run_id"))).alias("last_output"),
            F.max("run_id").alias("max_run_id")).first()
        if summary["cutoff"] is None:
            raise ValueError(f"no succeeded run of workflow {VIEW_WORKFLOW!r}")
        cutoff = summary["cutoff"]
        last = summary["last_output"]
        stored = self.spark.read.parquet(last) if last else self.src.table(STORED_VIEW)
        run_id = (summary["max_run_id"] or 0) + 1
        started = _now()
        out_path = f"{self.state_dir}/views/run-{run_id}"
        seeds = self.src.seeds(since=cutoff)
        if last:  # also what happened before the last run's newest change but landed after it
            seeds = accumulate_keys(seeds, late_keys(self.src.logs(), cutoff))
        until = self.newest_change(cutoff, started)
        self._record(run_id, "running", cutoff, until, started, None, None)
        try:
            update = ViewUpdate(self.src, stored, seeds)
            update.table(started).write.mode("errorifexists").parquet(out_path)
            if self.with_feed:
                update.feed().write.parquet(f"{self.state_dir}/feeds/run-{run_id}")
        except Exception:
            self._record(run_id, "failed", cutoff, until, started, None, None)
            raise
        self._record(run_id, "succeeded", cutoff, until, started, _now(), out_path)
        return self.spark.read.parquet(out_path)


def refresh_contract_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored contract_view into a new folder and advance the cutoff after success."""
    return ViewRefresh(spark, data_dir).run()


def refresh_equivalence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose count differs between the incremental refresh and a full recompute.

    Writes an audit record with the mismatch count next to the compared tables.
    """
    src = Procurement(spark, data_dir)
    refreshed = refreshed_view(src, src.table(STORED_VIEW), None, _now())
    diff = bag_difference(refreshed, full_view(src), VIEW_COLUMNS, "n_refreshed", "n_full")
    out = write_new(diff, new_output_dir(spark, "contract_view_mismatches"))
    audit = out.agg(F.count(F.lit(1)).cast("bigint").alias("mismatched_rows")).select(
        F.lit(_now()).cast("timestamp_ntz").alias("checked_at"), F.lit(src.data_dir).alias("data_dir"),
        "mismatched_rows")
    audit.write.mode("append").parquet(f"{output_root(spark)}/refresh_audits")
    return out


def restart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workflow: the last successful run, the window start the next run must resume from,
    and how many failed or unfinished runs started after it."""
    runs = Procurement(spark, data_dir).table("refresh_runs")
    best = Window.partitionBy("workflow_name").orderBy(F.col("until_ts").desc(), F.col("run_id").desc())
    last = (runs.where(F.col("status") == "succeeded").withColumn("_r", F.row_number().over(best))
            .where("_r = 1").select("workflow_name", F.col("run_id").alias("last_success_run_id"),
                                    F.col("until_ts").alias("resume_since"), F.col("started_at").alias("_ok_start")))
    names = runs.select("workflow_name").distinct()
    per = names.join(last, "workflow_name", "left")
    abandoned = runs.alias("r").join(per.alias("p"), "workflow_name").where(
        (F.col("r.status") != "succeeded")
        & (F.col("p._ok_start").isNull() | (F.col("r.started_at") > F.col("p._ok_start"))))
    counts = abandoned.groupBy("workflow_name").agg(F.count(F.lit(1)).alias("abandoned_runs"))
    return per.join(counts, "workflow_name", "left").select(
        "workflow_name", F.col("last_success_run_id").cast("bigint"), "resume_since",
        F.coalesce(F.col("abandoned_runs"), F.lit(0)).cast("bigint").alias("abandoned_runs"))


def stale_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on which the incremental refresh and a full recompute disagree, with the likely cause.

    ``side`` says whether the row is only in the refreshed table ('refreshed') or only in the
    recompute ('full'); ``n`` is how many more copies that side holds. ``reason`` is the first
    that applies to any of the row's keys: 'late_change' (a change made before the cutoff landed
    after it), 'key_variant' (a change since the cutoff has the key in another case or
    with spaces), 'null_timestamp' (a change without a time landed since the cutoff), else 'unlogged'.
    """
    src = Procurement(spark, data_dir)
    refreshed = refreshed_view(src, src.table(STORED_VIEW), None, _now())
    diff = bag_difference(refreshed, full_view(src), VIEW_COLUMNS, "n_refreshed", "n_full")
    cut = ts_literal(src.cutoff)
    logs = None
    for t, (log, key_col) in src.logs().items():
        part = log.where(F.col(key_col).isNotNull()).select(F.lit(t).alias("table_name"), F.col(key_col).alias("raw"),
                                                             "UpdateTimestamp", "load_ts")
        logs = part if logs is None else logs.unionByName(part)
    norm = F.lower(F.regexp_replace(F.col("raw"), r"^\s+|\s+$", ""))
    causes = logs.select(
        "table_name", norm.alias("key"),
        F.when((F.col("UpdateTimestamp") < cut) & (F.col("load_ts") >= cut), 1)
         .when((F.col("raw") != norm) & (F.col("UpdateTimestamp") >= cut), 2)
         .when(F.col("UpdateTimestamp").isNull() & (F.col("load_ts") >= cut), 3).alias("cause")) \
        .where(F.col("cause").isNotNull()).groupBy("table_name", "key").agg(F.min("cause").alias("cause"))
    keyed = diff.select("*", F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.col(c).alias("key")) for t, c in STORED_KEYS.items()])).alias("_k"))
    labelled = keyed.join(causes, (F.col("_k.table_name") == causes["table_name"]) & (F.col("_k.key") == causes["key"]), "left") \
        .groupBy(*VIEW_COLUMNS, "n_refreshed", "n_full").agg(F.min("cause").alias("cause"))
    reason = (F.when(F.col("cause") == 1, "late_change").when(F.col("cause") == 2, "key_variant")
              .when(F.col("cause") == 3, "null_timestamp").otherwise("unlogged"))
    return labelled.select(
        *VIEW_COLUMNS,
        F.when(F.col("n_refreshed") > F.col("n_full"), "refreshed").otherwise("full").alias("side"),
        F.abs(F.col("n_refreshed") - F.col("n_full")).cast("bigint").alias("n"), reason.alias("reason"))
