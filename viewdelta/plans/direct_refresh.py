"""Refreshing only the projects whose own rows a change can alter.

The full closure follows a changed project to its supplier and on to all of that supplier's projects, which
is more than has to be rebuilt: their rows stay as they are unless the supplier itself changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.functions.keys import ts_literal
from viewdelta.operators.workflow import evaluate_steps
from viewdelta.plans.procurement import (CONTRACTS, PROJECTS, REFRESHED_AT, STORED_VIEW, SUPPLIERS, VIEW_COLUMNS, VIEW_STEPS,
                                         VIEW_WORKFLOW, C, P, Procurement, S)
from viewdelta.plans.refresh import RUN_SCHEMA, _now
from viewdelta.session import new_output_dir
from viewdelta.sources.sinks import write_new


def touched_projects(src: Procurement, stored: DataFrame, seeds: DataFrame) -> DataFrame:
    """``_project``: changed projects, those whose supplier or contract changed, and those that held one
    of these when the stored rows were made."""
    def changed(table: str, column: str) -> DataFrame:
        return seeds.where(F.col("table_name") == table).select(F.col("key").alias(column))

    suppliers, contracts = changed(SUPPLIERS, "_s"), changed(CONTRACTS, "_c")
    found = [
        changed(PROJECTS, "_project"),
        stored.join(suppliers, F.col(S + "id") == F.col("_s"), "left_semi").select(P + "id"),
        stored.join(contracts, F.col(C + "id") == F.col("_c"), "left_semi").select(P + "id"),
        src.table(PROJECTS).join(suppliers, F.col(P + "supplier_id") == F.col("_s"), "left_semi").select(P + "id"),
        src.table(CONTRACTS).join(contracts, F.col(C + "id") == F.col("_c"), "left_semi").select(C + "project_id")]
    return reduce(DataFrame.union, found).where("_project IS NOT NULL").distinct()


def rebuilt_rows(src: Procurement, touched: DataFrame) -> DataFrame:
    """The current rows of the projects in ``touched``, joined from tables cut to them."""
    cut = lambda table, column: src.table(table).join(touched, F.col(column) == F.col("_project"), "left_semi")
    tables = {PROJECTS: cut(PROJECTS, P + "id"), SUPPLIERS: src.table(SUPPLIERS), CONTRACTS: cut(CONTRACTS, C + "project_id")}
    return evaluate_steps(tables, VIEW_STEPS).select(*VIEW_COLUMNS)


def directly_refreshed(src: Procurement, stored: DataFrame, seeds: DataFrame, refreshed_at: str) -> tuple[DataFrame, DataFrame]:
    """The refreshed table, and the stored rows that it replaces."""
    touched = write_new(touched_projects(src, stored, seeds), new_output_dir(src.spark, "touched_projects"))
    is_touched = F.col(P + "id") == F.col("_project")
    fresh = rebuilt_rows(src, touched).withColumn(REFRESHED_AT, ts_literal(refreshed_at))
    kept = stored.join(touched, is_touched, "left_anti").select(*VIEW_COLUMNS, REFRESHED_AT)
    return kept.unionByName(fresh), stored.join(touched, is_touched, "left_semi")


def direct_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """contract_view with only the projects rebuilt that changes since the last refresh can alter.

    The table goes to a new folder; the run is recorded after that, with the number of rows replaced.
    """
    src, started = Procurement(spark, data_dir), _now()
    path = new_output_dir(spark, "contract_view_direct")
    table, replaced = directly_refreshed(src, src.table(STORED_VIEW), src.seeds(), started)
    out = write_new(table, path)
    values = (0, VIEW_WORKFLOW, "succeeded", src.cutoff, started, started, _now(), path)
    record = [F.lit(v).cast(c.split()[1]).alias(c.split()[0]) for c, v in zip(RUN_SCHEMA.split(", "), values)]
    replaced.agg(F.count(F.lit(1)).alias("replaced_rows")).select(*record, "replaced_rows") \
        .write.parquet(new_output_dir(spark, "direct_runs"))
    return out
