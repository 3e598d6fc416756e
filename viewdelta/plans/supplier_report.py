"""A report built on contract_view that follows what each refresh changed, without being made afresh.

The report counts projects and contracts for each supplier and contract status. A project counts once however
many rows hold it, so a deleted row lowers a count only if it was the last one. The update therefore looks up
just the projects and contracts named in the change feed, and adds the differences to the old report. A
supplier with very many rows costs no more than its changed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.plans.procurement import STORED_VIEW, C, P, Procurement, S
from viewdelta.plans.refresh import ViewUpdate
from viewdelta.session import discard_run_dir, new_output_dir, new_run_dir
from viewdelta.sources.sinks import write_new

LINE = [S + "id", C + "status"]
COUNTED = {"n_projects": P + "id", "n_contracts": C + "id"}
COUNTS = [*COUNTED, "n_rows"]


def supplier_report(view: DataFrame) -> DataFrame:
    """Distinct projects and contracts, and rows, per supplier and contract status (null is a value of its own)."""
    return view.groupBy(*LINE).agg(*[F.count_distinct(c).alias(n) for n, c in COUNTED.items()], F.count(F.lit(1)).alias("n_rows"))


def members(rows: DataFrame, copies) -> DataFrame:
    """``rows`` as the line each belongs to and, in rows of their own, its project and its contract."""
    named = F.array(*[F.struct(F.lit(n).alias("counted"), F.col(c).alias("id")) for n, c in COUNTED.items()])
    return rows.select(*LINE, F.inline(named), copies.alias("copies")).where("id IS NOT NULL")


def updated_report(report: DataFrame, old_view: DataFrame, feed: DataFrame) -> DataFrame:
    """``report`` on ``old_view`` after the inserts and deletes of ``feed``.

    ``changed`` marks lines that are new or have another count of projects or contracts; lines that no row
    belongs to any more stay, with ``n_rows`` 0.
    """
    signed = F.when(F.col("operation") == "insert", F.col("n")).otherwise(-F.col("n"))
    moved = members(feed, signed).groupBy(*LINE, "counted", "id").agg(F.sum("copies").alias("copies")).where("copies != 0")
    held, m = members(old_view, F.lit(1)).alias("held"), moved.alias("moved")
    same = [F.col(f"held.{c}").eqNullSafe(F.col(f"moved.{c}")) for c in (*LINE, "counted", "id")]
    both = held.join(m, same, "left_semi").select("*", F.col("copies").alias("before")) \
        .unionByName(moved.withColumn("before", F.lit(0)))
    present = both.groupBy(*LINE, "counted", "id").agg((F.sum("copies") > 0).cast("long").alias("after"),
                                                      (F.sum("before") > 0).cast("long").alias("before"))
    none = F.lit(0).cast("long")
    gained = present.select(*LINE, *[F.when(F.col("counted") == n, F.col("after") - F.col("before")).otherwise(none).alias(n)
                                     for n in COUNTED], none.alias("n_rows"))
    rows = feed.select(*LINE, *[none.alias(n) for n in COUNTED], signed.alias("n_rows"))
    parts = report.select(*LINE, *COUNTS, F.lit(True).alias("old")).unionByName(gained.unionByName(rows).withColumn("old", F.lit(False)))
    moves = [F.sum(F.when(~F.col("old"), F.col(n))) != 0 for n in COUNTED]
    return parts.groupBy(*LINE).agg(*[F.sum(n).alias(n) for n in COUNTS],
                                    (~F.max("old") | F.coalesce(moves[0] | moves[1], F.lit(False))).alias("changed"))


def supplier_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplier report after a refresh of contract_view, with the lines that moved marked.

    Writes the report before and after the refresh, and the lines that disappeared, to new folders.
    """
    src = Procurement(spark, data_dir)
    stored = src.table(STORED_VIEW)
    feed = write_new(ViewUpdate(src, stored).feed(), new_output_dir(spark, "contract_view_feed"))
    before = write_new(supplier_report(stored), new_output_dir(spark, "supplier_report"))
    scratch = new_run_dir(spark, "supplier_report_lines")
    lines = write_new(updated_report(before, stored, feed), scratch)
    write_new(lines.where("n_rows = 0").select(*LINE), new_output_dir(spark, "supplier_report_gone"))
    after = write_new(lines.where("n_rows > 0"), new_output_dir(spark, "supplier_report"))
    discard_run_dir(spark, scratch)
    return after.select(*LINE, *COUNTED, "changed")
