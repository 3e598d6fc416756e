"""Every version of contract_view's rows, with the days on which they were valid.

The history is a table of changes to the number of copies of each row: the stored contract_view first, then
what the changes that landed on each day did to it. It only grows, by the rows that changed; versions,
and the whole table as of a day, are sums over it.

All days that a run catches up with see the module tables as they are now. So a project's rows change on
the first day that touches it and then stay as they are, and one pass over the tables serves all these days.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewdelta import session
from viewdelta.functions.keys import ts_literal
from viewdelta.operators.changes import readable_keys, recent_changes
from viewdelta.plans.direct_refresh import rebuilt_rows
from viewdelta.plans.procurement import CONTRACTS, PROJECTS, STORED_VIEW, SUPPLIERS, VIEW_COLUMNS, C, P, Procurement, S
from viewdelta.plans.refresh import ViewRefresh, _now
from viewdelta.session import new_run_dir
from viewdelta.sources.changes import LOAD_TS
from viewdelta.sources.sinks import write_new


def first_touched(src: Procurement, stored: DataFrame, seeds: DataFrame) -> DataFrame:
    """``_project, _day``: the first day on which a change alters a project's rows.

    ``seeds`` holds ``table_name, key, day``. A project is touched by its own changes and by those of a supplier
    or contract that it has now or has in ``stored``.
    """
    first = seeds.groupBy("table_name", "key").agg(F.min("day").alias("_day"))
    changed = lambda table: first.where(F.col("table_name") == table).select(F.col("key").alias("_key"), "_day")

    def through(rows: DataFrame, column: str, table: str, project: str) -> DataFrame:
        return rows.select(F.col(column).alias("_key"), F.col(project).alias("_project")).join(changed(table), "_key") \
            .select("_project", "_day")

    found = [changed(PROJECTS).select(F.col("_key").alias("_project"), "_day"),
             through(stored, S + "id", SUPPLIERS, P + "id"), through(stored, C + "id", CONTRACTS, P + "id"),
             through(src.table(PROJECTS), P + "supplier_id", SUPPLIERS, P + "id"),
             through(src.table(CONTRACTS), C + "id", CONTRACTS, C + "project_id")]
    return reduce(DataFrame.union, found).where("_project IS NOT NULL").groupBy("_project").agg(F.min("_day").alias("_day"))


class ViewHistory(ViewRefresh):
    """The history as a table in ``state_dir`` that each run extends by what has landed since the last one.

    A run writes its part to a folder of its own and is recorded after that; only recorded parts are read, so
    a stopped run leaves nothing behind that counts, and a repeated one adds nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str | None = None):
        src = Procurement(spark, data_dir)
        super().__init__(spark, data_dir, state_dir or session.state_dir(spark, "contract_view_history", src.data_dir, src.cutoff))

    def changes(self) -> DataFrame:
        """The columns of contract_view, ``day`` (null for the table stored at first) and ``n``, copies gained or lost."""
        return self.spark.read.parquet(*[r["output_path"] for r in self.own_runs().select("output_path").collect()])

    def as_of(self, day: date | None = None) -> DataFrame:
        """The whole table after the changes that landed up to ``day``, each row with its number of copies ``n``."""
        seen = self.changes() if day is None else self.changes().where(F.col("day").isNull() | (F.col("day") <= F.lit(day)))
        return seen.groupBy(*VIEW_COLUMNS).agg(F.sum("n").alias("n")).where("n > 0")

    def versions(self) -> DataFrame:
        """Each row for as long as it had the same number of copies, from ``valid_from`` to before ``valid_to``."""
        moves = self.changes().repartition(*VIEW_COLUMNS).groupBy(*VIEW_COLUMNS, "day").agg(F.sum("n").alias("n")).where("n != 0")
        in_time = Window.partitionBy(*VIEW_COLUMNS).orderBy(F.col("day").asc_nulls_first())
        return moves.select(*VIEW_COLUMNS, F.col("day").alias("valid_from"), F.lead("day").over(in_time).alias("valid_to"),
                            F.sum("n").over(in_time).alias("n")).where("n > 0")

    def run(self) -> DataFrame:
        last = self.own_runs().orderBy(F.desc("run_id")).first()
        since = str(last["until_ts"]) if last else None
        landed = recent_changes(self.src.logs(), self.src.cutoff).where("key IS NOT NULL")
        if last:
            landed = landed.where(F.col(LOAD_TS) >= ts_literal(since))
        newest = landed.agg(F.max(LOAD_TS)).first()[0]
        if last and newest is None:
            return self.versions()
        stored = self.as_of() if last else self.src.table(STORED_VIEW).select(*VIEW_COLUMNS, F.lit(1).cast("long").alias("n"))
        started, run_id = _now(), last["run_id"] + 1 if last else 1
        seeds = readable_keys(landed, F.to_date(LOAD_TS).alias("day"))
        touched = write_new(first_touched(self.src, stored, seeds), new_run_dir(self.spark, "first_touched"))
        gone = stored.join(touched, F.col(P + "id") == F.col("_project")).select(*VIEW_COLUMNS, "_day", -F.col("n"))
        fresh = rebuilt_rows(self.src, touched).join(touched, F.col(P + "id") == F.col("_project")) \
            .select(*VIEW_COLUMNS, "_day", F.lit(1).cast("long").alias("n"))
        part = fresh.union(gone).groupBy(*VIEW_COLUMNS, F.col("_day").alias("day")).agg(F.sum("n").alias("n")).where("n != 0")
        if not last:
            part = part.unionByName(stored.withColumn("day", F.lit(None).cast("date")))
        path = f"{self.state_dir}/changes/run-{run_id}-{started.replace(' ', 'T').replace(':', '')}"
        write_new(part, path)
        until = str(newest + timedelta(microseconds=1)) if newest else self.src.cutoff
        self._record(run_id, "succeeded", since or self.src.cutoff, until, started, _now(), path)
        return self.versions()


def contract_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of contract_view's rows since the last refresh, after adding what has landed by now."""
    return ViewHistory(spark, data_dir).run()
