"""Connected groups of projects, suppliers and contracts under the contract_view links.

A change to any row of a group forces the whole group into the refresh, so group sizes show
where a single change floods the graph and what each changed key costs on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewdelta.operators.changes import readable_keys, recent_changes
from viewdelta.operators.component_index import IndexedTables, stored_components, table_keys
from viewdelta.operators.components import grouped_nodes, hub_edges, label_components, node_label, text_id
from viewdelta.operators.graph import link_incidence
from viewdelta.plans.procurement import (CONTRACTS, MODULE_KEYS, MODULES, PROJECTS, STORED_VIEW, SUPPLIERS, VIEW_LINKS,
                                         VIEW_WORKFLOW, Procurement)
from viewdelta.plans.refresh import KEYS, STORED_KEYS
from viewdelta.session import new_output_dir, new_run_dir
from viewdelta.sources.changes import UPDATE_TS
from viewdelta.sources.sinks import write_new

COUNT_COLUMNS = {PROJECTS: "projects", SUPPLIERS: "suppliers", CONTRACTS: "contracts"}


def _components(src: Procurement) -> DataFrame:
    tables = src.modules()
    return label_components(table_keys(tables, KEYS), hub_edges(link_incidence(tables, KEYS, VIEW_LINKS)))


def row_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project, supplier and contract key with its component (smallest ``table:key``)."""
    return _components(Procurement(spark, data_dir))


def _by_id(labelled: DataFrame) -> DataFrame:
    """Labels as short ids: ``table_name``, ``u`` for the key and ``component``."""
    return labelled.select("table_name", text_id(node_label()).alias("u"), text_id(F.col("component")).alias("component"))


def _sizes(labelled: DataFrame) -> DataFrame:
    counts = [F.count_if(F.col("table_name") == t).cast("bigint").alias(c) for t, c in COUNT_COLUMNS.items()]
    return labelled.groupBy("component").agg(*counts).withColumn(
        "total", F.col("projects") + F.col("suppliers") + F.col("contracts"))


def largest_components(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest groups (ties: label ascending), ranked from 1."""
    sizes = _sizes(_components(Procurement(spark, data_dir)))
    order = [F.col("total").desc(), F.col("component").asc()]
    top = sizes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "component", "projects", "suppliers", "contracts", "total")


def seed_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each changed key, the rows per table its closure alone contains.

    The closure of one key is its component, so every seed is looked up in the component sizes
    instead of being propagated separately. A seed with no row reaches only itself.
    """
    src = Procurement(spark, data_dir)
    tables, node = src.modules(), text_id(node_label()).alias("u")
    path = f"{new_run_dir(spark, 'components')}/grouped"  # sizes need no labels, so keys stay out of it
    grouped_nodes(table_keys(tables, KEYS).select("table_name", node), hub_edges(link_incidence(tables, KEYS, VIEW_LINKS))) \
        .withColumnRenamed("group", "component").write.parquet(path)
    grouped = spark.read.parquet(path)
    sizes = _sizes(grouped)
    seeds = src.seeds().withColumn("u", node).join(grouped.drop("table_name"), "u", "left")
    joined = seeds.join(sizes, "component", "left")
    own = {t: (F.col("table_name") == t).cast("bigint") for t in COUNT_COLUMNS}
    return joined.select("table_name", "key", *[
        F.when(F.col("component").isNull(), own[t]).otherwise(F.col(c)).alias(f"reach_{c}")
        for t, c in COUNT_COLUMNS.items()])


def component_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels of :func:`row_components` as a table that follows the change logs.

    The index of the stored contract_view is written first. Every change that happened or landed since the
    last refresh is then applied to it, also those without a time or with a badly written key, and the
    new index is written beside it, with a report of how many keys per table the changes reach.
    """
    src = Procurement(spark, data_dir)
    before = write_new(stored_components(src.table(STORED_VIEW), STORED_KEYS), new_output_dir(spark, "component_index"))
    graph = IndexedTables(src.modules(), KEYS, VIEW_LINKS, before)
    closure = graph.closure(readable_keys(recent_changes(src.logs(), src.cutoff)))
    closure.groupBy("table_name").agg(F.count(F.lit(1)).alias("reached_keys")) \
        .write.parquet(new_output_dir(spark, "component_index_reach"))
    return write_new(graph.updated(closure), new_output_dir(spark, "component_index"))


def impact_per_run_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every succeeded contract_view run: seeds and impacted keys per table in its window.

    A window reaches the whole components of its seeds, so their sizes are added up and nothing is
    walked. The join on calendar days assigns log rows to windows without a range join.
    """
    src = Procurement(spark, data_dir)
    runs = src.table("refresh_runs").where((F.col("workflow_name") == VIEW_WORKFLOW) & (F.col("status") == "succeeded"))
    days = runs.select("run_id", "since_ts", "until_ts",
                       F.explode(F.sequence(F.to_date("since_ts"), F.to_date("until_ts"))).alias("_day"))
    logs = None
    for t, (log, key_col) in src.logs().items():
        part = log.where(F.col(key_col).isNotNull() & F.col(UPDATE_TS).isNotNull()).select(
            F.lit(t).alias("table_name"), F.col(key_col).alias("key"), UPDATE_TS)
        logs = part if logs is None else logs.unionByName(part)
    seeds = (logs.withColumn("_day", F.to_date(UPDATE_TS)).join(days, "_day")
             .where((F.col(UPDATE_TS) >= F.col("since_ts")) & (F.col(UPDATE_TS) < F.col("until_ts")))
             .select("run_id", "table_name", "key").distinct())
    labelled = _by_id(write_new(_components(src), new_output_dir(spark, "component_labels")))
    sizes = labelled.groupBy("component", "table_name").agg(F.count(F.lit(1)).alias("n"))
    found = seeds.withColumn("u", text_id(node_label())).join(labelled.drop("table_name"), "u", "left")
    counts = found.groupBy("run_id", "table_name").agg(
        F.count(F.lit(1)).alias("seed_keys"), F.count_if(F.col("component").isNull()).alias("absent"))
    reached = found.select("run_id", "component").distinct().join(sizes, "component") \
        .groupBy("run_id", "table_name").agg(F.sum("n").alias("n"))
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in MODULES])).alias("table_name"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return grid.join(counts, ["run_id", "table_name"], "left").join(reached, ["run_id", "table_name"], "left").select(
        F.col("run_id").cast("bigint"), "table_name", number("seed_keys").alias("seed_keys"),
        (number("n") + number("absent")).alias("impacted_keys"))


def approx_closure_share(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Estimate per table the share of rows a refresh will touch, from a sample of the seeds.

    Seeds are sampled by a hash of their text, so reruns agree. A seed reaches its whole component, whose
    size is read off the labels. A component with ``s`` seeds is found with probability
    ``1 - (1 - fraction) ** s``; each one found counts its rows divided by that chance, which makes
    the estimate unbiased (Horvitz and Thompson, 1952). It is capped at the table's size.
    """
    src = Procurement(spark, data_dir)
    buckets = 10_000
    keep = F.pmod(F.xxhash64("table_name", "key"), F.lit(buckets)) < F.lit(int(fraction * buckets))
    labelled = _by_id(write_new(_components(src), new_output_dir(spark, "component_labels"))).drop("table_name")
    node = text_id(node_label()).alias("u")
    seeds = src.seeds().withColumn("sampled", keep)
    chance = (1 - F.pow(F.lit(1.0 - fraction), F.count(F.lit(1)))).alias("chance")
    chances = seeds.select(node, "sampled").join(labelled, "u").groupBy("component").agg(chance, F.max("sampled").alias("sampled")) \
        .where("sampled")
    rows = table_keys(src.modules(), KEYS)
    reached = rows.select("table_name", node).join(labelled.join(chances, "component"), "u").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("sampled_rows"), F.sum(1 / F.col("chance")).alias("estimated"))
    total = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("total_rows"))
    seeded = seeds.where("sampled").groupBy("table_name").agg(F.count(F.lit(1)).alias("sampled_seeds"))
    names = spark.createDataFrame([(t,) for t in MODULES], "table_name string")
    out = names.join(total, "table_name", "left").join(reached, "table_name", "left").join(seeded, "table_name", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    est = F.coalesce(F.least(F.col("total_rows").cast("double"), F.col("estimated")), F.lit(0.0))
    return out.select(
        "table_name", F.lit(float(fraction)).alias("sample_fraction"), count("sampled_seeds"),
        F.coalesce("sampled_rows", F.lit(0)).cast("bigint").alias("sampled_impacted_rows"), count("total_rows"),
        est.alias("estimated_impacted_rows"), F.when(F.col("total_rows") > 0, est / F.col("total_rows")).alias("estimated_share"))
