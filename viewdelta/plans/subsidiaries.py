"""Contracts that went to a subsidiary of their project's supplier.

The last join matches a supplier by two columns that come from different tables: the contract's supplier and,
as its parent, the project's. Such a key can't be followed as a link between two tables, so rows are
connected through the joined rows themselves: a supplier and a project belong together only where a
contract matches both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.operators.component_index import stored_components
from viewdelta.operators.components import node_label, row_label
from viewdelta.operators.graph import NODE_COLUMNS
from viewdelta.operators.workflow import WorkflowStep, join_all, join_steps
from viewdelta.plans.procurement import CONTRACTS, MODULE_KEYS, PROJECTS, SUPPLIERS, C, P, Procurement, S
from viewdelta.session import new_output_dir
from viewdelta.sources.sinks import write_new
from viewdelta.sources.workflow import parse_workflows

WORKFLOW = json.dumps({"AdditionalAttributes": [
    {"Action": "Join", "TargetName": "project_contract", "Steps": [
        {"LeftTable": PROJECTS, "LeftColumnName": [P + "id"], "RightTable": CONTRACTS, "RightColumnName": [C + "project_id"],
         "JoinType": "inner"}]},
    {"Action": "Join", "TargetName": "contract_subsidiaries", "Steps": [
        {"LeftTable": "project_contract", "LeftColumnName": [C + "supplier_id", P + "supplier_id"], "RightTable": SUPPLIERS,
         "RightColumnName": [S + "id", S + "parent_id"], "JoinType": "left"}]}]})
COLUMNS = [P + "id", P + "name", P + "supplier_id", C + "id", C + "title", C + "value", C + "currency", S + "id", S + "name"]


def touched_through_rows(rows: DataFrame, key_cols: dict[str, str], seeds: DataFrame) -> DataFrame:
    """``rows`` with ``impacted``: whether a seed shares the row, or one that is connected to it by rows."""
    index = stored_components(rows, key_cols)
    hit = index.join(seeds, NODE_COLUMNS, "left_semi").select("component").distinct()
    reached = index.join(hit, "component", "left_semi").select(node_label().alias("_label"), F.lit(True).alias("impacted"))
    return rows.withColumn("_label", row_label(key_cols)).join(reached, "_label", "left") \
        .select(*rows.columns, F.coalesce("impacted", F.lit(False)).alias("impacted"))


def contract_subsidiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract with its project and the subsidiary it went to, if any; ``impacted`` marks those
    that changes since the last refresh touch."""
    src = Procurement(spark, data_dir)
    document = spark.createDataFrame([("contract_subsidiaries", WORKFLOW)], "doc_id string, body string")
    steps = [WorkflowStep.from_row(r) for r in join_steps(parse_workflows(document)).orderBy("action_pos", "step_pos").collect()]
    tables = src.modules()
    tables[PROJECTS] = tables[PROJECTS].select(P + "id", P + "name", P + "supplier_id").distinct()
    rows = write_new(join_all(tables, steps)[-1].rows.select(*COLUMNS), new_output_dir(spark, "contract_subsidiaries"))
    return touched_through_rows(rows, {t: MODULE_KEYS[t] for t in (PROJECTS, CONTRACTS, SUPPLIERS)}, src.seeds())
