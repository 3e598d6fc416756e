"""The delta-join building blocks applied to the procurement tables.

Each job shows one operator of a propagation round on the real tables, with the changed keys
since the last refresh as input. They are the pieces :mod:`viewdelta.plans.refresh` composes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.operators.changes import accumulate_keys
from viewdelta.operators.closure import harvest_keys as _harvest, key_growth as _growth
from viewdelta.operators.joins import (bidirectional_join as _bidi, chained_join as _chained,
                                       delta_join as _delta, key_projection as _kp, merge_distinct as _merge,
                                       prefilter as _prefilter, union_aligned as _union)
from viewdelta.plans.procurement import (C, CONTRACTS, MODULE_KEYS, MODULES, P, PROJECTS, S, SUPPLIERS, VIEW_STEPS,
                                         Procurement)
from viewdelta.plans.refresh import STORED_KEYS

# Key projections of the contract_view workflow: primary key, then the join columns it uses.
PROJECTION_COLUMNS = {PROJECTS: [P + "id", P + "supplier_id"], SUPPLIERS: [S + "id"],
                      CONTRACTS: [C + "id", C + "project_id"]}


def projections(src: Procurement) -> dict[str, DataFrame]:
    return {t: _kp(src.table(t), [MODULE_KEYS[t]], cols[1:]) for t, cols in PROJECTION_COLUMNS.items()}


def changed_of(src: Procurement, table: str) -> DataFrame:
    return src.seeds(tables=(table,)).select(F.col("key").alias(MODULE_KEYS[table]))


def key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """project_documents narrowed to its key and the supplier link column."""
    src = Procurement(spark, data_dir)
    return _kp(src.table(PROJECTS), [P + "id"], [P + "id", P + "supplier_id"])


def prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the changed project keys; keys without a row survive with nulls."""
    src = Procurement(spark, data_dir)
    return _prefilter(changed_of(src, PROJECTS), src.table(PROJECTS), (P + "id", P + "id"))


def delta_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed contracts joined to all projects on (project, supplier); unmatched kept with nulls."""
    src = Procurement(spark, data_dir)
    contracts = src.table(CONTRACTS).join(changed_of(src, CONTRACTS), C + "id", "left_semi") \
        .select(C + "id", C + "project_id", C + "supplier_id")
    projects = src.table(PROJECTS).select(P + "id", P + "supplier_id")
    return _delta(contracts, projects, [(C + "project_id", P + "id"), (C + "supplier_id", P + "supplier_id")])


def bidirectional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed projects joined to all contracts, stacked with changed contracts joined to all projects."""
    src = Procurement(spark, data_dir)
    kp = projections(src)
    left_changed = kp[PROJECTS].join(changed_of(src, PROJECTS), P + "id", "left_semi")
    right_changed = kp[CONTRACTS].join(changed_of(src, CONTRACTS), C + "id", "left_semi")
    out = _bidi(left_changed, kp[PROJECTS], right_changed, kp[CONTRACTS], [(P + "id", C + "project_id")])
    return out.select(P + "id", P + "supplier_id", C + "id", C + "project_id")


def round_output(src: Procurement) -> DataFrame:
    kp = projections(src)
    affected = {t: _prefilter(changed_of(src, t), kp[t], (MODULE_KEYS[t], MODULE_KEYS[t])) for t in MODULES}
    return _chained(VIEW_STEPS, affected, kp)[VIEW_STEPS[-1].target]


def chained_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of the contract_view joins over the changed keys, links in order."""
    out = round_output(Procurement(spark, data_dir))
    return out.select(P + "id", P + "supplier_id", S + "id", C + "id", C + "project_id")


def harvest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct module keys found in one round's merged output."""
    return _harvest(round_output(Procurement(spark, data_dir)), STORED_KEYS)


def key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, whether one round found keys beyond the changed ones."""
    src = Procurement(spark, data_dir)
    return _growth(src.seeds(), _harvest(round_output(src), STORED_KEYS), MODULES)


def propagate_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known keys after one propagation round: seeds plus the keys the round harvested."""
    src = Procurement(spark, data_dir)
    return accumulate_keys(src.seeds(), _harvest(round_output(src), STORED_KEYS))


def _two_frames(src: Procurement):
    return (src.table(PROJECTS).select(P + "id", P + "supplier_id"),
            src.table(SUPPLIERS).select(S + "id", S + "parent_id"))


def union_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and supplier key frames stacked by name, missing columns null, duplicates kept."""
    return _union(*_two_frames(Procurement(spark, data_dir)))


def merge_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same stack with duplicate rows removed."""
    return _merge(*_two_frames(Procurement(spark, data_dir)))
