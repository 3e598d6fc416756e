"""Audits of the module tables, the stored result and the join links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.functions.fingerprint import row_fingerprint as _fingerprint
from viewdelta.operators.audit import (duplicate_keys, fanout, key_profile as _profile, orphans, snapshot_diff as _diff,
                                       value_counts)
from viewdelta.operators.ranking import top_k_per_group
from viewdelta.plans.procurement import (C, CONTRACTS, MODULE_KEYS, MODULES, OBJECT_CODES, P, PROJECTS, S,
                                         STORED_VIEW, SUPPLIERS, VIEW_LINKS, Procurement)
from viewdelta.plans.refresh import STORED_KEYS
from viewdelta.sources.tables import load_report


def _stack(parts):
    out = None
    for part in parts:
        out = part if out is None else out.unionByName(part)
    return out


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the three module tables and the stored result."""
    src = Procurement(spark, data_dir)
    return load_report({t: src.table(t) for t in (*MODULES, STORED_VIEW)})


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per module table: rows, distinct/null/repeated keys and exact row copies."""
    src = Procurement(spark, data_dir)
    return _stack(_profile(src.table(t), MODULE_KEYS[t]).select(F.lit(t).alias("table_name"), "*")
                  for t in MODULES)


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by several rows, with the number of distinct row versions among them."""
    src = Procurement(spark, data_dir)
    return _stack(duplicate_keys(src.table(t), MODULE_KEYS[t]).select(F.lit(t).alias("table_name"), "*")
                  for t in MODULES)


# References checked for dangling targets: (table, reference column, target table, target column).
REFERENCES = [
    (PROJECTS, P + "supplier_id", SUPPLIERS, S + "id"),
    (PROJECTS, P + "objectcode", OBJECT_CODES, "objectcode"),
    (CONTRACTS, C + "project_id", PROJECTS, P + "id"),
    (CONTRACTS, C + "supplier_id", SUPPLIERS, S + "id"),
    (SUPPLIERS, S + "parent_id", SUPPLIERS, S + "id"),
]


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to no existing row (exact text), one row per distinct occurrence."""
    src = Procurement(spark, data_dir)
    parts = [orphans(src.table(t), MODULE_KEYS[t], ref, src.table(tt), tc).select(
        F.lit(t).alias("table_name"), "key", F.lit(ref).alias("column_name"), "value")
        for t, ref, tt, tc in REFERENCES]
    return _stack(parts).distinct()


def _view_keys(src: Procurement) -> DataFrame:
    view = src.table(STORED_VIEW)
    return _stack(view.where(F.col(c).isNotNull()).select(F.lit(t).alias("table_name"), F.col(c).alias("key"))
                  for t, c in STORED_KEYS.items()).distinct()


def _table_keys(src: Procurement) -> DataFrame:
    return _stack(src.table(t).select(F.lit(t).alias("table_name"), F.col(MODULE_KEYS[t]).alias("key"))
                  for t in MODULES)


def deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys still in the stored result whose rows are gone from the module tables."""
    src = Procurement(spark, data_dir)
    return _view_keys(src).join(_table_keys(src), ["table_name", "key"], "left_anti")


def moved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects re-pointed to another supplier and contracts to another project since the stored result."""
    src = Procurement(spark, data_dir)
    view = src.table(STORED_VIEW)

    def moved(table, key, ref):
        old = view.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(ref).alias("old_ref")).distinct()
        new = src.table(table).select(F.col(key).alias("key"), F.col(ref).alias("new_ref")).distinct()
        pairs = old.join(new, "key")
        return pairs.where(~F.col("old_ref").eqNullSafe(F.col("new_ref"))).select(
            F.lit(table).alias("table_name"), "key", "old_ref", "new_ref")

    return _stack([moved(PROJECTS, P + "id", P + "supplier_id"),
                   moved(CONTRACTS, C + "id", C + "project_id")]).distinct()


def seeds_missing_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed keys that match no current row, labelled 'variant', 'deleted' or 'unknown'."""
    src = Procurement(spark, data_dir)
    # No distinct over all table keys: anti and outer joins against the (small) seed side do not
    # need it, and the final grouping removes repeats.
    existing = _table_keys(src).where(F.col("key").isNotNull())
    missing = src.seeds().join(existing, ["table_name", "key"], "left_anti")
    norm = F.lower(F.regexp_replace(F.col("key"), r"^\s+|\s+$", ""))
    variants = missing.select("table_name", "key", norm.alias("_norm")).join(
        existing.select("table_name", F.col("key").alias("_norm"), F.lit(True).alias("_variant")),
        ["table_name", "_norm"], "left").drop("_norm")
    deleted = _view_keys(src).withColumn("_deleted", F.lit(True))
    labelled = variants.join(deleted, ["table_name", "key"], "left")
    reason = (F.when(F.col("_variant"), "variant").when(F.col("_deleted"), "deleted").otherwise("unknown"))
    return labelled.groupBy("table_name", "key").agg(
        F.max(F.coalesce(F.col("_variant"), F.lit(False))).alias("_variant"),
        F.max(F.coalesce(F.col("_deleted"), F.lit(False))).alias("_deleted")).select(
        "table_name", "key", reason.alias("reason"))


SNAPSHOT_COLUMNS = [C + "project_id", C + "supplier_id", C + "value", C + "status"]


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts in the stored result versus the contract table: insert, delete, conflict, update, unchanged."""
    src = Procurement(spark, data_dir)
    return _diff(src.table(STORED_VIEW), src.table(CONTRACTS), C + "id", SNAPSHOT_COLUMNS)


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """A null-safe SHA-256 fingerprint of each contract's link, value and status."""
    src = Procurement(spark, data_dir)
    return src.table(CONTRACTS).select(C + "id", _fingerprint(SNAPSHOT_COLUMNS).alias("fingerprint"))


def _link_fanout(src: Procurement) -> DataFrame:
    parts = []
    for link in VIEW_LINKS:
        f = fanout(src.table(link.left), link.left_cols[0], src.table(link.right), link.right_cols[0])
        parts.append(f.select(F.lit(link.target).alias("link"), "*"))
    return _stack(parts)


def link_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows meeting on each join value of each contract_view link: the skew profile."""
    return _link_fanout(Procurement(spark, data_dir))


def top_fanout_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest join values of each link (most rows on both sides together)."""
    f = _link_fanout(Procurement(spark, data_dir))
    top = top_k_per_group(f, "link", [l.target for l in VIEW_LINKS], k,
                          [(F.col("n_left") + F.col("n_right")).desc(), F.col("join_value").asc()])
    return top.select("link", "rank", "join_value", "n_left", "n_right")


def approx_fanout_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of rows per join value, per link and side."""
    src = Procurement(spark, data_dir)
    sides = _stack([value_counts(src.table(table), cols[0]).select(
        F.lit(link.target).alias("link"), F.lit(side).alias("side"), "n")
        for link in VIEW_LINKS
        for side, table, cols in (("left", link.left, link.left_cols), ("right", link.right, link.right_cols))])
    q = sides.groupBy("link", "side").agg(
        F.percentile_approx("n", [0.5, 0.99], accuracy).alias("q"))
    return q.select("link", "side", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p99"))


def bloom_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts of changed projects, to narrow the largest table before other joins.

    A plain semi join: exact, and Spark puts its own Bloom filter before a large one.
    """
    src = Procurement(spark, data_dir)
    changed = src.seeds(tables=(PROJECTS,)).select(F.col("key").alias(C + "project_id"))
    contracts = src.table(CONTRACTS).select(C + "id", C + "project_id")
    return contracts.join(changed, C + "project_id", "left_semi").select(C + "id").distinct()
