"""A table of component labels that follows inserts, deletes and moved keys.

An index ``table_name, key, component`` says which keys were connected when a stored result was built. Most
links between the current rows only repeat that. What a change can reach therefore depends on the
few links that join two components of the index: only those are walked, whatever the size of the tables.
The keys reached from a set of changed keys are then whole components, read off the index, and only
these are labelled afresh.

A key that the index doesn't hold counts as a component of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewdelta.functions.keys import encode_values
from viewdelta.operators.components import (connected_components, incidence_ids, label_components, node_label,
                                            row_label, shared_values, text_id)
from viewdelta.operators.graph import NODE_COLUMNS, Link, link_incidence
from viewdelta.session import new_run_dir

INDEX_COLUMNS = [*NODE_COLUMNS, "component"]


def table_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(table_name, key)`` of every row whose key is not null; repeated keys repeat."""
    out = None
    for name, df in tables.items():
        part = df.dropna(subset=list(keys[name])).select(F.lit(name).alias("table_name"), encode_values(list(keys[name])).alias("key"))
        out = part if out is None else out.unionByName(part)
    return out


def stored_components(stored: DataFrame, key_cols: Mapping[str, str]) -> DataFrame:
    """The index of a stored joined result, written once: keys that share a row are connected."""
    ends = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(c).cast("string").alias("key"))
                               for t, c in key_cols.items()]))
    pairs = stored.select(text_id(row_label(key_cols)).alias("v"), ends.alias("_n")).select("_n.*", "v").where("key IS NOT NULL")
    labels = label_components(pairs, pairs.select(text_id(node_label()).alias("u"), "v"))
    return _written(labels, "stored")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(df.sparkSession, 'component-index')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IndexedTables:
    """Current tables seen through an index of how their keys were connected before.

    Every link side of the tables is read and labelled once, when this is made.
    """

    def __init__(self, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], links: Sequence[Link],
                 index: DataFrame):
        self.tables, self.keys, self.index = tables, keys, index.select(*INDEX_COLUMNS)
        sides = link_incidence(tables, keys, links)
        sides = self._grouped(sides.withColumns(incidence_ids()).select(*NODE_COLUMNS, "u", "v", "side"))
        # Known keys are in the index already; what is left to remember of them are short ids.
        self.sides = _written(sides.withColumns({c: F.when(~F.col("known"), F.col(c)) for c in NODE_COLUMNS}), "sides")

    def _grouped(self, nodes: DataFrame) -> DataFrame:
        """``nodes`` with the id of their component: that in the index, if it is ``known``, or their own."""
        ids = self.index.select(text_id(node_label()).alias("u"), text_id(F.col("component")).alias("_group"))
        return nodes.join(ids, "u", "left").withColumns(
            {"known": F.col("_group").isNotNull(), "group": F.coalesce("_group", "u")}).drop("_group")

    def joined_components(self) -> DataFrame:
        """``u, v``: ids of components of the index that links between current rows join."""
        held = self.sides.select("v", "group", "side")
        hubs = held.groupBy("v").agg(
            F.min("group").alias("first"), F.max("group").alias("_last"), F.min("side").alias("_lo"),
            F.max("side").alias("_hi")).where("first < _last AND _lo < _hi").select("v", "first")
        return held.join(hubs, "v").select(F.col("group").alias("u"), F.col("first").alias("v")).where("u <> v").distinct()

    def closure(self, seeds: DataFrame) -> DataFrame:
        """``(table_name, key)`` of the seeds and all that they reach, through links between current rows
        or through the index. Null seeds are ignored; seeds that no table has stay in the result.

        If seeds have a number ``run``, each key also has the smallest ``run`` of the seeds that reach it.
        """
        run = ["run"] if "run" in seeds.columns else []

        def once(df: DataFrame, *by: str) -> DataFrame:
            return df.groupBy(*by).agg(F.min("run").alias("run")) if run else df.select(*by).distinct()

        seeds = once(seeds.where(F.col("key").isNotNull()).select(*[F.col(c).cast("string") for c in NODE_COLUMNS], *run), *NODE_COLUMNS)
        joined = _written(self.joined_components(), "joined")
        hit = once(self._grouped(seeds.select(text_id(node_label()).alias("u"), *run)), "group")
        if not joined.isEmpty():
            groups = connected_components(joined).select(F.col("node").alias("group"), "component")
            reached = once(groups.join(hit, "group"), "component")
            hit = once(hit.unionByName(groups.join(reached, "component").select("group", *run)), "group")
        hit = _written(hit, "reached")
        added = self.sides.where("NOT known").join(hit, "group").select(*NODE_COLUMNS, *run)
        found = self.index.withColumn("group", text_id(F.col("component"))).join(hit, "group").select(*NODE_COLUMNS, *run)
        return _written(once(found.unionByName(added).unionByName(seeds), *NODE_COLUMNS), "closure")

    def updated(self, closure: DataFrame) -> DataFrame:
        """The index after the changes that ``closure`` was found from.

        Keys of the closure are labelled by the current rows, and leave the index if their row is gone;
        other keys keep their label. A current key that is in neither is a component of its own.
        """
        current = table_keys(self.tables, self.keys).distinct()
        inside = self.sides.select("u", "v", "side").join(closure.select(text_id(node_label()).alias("u")), "u", "left_semi")
        fresh = label_components(current.join(closure, NODE_COLUMNS, "left_semi"), shared_values(inside))
        kept = self.index.join(closure, NODE_COLUMNS, "left_anti")
        alone = current.join(closure, NODE_COLUMNS, "left_anti").join(self.index, NODE_COLUMNS, "left_anti") \
            .withColumn("component", node_label())
        return fresh.unionByName(kept).unionByName(alone)
