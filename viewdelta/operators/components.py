"""Connected components of rows under join links.

Edges are never built as all pairs of rows sharing a join value: every row is connected to the
value itself (a star per value), which is linear in the incidence. Rows and values go by short ids. Components are then found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which needs
O(log^2 n) rounds regardless of the graph's diameter. Each round is a grouped minimum and a
join; the edge set of every round is written below the shared checkpoint folder and read back,
so the plan does not grow and a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewdelta.functions.keys import packed, unpacked
from viewdelta.operators.graph import GROUP_SIDE, NODE_COLUMNS
from viewdelta.session import new_run_dir

ID_BYTES = 10


def node_label(table_col: str = "table_name", key_col: str = "key"):
    """Text label of a node, ``table_name:key``; labels order by UTF-8 bytes."""
    return F.concat(F.col(table_col), F.lit(":"), F.col(key_col))


def row_label(key_cols: Mapping[str, str]) -> Column:
    """Label of the first key that a joined row holds, null if it holds none."""
    return F.coalesce(*[F.concat(F.lit(f"{table}:"), F.col(col).cast("string")) for table, col in key_cols.items()])


def text_id(text: Column) -> Column:
    """10 bytes that stand for a text: far fewer to move than labels, too many for two texts to share.

    Among a billion texts, the chance that any two have the same id is less than one in a million.
    """
    return F.substring(F.unhex(F.md5(text.cast("binary"))), 1, ID_BYTES)


def incidence_ids() -> dict[str, Column]:
    """An incidence row's ids: ``u`` for its node and ``v`` for the value it holds."""
    return {"u": text_id(node_label()), "v": text_id(F.concat_ws(" ", F.lit("value"), "link_id", "value"))}


def shared_values(ids: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` of rows ``u, v, side`` whose value connects anything.

    A value held on only one side of a link connects nothing, so two rows pointing at the same
    missing target stay apart; a group value (side 2) connects all of its members.
    """
    held = ids.groupBy("v").agg(F.min("side").alias("lo"), F.max("side").alias("hi")) \
        .where(((F.col("lo") == 0) & (F.col("hi") == 1)) | (F.col("lo") == GROUP_SIDE))
    return ids.select("u", "v").join(held.select("v"), "v", "left_semi").select("u", "v")


def hub_edges(incidence: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` from the id of each row to those of the values that connect it with others."""
    return shared_values(incidence.select("side", *[c.alias(n) for n, c in incidence_ids().items()]))


def connected_components(edges: DataFrame, max_rounds: int | None = None, state_dir: str | None = None) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the smallest node."""
    spark = edges.sparkSession
    state_dir = state_dir or new_run_dir(spark, "components")
    e = edges.select(F.least("u", "v").alias("small"), F.greatest("u", "v").alias("big")) \
        .where(F.col("small") != F.col("big")).distinct()
    path = f"{state_dir}/round=0"
    e.write.parquet(path)
    e = spark.read.parquet(path)
    for r in count(1) if max_rounds is None else range(1, max_rounds + 1):
        # Large star: every neighbour larger than n is attached to the minimum of n's neighbourhood.
        sym = e.select(F.col("big").alias("n"), F.col("small").alias("nb")).unionByName(
            e.select(F.col("small").alias("n"), F.col("big").alias("nb")))
        mins = sym.groupBy("n").agg(F.least(F.min("nb"), F.col("n")).alias("m"))
        large = sym.where(F.col("nb") > F.col("n")).join(mins, "n") \
            .select(F.col("nb").alias("big"), F.col("m").alias("small")).distinct()
        # Small star: a node and its smaller neighbours are attached to the smallest of them.
        low = large.groupBy("big").agg(F.min("small").alias("m"))
        small = large.join(low, "big").select(F.col("small").alias("a"), F.col("m").alias("b")) \
            .where(F.col("a") != F.col("b")).unionByName(low.select(F.col("big").alias("a"), F.col("m").alias("b")))
        nxt = small.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()
        path = f"{state_dir}/round={r}"
        nxt.write.parquet(path)
        e = spark.read.parquet(path)
        per_big = e.groupBy("big").agg(F.count(F.lit(1)).alias("c"))
        not_star = per_big.where(F.col("c") > 1).select("big").unionByName(
            e.select(F.col("small").alias("big")).join(per_big.select("big"), "big", "left_semi"))
        if not_star.isEmpty():
            roots = e.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
            return e.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(roots)
    raise RuntimeError(f"components not converged after {max_rounds} rounds")


def hanging_components(edges: DataFrame) -> DataFrame:
    """As :func:`connected_components`, for graphs in which most nodes hang on a single other one.

    The contracts of a project hang together on it, and most projects on their supplier. Such nodes never join two
    groups, so they stay out of the rounds and get the component of their only neighbour at the end.
    """
    run = new_run_dir(edges.sparkSession, "components")
    read = edges.sparkSession.read.parquet
    edges.select(F.least("u", "v").alias("small"), F.greatest("u", "v").alias("big")) \
        .where(F.col("small") != F.col("big")).distinct().write.parquet(f"{run}/edges")
    e = read(f"{run}/edges")
    both = e.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
        e.select(F.col("small").alias("node"), F.col("big").alias("other")))
    both.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("other").alias("other")).write.parquet(f"{run}/nodes")
    nodes = read(f"{run}/nodes")
    inner = nodes.where("n > 1").select("node")
    core = e.join(inner.select(F.col("node").alias("small")), "small", "left_semi") \
        .join(inner.select(F.col("node").alias("big")), "big", "left_semi")
    found = connected_components(core.select(F.col("small").alias("u"), F.col("big").alias("v")), state_dir=f"{run}/core")
    hub = F.when(F.col("n") > 1, F.col("node")).otherwise(F.col("other")).alias("hub")
    grouped = nodes.select("node", hub).join(found.select(F.col("node").alias("hub"), "component"), "hub", "left") \
        .select("node", F.coalesce("component", "hub").alias("hub"))
    names = grouped.groupBy("hub").agg(F.least("hub", F.min("node")).alias("component"))
    return grouped.join(names, "hub").select("node", "component")


def _held_ids(edges: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """What each node id ``u`` shares: the smallest as its ``hub``, every other in a row of its own as ``also``.

    ``marked`` tells whether ``u`` is in that table. Edges are moved once: dealt by ``u``, they are made distinct, compared
    and marked in one place.
    """
    dealt = edges.select("u", "v").repartition("u").distinct()
    held = dealt.join(dealt.groupBy("u").agg(F.min("v").alias("hub")), "u")
    mark = F.lit(False)
    if marked is not None:
        held, mark = held.join(marked.select("u").distinct().withColumn("_marked", F.lit(True)), "u", "left"), F.col("_marked").isNotNull()
    path = f"{new_run_dir(edges.sparkSession, 'components')}/held"
    held.select("u", "hub", F.when(F.col("v") > F.col("hub"), F.col("v")).alias("also"), mark.alias("marked")).write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _joined_hubs(held: DataFrame) -> DataFrame:
    """``hub, group`` of everything that some node shares besides something else; only these join groups."""
    joined = held.where("also IS NOT NULL").select(F.col("also").alias("u"), F.col("hub").alias("v"))
    return hanging_components(joined).select(F.col("node").alias("hub"), F.col("component").alias("group"))


def group_ids(edges: DataFrame) -> DataFrame:
    """``(u, group)`` for every node id ``u`` on an edge to the id of something that it shares.

    Only nodes that share several things join groups, so the rounds see these alone.
    """
    held = _held_ids(edges)
    return held.where("also IS NULL").join(_joined_hubs(held), "hub", "left").select("u", F.coalesce("group", "hub").alias("group"))


def grouped_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The distinct ``nodes``, told apart by their id ``u``, with the id of their ``group``: their own if they have no edge.

    Dealt by their id, nodes are made distinct and joined with their group in one place.
    """
    return nodes.repartition("u").distinct().join(group_ids(edges), "u", "left").withColumn("group", F.coalesce("group", "u"))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``table_name, key, component`` for every node; a node without edges is its own component.

    ``edges`` are as for :func:`group_ids`. Labels come in at the end, as the smallest of each group.
    """
    named = grouped_nodes(nodes.select("table_name", packed(F.col("key")).alias("key"), text_id(node_label()).alias("u")), edges).drop("u")
    key = unpacked("key").alias("key")
    names = named.select("group", "table_name", key).groupBy("group").agg(F.min(node_label()).alias("component"))
    return named.join(names, "group").select("table_name", key, "component")


def connected_nodes(nodes: DataFrame, incidence: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(table_name, key)`` of the seeds and of all ``nodes`` in their groups, however long the way between them.

    With a ``scope`` in seeds and incidence, which the links must not share, each scope has groups of its own. Names
    are moved once, for all scopes, when it is known which ids are reached.
    """
    spark, scope = seeds.sparkSession, [c for c in ("scope",) if c in incidence.columns]
    node = F.concat(text_id(node_label()), *[F.col(c).cast("binary") for c in scope]).alias("u")
    seeds = seeds.where(F.col("key").isNotNull()).select(*[F.col(c).cast("string").alias(c) for c in [*scope, *NODE_COLUMNS]])
    starts = seeds.select(node)
    held = _held_ids(shared_values(incidence.select(node, incidence_ids()["v"].alias("v"), "side")), starts)
    path = f"{new_run_dir(spark, 'components')}/joined"
    _joined_hubs(held).write.parquet(path)
    joined, hubs = spark.read.parquet(path), held.where("also IS NULL")
    first = hubs.where("marked").select("hub").distinct()
    groups = joined.join(first, "hub", "left_semi").select("group").distinct()
    hit = joined.join(groups, "group", "left_semi").select("hub").unionByName(first).distinct()
    reached = hubs.join(hit, "hub", "left_semi").select("u").unionByName(starts) \
        .select(F.substring("u", 1, ID_BYTES).alias("id"), *[F.substring("u", ID_BYTES + 1, 2**31 - 1).cast("string").alias(c) for c in scope])
    names = nodes.select(*NODE_COLUMNS).unionByName(seeds.select(*NODE_COLUMNS)) \
        .select("table_name", packed(F.col("key")).alias("key"), text_id(node_label()).alias("id"))
    return names.repartition("id").distinct().join(reached.repartition("id").distinct(), "id") \
        .select(*scope, "table_name", unpacked("key").alias("key"))
