"""Change propagation: expand seed keys to every row a join can connect them to.

The closure of a seed set is the least set of nodes ``(table_name, key)`` that contains the
seeds and, with any node, every adjacent one, in either direction and transitively. It is
evaluated semi-naively (Bancilhon and Ramakrishnan, 1986): each round only the nodes found in
the previous round are expanded.

Per round, for the frontier ``F``:

1. ``F`` joins the incidence on the node columns, giving the distinct values it holds, each
   turned toward the link's other side.
2. The new values join the incidence on ``(link_id, side, value)``, giving the nodes on the
   other side; nodes of the last two levels are removed (anti join) — no older node can be
   adjacent to the frontier. The rest form the next frontier.

Both steps go through join values, never row pairs, so a hot value shared by a third of a
table costs one pass over its rows. Adaptive execution broadcasts a small frontier and
splits skewed partitions of a large one. Each round's frontier is
written as a new level below a run folder in the shared checkpoint directory; later rounds read
those files, so the plan stays the same size every round and a lost executor costs at most the
current round.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from viewdelta.functions.keys import encode_values, packed, unpacked, value_token
from viewdelta.operators.component_index import IndexedTables, stored_components, table_keys
from viewdelta.operators.components import connected_nodes, text_id
from viewdelta.operators.graph import (GROUP_SIDE, NODE_COLUMNS, Link, link_incidence, prepare_incidence,
                                       stored_incidence, toward)
from viewdelta.operators.workflow import WorkflowStep, join_all
from viewdelta.session import new_run_dir


class ClosureTooDeep(RuntimeError):
    """Raised when propagation needs more rounds than allowed; no partial result is returned."""


BUCKETS_CONF = "spark.viewdelta.closure.buckets"
COLOCATE_CONF = "spark.viewdelta.closure.colocate"


def node_bucket(buckets: int):
    """Bucket of a node, from its table name and key."""
    return F.pmod(F.xxhash64("table_name", "key"), F.lit(buckets)).cast("int")


def value_bucket(buckets: int):
    """Bucket of a join value on one side of one link."""
    return F.pmod(F.xxhash64("link_id", "side", "value"), F.lit(buckets)).cast("int")


def _bucketed_copy(incidence: DataFrame, bucket, name: str, path: str) -> DataFrame:
    incidence.withColumn(name, bucket).repartition(name).write.partitionBy(name).parquet(path)
    return incidence.sparkSession.read.parquet(path)


def _colocated_copy(incidence: DataFrame, cols: list[str], name: str, path: str) -> tuple[str, DataFrame]:
    """The incidence as an external table bucketed (and sorted) on ``cols``.

    A join on exactly these columns reads the table's buckets as its partitions, so only the
    other side is shuffled: each round moves frontier-sized data, never the incidence.
    """
    spark = incidence.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"viewdelta_{name}_{uuid.uuid4().hex[:12]}"
    incidence.repartition(n, *cols).write.bucketBy(n, *cols).sortBy(*cols).option("path", path).saveAsTable(table)
    return table, spark.table(table)


def _pruned(df: DataFrame, col: str, touched, buckets: int) -> DataFrame:
    """Only the partitions a round touches, when they are few; a literal list prunes the scan."""
    if touched is not None and len(touched) <= buckets // 2:
        return df.where(F.col(col).isin(sorted(touched)))
    return df


def expand(seeds: DataFrame, incidence: DataFrame, max_rounds: int | None = None,
           state_dir: str | None = None, buckets: int | None = None, colocate: bool | None = None) -> DataFrame:
    """Nodes reachable from ``seeds`` with their distance: ``scope, table_name, key, hops``.

    ``seeds`` holds ``table_name, key`` and optionally ``scope``; seeds of different scopes are
    expanded independently in the same pass. When ``incidence`` has a ``scope`` column, a
    scope walks only its own incidence rows. Null seed keys are ignored. Seeds absent from
    every table stay in the result at distance 0.

    Each round is one Spark job writing level ``hop=<n>``; the number of new nodes comes from
    an observed metric of that write, so no separate job tests for emptiness.

    With ``buckets`` (default: the ``spark.viewdelta.closure.buckets`` setting), the incidence is
    written twice, partitioned by node bucket and by value bucket. Each write of a frontier or
    of crossed values also observes the set of buckets it touches (at most ``buckets`` numbers),
    and the next lookup reads only those partitions while they are at most half of all. A round
    then takes two jobs, but a small frontier no longer scans the whole incidence: the choice
    for large tables with small change sets.

    With ``colocate`` (default: the ``spark.viewdelta.closure.colocate`` setting) and no buckets, the
    two copies are instead Spark-bucketed tables on the walk's join keys: the choice when
    frontiers are too large to broadcast, since only the frontier side is shuffled.
    """
    spark = seeds.sparkSession
    run = state_dir or new_run_dir(spark, "closure")
    levels = f"{run}/levels"
    if buckets is None:
        configured = spark.conf.get(BUCKETS_CONF, None)
        buckets = int(configured) if configured else 0
    if colocate is None:
        colocate = (spark.conf.get(COLOCATE_CONF, "false") or "false").lower() == "true"
    scoped_inc = "scope" in incidence.columns
    if "scope" not in seeds.columns:
        seeds = seeds.withColumn("scope", F.lit(""))
    node_cols = ["scope"] + NODE_COLUMNS
    node_join = (["scope"] if scoped_inc else []) + NODE_COLUMNS
    hub_join = (["scope"] if scoped_inc else []) + ["link_id", "side", "value"]
    hub_cols = ["scope", "link_id", "side", "value"]

    def write_observed(df: DataFrame, path: str, bucket=None) -> tuple[int, list | None]:
        seen = Observation(f"closure_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if bucket is not None:
            metrics.append(F.collect_set(bucket).alias("buckets"))
        df.observe(seen, *metrics).write.parquet(path)
        got = seen.get
        return int(got["rows"] or 0), (list(got["buckets"]) if bucket is not None else None)

    key_type = incidence.schema["key"].dataType  # text, or short ids that stand for it

    def level(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast(key_type if c == "key" else "string") for c in node_cols])

    catalog_tables = []
    if buckets:
        by_node = _bucketed_copy(incidence, node_bucket(buckets), "_nb", f"{run}/incidence_by_node")
        by_value = _bucketed_copy(incidence, value_bucket(buckets), "_vb", f"{run}/incidence_by_value")
    elif colocate:
        t1, node_side = _colocated_copy(incidence, node_join, "incidence_by_node", f"{run}/incidence_by_node")
        t2, value_side = _colocated_copy(incidence, hub_join, "incidence_by_value", f"{run}/incidence_by_value")
        catalog_tables += [t1, t2]
    nb = node_bucket(buckets) if buckets else None

    try:
        start = level(seeds.where(F.col("key").isNotNull()).select(*node_cols).distinct())
        if buckets:
            found, touched = write_observed(start, f"{levels}/hop=0", nb)
            hop = 0
        else:
            # Seeds and the first round are written by one job: the first frontier is the seeds
            # themselves, and they are also the only known nodes.
            inc_v = value_side if colocate else incidence
            crossed = (start.join(node_side if colocate else incidence, node_join)
                       .select("scope", "link_id", toward(F.col("side")).alias("side"), "value").distinct())
            first = level(crossed.join(inc_v, hub_join).select(*node_cols).join(start, node_cols, "left_anti").distinct())
            seen = Observation(f"closure_{uuid.uuid4().hex}")
            both = start.withColumn("hop", F.lit(0)).unionByName(first.withColumn("hop", F.lit(1)))
            both.observe(seen, F.count_if(F.col("hop") == 0).alias("seeds"), F.count_if(F.col("hop") == 1).alias("rows")) \
                .write.partitionBy("hop").parquet(levels)
            if not seen.get["seeds"]:
                return spark.createDataFrame([], f"scope string, table_name string, key {key_type.simpleString()}, hops int")
            found, touched, hop = int(seen.get["rows"] or 0), None, 1
        while found:
            if max_rounds is not None and hop >= max_rounds:
                raise ClosureTooDeep(f"closure not reached after {max_rounds} rounds")
            frontier = spark.read.parquet(f"{levels}/hop={hop}")
            # Adjacency is symmetric, so every neighbour of a node at distance k lies at distance
            # k - 1, k or k + 1: only the last two levels can hold already-known neighbours, and the
            # anti join stays as small as the frontier instead of growing with the closure.
            recent = [f"{levels}/hop={h}" for h in (hop - 1, hop) if h >= 0]
            known = spark.read.parquet(*recent).select(*node_cols)
            inc_n = _pruned(by_node, "_nb", touched, buckets) if buckets else (node_side if colocate else incidence)
            # Values the frontier holds, turned toward the other side of their link. A value
            # crossed in an earlier round may be crossed again; the rows it leads to are already
            # known and drop out in the anti join.
            crossed = (frontier.join(inc_n, node_join)
                       .select("scope", "link_id", toward(F.col("side")).alias("side"), "value")
                       .distinct())
            if buckets:
                hubs_path = f"{run}/crossed/hop={hop}"
                _, vbs = write_observed(crossed, hubs_path, value_bucket(buckets))
                crossed = spark.read.parquet(hubs_path).select(*hub_cols)
                inc_v = _pruned(by_value, "_vb", vbs, buckets)
            else:
                inc_v = value_side if colocate else incidence
            # Known nodes are removed before the distinct, so the anti join runs in the same stage as
            # the join and only new nodes reach the shuffle.
            reached = crossed.join(inc_v, hub_join).select(*node_cols).join(known, node_cols, "left_anti")
            hop += 1
            found, touched = write_observed(level(reached.distinct()), f"{levels}/hop={hop}", nb)
        return spark.read.parquet(levels).select(*node_cols, F.col("hop").cast("int").alias("hops"))
    finally:
        # The bucketed copies were registered only to carry their bucketing; the result does not
        # read them, so their catalog entries (not their files) are removed again.
        for table in catalog_tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def closure_incidence(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]],
                      links: Sequence[Link], stored: DataFrame | None = None,
                      stored_keys: Mapping[str, str] | None = None) -> DataFrame:
    """Prepared incidence of ``links`` plus, optionally, key co-occurrence in a stored result."""
    inc = link_incidence(tables, keys, links)
    if stored is not None:
        inc = inc.unionByName(stored_incidence(stored, stored_keys, link_id=len(links)))
    return prepare_incidence(inc)


def end_tables(keys: Mapping[str, Sequence[str]], links: Sequence[Link]) -> dict[str, Link]:
    """Tables that take part in one link only, to the key of a table that others join too.

    A row of such a table leads nowhere but back to the row it points to, unless its key repeats
    with other links.
    """
    uses = [t for link in links for t in (link.left, link.right)]
    found = {}
    for link in links:
        for end, other, cols in ((link.left, link.right, link.right_cols), (link.right, link.left, link.left_cols)):
            if uses.count(end) == 1 and uses.count(other) > 1 and sorted(cols) == sorted(keys[other]):
                found[end] = link
    return found


def _across(nodes: DataFrame, incidence: DataFrame, beyond: DataFrame | None = None) -> DataFrame:
    """The distinct nodes one link away from ``nodes``; ``beyond`` is the part of the incidence that holds them."""
    values = nodes.join(incidence, NODE_COLUMNS).select("link_id", toward(F.col("side")).alias("side"), "value").distinct()
    beyond = incidence if beyond is None else beyond
    return values.join(beyond, ["link_id", "side", "value"]).select(*NODE_COLUMNS).distinct()


def _end_rows(tables, keys, ends: Mapping[str, Link], stored: DataFrame | None, stored_keys) -> DataFrame:
    """Every row of an end table: its key, and the key that it points to ``now`` or shared a stored row with ``then``.

    ``alone`` marks stored rows that lack the other key. Keys are packed.
    """
    parts, none = [], F.lit(None).cast("binary")
    for end, link in ends.items():
        other, at = _pointer(end, link)
        columns = [at[c] for c in keys[other]]
        parts.append(tables[end].dropna(subset=[*keys[end], *columns]).select(
            F.lit(end).alias("table_name"), packed(encode_values(keys[end])).alias("key"),
            packed(encode_values(columns)).alias("now"), none.alias("then"), F.lit(False).alias("alone")))
        if stored is not None and end in stored_keys:
            then = packed(F.col(stored_keys[other]).cast("string")) if other in stored_keys else none
            parts.append(stored.dropna(subset=[stored_keys[end]]).select(
                F.lit(end).alias("table_name"), packed(F.col(stored_keys[end]).cast("string")).alias("key"),
                none.alias("now"), then.alias("then"), then.isNull().alias("alone")))
    return reduce(DataFrame.unionByName, parts)


def _pointer(end: str, link: Link) -> tuple[str, dict[str, str]]:
    """The table that an end table's link points to, and the end's column for each of that table's."""
    if link.left == end:
        return link.right, dict(zip(link.right_cols, link.left_cols))
    return link.left, dict(zip(link.left_cols, link.right_cols))


def _propagate_inside(tables, keys, links, seeds: DataFrame, ends: Mapping[str, Link], stored: DataFrame | None = None,
                      stored_keys: Mapping[str, str] | None = None) -> DataFrame:
    """The closure, walked without the end tables, which are often the largest.

    Nearly all end rows point to one key, now and in the stored result, and so connect nothing. They are attached
    once it is known which keys are reached. Only changed rows, and those that point to several keys, take
    part in the walk. So the end tables are moved twice, whatever the way between the keys.
    """
    spark = seeds.sparkSession
    run = new_run_dir(spark, "closure")
    seeds = seeds.where(F.col("key").isNotNull()).select(*[F.col(c).cast("string") for c in NODE_COLUMNS]).distinct()
    rows = _end_rows(tables, keys, ends, stored, stored_keys)
    changed = seeds.where(F.col("table_name").isin(*ends)).select("table_name", packed(F.col("key")).alias("key"), F.lit(True).alias("seed"))
    several = [F.coalesce(c, F.lit(False)) for c in (F.min("now") < F.max("now"), F.min("then") < F.max("then"), F.max("alone"))]
    rows.withColumn("seed", F.lit(False)).unionByName(changed, allowMissingColumns=True).groupBy(*NODE_COLUMNS).agg(
        F.min("now").alias("now"), F.min("then").alias("then"), F.max("seed").alias("seed"),
        reduce(Column.__or__, several).alias("several")) \
        .withColumn("walks", F.col("seed") | F.col("several") | F.coalesce(F.col("now") != F.col("then"), F.lit(False))) \
        .write.parquet(f"{run}/ends")
    held = spark.read.parquet(f"{run}/ends")

    points = held.where("walks AND NOT several").select(*NODE_COLUMNS, "now", "then")
    if not held.where("several").isEmpty():
        points = points.unionByName(rows.join(held.where("several"), NODE_COLUMNS, "left_semi").select(*NODE_COLUMNS, "now", "then"))
    met = None
    if stored is not None:
        inside = [c for t, c in stored_keys.items() if t not in ends]
        met = stored.select(*[packed(F.col(c).cast("string")).alias(c) for c in inside]).distinct().select(*[unpacked(c).alias(c) for c in inside])
    walking = dict(tables)
    for end, link in ends.items():
        other, at = _pointer(end, link)
        own, (pointer,) = points.where(F.col("table_name") == end), at.values()
        walking[end] = own.where("now IS NOT NULL").select(
            *[unpacked(c).cast(tables[end].schema[name].dataType).alias(name) for c, name in (("key", keys[end][0]), ("now", pointer))])
        if stored is not None and end in stored_keys:
            shared = own.where("then IS NOT NULL").select(unpacked("key").alias(stored_keys[end]),
                                                          *[unpacked("then").alias(stored_keys[o]) for o in [other] if o in stored_keys])
            lonely = F.col(stored_keys[end]).isNotNull() & (F.col(stored_keys[other]).isNull() if other in stored_keys else F.lit(True))
            alone = stored.where(lonely).select(*[F.col(c).cast("string").alias(c) for c in stored_keys.values()])
            met = met.unionByName(shared, allowMissingColumns=True).unionByName(alone, allowMissingColumns=True)
    if stored is None:
        walked = expand(seeds, prepare_incidence(link_incidence(walking, keys, links))).select(*NODE_COLUMNS)
    else:
        walked = IndexedTables(walking, keys, links, stored_components(met, {t: c for t, c in stored_keys.items() if c in met.columns})).closure(seeds)

    # A row that points to a missing key is not connected with it, unless they shared a stored row.
    targets = sorted({_pointer(e, link)[0] for e, link in ends.items()})
    present = table_keys({t: tables[t] for t in targets}, keys).select("table_name", packed(F.col("key")).alias("key"), F.lit(True).alias("present"))
    reached = walked.where(F.col("table_name").isin(*targets)).select("table_name", packed(F.col("key")).alias("key"), F.lit(False).alias("present")) \
        .withColumn("hit", F.lit(True)).unionByName(present.withColumn("hit", F.lit(False))) \
        .groupBy(*NODE_COLUMNS).agg(F.max("present").alias("present"), F.max("hit").alias("hit")).where("hit") \
        .select(F.col("table_name").alias("other"), F.col("key").alias("at"), "present")
    other = F.coalesce(*[F.when(F.col("table_name") == e, F.lit(_pointer(e, link)[0])) for e, link in ends.items()])
    hanging = held.where("NOT walks").select(*NODE_COLUMNS, other.alias("other"), F.coalesce("then", "now").alias("at"), F.col("then").isNotNull().alias("met"))
    attached = hanging.join(reached, ["other", "at"]).where("met OR present").select("table_name", unpacked("key").alias("key"))
    walked.unionByName(attached).write.parquet(f"{run}/reached")
    return spark.read.parquet(f"{run}/reached")


def propagate(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]],
              links: Sequence[Link], seeds: DataFrame, stored: DataFrame | None = None,
              stored_keys: Mapping[str, str] | None = None, max_rounds: int | None = None,
              with_hops: bool = False) -> DataFrame:
    """Closure of ``seeds`` under ``links`` as ``(table_name, key)`` (plus ``hops`` on request).

    Link order, repeated rows and repeated seeds do not matter, and the closure of a closure is
    itself. With ``stored`` (and ``stored_keys``: table name -> key column of the stored
    result), keys that share a stored row are adjacent too, which reaches former partners of
    rows deleted or re-pointed since the stored result was built.
    """
    # Keys are compared as text, which needs columns of one type.
    ends = {end: link for end, link in end_tables(keys, links).items() if len(keys[end]) == len(link.pairs) == 1
            and all(tables[link.left].schema[a].dataType == tables[link.right].schema[b].dataType for a, b in link.pairs)
            and keys[end][0] not in _pointer(end, link)[1].values()}
    if max_rounds is None and not with_hops:
        if ends:
            return _propagate_inside(tables, keys, links, seeds, ends, stored, stored_keys)
        if stored is not None:
            return IndexedTables(tables, keys, links, stored_components(stored, stored_keys)).closure(seeds)
        linked = {t: tables[t] for link in links for t in (link.left, link.right)}
        return connected_nodes(table_keys(linked, keys), link_incidence(tables, keys, links), seeds)
    inc = closure_incidence(tables, keys, links, stored, stored_keys)
    out = expand(seeds.select(*NODE_COLUMNS), inc, max_rounds=max_rounds)
    cols = NODE_COLUMNS + (["hops"] if with_hops else [])
    return out.select(*cols)


def shared_rows(tables: Mapping[str, DataFrame], keys: Mapping[str, str], steps: Sequence[WorkflowStep],
                first_id: int = 0) -> DataFrame:
    """Incidence that makes keys adjacent if they share a row of any step's result.

    Unmatched rows of both sides are in these results, whatever the declared join type. So a result that a later
    step reads is held in that step's rows, and only the others are built. Only keys and join columns are read,
    and repeated rows count once. A row goes by a short id.
    """
    named = {c for step in steps for c in (*step.left_cols, *step.right_cols)}
    tables = {t: df.select(*[c for c in df.columns if c in named or c == keys[t]]).distinct() for t, df in tables.items()}
    latest, held = {}, set()
    for i, step in enumerate(steps):
        held |= {latest[t] for t in (step.left_table, step.right_table) if t in latest}
        latest[step.target] = i
    parts = []
    for i, result in enumerate(join_all(tables, steps, how="full")):
        if i not in held:
            own = result.key_columns(keys)
            members = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(f"`{c}`").cast("string").alias("key")) for t, c in own])
            parts.append(result.rows.select(
                F.explode(members).alias("_n"), F.lit(first_id + i).alias("link_id"), F.lit(GROUP_SIDE).alias("side"),
                text_id(F.concat(*[value_token(c) for _, c in own])).alias("value"))
                .select("_n.*", "link_id", "side", "value").where("key IS NOT NULL"))
    return reduce(DataFrame.unionByName, parts)


def propagate_once(tables: Mapping[str, DataFrame], keys: Mapping[str, str], steps: Sequence[WorkflowStep],
                   seeds: DataFrame) -> DataFrame:
    """The seeds and every key that shares a row with one, after one round over any join steps."""
    seeds = seeds.where(F.col("key").isNotNull()).select(*NODE_COLUMNS)
    return seeds.unionByName(_across(seeds, shared_rows(tables, keys, steps))).distinct()


def harvest_keys(merged: DataFrame, key_cols: Mapping[str, str]) -> DataFrame:
    """Distinct non-null primary keys per base table found in a merged join output."""
    parts = [merged.where(F.col(c).isNotNull()).select(F.lit(t).alias("table_name"),
                                                       F.col(c).cast("string").alias("key"))
             for t, c in key_cols.items() if c in merged.columns]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def key_growth(old: DataFrame, new: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Per table: ``old_keys``, ``new_keys``, ``added`` (new minus old) and ``grew``.

    Growth is a set difference, not a comparison of counts, so a lost or null old key cannot
    hide a new one. Every listed table gets a row, even with two empty sets.
    """
    o = old.select(*NODE_COLUMNS).distinct().withColumn("_o", F.lit(True))
    n = new.select(*NODE_COLUMNS).distinct().withColumn("_n", F.lit(True))
    both = o.join(n, NODE_COLUMNS, "full")
    stats = both.groupBy("table_name").agg(
        F.count_if(F.col("_o").isNotNull()).alias("old_keys"),
        F.count_if(F.col("_n").isNotNull()).alias("new_keys"),
        F.count_if(F.col("_n").isNotNull() & F.col("_o").isNull()).alias("added"))
    names = old.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
    out = names.join(stats, "table_name", "left").select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("old_keys", "new_keys", "added")])
    return out.withColumn("grew", F.col("added") > 0)


def restrict_to(df: DataFrame, pk: Sequence[str], table_name: str, closure: DataFrame) -> DataFrame:
    """Rows of ``df`` whose primary key is a member of ``closure`` for ``table_name``."""
    members = closure.where(F.col("table_name") == table_name).select(F.col("key").alias("_member"))
    if len(pk) == 1:
        return df.join(members, df[pk[0]].cast("string") == members["_member"], "left_semi")
    return df.join(members, encode_values(list(pk)) == members["_member"], "left_semi")
