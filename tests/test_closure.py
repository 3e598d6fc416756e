"""Change propagation on small hand-built tables and on random graphs against a plain BFS."""

import random
from collections import deque

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewdelta.functions.keys import packed, unpacked
from viewdelta.operators import closure
from viewdelta.operators.closure import ClosureTooDeep, harvest_keys, key_growth, propagate
from viewdelta.operators.graph import Link

KEYS = {"project": ["p_id"], "supplier": ["s_id"], "contract": ["c_id"]}
LINKS = [Link("project", ["p_sup"], "supplier", ["s_id"]), Link("project", ["p_id"], "contract", ["c_proj"])]


def tables(spark, projects, suppliers, contracts):
    return {
        "project": spark.createDataFrame(projects, "p_id string, p_sup string"),
        "supplier": spark.createDataFrame([(s,) for s in suppliers], "s_id string"),
        "contract": spark.createDataFrame(contracts, "c_id string, c_proj string"),
    }


def seeds(spark, rows):
    return spark.createDataFrame(rows, "table_name string, key string")


def as_set(df):
    return {(r["table_name"], r["key"]) for r in df.collect()}


def test_small_chain_reaches_siblings_through_shared_supplier(spark):
    t = tables(spark, [("P1", "S1"), ("P2", "S1"), ("P3", "S2"), ("P4", None)], ["S1", "S2"],
               [("C1", "P1"), ("C2", "P2"), ("C3", "P3")])
    out = propagate(t, KEYS, LINKS, seeds(spark, [("contract", "C1")]), with_hops=True)
    got = {(r["table_name"], r["key"]): r["hops"] for r in out.collect()}
    assert got == {("contract", "C1"): 0, ("project", "P1"): 1, ("supplier", "S1"): 2,
                   ("project", "P2"): 3, ("contract", "C2"): 4}


def test_null_and_absent_seeds(spark):
    t = tables(spark, [("P1", "S1")], ["S1"], [])
    out = as_set(propagate(t, KEYS, LINKS, seeds(spark, [("project", None), ("project", "GONE"),
                                                         ("supplier", "S1")])))
    assert out == {("project", "GONE"), ("supplier", "S1"), ("project", "P1")}


def test_rows_sharing_a_dangling_reference_are_not_adjacent(spark):
    t = tables(spark, [("P1", "MISSING"), ("P2", "MISSING")], [], [])
    assert as_set(propagate(t, KEYS, LINKS, seeds(spark, [("project", "P1")]))) == {("project", "P1")}


def test_exact_text_keys(spark):
    t = tables(spark, [("p1", "s1")], ["s1", "S1"], [])
    out = as_set(propagate(t, KEYS, LINKS, seeds(spark, [("supplier", "S1"), ("supplier", " s1")])))
    assert out == {("supplier", "S1"), ("supplier", " s1")}


def test_self_link_parent_and_child(spark):
    sup = spark.createDataFrame([("A", None), ("B", "A"), ("C", "B"), ("D", "D"), ("E", "X")],
                                "s_id string, s_parent string")
    link = [Link("supplier", ["s_parent"], "supplier", ["s_id"])]
    k = {"supplier": ["s_id"]}
    assert as_set(propagate({"supplier": sup}, k, link, seeds(spark, [("supplier", "C")]))) == {
        ("supplier", "A"), ("supplier", "B"), ("supplier", "C")}
    assert as_set(propagate({"supplier": sup}, k, link, seeds(spark, [("supplier", "D"), ("supplier", "E")]))) == {
        ("supplier", "D"), ("supplier", "E")}


def test_composite_link_needs_both_pairs(spark):
    c = spark.createDataFrame([("C1", "P1", "S1"), ("C2", "P1", "S2"), ("C3", "P1", None)],
                              "c_id string, c_proj string, c_sup string")
    p = spark.createDataFrame([("P1", "S1")], "p_id string, p_sup string")
    link = [Link("contract", ["c_proj", "c_sup"], "project", ["p_id", "p_sup"])]
    k = {"contract": ["c_id"], "project": ["p_id"]}
    out = as_set(propagate({"contract": c, "project": p}, k, link, seeds(spark, [("project", "P1")])))
    assert out == {("project", "P1"), ("contract", "C1")}


def test_stored_rows_reach_former_partners(spark):
    t = tables(spark, [("P1", "S2")], ["S1", "S2"], [])
    stored = spark.createDataFrame([("P1", "S1", None)], "p string, s string, c string")
    out = as_set(propagate(t, KEYS, LINKS, seeds(spark, [("project", "P1")]), stored=stored,
                           stored_keys={"project": "p", "supplier": "s", "contract": "c"}))
    assert out == {("project", "P1"), ("supplier", "S1"), ("supplier", "S2")}


def test_round_limit_raises(spark):
    t = tables(spark, [("P1", "S1"), ("P2", "S1")], ["S1"], [("C1", "P2")])
    with pytest.raises(ClosureTooDeep):
        propagate(t, KEYS, LINKS, seeds(spark, [("project", "P1")]), max_rounds=1).collect()


def test_key_growth_uses_set_difference(spark):
    old = seeds(spark, [("project", "P1"), ("project", "P2")])
    new = seeds(spark, [("project", "P1"), ("project", "P3")])
    rows = {r["table_name"]: r for r in key_growth(old, new, ["project", "supplier"]).collect()}
    assert (rows["project"]["old_keys"], rows["project"]["new_keys"], rows["project"]["added"]) == (2, 2, 1)
    assert rows["project"]["grew"] and not rows["supplier"]["grew"]


def test_harvest_keys(spark):
    merged = spark.createDataFrame([("P1", None), ("P1", "S1"), (None, "S2")], "p string, s string")
    assert as_set(harvest_keys(merged, {"project": "p", "supplier": "s"})) == {
        ("project", "P1"), ("supplier", "S1"), ("supplier", "S2")}


def bfs(projects, suppliers, contracts, seed_rows):
    adj = {}

    def add(a, b):
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)

    sup = set(suppliers)
    for p, s in projects:
        if s is not None and s in sup:
            add(("project", p), ("supplier", s))
    pids = {p for p, _ in projects}
    for c, p in contracts:
        if p is not None and p in pids:
            add(("contract", c), ("project", p))
    seen = {s for s in seed_rows if s[1] is not None}
    queue = deque(seen)
    while queue:
        n = queue.popleft()
        for m in adj.get(n, ()):
            if m not in seen:
                seen.add(m)
                queue.append(m)
    return seen


names = st.sampled_from(["a", "b", "c", "d", "e", "f", "A"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(projects=st.lists(st.tuples(names, st.one_of(st.none(), names)), max_size=8),
       suppliers=st.lists(names, max_size=5),
       contracts=st.lists(st.tuples(names, st.one_of(st.none(), names)), max_size=8),
       seed_rows=st.lists(st.tuples(st.sampled_from(["project", "supplier", "contract"]), names),
                          min_size=1, max_size=3))
def test_matches_breadth_first_search(spark, projects, suppliers, contracts, seed_rows):
    t = tables(spark, projects, suppliers, contracts)
    got = as_set(propagate(t, KEYS, LINKS, seeds(spark, seed_rows)))
    assert got == bfs(projects, suppliers, contracts, seed_rows)
    again = as_set(propagate(t, KEYS, list(reversed(LINKS)), seeds(spark, sorted(got))))
    assert again == got


@pytest.mark.parametrize("buckets", [64, 4])
def test_bucketed_incidence_gives_the_same_closure(spark, buckets):
    from viewdelta.operators.closure import expand
    from viewdelta.operators.graph import link_incidence, prepare_incidence

    t = tables(spark, [("P1", "S1"), ("P2", "S1"), ("P3", "S2"), ("P4", None), ("P5", "S3")], ["S1", "S2", "S3"],
               [("C1", "P1"), ("C2", "P2"), ("C3", "P3"), ("C5", "P5")])
    inc = prepare_incidence(link_incidence(t, KEYS, LINKS))
    s = seeds(spark, [("contract", "C1"), ("project", "GONE")])
    plain = {(r["table_name"], r["key"], r["hops"]) for r in expand(s, inc).collect()}
    bucketed = {(r["table_name"], r["key"], r["hops"]) for r in expand(s, inc, buckets=buckets).collect()}
    assert bucketed == plain
    assert ("supplier", "S1", 2) in plain and ("project", "GONE", 0) in plain


@pytest.mark.parametrize("shape", ["left_deep", "right_deep", "bushy"])
def test_chained_join_round_stays_inside_the_closure(spark, shape):
    from viewdelta.operators.joins import chained_join, key_projection, prefilter
    from viewdelta.operators.workflow import WorkflowStep

    t = tables(spark, [("P1", "S1"), ("P2", "S1"), ("P3", "S2")], ["S1", "S2"], [("C1", "P1"), ("C2", "P2"), ("C3", "P9")])
    kp = {"project": key_projection(t["project"], ["p_id"], ["p_sup"]), "supplier": t["supplier"],
          "contract": key_projection(t["contract"], ["c_id"], ["c_proj"])}
    seed_rows = {"project": [], "supplier": [], "contract": ["C1"]}
    affected = {name: prefilter(spark.createDataFrame([(k,) for k in keys], "k string"), kp[name],
                                ("k", KEYS[name][0])) for name, keys in seed_rows.items()}
    if shape == "left_deep":
        steps = [WorkflowStep("ps", "project", ("p_sup",), "supplier", ("s_id",), "left"),
                 WorkflowStep("psc", "ps", ("p_id",), "contract", ("c_proj",), "left")]
    elif shape == "right_deep":
        steps = [WorkflowStep("pc", "project", ("p_id",), "contract", ("c_proj",), "left"),
                 WorkflowStep("spc", "supplier", ("s_id",), "pc", ("p_sup",), "left")]
    else:
        steps = [WorkflowStep("pc", "project", ("p_id",), "contract", ("c_proj",), "left"),
                 WorkflowStep("ss", "supplier", ("s_id",), "project", ("p_sup",), "left")]
    merged = chained_join(steps, affected, kp)
    found = set()
    for df in merged.values():
        for r in df.collect():
            d = r.asDict()
            found |= {("project", d.get("p_id")), ("supplier", d.get("s_id")), ("contract", d.get("c_id"))}
    found = {n for n in found if n[1] is not None}
    closure = as_set(propagate(t, KEYS, LINKS, seeds(spark, [("contract", "C1")])))
    assert ("contract", "C1") in found and ("project", "P1") in found
    assert found <= closure


def test_colocated_incidence_gives_the_same_closure_and_skips_its_shuffle(spark):
    from viewdelta.operators.closure import _colocated_copy, expand
    from viewdelta.operators.graph import link_incidence, prepare_incidence
    import tempfile

    t = tables(spark, [("P1", "S1"), ("P2", "S1"), ("P3", "S2")], ["S1", "S2"], [("C1", "P1"), ("C2", "P2")])
    inc = prepare_incidence(link_incidence(t, KEYS, LINKS))
    s = seeds(spark, [("contract", "C1")])
    plain = {(r["table_name"], r["key"], r["hops"]) for r in expand(s, inc).collect()}
    assert {(r["table_name"], r["key"], r["hops"]) for r in expand(s, inc, colocate=True).collect()} == plain
    name, side = _colocated_copy(inc, ["table_name", "key"], "probe", tempfile.mkdtemp() + "/probe")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = s.join(side, ["table_name", "key"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert "SortMergeJoin" in p and p.count("Exchange hashpartitioning") == 1


def test_no_changes_give_an_empty_closure(spark):
    t = tables(spark, [("P1", "S1")], ["S1"], [("C1", "P1")])
    out = propagate(t, KEYS, LINKS, seeds(spark, []), with_hops=True)
    assert out.columns == ["table_name", "key", "hops"] and out.count() == 0
    only_nulls = propagate(t, KEYS, LINKS, seeds(spark, [("project", None)]))
    assert only_nulls.count() == 0


def test_repeated_end_key_joins_groups_that_are_apart_otherwise(spark):
    from viewdelta.operators.closure import end_tables

    assert end_tables(KEYS, LINKS) == {"contract": LINKS[1]}
    t = tables(spark, [("P1", "S1"), ("P2", "S2"), ("P3", "S2"), ("P4", "S4")], ["S1", "S2", "S4"],
               [("C1", "P1"), ("C1", "P2"), ("C3", "P3"), ("C3", None), ("C4", "P4")])
    out = propagate(t, KEYS, LINKS, seeds(spark, [("supplier", "S1")]))
    assert sorted((r["table_name"], r["key"]) for r in out.collect()) == [
        ("contract", "C1"), ("contract", "C3"), ("project", "P1"), ("project", "P2"), ("project", "P3"),
        ("supplier", "S1"), ("supplier", "S2")]


def test_long_chains_are_not_walked_step_by_step(spark, monkeypatch):
    """Lines join orders and parts in one long chain, which takes a fixed number of passes."""
    monkeypatch.setattr(closure, "expand", None)
    tables = {"orders": spark.range(30).toDF("o"), "part": spark.range(30).toDF("p"),
              "line": spark.createDataFrame([(f"{i}-{j}", i, j) for i in range(20) for j in (i, i + 1)], "id string, o long, p long")}
    links = [Link("orders", ["o"], "line", ["o"]), Link("part", ["p"], "line", ["p"])]
    seeds = spark.createDataFrame([("orders", "0"), ("orders", "25"), ("part", None)], "table_name string, key string")
    got = closure.propagate(tables, {"orders": ["o"], "part": ["p"], "line": ["id"]}, links, seeds)
    assert sorted((r.table_name, r.key) for r in got.collect()) == sorted(
        [("orders", str(i)) for i in [*range(20), 25]] + [("part", str(i)) for i in range(21)]
        + [("line", f"{i}-{j}") for i in range(20) for j in (i, i + 1)])


def test_search_by_groups_writes_no_table_of_named_rows(spark, monkeypatch):
    """Rows go by short ids until it is known which are reached; repeated keys still join groups."""
    monkeypatch.setattr(closure, "prepare_incidence", None)
    tables = {"orders": spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "o long"), "part": spark.createDataFrame([(7,), (8,), (9,)], "p long"),
              "line": spark.createDataFrame([("a", 1, 7), ("b", 2, 7), ("c", 3, 8), ("c", 4, 9), ("d", 5, 9), ("e", 5, None), (None, 1, 8)],
                                            "id string, o long, p long")}
    links = [Link("orders", ["o"], "line", ["o"]), Link("part", ["p"], "line", ["p"])]
    keys = {"orders": ["o"], "part": ["p"], "line": ["id"]}
    got = {s: sorted(map(tuple, closure.propagate(tables, keys, links, seeds(spark, [s])).collect()))
           for s in [("orders", "1"), ("part", "8"), ("line", "e"), ("line", "gone")]}
    assert got["orders", "1"] == [("line", "a"), ("line", "b"), ("orders", "1"), ("orders", "2"), ("part", "7")]
    assert got["part", "8"] == [("line", "c"), ("line", "d"), ("orders", "3"), ("orders", "4"), ("part", "8"), ("part", "9")]
    assert got["line", "e"] == [("line", "e")] and got["line", "gone"] == [("line", "gone")]


def test_closure_with_stored_rows_walks_only_rows_that_join_groups(spark, monkeypatch):
    draw = random.Random(5)
    projects = [(f"p{i}", draw.choice(["s1", "s2", "s3", "gone", None]) if i < 6 else f"s{i}") for i in range(20)] + [("p1", "s9")]
    suppliers = [(f"s{i}",) for i in range(20)]
    contracts = [(f"c{i}", f"p{i % 24}") for i in range(80)] + [("c1", "p17"), ("c2", None), (None, "p3")]
    stored = [(f"p{i % 22}", f"s{i % 22}", f"c{i}") for i in range(78)] + [("p11", "s11", "c40"), (None, "s12", "c90"), ("p14", None, None)]
    contracts += [(f"d{i}", f"p{i % 9}") for i in range(300)]
    stored += [(f"p{i % 9}", f"s{i % 9}", f"d{i}") for i in range(300)]
    tables = {"p": spark.createDataFrame(projects, "pid string, sup string"), "s": spark.createDataFrame(suppliers, "sid string"),
              "c": spark.createDataFrame(contracts, "cid string, pro string")}
    links = [Link("p", ["sup"], "s", ["sid"]), Link("p", ["pid"], "c", ["pro"])]
    edges = [(("p", p), ("s", s)) for p, s in projects if (s,) in suppliers]
    edges += [(("c", c), ("p", p)) for c, p in contracts if c and p in {p for p, _ in projects}]
    edges += [(a, b) for row in stored for a in zip("psc", row) for b in zip("psc", row) if a[1] and b[1]]
    rows = []
    found = closure.stored_components
    monkeypatch.setattr(closure, "stored_components", lambda df, cols: rows.append(df.count()) or found(df, cols))
    for seeds in ([("c", "c5")], [("p", "p21"), ("c", "c90")], [("p", "p22")], [("s", "s7"), ("c", "new"), ("c", None)]):
        want = {s for s in seeds if s[1]}
        while more := {x for a, b in edges for x in (a, b) if {a, b} & want} - want:
            want |= more
        got = closure.propagate(tables, {"p": ["pid"], "s": ["sid"], "c": ["cid"]}, links, spark.createDataFrame(seeds, "table_name string, key string"),
                                stored=spark.createDataFrame(stored, "pid string, sid string, cid string"),
                                stored_keys={"p": "pid", "s": "sid", "c": "cid"}).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert max(rows) < 100


def test_packed_keys_give_their_text_back(spark):
    texts = ["0a1b2c3d-0000-4000-8000-00ff00ff00ff", "0A1B2C3D-0000-4000-8000-00FF00FF00FF", "", "\x01x", "é 1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed(F.col("t")).alias("p"))
    assert [r.t for r in df.select(unpacked("p").alias("t")).collect()] == texts
    assert len(df.first().p) == 17
