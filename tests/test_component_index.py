"""The component index against labels worked out afresh after inserts, deletes and moved keys."""

import random

import pytest
from pyspark.sql import functions as F

from viewdelta.operators import components
from viewdelta.operators.component_index import IndexedTables, stored_components, table_keys
from viewdelta.operators.components import hub_edges, label_components, node_label, text_id
from viewdelta.operators.graph import Link, link_incidence
from viewdelta.operators.closure import closure_incidence, expand
from viewdelta.operators.workflow import WorkflowStep, evaluate_steps

KEYS = {"project": ["p_id"], "supplier": ["s_id"], "contract": ["c_id"]}
LINKS = [Link("project", ["p_sup"], "supplier", ["s_id"]), Link("project", ["p_id"], "contract", ["c_proj"])]
STORED_KEYS = {"project": "p_id", "supplier": "s_id", "contract": "c_id"}
STEPS = [WorkflowStep("ps", "project", ("p_sup",), "supplier", ("s_id",), "left"),
         WorkflowStep("psc", "ps", ("p_id",), "contract", ("c_proj",), "left")]


def frames(spark, rows):
    return {"project": spark.createDataFrame(rows["project"], "p_id string, p_sup string"),
            "supplier": spark.createDataFrame(rows["supplier"], "s_id string"),
            "contract": spark.createDataFrame(rows["contract"], "c_id string, c_proj string")}


def made_up_rows():
    pick = random.Random(4)
    return {"project": [(f"P{i}", pick.choice([None, "S99", *(f"S{j}" for j in range(12))])) for i in range(40)],
            "supplier": [(f"S{i}",) for i in range(12)],
            "contract": [(f"C{i}", pick.choice([None, "P99", *(f"P{j}" for j in range(40))])) for i in range(90)]}


def changed_rows(kind):
    """The rows after one kind of change, and the keys it touched."""
    rows, seeds = made_up_rows(), []
    if kind in ("insert", "all"):
        rows["project"] += [("P200", "S1"), ("P201", None), ("P202", "S50")]
        rows["supplier"] += [("S50",), ("S51",)]
        rows["contract"] += [("C200", "P200"), ("C201", "P202"), ("C202", None)]
        seeds += [("project", "P200"), ("project", "P201"), ("project", "P202"), ("supplier", "S50"), ("supplier", "S51"),
                  ("contract", "C200"), ("contract", "C201"), ("contract", "C202")]
    if kind in ("delete", "all"):
        gone = {"P3", "P4", "S2", "C7", "C8"}
        rows = {t: [r for r in found if r[0] not in gone] for t, found in rows.items()}
        seeds += [({"P": "project", "S": "supplier", "C": "contract"}[k[0]], k) for k in gone]
    if kind in ("move", "all"):
        moves = {"P10": "S5", "P11": None, "C20": "P12", "C21": "P99"}
        rows = {t: [(r[0], moves.get(r[0], r[1])) if len(r) > 1 else r for r in found] for t, found in rows.items()}
        seeds += [({"P": "project", "C": "contract"}[k[0]], k) for k in moves]
    return rows, seeds


def labels(df):
    found = [tuple(r) for r in df.select("table_name", "key", "component").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("kind", ["insert", "delete", "move", "all"])
def test_updated_index_equals_fresh_labels(spark, kind):
    before, (rows, changes) = frames(spark, made_up_rows()), changed_rows(kind)
    after = frames(spark, {**rows, "project": rows["project"] + rows["project"][:3]})  # some rows repeat
    stored = evaluate_steps(before, STEPS)
    seeds = spark.createDataFrame([*changes, ("project", None), ("contract", "nowhere")], "table_name string, key string")
    indexed = IndexedTables(after, KEYS, LINKS, stored_components(stored, STORED_KEYS))
    closure = indexed.closure(seeds)
    walked = expand(seeds, closure_incidence(after, KEYS, LINKS, stored, STORED_KEYS))
    assert {tuple(r) for r in closure.collect()} == {(r.table_name, r.key) for r in walked.collect()}
    index = indexed.updated(closure)
    fresh = label_components(table_keys(after, KEYS), hub_edges(link_incidence(after, KEYS, LINKS)))
    assert labels(index) == labels(fresh)
    again = IndexedTables(after, KEYS, LINKS, index)  # the same changes once more
    assert again.joined_components().isEmpty()
    assert labels(again.updated(again.closure(seeds))) == labels(index)


def test_groups_that_hang_on_one_row_take_no_rounds(spark, monkeypatch):
    tables, walked, find = frames(spark, made_up_rows()), [], components.connected_components
    monkeypatch.setattr(components, "connected_components",
                        lambda edges, **options: walked.append(edges.count()) or find(edges, **options))
    found = labels(label_components(table_keys(tables, KEYS), hub_edges(link_incidence(tables, KEYS, LINKS))))
    assert walked == [0]
    group = {(t, k): c for t, k, c in found}
    for project, supplier in made_up_rows()["project"]:
        if ("supplier", supplier) in group:
            assert group["project", project] == group["supplier", supplier]


def test_no_changes_leave_the_index_alone(spark):
    tables = frames(spark, made_up_rows())
    fresh = label_components(table_keys(tables, KEYS), hub_edges(link_incidence(tables, KEYS, LINKS)))
    indexed = IndexedTables(tables, KEYS, LINKS, fresh)
    closure = indexed.closure(spark.createDataFrame([], "table_name string, key string"))
    assert closure.count() == 0 and labels(indexed.updated(closure)) == labels(fresh)


def test_labelling_moves_keys_by_their_id_only(spark, capsys):
    nodes = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "1"), ("b", "2")], "table_name string, key string")
    edges = nodes.where("key = '1'").select(text_id(node_label()).alias("u"), text_id(F.lit("x")).alias("v"))
    found = label_components(nodes, edges)
    assert sorted(map(tuple, found.collect())) == [("a", "1", "a:1"), ("b", "1", "a:1"), ("b", "2", "b:2")]
    capsys.readouterr()
    found.explain()
    assert "hashpartitioning(table_name" not in capsys.readouterr().out


def test_scopes_have_groups_of_their_own_and_share_names(spark):
    tables = {"project": spark.createDataFrame([("p1", "s1"), ("p2", "s1")], "pid string, sup string"),
              "supplier": spark.createDataFrame([("s1",)], "sid string"), "contract": spark.createDataFrame([("c1", "p1")], "cid string, pro string")}
    keys = {"project": ["pid"], "supplier": ["sid"], "contract": ["cid"]}
    incidence = link_incidence(tables, keys, [Link("project", ["sup"], "supplier", ["sid"])], scope="é by supplier").unionByName(
        link_incidence(tables, keys, [Link("contract", ["pro"], "project", ["pid"])], scope="b", first_id=1))
    seeds = spark.createDataFrame([("é by supplier", "project", "p1"), ("b", "project", "p1"), ("b", "project", "p2"), ("b", "project", None)],
                                  "scope string, table_name string, key string")
    found = components.connected_nodes(table_keys(tables, keys), incidence, seeds)
    assert sorted(map(tuple, found.collect())) == [
        ("b", "contract", "c1"), ("b", "project", "p1"), ("b", "project", "p2"),
        ("é by supplier", "project", "p1"), ("é by supplier", "project", "p2"), ("é by supplier", "supplier", "s1")]


def test_each_node_tells_what_it_shares(spark):
    edges = spark.createDataFrame([("a", "1"), ("a", "2"), ("a", "2"), ("b", "2"), ("c", "3")], "u string, v string")
    assert sorted(map(tuple, components._held_ids(edges, edges.where("u = 'b'")).select("u", "hub", "also", "marked").collect()), key=str) == [
        ("a", "1", "2", False), ("a", "1", None, False), ("b", "2", None, True), ("c", "3", None, False)]
    groups = dict(map(tuple, components.group_ids(edges).collect()))
    assert groups["a"] == groups["b"] != groups["c"] and len(groups) == 3
