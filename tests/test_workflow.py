"""Workflow documents: flattening, lineage, validation and link resolution."""

import json

import pytest

from viewdelta.operators.workflow import (WorkflowStep, resolve_links,
                                          )


def step(left, lcols, right, rcols, how="left"):
    return {"LeftTable": left, "LeftColumnName": lcols, "RightTable": right, "RightColumnName": rcols, "JoinType": how}


# Workflow documents made up for the test, one per validation outcome.
DOCS = {
    "good": {"AdditionalAttributes": [
        {"Action": "Filter", "TargetName": "ignored", "Condition": "x > 1"},
        {"Action": "Join", "TargetName": "customer_orders", "Steps": [step("customer", ["c_id"], "orders", ["o_cust"])]},
        {"Action": "Join", "TargetName": "order_lines", "Steps": [step("customer_orders", ["o_id"], "line", ["l_order"], "inner")]}]},
    "lower": {"AdditionalAttributes": [{"Action": "join", "TargetName": "t", "Steps": [step("customer", ["c_id"], "orders", ["o_cust"])]}]},
    "uneven": {"AdditionalAttributes": [{"Action": "Join", "TargetName": "t", "Steps": [step("customer", ["a", "b"], "orders", ["c"])]}]},
    "empty": {"AdditionalAttributes": [{"Action": "Join", "TargetName": "t", "Steps": [step("customer", [], "orders", [])]}]},
    "unknown": {"AdditionalAttributes": [{"Action": "Join", "TargetName": "t", "Steps": [step("nowhere", ["a"], "orders", ["b"])]}]},
    "none": {"AdditionalAttributes": []},
}


@pytest.fixture()
def docs(spark):
    rows = [(k, "wf_" + k, 1, json.dumps(v)) for k, v in DOCS.items()]
    # A deliberately truncated body, made up for the test.
    rows.append(("broken", "wf_broken", 1, '{"AdditionalAttributes": [{"Action": "Jo'))
    rows.append(("good_v2", "wf_good", 2, json.dumps(DOCS["good"])))
    return spark.createDataFrame(rows, "doc_id string, workflow_name string, version int, body string")


def test_resolve_links_through_derived_tables():
    cols = {"customer": ["c_id"], "orders": ["o_id", "o_cust"], "line": ["l_order", "l_id"]}
    steps = [WorkflowStep("co", "customer", ("c_id",), "orders", ("o_cust",), "left"),
             WorkflowStep("ol", "co", ("o_id",), "line", ("l_order",), "inner")]
    links = resolve_links(steps, cols)
    assert [(l.left, l.right) for l in links] == [("customer", "orders"), ("orders", "line")]
    with pytest.raises(ValueError):
        resolve_links([WorkflowStep("x", "customer", ("c_id", "c_id"), "orders", ("o_id",), "left")], cols)
    with pytest.raises(ValueError):
        resolve_links([WorkflowStep("x", "customer", (), "orders", (), "left")], cols)
    with pytest.raises(ValueError):
        resolve_links([WorkflowStep("x", "nowhere", ("a",), "orders", ("o_id",), "left")], cols)


def test_steps_that_share_a_target_add_up():
    columns = {"a": ["a1"], "b": ["b1"], "c": ["c1"], "d": ["d1"]}
    links = resolve_links([WorkflowStep("t", "a", ("a1",), "b", ("b1",), "left"),
                           WorkflowStep("t", "b", ("b1",), "c", ("c1",), "left"),
                           WorkflowStep("u", "t", ("a1",), "d", ("d1",), "left")], columns)
    assert [(link.left, link.right) for link in links] == [("a", "b"), ("b", "c"), ("a", "d")]
