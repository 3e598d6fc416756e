"""Jobs without exact reference SQL, checked against brute force or their error bounds."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from viewdelta.plans import audit, changes, components, refresh
from viewdelta.plans.procurement import C, LOG_OF, P, S


def table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def union_find_components(d):
    projects, suppliers, contracts = table(d, "project_documents"), table(d, "supplier_profiles"), table(d, "contract_details")
    nodes = {("project_documents", r[P + "id"]) for r in projects if r[P + "id"] is not None}
    nodes |= {("supplier_profiles", r[S + "id"]) for r in suppliers if r[S + "id"] is not None}
    nodes |= {("contract_details", r[C + "id"]) for r in contracts if r[C + "id"] is not None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    sup = {r[S + "id"] for r in suppliers}
    proj = {r[P + "id"] for r in projects}
    for r in projects:
        if r[P + "supplier_id"] is not None and r[P + "supplier_id"] in sup:
            union(("project_documents", r[P + "id"]), ("supplier_profiles", r[P + "supplier_id"]))
    for r in contracts:
        if r[C + "project_id"] is not None and r[C + "project_id"] in proj:
            union(("contract_details", r[C + "id"]), ("project_documents", r[C + "project_id"]))
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    label = {}
    for members in groups.values():
        smallest = min((f"{t}:{k}".encode("utf-8"), f"{t}:{k}") for t, k in members)[1]
        for n in members:
            label[n] = smallest
    return label


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_row_components_match_union_find(spark, scale):
    d = data_dir(scale)
    expected = union_find_components(d)
    got = {(r["table_name"], r["key"]): r["component"] for r in components.row_components(spark, d).collect()}
    assert got == expected
    sizes = Counter(expected.values())
    top = components.largest_components(spark, d).collect()
    order = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    assert [(r["component"], r["total"]) for r in top] == order
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_seed_blast_radius_uses_component_sizes(spark):
    d = data_dir("sf0.001")
    label = union_find_components(d)
    per = defaultdict(Counter)
    for (t, _), comp in label.items():
        per[comp][t] += 1
    for r in components.seed_blast_radius(spark, d).collect():
        comp = label.get((r["table_name"], r["key"]))
        counts = per[comp] if comp else Counter({r["table_name"]: 1})
        assert (r["reach_projects"], r["reach_suppliers"], r["reach_contracts"]) == (
            counts["project_documents"], counts["supplier_profiles"], counts["contract_details"])


def test_group_sizes_are_counted_without_labels(spark, monkeypatch):
    monkeypatch.setattr(components, "label_components", None)
    found = {(r["table_name"], r["key"]): r for r in components.seed_blast_radius(spark, data_dir("sf0.001")).collect()}
    assert found and all(r[f"reach_{components.COUNT_COLUMNS[t]}"] >= 1 for (t, _), r in found.items())


def rank_ok(values, estimate, q, tol=0.01):
    v = np.sort(np.asarray(values, dtype=float))
    lo, hi = np.searchsorted(v, estimate, "left"), np.searchsorted(v, estimate, "right")
    target = q * len(v)
    return estimate in set(v.tolist()) and (lo - tol * len(v) <= target <= hi + tol * len(v))


def test_sketches_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = Counter(r["table_name"] for r in changes.changed_keys(spark, d).collect())
    for r in changes.approx_seed_counts(spark, d).collect():
        assert abs(r["approx_keys"] - exact[r["table_name"]]) <= 0.05 * max(exact[r["table_name"]], 1)
    fan = audit.link_fanout(spark, d).collect()
    for r in audit.approx_fanout_quantiles(spark, d).collect():
        side = "n_left" if r["side"] == "left" else "n_right"
        values = [f[side] for f in fan if f["link"] == r["link"] and f[side] > 0]
        assert rank_ok(values, r["p50"], 0.5) and rank_ok(values, r["p99"], 0.99)


def test_landing_delays_within_bounds(spark):
    d = data_dir("sf0.01")
    got = {r["table_name"]: r for r in changes.change_lag_quantiles(spark, d).collect()}
    assert set(got) == set(LOG_OF)
    for name, log in LOG_OF.items():
        lags = [(r["load_ts"] - r["UpdateTimestamp"]).total_seconds() for r in table(d, log) if r["UpdateTimestamp"]]
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank_ok(np.round(lags, 6), round(got[name][column], 6), q)


def test_prefilter_keeps_exactly_the_contracts_of_changed_projects(spark):
    d = data_dir("sf0.01")
    changed = {r["key"] for r in changes.changed_keys(spark, d).collect() if r["table_name"] == "project_documents"}
    contracts = table(d, "contract_details")
    must = {r[C + "id"] for r in contracts if r[C + "project_id"] in changed}
    got = [r[0] for r in audit.bloom_prefilter(spark, d).collect()]
    assert must and len(got) == len(set(got)) and must == set(got)


def test_refresh_mode_and_share(spark):
    d = data_dir("sf0.01")
    mode = refresh.refresh_mode(spark, d).first()
    assert mode["mode"] in ("full", "incremental") and 0 <= mode["impacted_share"] <= 1
    stats = {r["table_name"]: r for r in refresh.refresh_stats(spark, d).collect()}
    for r in components.approx_closure_share(spark, d).collect():
        true = stats[r["table_name"]]
        assert abs(r["estimated_share"] - true["impacted_rows"] / true["total_rows"]) <= 0.1
        assert r["sampled_impacted_rows"] <= true["impacted_rows"]
    for r in components.approx_closure_share(spark, d, fraction=1.0).collect():
        assert r["estimated_impacted_rows"] == stats[r["table_name"]]["impacted_rows"]


def test_stale_rows_are_the_mismatches(spark):
    from viewdelta.plans.procurement import VIEW_COLUMNS
    d = data_dir("sf0.01")
    stale = refresh.stale_view_rows(spark, d).collect()
    mismatches = refresh.refresh_equivalence_check(spark, d).collect()
    assert {tuple(r[c] for c in VIEW_COLUMNS) for r in stale} == {tuple(r[c] for c in VIEW_COLUMNS) for r in mismatches}
    by_row = {tuple(r[c] for c in VIEW_COLUMNS): r for r in mismatches}
    for r in stale:
        m = by_row[tuple(r[c] for c in VIEW_COLUMNS)]
        assert r["n"] == abs(m["n_refreshed"] - m["n_full"])
        assert r["reason"] in {"late_change", "key_variant", "null_timestamp", "unlogged"}
