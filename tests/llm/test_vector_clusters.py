"""Clusters against plain k-means in Python integers, on made-up vectors."""

import hashlib
import random
from math import floor

import pytest

from viewdelta.llm import vector_clusters
from viewdelta.llm.vector_clusters import PackedVectors, cluster_vectors


def plain(rows, k, rounds, dims):
    kept = [(i, [floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and abs(x) < float("inf") for x in v)]
    places = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min(range(len(places)), key=lambda c: (far(v, places[c]), c)) for _, v in kept]
    for _ in range(rounds):
        owner = assign()
        for c in range(len(places)):
            mine = [v for (_, v), o in zip(kept, owner) if o == c]
            if mine:
                places[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, o, far(v, places[o]), places[o]) for (i, v), o in zip(kept, assign()))


@pytest.mark.parametrize("scale", [1, 9_000])
def test_clusters_equal_plain_k_means(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_clusters, "BLOCK", 50)
    pick = random.Random(9)
    rows = [(i, [pick.gauss(i % 11, 0.8) * scale for _ in range(4)]) for i in range(700)]
    rows += [(i, [1.0 * scale] * 4) for i in range(700, 760)]  # one vector many times: ties
    rows += [(5, rows[5][1]), (900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]),
             (904, [float("nan")] * 4), (905, [float("inf")] * 4)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(df.repartition(3), k=8, rounds=10, dims=4).collect()
    want = plain(rows, 8, 10, 4)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == want
    assert {r.inertia for r in got} == {sum(w[2] for w in want)}
    assert all(r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster) for r in got[:20])


def test_rounds_leave_the_blocks_in_place(spark):
    """Only the heaps are exchanged when a round joins them with the vectors."""
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(50)], "vec_id long, embedding array<float>")
    packed = PackedVectors(df, "vec_id", "embedding", 2, 1024, 4, "3")
    heaps = packed.blocks.selectExpr("block", "vectors AS owner", "vectors AS gap", "vectors AS heap").repartition(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = packed.joined(heaps)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        packed.drop()
    assert plan.count("Exchange hashpartitioning(block") == 1


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), dims=2).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None)], schema), dims=2).count() == 0
    one = cluster_vectors(spark.createDataFrame([(1, [0.5, -0.5])], schema), dims=2).collect()
    assert [(r.cluster, r.distance, r.centroid) for r in one] == [(0, 0, [512, -512])]
