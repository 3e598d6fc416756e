"""Fingerprints, key encodings, snapshot labels, key profiles, Bloom filters and components."""

import random

from viewdelta.functions.fingerprint import row_fingerprint
from viewdelta.functions.keys import encode_values, is_canonical_uuid
from viewdelta.operators.audit import duplicate_keys, key_profile, snapshot_diff
from viewdelta.operators.components import connected_components


def test_fingerprint_is_null_safe_and_separator_proof(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a|", "b"), ("a", "|b"), ("a", None)], "x string, y string")
    prints = [r[0] for r in df.select(row_fingerprint(["x", "y"])).collect()]
    assert len(set(prints[:4])) == 4 and prints[0] == prints[4]


def test_composite_encoding_is_injective(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("abc", None)], "x string, y string")
    assert len({r[0] for r in df.select(encode_values(["x", "y"])).collect()}) == 4


def test_canonical_uuid(spark):
    # Made-up keys for the test.
    df = spark.createDataFrame([("0f8fad5b-d9cb-469f-a165-70867728950e",), ("0F8FAD5B-D9CB-469F-A165-70867728950E",),
                                (" 0f8fad5b-d9cb-469f-a165-70867728950e",), ("nope",)], "k string")
    assert [r[0] for r in df.select(is_canonical_uuid("k")).collect()] == [True, False, False, False]


def test_snapshot_labels(spark):
    old = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None), ("5", "x"), ("5", "y")], "id string, v string")
    new = spark.createDataFrame([("1", "a"), ("2", "c"), ("3", None), ("4", "d"), ("5", "x")], "id string, v string")
    got = {r["id"]: r["change"] for r in snapshot_diff(old, new, "id", ["v"]).collect()}
    assert got == {"1": "unchanged", "2": "update", "3": "unchanged", "4": "insert", "5": "conflict"}


def test_key_profile_and_duplicates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 4), ("c", 5)],
                               "k string, v int")
    p = key_profile(df, "k").first().asDict()
    assert p == {"row_count": 7, "distinct_keys": 4, "null_keys": 2, "repeated_keys": 2, "exact_repeats": 2}
    d = {r["key"]: (r["n_rows"], r["n_distinct_rows"]) for r in duplicate_keys(df, "k").collect()}
    assert d == {"a": (2, 1), "b": (2, 2)}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(f"n{rnd.randrange(60):02d}", f"n{rnd.randrange(60):02d}") for _ in range(50)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for a, b in edges:
        if a != b:
            for n in (a, b):
                members = [m for m in parent if find(m) == find(n)]
                expected[n] = min(members)
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected
