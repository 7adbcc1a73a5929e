import random

import pytest
from pyspark.sql import functions as F

from bidlens.operators import graph as GR
from bidlens.plans import graph as P
from tests.test_reports import _log


def union_find(ids, edges):
    parent = {i: i for i in ids}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in parent}


def _components(spark, ids, edges):
    v = spark.createDataFrame([(i, f"n{i}", 20) for i in ids], "id bigint, name string, age int")
    e = spark.createDataFrame(edges or [], "src bigint, dst bigint")
    return {r.id: r.component for r in GR.connected_components(v, e).collect()}


RING = [(i, i % 6 + 1) for i in range(1, 7)]
BRANCH = [(20, 21), (21, 22), (21, 900), (901, 22)]


def test_ring_branch_and_single_vertex(spark):
    ids = [*range(1, 7), 20, 21, 22, 50]
    got = _components(spark, ids, RING + BRANCH)
    assert {k for k, v in got.items() if v == 1} == {1, 2, 3, 4, 5, 6}
    assert {k for k, v in got.items() if v == 20} == {20, 21, 22, 900, 901} and got[50] == 50
    v = spark.createDataFrame([(i, f"n{i}", i % 3 or None) for i in ids],
                              "id bigint, name string, age int")
    e = spark.createDataFrame(RING + BRANCH, "src bigint, dst bigint")
    members = {r.component: r.member_count for r in
               GR.component_members(GR.label_vertices(GR.connected_components(v, e), v)).collect()}
    assert members == {1: 6, 20: 3, 50: 1}


@pytest.mark.parametrize("shape", ["chain", "star", "mixed"])
def test_against_union_find(spark, shape):
    rnd = random.Random(shape)
    if shape == "chain":
        ids = list(range(1000))
        rnd.shuffle(ids)
        edges = [(ids[i], ids[i + 1]) for i in range(999)]
    elif shape == "star":
        ids = list(range(500))
        edges = [(250, i) for i in range(500)] + [(7, 7), (3, 250), (3, 250)]
    else:
        ids = list(range(300))
        edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(250)]
    assert _components(spark, ids, edges) == union_find(ids, edges)


def test_isolated_self_loop_no_edges(spark):
    assert _components(spark, [4, 9], [(9, 9)]) == {4: 4, 9: 9}
    assert _components(spark, [3], []) == {3: 3}


def test_iteration_cap(spark):
    v = spark.createDataFrame([(i,) for i in range(64)], "id bigint")
    e = spark.createDataFrame([(i, i + 1) for i in range(63)], "src bigint, dst bigint")
    with pytest.raises(RuntimeError):
        GR.connected_components(v, e, max_rounds=1)


def test_histogram_and_groups(spark, sf001):
    hist = P.component_size_histogram(spark, sf001).collect()
    comps = P.connected_components(spark, sf001)
    assert sum(r["size"] * r["components"] for r in hist) == comps.count()
    groups = P.graph_group_report(spark, sf001).collect()
    declared = spark.read.parquet(sf001 + "/link_vertices.parquet").count()
    assert sum(r.member_count for r in groups) == declared
    for r in groups[:50]:
        keys = [(m.name, -1 if m.age is None else m.age) for m in r.members]
        assert keys == sorted(keys)


def test_device_groups(spark):
    log = _log(spark, [dict(sessionid="a", imei="1", mac="m"),
                       dict(sessionid="b", mac="m", idfa="f"),
                       dict(sessionid="c", openudid="o"),
                       dict(sessionid="d", imei=" ", androidid="x"),
                       dict(sessionid="e")])
    got = {r.device_key: r.group_key for r in P.device_identity_components(log).collect()}
    assert got == {"IM: 1": "ID: f", "MC: m": "ID: f", "ID: f": "ID: f", "OD: o": "OD: o",
                   "AD: x": "AD: x"}
