import random

from feedline.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def test_matches_union_find(spark):
    r = random.Random(3)
    chain = [(i, i + 1) for i in range(10_000, 12_000)]
    edges = [(r.randrange(900), r.randrange(900)) for _ in range(500)] + chain + [(5000, i) for i in range(5001, 5300)]
    edges += edges[:40] + [(7000, 7000)]
    r.shuffle(edges)
    rows = [(a, b) for a, b in edges] + [(None, 1)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert {x.node: x.component for x in got} == union_find(edges) and len(got) == len(union_find(edges))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_given_as_edges_take_no_step(spark, monkeypatch):
    edges = spark.createDataFrame([(i % 7, i) for i in range(7, 300)], "a long, b long")
    stored, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, *args: stored.append(df) or checkpoint(df, *args))
    got = connected_components(edges).collect()
    assert {x.node: x.component for x in got} == {i: i % 7 for i in range(300)}
    assert len(stored) == 1
