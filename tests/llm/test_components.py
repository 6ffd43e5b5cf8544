import random

from koinonia.llm.components import components


def reachable(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_chains_stars_and_random_graphs(spark):
    random.seed(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    shuffled = random.sample(range(2000, 2060), 60)
    mixed_chain = list(zip(shuffled, shuffled[1:]))
    star = [(5, x) for x in range(100, 140)]
    loose = [(random.randrange(3000, 3200), random.randrange(3000, 3200)) for _ in range(150)]
    edges = [e for e in chain + mixed_chain + star + loose if e[0] != e[1]]
    got = components(spark.createDataFrame(edges + edges[:5] + [(7, 7)], "a bigint, b bigint")).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == reachable(edges)


def test_no_links(spark):
    assert components(spark.createDataFrame([(None, 1), (2, 2)], "a bigint, b bigint")).count() == 0
