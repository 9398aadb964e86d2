import random

from brightlake.operators.components import connected_components, min_right_label


def by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_a_chain_of_thousands_and_random_edges(spark):
    dice = random.Random(5)
    ids = dice.sample(range(100_000), 3000)
    edges = list(zip(ids, ids[1:])) + [(dice.randrange(200_000, 201_000), dice.randrange(200_000, 201_000)) for _ in range(600)]
    edges += [(-1, -1), edges[0]]
    got = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert {r.node: r.component for r in got} == by_union_find(edges) and len(got) == len({r.node for r in got})


def test_no_edges_and_null_ends(spark):
    assert connected_components(spark.createDataFrame([(1, None), (None, None)], "x long, y long"), "x", "y").collect() == []


def test_two_sided_chain(spark):
    edges = [(f"d{i}", i) for i in range(300)] + [(f"d{i}", i + 1) for i in range(300)]
    got = min_right_label(spark.createDataFrame(edges, "device string, user long"), "device", "user").collect()
    assert {r.device: r.label for r in got} == {f"d{i}": 0 for i in range(300)}
