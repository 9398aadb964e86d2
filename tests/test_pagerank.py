"""PageRank agrees with a dense power iteration on a small made-up graph with a dangling node."""

import numpy as np

from brightlake.operators.pagerank import pagerank


def _dense(n, edges, d=0.85):
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[s, t] += x
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        moved = np.zeros(n)
        for s in range(n):
            if out[s] > 0:
                moved += r[s] * w[s] / out[s]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (moved + dangling / n)
    return r


def test_matches_dense_power_iteration(spark):
    # nodes 0..5; node 5 has no out-edges, node 4 no in-edges
    edges = [(0, 1, 3), (1, 2, 1), (2, 0, 2), (1, 0, 1), (3, 2, 5), (4, 3, 1), (2, 5, 1), (0, 5, 2)]
    nodes = spark.createDataFrame([(i,) for i in range(6)], "node BIGINT")
    e = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight BIGINT")
    got = {r.node: r.score for r in pagerank(nodes, e).collect()}
    want = _dense(6, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for i in range(6):
        assert abs(got[i] - want[i]) <= 0.01 * want[i]
