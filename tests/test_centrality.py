"""Centrality scores against a direct solution of the equations."""

import numpy as np

from loomstat.models.centrality import centrality
from loomstat.plans import posts


def solved(links, damping=0.85):
    nodes = sorted({x for a, b, _ in links for x in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, w in links:
        weights[nodes.index(a), nodes.index(b)] = weights[nodes.index(b), nodes.index(a)] = w
    passed = damping * (weights / weights.sum(1, keepdims=True)).T
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - passed, np.full(len(nodes), (1 - damping) / len(nodes)))))


def test_scores_solve_the_equations(spark):
    # a hub, a lone pair, a chain and a heavy link
    links = [("hub", f"n{i}", i + 1) for i in range(30)] + [("x", "y", 5), ("n1", "n2", 1000)]
    links += [(f"c{i:02}", f"c{i + 1:02}", 1) for i in range(40)]
    for scale in (7,):
        table = spark.createDataFrame([(a, b, w * scale) for a, b, w in links], "a string, b string, weight long")
        got = {r.node: r for r in centrality(spark, table).collect()}
        want = solved(links)
        assert got.keys() == want.keys()
        assert all(abs(got[n].score / want[n] - 1) < 1e-3 for n in want)
    assert got["hub"].n_partners == 30 and got["x"].n_partners == 1


def test_tags_of_a_feed(spark, odd_dir):
    rows = posts.hashtag_centrality_from(spark, odd_dir).collect()
    pairs = [(r.tag_a, r.tag_b, r.n_posts) for r in posts.hashtag_pairs_from(spark, odd_dir).collect()]
    assert abs(sum(r.score for r in rows) - 1) < 1e-3
    assert all(r.score > 0.15 / len(rows) for r in rows)
    assert {r.tag for r in rows} == {t for a, b, _ in pairs for t in (a, b)}
    empty = spark.createDataFrame([(1, "#alone")], "post_id long, text string")
    assert posts.hashtag_centrality(spark, empty).collect() == []
