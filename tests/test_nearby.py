"""Posts near each other, against a comparison of all pairs by the haversine formula."""

import numpy as np

from loomstat.operators import nearby
from loomstat.plans import posts


def all_pairs(points, km=25.0):
    lat, lon = np.radians(np.array(points, float)).T
    half = (np.sin((lat[:, None] - lat) / 2) ** 2
            + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    return (2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1))) <= km).sum(1) - 1


def located(spark, points):
    return spark.createDataFrame([(i, float(a), float(b), 0) for i, (a, b) in enumerate(points)],
                                 "post_id long, lat double, lon double, received_at int")


def test_counts_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    points = [(a + x, b + y) for a, b in [(10, 120), (0, 179.95), (0, -179.9), (60, 5)]
              for x, y in rng.normal(0, 0.15, (60, 2)) if abs(b + y) <= 180]
    points += [(89.95, lon) for lon in range(-180, 181, 20)] + [(-90, 0), (-90, 50), (10, 120)] * 3
    want = all_pairs(points).tolist()
    for few in (nearby.FEW_COMPARISONS, 9):  # the small number forces crowded cells to be cut
        monkeypatch.setattr(nearby, "FEW_COMPARISONS", few)
        got = {r.post_id: r.n_near for r in posts.post_density(spark, located(spark, points)).collect()}
        assert [got[i] for i in range(len(points))] == want


def test_feed(spark, odd_dir):
    rows = posts.post_density_from(spark, odd_dir).collect()
    assert [r.n_near for r in rows] == all_pairs([(r.lat, r.lon) for r in rows]).tolist()
    none = located(spark, [(91, 0), (0, 181), (float("nan"), 0)])
    assert posts.post_density(spark, none).collect() == []


def test_places_are_not_broadcast(spark, capsys):
    posts.post_density(spark, located(spark, [(10, 120), (10.1, 120), (50, 5)])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
