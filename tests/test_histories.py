"""Snapshots, rating shifts, campaign gains and passage search, against plain versions."""

import math
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from loomstat.operators.snapshots import StoredTable, apply_changes, snapshot_changes
from loomstat.plans import bank, book_search, review_history
from loomstat.session import scratch_path
from tests.oracle import check_query


def test_cohorts_match_sql(spark, odd_dir):
    rows = check_query(spark, review_history.customer_cohorts_from, review_history.CUSTOMER_COHORTS_SQL, odd_dir)
    assert all(share == 1 for _, later, _, share in rows if later == 0)


def test_changes_turn_one_snapshot_into_the_other(spark):
    schema = "id string, text string, n int"
    old = spark.createDataFrame([("a", None, 1), ("b", "", 2), ("c", "x", None), ("d", "gone", 0)], schema)
    new = spark.createDataFrame([("a", None, 1), ("b", None, 2), ("c", "x", 3), ("e", "new", 0)], schema)
    changes = snapshot_changes(old, new, "id")
    assert {tuple(r) for r in changes.collect()} == {
        ("changed", "b", None, 2), ("changed", "c", "x", 3), ("removed", "d", "gone", 0), ("added", "e", "new", 0)}
    table = StoredTable(spark, scratch_path(spark, "stored"))
    table.write(old)
    for version in (2, 3):
        table.update(changes, "id")
        assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, new.collect()))
        assert table.latest() == version
    assert snapshot_changes(new, new, "id").collect() == []
    assert apply_changes(old, changes.limit(0), "id").count() == 4


def test_periods_cost_least():
    rng = np.random.default_rng(7)
    for _ in range(60):
        months = [rng.integers(1, 6, rng.integers(1, 9)) for _ in range(rng.integers(1, 8))]

        def cost(edges):
            parts = [np.concatenate(months[a:b]) for a, b in zip(edges, edges[1:])]
            return sum(((p - p.mean()) ** 2).sum() + 3 for p in parts)

        divisions = [(0, *cut, len(months)) for n in range(len(months)) for cut in combinations(range(1, len(months)), n)]
        got = review_history.best_periods(np.array([len(m) for m in months], float), np.array([m.sum() for m in months], float), 3)
        assert math.isclose(cost([*got, len(months)]), min(map(cost, divisions)))


def test_shifts_of_a_product(spark):
    stars = [5] * 10 + [1] * 10
    rows = [(f"R{i}", "p", s, f"2014-{i // 2 + 1:02}-09" if i < 20 else None) for i, s in enumerate(stars)]
    rows += [("X1", "q", 3, "2014-01-01"), ("X2", "q", 3, "2014-05-01"), ("X3", "p", 1, None), ("R0", "p", 5, "2014-01-09")]
    reviews = spark.createDataFrame(rows, "review_id string, product_id string, star_rating int, review_date string")
    reviews = reviews.withColumn("review_date", F.to_date("review_date"))
    assert [(r.product_id, str(r.month), r.mean_before, r.mean_after) for r in review_history.rating_shifts(reviews).collect()] == [
        ("p", "2014-06-01", 5.0, 1.0)]


def test_campaign_gains(spark):
    for n in (0, 3, 10, 57):
        rows = [(i, int(i % 3 == 0), float(i // 4)) for i in range(n)]
        got = sorted(bank.campaign_gains(spark, spark.createDataFrame(rows, "contact_id long, y int, raw_score double")).collect())
        assert [r.n_calls for r in got] == [len(p) for p in np.array_split(range(n), 10) if len(p)]
        assert sum(r.n_subscribed for r in got) == sum(y for _, y, _ in rows)
        assert not got or got[-1].reached_share == 1
    none = spark.createDataFrame([(1, 0, 1.0)], "contact_id long, y int, raw_score double")
    assert [r.reached_share for r in bank.campaign_gains(spark, none).collect()] == [None]


def plain_scores(lines, phrase):
    """BM25 score of every line that shares a word with the phrase."""
    texts = {i: re.findall("[a-z0-9_]+", t.lower()) for i, t in lines}
    texts = {i: w for i, w in texts.items() if w}
    mean = sum(map(len, texts.values())) / len(texts)
    scores = {}
    for word in set(re.findall("[a-z0-9_]+", phrase.lower())):
        holding = [i for i, w in texts.items() if word in w]
        for i in holding:
            f = texts[i].count(word)
            scores[i] = scores.get(i, 0) + math.log(1 + (len(texts) - len(holding) + 0.5) / (len(holding) + 0.5)) \
                * 2.2 * f / (f + 0.3 + 0.9 * len(texts[i]) / mean)
    return scores


def test_passages_score_like_a_plain_scan(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/book_lines.parquet")
    texts = [(r.line_id, r.value) for r in lines.collect()]
    phrases = {r.phrase_id: r.phrase for r in book_search.opening_lines(lines).collect()}
    assert len(phrases) == lines.select("book_title").distinct().count()
    found = {}
    for r in book_search.passage_search_from(spark, odd_dir).collect():
        found.setdefault(r.phrase_id, {})[r.line_id] = r.score
    assert found.keys() == phrases.keys()
    for phrase_id, phrase in phrases.items():
        scores, got = plain_scores(texts, phrase), found[phrase_id]
        assert all(math.isclose(scores[i], s, rel_tol=1e-9) for i, s in got.items())
        assert np.allclose(sorted(got.values()), sorted(scores.values())[-10:])
    asked = spark.createDataFrame([(1, ""), (2, None), (3, "no_line_holds_this")], "phrase_id long, phrase string")
    assert book_search.search_passages(spark, lines, asked).collect() == []


def test_only_the_best_lines_of_a_block_are_ranked(spark, monkeypatch):
    monkeypatch.setattr(book_search, "LINES_PER_BLOCK", 10)
    texts = [(i, "b", i, "the " * (1 + i % 7) + f"word{i % 3}") for i in range(300)]
    lines = spark.createDataFrame(texts, "line_id long, book_title string, line_no int, value string")
    asked = spark.createDataFrame([(1, "The word1"), (2, "the")], "phrase_id long, phrase string")
    found = book_search.search_passages(spark, lines, asked, k=4)
    for phrase_id, phrase in ((1, "the word1"), (2, "the")):
        scores = plain_scores([(i, value) for i, _, _, value in texts], phrase)
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:4]
        assert sorted(r.line_id for r in found.collect() if r.phrase_id == phrase_id) == sorted(best)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(phrase_id#\d+L?, line_id", plan)
