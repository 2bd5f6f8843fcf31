"""Sentiment scores, recommendations, clusters and exports of reviews."""

import math

import pytest

from loomstat.models.recommender import number_values, recommend
from loomstat.plans import review_models, text_models


@pytest.fixture(scope="module")
def reviews(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/product_reviews.parquet")


def _rank_auc(pairs):
    ordered = sorted(pairs)
    ranks, start = {}, 0
    while start < len(ordered):
        end = start
        while end < len(ordered) and ordered[end][0] == ordered[start][0]:
            end += 1
        ranks[ordered[start][0]] = (start + 1 + end) / 2
        start = end
    positives = [ranks[score] for score, label in pairs if label]
    n, m = len(positives), len(pairs) - len(positives)
    return (sum(positives) - n * (n + 1) / 2) / (n * m)


def test_sentiment_scores(spark, reviews):
    rows = review_models.review_sentiment_scores(spark, reviews).collect()
    wanted = reviews.where("review_body is not null").select("review_id").distinct().count()
    assert len(rows) == len({r.review_id for r in rows}) == wanted
    assert all(0 <= r.probability <= 1 for r in rows)
    train = [(r.probability, r.positive) for r in rows if r.split == "train"]
    assert abs(len(train) - 0.6 * wanted) <= 3 * math.sqrt(wanted)
    assert _rank_auc(train) > 0.8


def test_recommendations(spark, reviews):
    result = review_models.review_recommendations(spark, reviews)
    rated, lists = {}, {}
    for r in reviews.select("customer_id", "product_id").distinct().collect():
        rated.setdefault(r.customer_id, set()).add(r.product_id)
    products = set().union(*rated.values())
    for r in result.lists.collect():
        lists.setdefault(r.customer_id, []).append((r["rank"], r.product_id, r.predicted_rating))
    assert set(lists) == set(rated)
    for customer, rows in lists.items():
        rows.sort()
        shown = {p for _, p, _ in rows}
        assert [n for n, _, _ in rows] == list(range(1, 11)) and len(shown) == 10
        assert shown <= products - rated[customer]
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
    assert len({tuple(p for _, p, _ in rows) for rows in lists.values()}) > len(lists) / 10
    assert 0 < result.held_out_rmse < 2


def test_recommendations_for_a_user_who_rated_nearly_everything(spark):
    # made-up ratings: user 1 has rated all items but one
    ratings = [(1, f"i{n}", 1 + n % 5) for n in range(30)] + [(2, "i3", 5), (2, "i30", 4), (3, "i30", 1)]
    table = spark.createDataFrame(ratings, "who long, what string, stars int")
    lists = recommend(spark, table, "who", "what", "stars", k=3).lists.collect()
    assert [r.what for r in lists if r.who == 1] == ["i30"]
    assert sum(r.who == 2 for r in lists) == sum(r.who == 3 for r in lists) == 3
    empty = recommend(spark, table.limit(0), "who", "what", "stars")
    assert empty.lists.collect() == [] and math.isnan(empty.held_out_rmse)


def test_numbers_are_dense(spark):
    numbered = number_values(spark, spark.range(1000).selectExpr("id % 700 as v"), "v", "number").collect()
    assert sorted(r.number for r in numbered) == list(range(700))
    assert sorted(r.v for r in numbered) == list(range(700))


def test_wine_sizes_and_samples_come_from_one_fit(spark, odd_dir):
    wine = spark.read.parquet(f"{odd_dir}/wine_reviews.parquet")
    sizes, samples = text_models.wine_cluster_report(spark, wine, per_cluster=7)
    shown = {r.prediction: r["count"] for r in samples.groupBy("prediction").count().collect()}
    assert shown == {r.prediction: min(7, r.n) for r in sizes.collect()}


def test_exports_read_stored_categories(spark, reviews, tmp_path):
    stored = str(tmp_path / "stored")
    reviews.write.partitionBy("product_category").parquet(stored)
    category = reviews.groupBy("product_category").count().orderBy("count").first().product_category
    kept = reviews.where(reviews.product_category == category).where("review_body is not null").count()
    clusters = text_models.export_stored_review_clusters(spark, stored, str(tmp_path / "clusters"), category)
    assert clusters.count() == kept
    summary = spark.read.csv(str(tmp_path / "clusters/clustersummary"), schema="prediction int, n long")
    assert sum(r.n for r in summary.collect()) == kept
    topics = text_models.export_stored_review_topics(spark, stored, str(tmp_path / "topics"), category)
    written = spark.read.csv(str(tmp_path / "topics"), schema="topic int, indices string, weights string, words string")
    words = {r.topic: r.words for r in written.collect()}
    assert words == {r.topic: "[" + ", ".join(r.words) + "]" for r in topics.collect()}
    with pytest.raises(FileExistsError):
        text_models.export_stored_review_topics(spark, stored, str(tmp_path / "topics"))
