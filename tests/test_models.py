import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors

from loomstat.operators.features import build_vocabulary, term_statistics, tfidf_vectors
from loomstat.models.classification import area_under_roc
from loomstat.models import topics, tuning
from loomstat.models.tuning import GridAxes, areas_under_roc
from loomstat.plans import bank, text_models


def _planted_reviews(spark):
    # made-up review bodies drawn from three disjoint vocabularies
    topics = [["guitar", "amp", "strings", "pedal"], ["pasta", "sauce", "garlic", "basil"],
              ["tent", "trail", "boots", "summit"]]
    rows = []
    for i in range(90):
        words = topics[i % 3]
        body = " ".join(words[(i + j) % 4] for j in range(12))
        rows.append((f"R{i:04d}", body))
    rows += [("RNULL", None), ("REMPTY", ""), ("RSTOP", "the and of")]
    return spark.createDataFrame(rows, "review_id string, review_body string")


def test_vocabulary_cap_and_order(spark):
    docs = spark.createDataFrame([(["a", "b", "c", "a"],), (["a", "b", "d"],), (["a", "c", "e"],),
                                  (["b", "c"],)], "tokens array<string>")
    stats = term_statistics(docs)
    full = {r.term: (r.tf, r.df) for r in stats.collect()}
    assert full["a"] == (4, 3) and full["d"] == (1, 1)
    vocab = build_vocabulary(spark, stats, min_df=2, max_size=2).orderBy("term_index").collect()
    assert [r.term for r in vocab] == ["a", "b"]
    assert [r.term_index for r in vocab] == [0, 1]
    all_terms = build_vocabulary(spark, stats, min_df=2).orderBy("term_index").collect()
    assert [r.term for r in all_terms] == ["a", "b", "c"]


def test_clusters_recover_planted_groups(spark):
    reviews = _planted_reviews(spark)
    assigned = text_models.review_clusters(spark, reviews).collect()
    assert len(assigned) == 92
    by_group = {}
    for r in assigned:
        if r.review_id.startswith("R0"):
            by_group.setdefault(int(r.review_id[1:]) % 3, set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_group.values())
    assert len(set().union(*by_group.values())) == 3
    sizes = text_models.cluster_sizes(
        spark.createDataFrame([(r.prediction,) for r in assigned], "prediction int")).collect()
    assert sum(r.n for r in sizes) == 92


def test_topics_terms_and_mixtures(spark):
    reviews = _planted_reviews(spark)
    tm = text_models.review_topic_model(spark, reviews)
    from loomstat.models.topics import topic_mixtures, topic_terms
    terms = topic_terms(tm.model, tm.features.vocabulary, 5).collect()
    vocab = {r.term_index: r.term for r in tm.features.vocabulary.collect()}
    assert sorted(r.topic for r in terms) == [0, 1, 2]
    for r in terms:
        assert r.term_weights == sorted(r.term_weights, reverse=True)
        assert [vocab[i] for i in r.term_indices] == r.words
        assert len(set(r.term_indices)) == len(r.term_indices)
    mixes = {r.review_id: r.topics for r in topic_mixtures(
        tm.model, tm.features.documents.dropDuplicates(["review_id"]), "review_id").collect()}
    assert len(mixes) == 92
    assert all(v == [0.0, 0.0, 0.0] for k, v in mixes.items() if k in ("REMPTY", "RSTOP"))
    assert all(abs(sum(v) - 1) < 1e-6 for k, v in mixes.items() if k.startswith("R0"))


def test_topics_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(3)
    docs = [(i, Vectors.sparse(9, [(i % 3) * 3 + j for j in range(3)], rng.uniform(50, 90, 3))) for i in range(30)]
    docs = spark.createDataFrame([*docs, (30, Vectors.sparse(9, [], []))], ["id", "features"])
    one, many = (topics.fit_lda(docs.repartition(n), 9) for n in (1, 7))
    assert np.allclose(one.weights, many.weights, rtol=1e-6) and np.allclose(one.weights.sum(axis=0), 1)
    mixed = {r.id: r.topics for r in topics.topic_mixtures(one, docs, "id").collect()}
    assert mixed.pop(30) == [0, 0, 0] and all(abs(sum(m) - 1) < 1e-9 for m in mixed.values())


def test_large_vocabulary_reaches_the_vectors_at_once(spark, monkeypatch):
    monkeypatch.setattr(CountVectorizerModel, "_new_java_array", None)  # sends one term after another
    vocabulary = spark.createDataFrame([(0, "é b", 2), (1, "a", 1)], "term_index int, term string, df int")
    docs = spark.createDataFrame([(["a", "é b", "a", "c"],)], "tokens array<string>")
    vector = tfidf_vectors(spark, docs, vocabulary, n_docs=5).vectors.first().features
    assert np.allclose(vector.toArray(), [math.log(2), 2 * math.log(3)])


@pytest.fixture(scope="module")
def calls(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/bank_contacts.parquet")


def test_category_indexes_match_string_indexer(calls):
    idx = bank.bank_category_indexes(calls).collect()
    encoded = bank.encode_calls(calls)
    indexer = encoded.model.stages[0]
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    for col in bank.CATEGORICALS:
        mine = [r.category for r in sorted((r for r in idx if r.column_name == col),
                                           key=lambda r: r.category_index)]
        assert mine == list(labels[col])


def test_feature_vector_length_law(calls):
    idx = bank.bank_category_indexes(calls).collect()
    k = {c: sum(1 for r in idx if r.column_name == c) for c in bank.CATEGORICALS}
    want = sum(k[c] - 1 for c in bank.ONE_HOT) + 6
    rows = bank.bank_feature_vectors(calls).collect()
    assert {len(r.features) for r in rows} == {want}
    one_hot = bank.bank_one_hot(calls).collect()
    for r in one_hot[:50]:
        assert len(r.job_vec) == k["job"] - 1 and sum(r.job_vec) <= 1.0


def test_split_is_stable_and_near_sixty_percent(calls):
    a = {(r.contact_id, r.split) for r in bank.bank_train_test_split(calls).collect()}
    b = {(r.contact_id, r.split) for r in bank.bank_train_test_split(calls.repartition(7)).collect()}
    assert a == b
    rows = bank.bank_train_test_split(calls).collect()
    m = len(rows)
    train = sum(1 for r in rows if r.split == "train")
    assert abs(train - 0.6 * m) <= max(3 * math.sqrt(m), 0.01 * m)


def _rank_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_score_auc_equals_rank_sum(spark, calls):
    got = bank.bank_score_auc(spark, calls).first()
    pairs = [(r.duration, r.y) for r in calls.select("duration", "y").collect() if r.duration is not None]
    assert got.n_pos == sum(1 for _, y in pairs if y == 1)
    assert math.isclose(got.auc, _rank_auc(pairs), rel_tol=1e-9)


def test_area_is_exact_for_many_scores(spark):
    rng = np.random.default_rng(4)
    scores = np.round(rng.normal(size=6000), 3)  # some scores are equal
    labels = (rng.normal(size=6000) < scores).astype(float)
    rows = list(zip(scores.tolist(), labels.tolist()))
    table = spark.createDataFrame(rows, "score double, y double")
    assert len(set(scores)) > 2000
    assert math.isclose(area_under_roc(table, "score", "y"), _rank_auc(rows), rel_tol=1e-9)


def test_holdout_scores_beat_chance(spark, calls):
    scored = bank.bank_holdout_scores(spark, calls).collect()
    assert all(0 < r.probability < 1 for r in scored)
    assert all(r.prediction == int(r.probability > 0.5) for r in scored)
    assert _rank_auc([(r.raw_score, r.y) for r in scored]) > 0.6


def test_small_grid_search_picks_best(spark, calls):
    axes = GridAxes(reg_param=(0.01, 2.0), elastic_net=(0.0,), tol=(0.01,), max_iter=(1, 10),
                    threshold=(0.25, 0.5))
    result = bank.tune(spark, bank.prepare(spark, calls), axes)
    grid = result.grid.collect()
    assert len(grid) == 8
    assert result.best_avg_auc == max(r.avg_auc for r in grid)
    by_setting = {}
    for r in grid:
        by_setting.setdefault((r.reg_param, r.max_iter), set()).add(r.avg_auc)
    assert all(len(v) == 1 for v in by_setting.values())
    assert result.best_avg_auc > 0.6


def test_settings_share_fits_and_keep_their_models(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 3)) * [1, 5, 0.2]
    labels = (x @ [1.0, 0.3, -4.0] + rng.normal(size=200) > 0).astype(float)
    train = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, labels)], ["features", "y"]).cache()
    axes = GridAxes(reg_param=(0.01, 2.0), elastic_net=(0.0, 0.5), tol=(0.5, 0.0001, 0.01, 2.0), max_iter=(9, 1, 3))
    alone = [tuning._regression(setting, "y", "features").fit(train) for setting in axes.fits()]
    fits, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: fits.append(1) or fit(self, rows))
    weights = tuning._fit_weights(spark, train, axes, "y", "features", parallelism=2)
    assert np.allclose(weights, [[*m.coefficients, m.intercept] for m in alone], rtol=1e-9, atol=1e-12)
    assert len(fits) <= len(alone) / 2


def test_fits_on_few_rows_take_one_task_a_step(spark, calls):
    axes = GridAxes(reg_param=(0.01, 2.0), elastic_net=(0.0,), tol=(0.01,), max_iter=(10,), threshold=(0.5,))
    prepared = bank.prepare(spark, calls.repartition(8))
    spark.sparkContext.setJobGroup("few rows", "grid search")
    try:
        bank.tune(spark, prepared, axes)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("few rows") for s in tracker.getJobInfo(j).stageIds]
    steps = [s.numTasks for s in stages if s and "RDDLossFunction" in s.name]
    assert steps and sorted(steps)[len(steps) // 2] == 1


def test_equal_models_are_scored_once(spark, monkeypatch):
    rows = spark.createDataFrame([(Vectors.dense(x), y) for x, y in ((1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1))], ["features", "y"])
    scored, score = [], tuning._score_batches
    monkeypatch.setattr(tuning, "partial", lambda f, weights: scored.append(len(weights)) or (lambda b: score(b, weights)))
    areas = areas_under_roc(rows, np.array([[1.0, 0.0], [-1.0, 0.5], [1.0, 0.0], [1.0, 0.0]]), "y")
    assert areas == {0: 0.75, 1: 0.25, 2: 0.75, 3: 0.75}
    assert scored == [2]


def test_cluster_top_terms_and_country_shares(spark, sf_dir):
    reviews = spark.read.parquet(f"{sf_dir}/product_reviews.parquet")
    terms = text_models.review_cluster_top_terms(spark, reviews, n_terms=5).collect()
    by_cluster = {}
    for r in terms:
        by_cluster.setdefault(r.prediction, []).append(r)
    for rows in by_cluster.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.mean_weight >= b.mean_weight for a, b in zip(rows, rows[1:]))
    wine = spark.read.parquet(f"{sf_dir}/wine_reviews.parquet")
    shares = text_models.wine_clusters_by_country(spark, wine).collect()
    totals = {}
    for r in shares:
        totals[r.prediction] = totals.get(r.prediction, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())
    kept = wine.where("id is not null and country is not null and description is not null").count()
    assert sum(r.n for r in shares) == kept


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encodings_match_sql(spark, data_root, scale):
    from tests.oracle import check_query
    base = f"{data_root}/{scale}"
    check_query(spark, bank.one_hot_from, bank.ONE_HOT_SQL, base)
    check_query(spark, bank.feature_vectors_from, bank.FEATURE_VECTORS_SQL, base)
    check_query(spark, bank.category_indexes_from, bank.CATEGORY_INDEXES_SQL, base)
    check_query(spark, bank.train_test_split_from, bank.TRAIN_TEST_SPLIT_SQL, base)


def test_review_cluster_samples_law(spark, sf_dir):
    reviews = spark.read.parquet(f"{sf_dir}/product_reviews.parquet")
    samples = text_models.review_cluster_samples(spark, reviews, per_cluster=5).collect()
    sizes = {r.prediction: r.n for r in text_models.review_cluster_sizes(spark, reviews).collect()}
    shown = {}
    for r in samples:
        shown[r.prediction] = shown.get(r.prediction, 0) + 1
    assert shown == {p: min(5, n) for p, n in sizes.items()}


def test_areas_equal_rank_sums(spark):
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 4, (300, 3)).astype(float), rng.integers(0, 2, 300)
    weights = np.vstack([rng.normal(size=(4, 4)), np.zeros(4)])
    rows = spark.createDataFrame([(Vectors.dense(a), int(b)) for a, b in zip(x, y)], ["features", "y"])
    areas = areas_under_roc(rows, weights, "y")
    for model, w in enumerate(weights):
        score = x @ w[:3] + w[3]
        pairs = np.sign(np.round(score[y == 1][:, None] - score[y == 0], 9))
        assert abs(areas[model] - (pairs.mean() + 1) / 2) < 1e-9


def test_saved_classifier_scores_raw_calls(spark, calls, tmp_path):
    axes = GridAxes(reg_param=(0.01,), elastic_net=(0.0,), tol=(0.01,), max_iter=(10,), threshold=(0.5,))
    path = str(tmp_path / "classifier")
    bank.bank_best_setting(spark, calls, path, axes)
    scores = bank.bank_call_scores(calls, path).collect()
    assert len(scores) == bank.bank_feature_vectors(calls).count() == len({r.contact_id for r in scores})
    assert all(0 <= r.probability <= 1 for r in scores)
