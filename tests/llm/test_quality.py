"""The quality model: its tables, its odd rows and its accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.llm import quality
from loomstat.llm.additive import fit_additive_model


def test_model_learns_single_features_and_an_interaction():
    rng = np.random.default_rng(4)
    x = rng.random((6000, 4))
    odds = 6 * (x[:, 0] - 0.5) + 4 * np.sign((x[:, 1] - 0.5) * (x[:, 2] - 0.5))
    y = rng.random(6000) < 1 / (1 + np.exp(-odds))
    model = fit_additive_model(x[:4000], y[:4000])
    best = np.mean((odds[4000:] > 0) == y[4000:])
    assert np.mean((model.probability(x[4000:]) > 0.5) == y[4000:]) > best - 0.03
    assert (1, 2) in model.pairs
    # Scores are calibrated: predicted and observed rates agree over the held-out rows.
    assert abs(model.probability(x[4000:]).mean() - y[4000:].mean()) < 0.03


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0, 1]])
def test_model_of_few_rows_stays_a_probability(labels):
    model = fit_additive_model(np.ones((len(labels), 2)), np.array(labels))
    scores = model.probability(np.array([[1.0, 1.0], [9.0, -3.0]]))
    assert ((scores > 0) & (scores < 1)).all()


def test_held_out_labels_are_predicted(spark, data_root):
    scored = quality.document_quality_from(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rates = (scored.join(labels, "doc_id").where("held_out").groupBy("quality")
             .agg(F.avg("predicted").alias("kept")).collect())
    kept = {r.quality: r.kept for r in rates}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 9.0), (2, "", 9.0), (None, "a b c", 9.0), (4, "word " * 100000, 9.0),
         (5, "plain text.", 9.0), (5, "plain text.", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (4, 0), (5, 1), (99, 1), (2, None), (None, 1)],
                                   "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].score == rows[1].score and rows[4] == rows[5]
    kept = quality.accept_documents(docs, model, accept=0.0)
    assert sorted(kept.collect(), key=repr) == sorted(docs.collect(), key=repr)
    assert quality.accept_documents(docs, model, accept=1.1).collect() == []
    untrained = quality.fit_quality_model(docs.limit(0), labels)
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}
