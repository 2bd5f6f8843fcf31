"""Models learned from product reviews: sentiment of the text, and recommendations."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import review_tokens
from loomstat.models.classification import split_label
from loomstat.models.recommender import Recommendations, recommend
from loomstat.operators.features import tfidf_vectors
from loomstat.plans.reviews import TABLE, review_corpus, unique_reviews, with_body
from loomstat.session import materialize
from loomstat.sources.tables import read_table

log = logging.getLogger(__name__)

FAVOURABLE_STARS = 4


def review_sentiment_scores(spark: SparkSession, reviews: DataFrame, max_iter: int = 20,
                            seed: int = 11) -> DataFrame:
    """How likely each review's text is to come with four or five stars.

    Logistic regression on TF-IDF weights learns from about 60% of the reviews ('train') and
    scores all that have a text. Columns: review_id, split, positive (1 from four stars),
    probability. The split is a hash of the review id.
    """
    corpus = review_corpus(spark, reviews)
    docs = unique_reviews(with_body(reviews), ["review_id", "star_rating", "review_body"]).select(
        "review_id", split_label("review_id", seed=seed).alias("split"),
        (F.col("star_rating") >= FAVOURABLE_STARS).cast("int").alias("positive"),
        review_tokens("review_body").alias("tokens"))
    vectors = tfidf_vectors(spark, docs, corpus.vocabulary, n_docs=corpus.n_docs).vectors
    vectors = materialize(vectors.drop("tokens"), spark, "sentiment_features")
    regression = LogisticRegression(labelCol="positive", maxIter=max_iter, regParam=0.0)
    model = regression.fit(vectors.where(F.col("split") == "train"))
    return model.transform(vectors).select("review_id", "split", "positive",
                                           vector_to_array("probability")[1].alias("probability"))


def review_recommendations(spark: SparkSession, reviews: DataFrame, k: int = 10) -> Recommendations:
    """``k`` products for every reviewer, by the ratings predicted from all reviewers' stars.
    The error on held-out ratings is logged and returned."""
    ratings = unique_reviews(reviews, ["review_id", "customer_id", "product_id", "star_rating"])
    result = recommend(spark, ratings, "customer_id", "product_id", "star_rating", k=k)
    log.info("root mean squared error on held-out ratings: %.3f stars", result.held_out_rmse)
    return result


def review_sentiment_scores_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_sentiment_scores(spark, read_table(spark, base_dir, TABLE))


def review_recommendations_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_recommendations(spark, read_table(spark, base_dir, TABLE)).lists
