"""Document clustering and topic models over wine and product review text.

Both collections go through the same steps: drop rows without text, turn each text into
tokens (words without stop words, then bigrams), build a vocabulary of terms found in at
least two documents (at most 262,144), weight term counts by inverse document frequency
and fit a model on those unnormalised vectors. The features are written to the checkpoint
folder before fitting, so the iterative fits rescan a compact table rather than the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import review_tokens, token_text
from loomstat.models.clustering import assign_clusters, cluster_sizes, fit_bisecting_kmeans
from loomstat.models.topics import Topics, fit_lda, topic_mixtures, topic_terms
from loomstat.operators.features import (DEFAULT_MIN_DF, DEFAULT_VOCABULARY_SIZE,
                                         fit_vocabulary, idf_table, tfidf_vectors)
from loomstat.operators.partitioning import DOCUMENTS_PER_TASK, ensure_parallelism
from loomstat.operators.rank import top_k_per_group
from loomstat.plans.wine import complete_rows
from loomstat.session import materialize, path_exists
from loomstat.sources.partitioned import scan_partition
from loomstat.sources.sinks import write_csv, write_csv_by_key
from loomstat.sources.tables import read_table

SAMPLES_PER_CLUSTER = 20
TOPIC_TERMS = 20


@dataclass
class DocumentFeatures:
    """Documents with TF-IDF ``features`` (and, where kept, their tokens), the vocabulary behind
    them and the number of documents."""

    documents: DataFrame
    vocabulary: DataFrame
    n_docs: int


def document_features(spark: SparkSession, docs: DataFrame, text_col: str,
                      keep: list[str], min_df: int = DEFAULT_MIN_DF,
                      max_size: int = DEFAULT_VOCABULARY_SIZE,
                      keep_tokens: bool = True) -> DocumentFeatures:
    """Tokens and TF-IDF vectors for every row of ``docs`` (one row, one document). Without
    ``keep_tokens`` only the vectors are written beside the ``keep`` columns."""
    spread = ensure_parallelism(docs, rows_per_task=DOCUMENTS_PER_TASK)
    tokenized = spread.select(*keep, review_tokens(text_col).alias("tokens"))
    tokenized = materialize(tokenized, spark, "tokens")
    corpus = fit_vocabulary(spark, tokenized, min_df=min_df, max_size=max_size)
    vectors = tfidf_vectors(spark, tokenized, corpus.vocabulary, n_docs=corpus.n_docs).vectors
    if not keep_tokens:
        vectors = vectors.drop("tokens")
    # Small written tables are read back as few tasks; iterative fits need every core.
    documents = ensure_parallelism(materialize(vectors, spark, "tfidf"))
    return DocumentFeatures(documents=documents, vocabulary=corpus.vocabulary,
                            n_docs=corpus.n_docs)


@dataclass
class Clustering:
    """Documents with their cluster ``prediction``, and the features they were fitted on."""

    assigned: DataFrame
    features: DocumentFeatures


def fit_document_clusters(spark: SparkSession, docs: DataFrame, text_col: str, keep: list[str],
                          k: int = 3, seed: int = 4, max_iter: int = 20,
                          keep_tokens: bool = True) -> Clustering:
    feats = document_features(spark, docs, text_col, keep, keep_tokens=keep_tokens)
    model = fit_bisecting_kmeans(feats.documents, k=k, seed=seed, max_iter=max_iter)
    return Clustering(assigned=assign_clusters(model, feats.documents).drop("features"),
                      features=feats)


def cluster_documents(spark: SparkSession, docs: DataFrame, text_col: str, keep: list[str],
                      k: int = 3, seed: int = 4, max_iter: int = 20) -> DataFrame:
    """Every document with its tokens and integer cluster ``prediction``."""
    return fit_document_clusters(spark, docs, text_col, keep, k, seed, max_iter).assigned


def cluster_top_terms(clustering: Clustering, n_terms: int = 20) -> DataFrame:
    """The terms with the highest mean TF-IDF weight over each cluster's members.

    Each token occurrence contributes its term's idf; sums per (cluster, term) are combined
    per task before the shuffle, and the size-capped idf table is broadcast.
    Columns: prediction, rank (1-based), term, mean_weight.
    """
    feats = clustering.features
    idf = F.broadcast(idf_table(feats.vocabulary, feats.n_docs).select("term", "idf"))
    assigned = clustering.assigned
    sizes = assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("_members"))
    occ = assigned.select("prediction", F.explode("tokens").alias("term")).join(idf, "term")
    sums = occ.groupBy("prediction", "term").agg(F.sum("idf").alias("_weight"))
    top = top_k_per_group(sums, "prediction", "_weight", n_terms, tie_break="term",
                          rank_col="rank")
    return (top.join(sizes, "prediction")
            .select("prediction", F.col("rank").cast("int").alias("rank"), "term",
                    (F.col("_weight") / F.col("_members")).alias("mean_weight")))


# Wine descriptions -------------------------------------------------------------------

WINE_KEEP = ["id", "country", "variety", "points", "price"]


def wine_clusters(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """Complete wine reviews clustered into three groups by their descriptions."""
    docs = complete_rows(reviews).select(*WINE_KEEP, "description")
    return materialize(cluster_documents(spark, docs, "description", WINE_KEEP), spark,
                       "wine_clusters")


def wine_cluster_report(spark: SparkSession, reviews: DataFrame,
                        per_cluster: int = SAMPLES_PER_CLUSTER) -> tuple[DataFrame, DataFrame]:
    """Members per cluster, and up to ``per_cluster`` members of each (tokens, variety, points,
    price), both from one fit."""
    assigned = wine_clusters(spark, reviews)
    shown = top_k_per_group(assigned.withColumn("_order", -F.col("id")), "prediction",
                            "_order", per_cluster)
    return cluster_sizes(assigned), shown.select("tokens", "variety", "points", "price", "prediction")


def wine_clusters_by_country(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """Members of each cluster per country, with the country's share of the cluster:
    whether description styles follow origin. Columns: prediction, country, n, share."""
    counts = (wine_clusters(spark, reviews).groupBy("prediction", "country")
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("prediction").agg(F.sum("n").alias("_size"))
    return (counts.join(totals, "prediction")
            .select("prediction", "country", "n", (F.col("n") / F.col("_size")).alias("share")))


# Product reviews ---------------------------------------------------------------------

REVIEW_KEEP = ["review_id"]


def review_documents(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("review_body").isNotNull()).select("review_id", "review_body")


def review_clusters(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """review_id, tokens, prediction for every review row with a body (repeats kept)."""
    return cluster_documents(spark, review_documents(reviews), "review_body", REVIEW_KEEP)


def review_cluster_sizes(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    clustering = fit_document_clusters(spark, review_documents(reviews), "review_body", REVIEW_KEEP,
                                       keep_tokens=False)
    return cluster_sizes(clustering.assigned)


def review_cluster_samples(spark: SparkSession, reviews: DataFrame,
                           per_cluster: int = SAMPLES_PER_CLUSTER) -> DataFrame:
    """Up to ``per_cluster`` member reviews of each review cluster (the first by review_id),
    with their star rating and tokens, to read what each cluster holds. Repeated rows are
    shown once.
    Columns: prediction, review_id, star_rating, tokens."""
    docs = reviews.where(F.col("review_body").isNotNull()).select(
        "review_id", "star_rating", "review_body")
    assigned = cluster_documents(spark, docs, "review_body", ["review_id", "star_rating"])
    assigned = assigned.dropDuplicates(["review_id"])
    shown = top_k_per_group(assigned.withColumn("_order", F.lit(0)), "prediction", "_order",
                            per_cluster, tie_break="review_id")
    return shown.select("prediction", "review_id", "star_rating", "tokens")


def review_cluster_top_terms(spark: SparkSession, reviews: DataFrame,
                             n_terms: int = 20) -> DataFrame:
    """The ``n_terms`` most characteristic terms of each review cluster."""
    clustering = fit_document_clusters(spark, review_documents(reviews), "review_body",
                                       REVIEW_KEEP)
    return cluster_top_terms(clustering, n_terms)


def export_review_clusters(spark: SparkSession, reviews: DataFrame, out_path: str) -> DataFrame:
    """Cluster review bodies and write ``out_path/clustersummary`` (prediction, count) and
    ``out_path/members/prediction=<id>`` (token text, prediction) as header-less CSV.

    Fails if ``out_path`` exists. Returns review_id, token text and prediction per row, read
    from the same written assignment table as the CSV folders.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder already exists: {out_path}")
    assigned = review_clusters(spark, reviews).select(
        "review_id", token_text("tokens").alias("tokens"), "prediction")
    assigned = materialize(assigned, spark, "review_cluster_assignments")
    write_csv(cluster_sizes(assigned).coalesce(1), f"{out_path}/clustersummary")
    write_csv_by_key(assigned.select("tokens", "prediction"), f"{out_path}/members", "prediction")
    return assigned


@dataclass
class TopicModel:
    features: DocumentFeatures
    model: Topics


def review_topic_model(spark: SparkSession, reviews: DataFrame, k: int = 3, seed: int = 4,
                       max_iter: int = 20) -> TopicModel:
    feats = document_features(spark, review_documents(reviews), "review_body", REVIEW_KEEP,
                              keep_tokens=False)
    model = fit_lda(feats.documents, feats.vocabulary.count(), k=k, seed=seed, max_iter=max_iter)
    return TopicModel(features=feats, model=model)


def export_review_topics(spark: SparkSession, reviews: DataFrame, out_path: str,
                         n_terms: int = TOPIC_TERMS) -> DataFrame:
    """Fit three topics and write each topic's top terms, weights and words as header-less
    CSV with arrays rendered as text. Fails if ``out_path`` exists. Returns the rows written."""
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder already exists: {out_path}")
    tm = review_topic_model(spark, reviews)
    terms = materialize(topic_terms(tm.model, tm.features.vocabulary, n_terms), spark, "topic_terms")
    write_csv(terms.orderBy("topic").coalesce(1), out_path)
    return terms


def review_topic_mixtures(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """review_id and its three topic proportions, each review once."""
    tm = review_topic_model(spark, reviews)
    unique_docs = tm.features.documents.dropDuplicates(["review_id"])
    return topic_mixtures(tm.model, unique_docs, "review_id")


def _stored_reviews(spark: SparkSession, in_path: str, category: str | None) -> DataFrame:
    return scan_partition(spark, in_path, "product_category" if category else None, category)


def export_stored_review_clusters(spark: SparkSession, in_path: str, out_path: str,
                                  category: str | None = None) -> DataFrame:
    """``export_review_clusters`` for a review dataset stored by category under ``in_path``, or
    for the folder of one ``category`` only."""
    return export_review_clusters(spark, _stored_reviews(spark, in_path, category), out_path)


def export_stored_review_topics(spark: SparkSession, in_path: str, out_path: str,
                                category: str | None = None) -> DataFrame:
    """``export_review_topics`` for a review dataset stored by category under ``in_path``, or
    for the folder of one ``category`` only."""
    return export_review_topics(spark, _stored_reviews(spark, in_path, category), out_path)


def wine_cluster_sizes_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return wine_cluster_report(spark, read_table(spark, base_dir, "wine_reviews"))[0]


def review_cluster_sizes_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_cluster_sizes(spark, read_table(spark, base_dir, "product_reviews"))


def review_cluster_top_terms_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_cluster_top_terms(spark, read_table(spark, base_dir, "product_reviews"))


def review_cluster_samples_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_cluster_samples(spark, read_table(spark, base_dir, "product_reviews"))


def wine_clusters_by_country_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return wine_clusters_by_country(spark, read_table(spark, base_dir, "wine_reviews"))


def review_topic_mixtures_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_topic_mixtures(spark, read_table(spark, base_dir, "product_reviews"))
