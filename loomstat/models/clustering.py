"""Divisive (bisecting) k-means over document feature vectors."""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_bisecting_kmeans(features: DataFrame, k: int = 3, seed: int = 4, max_iter: int = 20,
                         features_col: str = "features") -> BisectingKMeansModel:
    """Bisecting k-means with Euclidean distance. ``features`` should be persisted or
    written out: the fit scans it several times per split."""
    return BisectingKMeans(k=k, seed=seed, maxIter=max_iter, distanceMeasure="euclidean",
                           featuresCol=features_col, predictionCol="prediction").fit(features)


def assign_clusters(model: BisectingKMeansModel, features: DataFrame) -> DataFrame:
    """Add an integer ``prediction`` (cluster id) to every row."""
    return model.transform(features).withColumn("prediction", F.col("prediction").cast("int"))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Members per non-empty cluster, ordered by cluster id."""
    return (assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("prediction"))
