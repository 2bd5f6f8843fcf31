"""Encoding, splits and metrics for classifiers on categorical features.

Splits and folds are hashes of a row key, so they are reproducible whatever the
partitioning, and repeated copies of a row always land on the same side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 10_000


def _hash_bucket(salt: str, key: str, buckets: int) -> Column:
    """A bucket in 0..buckets-1 from the first 32 bits of md5("<salt>:<key>").

    The rule is plain enough to restate in SQL, so a split can be checked independently,
    and it depends only on the key, not on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def hash_fraction(key: str, seed: int) -> Column:
    """A value in [0, 1) fixed by ``seed`` and the key column (uniform over keys)."""
    return _hash_bucket(str(seed), key, HASH_BUCKETS) / HASH_BUCKETS


def split_label(key: str, train_fraction: float = 0.6, seed: int = 11) -> Column:
    """'train' for about ``train_fraction`` of the keys, else 'test'."""
    return F.when(hash_fraction(key, seed) < train_fraction, "train").otherwise("test")


def fold_index(key: str, folds: int, seed: int) -> Column:
    """An integer fold in 0..folds-1 from a hash of the key."""
    return _hash_bucket(f"{seed}:fold", key, folds).cast("int")


def feature_pipeline(one_hot: Sequence[str], raw_index: Sequence[str], order: Sequence[str],
                     features_col: str = "features", handle_invalid: str = "error") -> Pipeline:
    """Index every categorical column (most frequent value 0, ties alphabetical), one-hot
    encode ``one_hot`` (the last index gets all zeros) and assemble vectors and raw indices
    in ``order``."""
    cats = list(dict.fromkeys(list(one_hot) + list(raw_index)))
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in one_hot],
                            outputCols=[f"{c}_vec" for c in one_hot], dropLast=True)
    inputs = [f"{c}_vec" if c in one_hot else f"{c}_idx" for c in order]
    assembler = VectorAssembler(inputCols=inputs, outputCol=features_col)
    return Pipeline(stages=[indexer, encoder, assembler])


def area_under_roc(scored: DataFrame, score_col: str, label_col: str) -> float:
    """Area under ROC of a numeric score (or raw-prediction vector) against a 0/1 label.

    Spark sorts scores in a distributed way; every distinct score is a threshold, so the area
    is exact and equal scores count half.
    """
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored)


def score_columns(scored: DataFrame) -> list[Column]:
    """raw_score (margin for class 1), probability of class 1 and 0/1 prediction."""
    return [vector_to_array("rawPrediction")[1].alias("raw_score"),
            vector_to_array("probability")[1].alias("probability"),
            F.col("prediction").cast("int").alias("prediction")]
