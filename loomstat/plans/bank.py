"""Subscription classifier over bank marketing calls.

Ten categorical call attributes are indexed (most frequent value first), four of them
one-hot encoded, and a logistic regression is trained on a seeded 60/40 split, then tuned
by three-fold cross-validated grid search. Numeric columns are not used as features.
Rows with a null in any categorical are left out before indexing; indexers are fitted
before the split, so the test part has no unseen category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.models.classification import (area_under_roc, feature_pipeline, score_columns,
                                            split_label)
from loomstat.models.tuning import GridAxes, TuningResult, tune_logistic_regression
from loomstat.operators.aggregate import filter_not_null
from loomstat.operators.categorical import category_indexes
from loomstat.operators.rank import with_position
from loomstat.session import materialize, scratch_path
from loomstat.sources.tables import read_table

TABLE = "bank_contacts"
KEY = "contact_id"
LABEL = "y"
CATEGORICALS = ["job", "marital", "education", "credit_default", "housing", "loan", "contact",
                "month", "day_of_week", "poutcome"]
ONE_HOT = ["job", "marital", "education", "poutcome"]
RAW_INDEX = ["credit_default", "housing", "loan", "contact", "month", "day_of_week"]
# Order of the blocks in the feature vector.
FEATURE_ORDER = ["job", "marital", "education", "credit_default", "housing", "loan", "contact",
                 "month", "day_of_week", "poutcome"]
SPLIT_SEED = 11
TRAIN_FRACTION = 0.6
BASELINE_MAX_ITER = 20
CALL_GROUPS = 10

_CALL_COUNTS_CTE = """
WITH kept AS (
  SELECT * FROM bank_contacts
  WHERE job IS NOT NULL AND marital IS NOT NULL AND education IS NOT NULL
    AND credit_default IS NOT NULL AND housing IS NOT NULL AND loan IS NOT NULL
    AND contact IS NOT NULL AND month IS NOT NULL AND day_of_week IS NOT NULL
    AND poutcome IS NOT NULL
), pairs AS (
  UNPIVOT kept ON job, marital, education, credit_default, housing, loan, contact, month,
                  day_of_week, poutcome
  INTO NAME column_name VALUE category
), c AS (SELECT column_name, category, count(*) AS n FROM pairs GROUP BY ALL)
"""

_INDEX_SELECT = """
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category COLLATE C) - 1
            AS INTEGER) AS category_index, n
FROM c
"""

CATEGORY_INDEXES_SQL = _CALL_COUNTS_CTE + _INDEX_SELECT


def _one_hot_sql(col: str) -> str:
    return (f"list_transform(range((SELECT k FROM sizes WHERE column_name = '{col}') - 1), "
            f"lambda i: CAST(CASE WHEN i = i_{col}.category_index THEN 1 ELSE 0 END AS DOUBLE))")


_ENCODED_CTE = _CALL_COUNTS_CTE + ", idx AS (" + _INDEX_SELECT + """)
, sizes AS (SELECT column_name, count(*) AS k FROM idx GROUP BY column_name)
, u AS (SELECT DISTINCT * FROM kept)
, enc AS (
  SELECT u.contact_id, """ + ",\n         ".join(
    [f"{_one_hot_sql(c)} AS {c}_vec" for c in ONE_HOT]
    + [f"CAST(i_{c}.category_index AS DOUBLE) AS {c}_idx" for c in RAW_INDEX]) + """
  FROM u """ + "\n  ".join(
    f"JOIN idx i_{c} ON i_{c}.column_name = '{c}' AND i_{c}.category = u.{c}"
    for c in CATEGORICALS) + """
)
"""

TRAIN_TEST_SPLIT_SQL = _CALL_COUNTS_CTE + f"""
SELECT contact_id,
       CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CAST(contact_id AS VARCHAR)), 1, 8))
                      AS BIGINT) % 10000 < {int(TRAIN_FRACTION * 10000)}
            THEN 'train' ELSE 'test' END AS split
FROM kept
"""

ONE_HOT_SQL = _ENCODED_CTE + """
SELECT contact_id, job_vec, marital_vec, education_vec, poutcome_vec FROM enc
"""

FEATURE_VECTORS_SQL = _ENCODED_CTE + """
SELECT contact_id,
       list_concat(job_vec, marital_vec, education_vec,
                   [credit_default_idx, housing_idx, loan_idx, contact_idx, month_idx,
                    day_of_week_idx],
                   poutcome_vec) AS features
FROM enc
"""


def complete_calls(calls: DataFrame) -> DataFrame:
    """Calls with no null among the ten categorical columns (repeats kept)."""
    return filter_not_null(calls, CATEGORICALS)


def bank_category_indexes(calls: DataFrame) -> DataFrame:
    """column_name, category, category_index, n for the ten categorical columns."""
    return category_indexes(complete_calls(calls), CATEGORICALS)


@dataclass
class EncodedCalls:
    """Kept calls with their assembled ``features`` vector and the fitted encoders."""

    rows: DataFrame
    model: object


def encode_calls(calls: DataFrame) -> EncodedCalls:
    """Fit the indexers and encoders on every kept row, then add ``features``."""
    kept = complete_calls(calls)
    pipeline = feature_pipeline(ONE_HOT, RAW_INDEX, FEATURE_ORDER)
    model = pipeline.fit(kept)
    return EncodedCalls(rows=model.transform(kept), model=model)


def _unique_calls(encoded: DataFrame) -> DataFrame:
    return encoded.dropDuplicates([KEY])


def bank_one_hot(calls: DataFrame) -> DataFrame:
    """contact_id and the one-hot arrays of job, marital, education and poutcome."""
    encoded = _unique_calls(encode_calls(calls).rows)
    return encoded.select(KEY, *[vector_to_array(f"{c}_vec").alias(f"{c}_vec") for c in ONE_HOT])


def bank_feature_vectors(calls: DataFrame) -> DataFrame:
    """contact_id and the model input as an array of doubles."""
    encoded = _unique_calls(encode_calls(calls).rows)
    return encoded.select(KEY, vector_to_array("features").alias("features"))


def with_split(df: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    return df.withColumn("split", split_label(KEY, train_fraction, seed))


def bank_train_test_split(calls: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """contact_id, split ('train' or 'test'), one row per kept input row."""
    return with_split(complete_calls(calls), seed).select(KEY, "split")


@dataclass
class Prepared:
    """Encoded training and test rows, and the fitted encoders that made them."""

    train: DataFrame
    test: DataFrame
    encoders: PipelineModel


def prepare(spark: SparkSession, calls: DataFrame, seed: int = SPLIT_SEED) -> Prepared:
    """Encode the kept rows, write them once and split them into training and test part."""
    encoded = encode_calls(calls)
    rows = with_split(encoded.rows, seed).select(KEY, F.col(LABEL).cast("double").alias(LABEL), "features", "split")
    rows = materialize(rows, spark, "encoded_calls")
    return Prepared(train=rows.where(F.col("split") == "train"), test=rows.where(F.col("split") == "test"),
                    encoders=encoded.model)


def fit_baseline(train: DataFrame, max_iter: int = BASELINE_MAX_ITER):
    """Logistic regression with ``max_iter`` iterations and no regularisation."""
    return LogisticRegression(labelCol=LABEL, maxIter=max_iter, regParam=0.0).fit(train)


def bank_holdout_scores(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """Test rows scored by the baseline model: contact_id, y, raw_score, probability,
    prediction."""
    prepared = prepare(spark, calls)
    model = fit_baseline(prepared.train)
    scored = model.transform(prepared.test)
    return scored.select(KEY, F.col(LABEL).cast("int").alias(LABEL), *score_columns(scored))


def bank_score_auc(spark: SparkSession, calls: DataFrame, score_col: str = "duration",
                   label_col: str = LABEL) -> DataFrame:
    """ROC area of ``score_col`` against the label over every row with a score, with the
    class sizes; the area is null when a class is empty."""
    rows = calls.where(F.col(score_col).isNotNull()).select(
        F.col(score_col).cast("double").alias("score"), F.col(label_col).cast("double").alias("label"))
    sizes = rows.agg(F.count(F.when(F.col("label") == 1, 1)).alias("n_pos"),
                     F.count(F.when(F.col("label") == 0, 1)).alias("n_neg")).first()
    auc = None
    if sizes.n_pos > 0 and sizes.n_neg > 0:
        auc = area_under_roc(rows, "score", "label")
    return spark.createDataFrame([(auc, sizes.n_pos, sizes.n_neg)],
                                 "auc double, n_pos bigint, n_neg bigint")


def tune(spark: SparkSession, prepared: Prepared, axes: GridAxes = GridAxes()) -> TuningResult:
    """Cross-validated grid search on the training part, two fits at a time."""
    return tune_logistic_regression(spark, prepared.train, LABEL, KEY, axes=axes, folds=3,
                                    parallelism=2, seed=SPLIT_SEED)


def bank_grid_metrics(spark: SparkSession, calls: DataFrame, axes: GridAxes = GridAxes()) -> DataFrame:
    """Every grid setting with its mean cross-validated ROC area."""
    return tune(spark, prepare(spark, calls), axes).grid


def save_classifier(prepared: Prepared, result: TuningResult, path: str) -> None:
    """Save the encoders and the tuned model as one pipeline that accepts raw calls."""
    PipelineModel([*prepared.encoders.stages, result.best_model]).write().save(path)


def bank_best_setting(spark: SparkSession, calls: DataFrame, classifier_path: str,
                      axes: GridAxes = GridAxes()) -> DataFrame:
    """The best grid setting, its cross-validated ROC area and its test ROC area after
    refitting on all training rows. The refitted classifier is saved to ``classifier_path``."""
    prepared = prepare(spark, calls)
    result = tune(spark, prepared, axes)
    save_classifier(prepared, result, classifier_path)
    test_auc = area_under_roc(result.best_model.transform(prepared.test), "rawPrediction", LABEL)
    b = result.best
    return spark.createDataFrame(
        [(b["reg_param"], b["elastic_net"], b["tol"], b["max_iter"], b["threshold"],
          result.best_avg_auc, test_auc)],
        "reg_param double, elastic_net double, tol double, max_iter int, threshold double, "
        "avg_auc double, test_auc double")


def bank_call_scores(calls: DataFrame, classifier_path: str) -> DataFrame:
    """Score raw calls with a classifier saved by ``bank_best_setting``: contact_id, y and the
    probability that y is 1, one row per call without a null categorical."""
    classifier = PipelineModel.load(classifier_path)
    scored = classifier.transform(complete_calls(calls).dropDuplicates([KEY]))
    return scored.select(KEY, F.col(LABEL).cast("int").alias(LABEL),
                         vector_to_array("probability")[1].alias("probability"))


def bank_tuned_auc(spark: SparkSession, calls: DataFrame, axes: GridAxes = GridAxes()) -> DataFrame:
    """Test ROC area of the baseline model and of the tuned model."""
    prepared = prepare(spark, calls)
    before = area_under_roc(fit_baseline(prepared.train).transform(prepared.test),
                            "rawPrediction", LABEL)
    result = tune(spark, prepared, axes)
    after = area_under_roc(result.best_model.transform(prepared.test), "rawPrediction", LABEL)
    return spark.createDataFrame([(before, after)], "auc_before double, auc_after double")


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def category_indexes_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_category_indexes(_calls(spark, base_dir))


def one_hot_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_one_hot(_calls(spark, base_dir))


def feature_vectors_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_feature_vectors(_calls(spark, base_dir))


def train_test_split_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_train_test_split(_calls(spark, base_dir))


def holdout_scores_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_holdout_scores(spark, _calls(spark, base_dir))


def score_auc_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_score_auc(spark, _calls(spark, base_dir))


def grid_metrics_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_grid_metrics(spark, _calls(spark, base_dir))


def best_setting_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_best_setting(spark, _calls(spark, base_dir), scratch_path(spark, "call_classifier"))


def call_scores_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune and save a classifier, then load it and score every call."""
    calls, path = _calls(spark, base_dir), scratch_path(spark, "call_classifier")
    bank_best_setting(spark, calls, path)
    return bank_call_scores(calls, path)


def campaign_gains(spark: SparkSession, scores: DataFrame, groups: int = CALL_GROUPS) -> DataFrame:
    """Subscribers reached by calling the most promising clients first.

    ``scores`` has contact_id, y and raw_score. Calls are cut into ``groups`` of equal size, give or take
    one, from the highest score down: call_group, n_calls, n_subscribed, subscribed_share, and
    reached_share, the subscribers so far among all. Equal scores go by a hash of the contact.
    """
    order = [F.col("raw_score").desc(), F.xxhash64(KEY), F.col(KEY)]
    placed = with_position(spark, scores.select(KEY, LABEL, "raw_score"), *order)
    size, larger = divmod(placed.count(), groups)
    beyond = F.col("position") - larger * (size + 1)
    group = F.when(beyond < 0, F.floor(F.col("position") / (size + 1))).otherwise(larger + F.floor(beyond / max(size, 1)))
    calls = placed.groupBy((group + 1).cast("int").alias("call_group")).agg(
        F.count("*").alias("n_calls"), F.sum(LABEL).cast("long").alias("n_subscribed"))
    so_far = F.sum("n_subscribed").over(Window.orderBy("call_group"))
    every = F.sum("n_subscribed").over(Window.partitionBy())
    return calls.select("*", (F.col("n_subscribed") / F.col("n_calls")).alias("subscribed_share"),
                        F.try_divide(so_far, every).alias("reached_share"))


def campaign_gains_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_gains(spark, holdout_scores_from(spark, base_dir))
