"""Cross-validated grid search for logistic regression.

Settings are fitted per fold, a few at a time. Those that must lead to the same model share a fit: the
tolerance and the largest number of iterations only decide how far a fit goes. All models of a fold are
then scored in one pass over its held-out rows, and their exact ROC areas come from one ranking.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.models.classification import fold_index
from loomstat.session import materialize

_SCORED_ROWS = 1000
# A step of a fit takes a task about as long for this many rows as starting the task does.
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class GridAxes:
    """Hyper-parameter values of a search."""

    reg_param: Sequence[float] = (0.01, 0.25, 0.5, 1.0, 2.0)
    elastic_net: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0)
    tol: Sequence[float] = (0.01, 0.25, 0.5, 1.0, 2.0)
    max_iter: Sequence[int] = (1, 5, 10, 15, 20)
    threshold: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0)

    def fits(self) -> list[tuple[float, float, float, int]]:
        """Settings that lead to different models; the threshold only changes predictions."""
        return list(product(self.reg_param, self.elastic_net, self.tol, self.max_iter))


@dataclass
class TuningResult:
    """Grid metrics, the best setting and its model refitted on all training rows."""

    grid: DataFrame
    best: dict
    best_avg_auc: float
    best_model: LogisticRegressionModel = field(repr=False)


GRID_SCHEMA = ("reg_param double, elastic_net double, tol double, max_iter int, "
               "threshold double, avg_auc double")


def _regression(setting: tuple, label_col: str, features_col: str) -> LogisticRegression:
    reg_param, elastic_net, tol, max_iter = setting
    return LogisticRegression(labelCol=label_col, featuresCol=features_col, regParam=reg_param,
                              elasticNetParam=elastic_net, tol=tol, maxIter=max_iter)


def _fitting_session(spark: SparkSession) -> SparkSession:
    """A session for thousands of short fits, where planning takes longer than computing.

    Fits shuffle nothing that adaptive execution could improve, and nobody reads their plans.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")
    own.conf.set("spark.sql.ui.explainMode", "simple")
    own.conf.set("spark.sql.maxPlanStringLength", "100")
    return own


def _fit_penalty(train: DataFrame, penalty: tuple[float, float], axes: GridAxes, label_col: str,
                 features_col: str) -> dict[tuple, np.ndarray]:
    """Coefficients and intercept of the model of every tolerance and largest number of iterations.

    Fits under one penalty take the same steps, so a model is known by how many it took. A
    looser tolerance never takes more steps than a stricter one.
    """
    after: dict[int, np.ndarray] = {}

    def fit(tol: float, max_iter: int) -> int:
        model = _regression((*penalty, tol, max_iter), label_col, features_col).fit(train)
        steps = max(len(model.summary.objectiveHistory) - 1, 0)
        after[steps] = np.append(model.coefficients.toArray(), model.intercept)
        return steps

    tols, longest = sorted(set(axes.tol)), max(axes.max_iter)
    steps = {tol: fit(tol, longest) for tol in {tols[0], tols[-1]}}
    spans = [(0, len(tols) - 1)]
    while spans:
        low, high = spans.pop()
        middle = (low + high) // 2
        if middle == low:
            continue
        same = steps[tols[low]] == steps[tols[high]]
        steps[tols[middle]] = steps[tols[low]] if same else fit(tols[middle], longest)
        spans += [(low, middle), (middle, high)]
    for tol, max_iter in product(tols, axes.max_iter):
        if min(steps[tol], max_iter) not in after:
            fit(tol, max_iter)
    return {(*penalty, tol, max_iter): after[min(steps[tol], max_iter)] for tol, max_iter in product(tols, axes.max_iter)}


def _fit_weights(spark: SparkSession, train: DataFrame, axes: GridAxes, label_col: str,
                 features_col: str, parallelism: int) -> np.ndarray:
    """Coefficients and intercept of every setting's model, one row each."""
    def fit(penalty: tuple[float, float]) -> dict[tuple, np.ndarray]:
        return _fit_penalty(train, penalty, axes, label_col, features_col)

    weights: dict[tuple, np.ndarray] = {}
    with ThreadPoolExecutor(parallelism) as pool:
        # Each fit gets its own copy of the thread's Spark properties.
        fits = [pool.submit(inheritable_thread_target(spark)(partial(fit, p)))
                for p in product(axes.reg_param, axes.elastic_net)]
        for f in fits:
            weights |= f.result()
    return np.stack([weights[s] for s in axes.fits()])


def _score_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray):
    for batch in batches:
        for start in range(0, batch.num_rows, _SCORED_ROWS):
            part = batch.slice(start, _SCORED_ROWS)
            rows = np.stack([np.append(x, 1.0) for x in part.column("x").to_pylist()])
            models = len(weights)
            yield pa.RecordBatch.from_pydict({
                "model": np.tile(np.arange(models, dtype=np.int32), len(rows)),
                "score": (rows @ weights.T).ravel(),
                "pos": np.repeat(part.column("pos").to_numpy(), models),
                "neg": np.repeat(part.column("neg").to_numpy(), models)})


def areas_under_roc(held_out: DataFrame, weights: np.ndarray, label_col: str,
                    features_col: str = "features") -> dict[int, float]:
    """Exact ROC area of every linear model (a row of ``weights``, intercept last).

    Equal feature vectors are scored once, and so are equal models; equal scores count half. A
    model's area is missing when the rows hold one class only.
    """
    distinct, place = np.unique(weights, axis=0, return_inverse=True)
    label = F.col(label_col).cast("double")
    points = (held_out.groupBy(vector_to_array(features_col).alias("x"))
              .agg(F.sum(label).alias("pos"), F.sum(1 - label).alias("neg")))
    # Few points make many scores, so their number says nothing about the tasks they need.
    points = points.repartition(held_out.sparkSession.sparkContext.defaultParallelism)
    scores = (points.mapInArrow(partial(_score_batches, weights=distinct),
                                "model int, score double, pos double, neg double")
              .groupBy("model", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    lower = Window.partitionBy("model").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0.0))
    areas = (scores.withColumn("won", F.col("pos") * (below + F.col("neg") / 2))
             .groupBy("model").agg(F.sum("won").alias("won"), (F.sum("pos") * F.sum("neg")).alias("pairs")))
    found = {r.model: r.won / r.pairs for r in areas.where("pairs > 0").collect()}
    return {model: found[i] for model, i in enumerate(place.ravel().tolist()) if i in found}


def tune_logistic_regression(spark: SparkSession, train: DataFrame, label_col: str, key_col: str,
                             axes: GridAxes = GridAxes(), folds: int = 3, parallelism: int = 2,
                             seed: int = 11, features_col: str = "features") -> TuningResult:
    """Mean ``folds``-fold cross-validated ROC area of every grid setting; the best setting
    is refitted on all of ``train``.

    Settings that differ only in the decision threshold share their fits and their metric,
    since the area is taken from raw scores; so do those whose fits end after the same steps. Folds without both classes are left out of the
    mean. The training rows are written once, and those of a fold stay in memory while it is
    searched, in no more partitions than their number calls for.
    """
    settings = axes.fits()
    marked = train.withColumn("fold", fold_index(key_col, folds, seed))
    fitting = _fitting_session(spark)
    rows = materialize(marked.select(features_col, label_col, "fold"), fitting, "folds")
    tasks = 1 + rows.count() // _ROWS_PER_TASK
    areas: list[list[float]] = [[] for _ in settings]
    for fold in range(folds):
        kept = rows.where(F.col("fold") != fold).select(features_col, label_col).coalesce(tasks).cache()
        try:
            weights = _fit_weights(fitting, kept, axes, label_col, features_col, parallelism)
        finally:
            kept.unpersist()
        for model, area in areas_under_roc(marked.where(F.col("fold") == fold), weights, label_col,
                                           features_col).items():
            areas[model].append(area)
    means = [float(np.mean(a)) if a else 0.5 for a in areas]
    chosen = int(np.argmax(means))
    grid = [(*setting, threshold, mean) for setting, mean in zip(settings, means)
            for threshold in axes.threshold]
    names = ["reg_param", "elastic_net", "tol", "max_iter"]
    best = {**dict(zip(names, settings[chosen])),
            "threshold": 0.5 if 0.5 in axes.threshold else float(axes.threshold[0])}
    model = _regression(settings[chosen], label_col, features_col).fit(train)
    return TuningResult(spark.createDataFrame(grid, GRID_SCHEMA), best, means[chosen], model)
