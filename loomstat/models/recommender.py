"""Recommendations from ratings by alternating least squares."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.models.classification import hash_fraction
from loomstat.operators.rank import top_k_per_group
from loomstat.session import checkpoint_root, materialize

# monotonically_increasing_id keeps a row's number within its partition in the low 33 bits.
ROW_BITS = (1 << 33) - 1


@dataclass
class Recommendations:
    """``lists`` (user, rank, item, predicted_rating) and the root mean squared error of
    predictions for ratings held out from a first fit."""

    lists: DataFrame
    held_out_rmse: float


def number_values(spark: SparkSession, df: DataFrame, col: str, number_col: str) -> DataFrame:
    """The distinct values of ``col``, numbered 0, 1, ... in ``number_col``.

    Each task numbers its own values; only one count per partition reaches the driver.
    """
    values = materialize(df.select(col).distinct().select(
        col, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
        spark, f"numbered_{number_col}")
    sizes = sorted(values.groupBy("_part").count().collect())
    starts = accumulate((r["count"] for r in sizes), initial=0)
    offsets = spark.createDataFrame([(r["_part"], n) for r, n in zip(sizes, starts)],
                                    "_part int, _start long")
    number = F.col("_start") + F.col("_row").bitwiseAND(F.lit(ROW_BITS))
    return (values.join(F.broadcast(offsets), "_part")
            .select(col, number.cast("int").alias(number_col)))


def _fit(ratings: DataFrame, rank: int, reg_param: float, max_iter: int, seed: int) -> ALSModel:
    return ALS(userCol="_user", itemCol="_item", ratingCol="_rating", rank=rank, regParam=reg_param,
               maxIter=max_iter, seed=seed).fit(ratings)


def _held_out_rmse(ratings: DataFrame, held_out: float, **settings) -> float:
    """Error on a share of the ratings that the fit doesn't see; users or items that are new
    there are predicted the mean."""
    part = hash_fraction("_pair", settings["seed"])
    keyed = ratings.withColumn("_pair", F.concat_ws(":", "_user", "_item"))
    model = _fit(keyed.where(part >= held_out), **settings)
    error = F.nanvl("prediction", F.lit(0.0)) - F.col("_rating")
    scored = model.transform(keyed.where(part < held_out))
    return scored.agg(F.sqrt(F.avg(error * error)).alias("rmse")).first().rmse


def _unseen_items(model: ALSModel, ratings: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best items among those the user hasn't rated.

    A user with r ratings needs the best k + r items, of which at most r are rated. Users are
    taken in classes by the power of four above r, so a user with very many ratings doesn't
    lengthen everyone's list.
    """
    level = F.ceil(F.log(4.0, F.count(F.lit(1)))).cast("int").alias("_level")
    users = materialize(ratings.groupBy("_user").agg(level), ratings.sparkSession, "user_levels")
    levels = sorted(r["_level"] for r in users.select("_level").distinct().collect())
    best = [model.recommendForUserSubset(users.where(F.col("_level") == n), k + 4 ** n) for n in levels]
    pairs = reduce(DataFrame.unionByName, best).select("_user", F.explode("recommendations").alias("r"))
    pairs = pairs.select("_user", F.col("r._item").alias("_item"), F.col("r.rating").alias("_score"))
    unseen = pairs.join(ratings.select("_user", "_item"), ["_user", "_item"], "left_anti")
    return top_k_per_group(unseen, "_user", "_score", k, tie_break="_item", rank_col="rank")


def recommend(spark: SparkSession, ratings: DataFrame, user: str, item: str, rating: str, k: int = 10,
              rank: int = 10, reg_param: float = 0.1, max_iter: int = 10, seed: int = 11,
              held_out: float = 0.2) -> Recommendations:
    """The ``k`` items with the highest predicted rating that each user hasn't rated yet.

    Several ratings of an item by one user count as their mean. Factors are fitted to the
    differences from the overall mean, so that sparse users aren't drawn towards a rating of 0.
    An empty table gives no lists and an undefined (NaN) error.
    """
    checkpoint_root(spark)  # the solver cuts its lineage there
    mean = ratings.agg(F.avg(rating)).first()[0]
    schema = ratings.select(user, item).schema
    if mean is None:
        empty = spark.createDataFrame([], schema).select(
            user, F.lit(0).alias("rank"), item, F.lit(0.0).alias("predicted_rating"))
        return Recommendations(empty, float("nan"))
    users = number_values(spark, ratings, user, "_user")
    items = number_values(spark, ratings, item, "_item")
    numbered = (ratings.groupBy(user, item).agg((F.avg(rating) - mean).alias("_rating"))
                .join(users, user).join(items, item).select("_user", "_item", "_rating"))
    numbered = materialize(numbered, spark, "ratings")
    settings = {"rank": rank, "reg_param": reg_param, "max_iter": max_iter, "seed": seed}
    rmse = _held_out_rmse(numbered, held_out, **settings)
    best = _unseen_items(_fit(numbered, **settings), numbered, k)
    lists = best.join(users, "_user").join(items, "_item").select(
        user, F.col("rank").cast("int").alias("rank"), item,
        (F.col("_score").cast("double") + mean).alias("predicted_rating"))
    return Recommendations(materialize(lists, spark, "recommendations"), rmse)
