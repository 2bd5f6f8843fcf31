"""How reviews develop over time: returning customers, and products whose rating level shifts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.plans.reviews import TABLE, unique_reviews
from loomstat.sources.tables import read_table

PERIOD_COST = 8.0

CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', review_date) AS DATE) AS month
           FROM product_reviews WHERE review_date IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
n AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS n_customers
      FROM c GROUP BY ALL)
SELECT *, n_customers / first(n_customers) OVER (PARTITION BY cohort ORDER BY months_later) AS share FROM n
"""


def customer_cohorts(reviews: DataFrame) -> DataFrame:
    """Per month in which customers began to review: how many of them wrote in which later month.
    Columns: cohort, months_later, n_customers, share. Reviews without a date are left out."""
    active = (reviews.where(F.col("review_date").isNotNull())
              .select("customer_id", F.trunc("review_date", "month").alias("month")).distinct())
    began = active.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))
    later = began.select("cohort", F.explode("months").alias("month"))
    counts = (later.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"))
              .agg(F.count("*").alias("n_customers")))
    sizes = counts.where("months_later = 0").select("cohort", F.col("n_customers").alias("size"))
    return counts.join(sizes, "cohort").select("cohort", "months_later", "n_customers",
                                               (F.col("n_customers") / F.col("size")).alias("share"))


def best_periods(counts: np.ndarray, sums: np.ndarray, period_cost: float) -> list[int]:
    """First months of the periods that a series is best divided into.

    The best division up to each month extends the best one up to an earlier month. The squares of
    the ratings add the same to every division, so only their sums and numbers count.
    """
    n, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(sums))
    cost, start = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        options = cost[:end] + period_cost - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        start[end] = options.argmin()
        cost[end] = options[start[end]]
    periods, end = [], len(n) - 1
    while end:
        end = int(start[end])
        periods.append(end)
    return periods[::-1]


def _shift_batches(batches: Iterator[pa.RecordBatch], period_cost: float):
    for batch in batches:
        found = []
        for product, months in zip(batch.column("product_id").to_pylist(), batch.column("months").to_pylist()):
            counts, sums = (np.array([m[c] for m in months], float) for c in ("n", "total"))
            edges = [*best_periods(counts, sums, period_cost), len(months)]
            means = [sums[a:b].sum() / counts[a:b].sum() for a, b in zip(edges, edges[1:])]
            found += [(product, months[edge]["month"], before, after) for edge, before, after in zip(edges[1:], means, means[1:])]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.float64(), pa.float64()))],
            names=["product_id", "month", "mean_before", "mean_after"])


def rating_shifts(reviews: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Months in which a product's mean rating changed for good: product_id, month, mean_before, mean_after.

    A product's months are divided into the periods with the least squared error of their mean
    ratings, where every further period must save ``period_cost``. Reviews without a date are left
    out. Ratings are first added up by month, so a product counts as many values as it has months.
    """
    dated = unique_reviews(reviews.where(F.col("review_date").isNotNull()),
                           ["review_id", "product_id", "star_rating", "review_date"])
    months = (dated.groupBy("product_id", F.trunc("review_date", "month").alias("month"))
              .agg(F.count("star_rating").alias("n"), F.sum("star_rating").alias("total")).where("n > 0"))
    series = months.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("month", "n", "total"))).alias("months"))
    return series.where(F.size("months") > 1).mapInArrow(
        partial(_shift_batches, period_cost=period_cost),
        "product_id string, month date, mean_before double, mean_after double")


def customer_cohorts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohorts(read_table(spark, base_dir, TABLE))


def rating_shifts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_shifts(read_table(spark, base_dir, TABLE))
