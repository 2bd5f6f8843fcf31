"""Categorical encodings: frequency-ranked indices, computed relationally."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_indexes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each column and value: ``n`` rows and ``category_index``, its rank by ``n``
    descending from 0, equal counts ordered by value (code-point order).

    The columns are unpivoted into (column_name, category) pairs and counted in one
    aggregation, so all columns cost one scan and one shuffle. The ranking window is
    partitioned by column and sees only distinct values.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
        for c in cols])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("category").asc())
    return counts.select("column_name", "category",
                         (F.row_number().over(w) - 1).cast("int").alias("category_index"), "n")
