"""Rankings: global top-k and top-k within groups.

``top_k`` plans as a bounded per-task heap plus one merge (``TakeOrderedAndProject``), never
a full sort. ``top_k_per_group`` filters ``row_number`` at ``k``, which Spark turns into a
per-task group limit before the shuffle (``WindowGroupLimit``), so a group with millions of
candidates ships at most ``k`` of them from each task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.session import materialize


def _list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def top_k(df: DataFrame, score: str, k: int, tie_break: str | Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest ``score``; ties broken by ``tie_break`` ascending."""
    order = [F.col(score).desc()] + [F.col(c).asc() for c in _list(tie_break)]
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], score: str, k: int,
                    tie_break: str | Sequence[str] = (), ascending_ties: bool = True,
                    rank_col: str | None = None) -> DataFrame:
    """Per group, the ``k`` rows with the highest ``score``.

    Ties at the cut are decided by ``tie_break`` (ascending, or descending when
    ``ascending_ties`` is false). ``rank_col`` keeps the 1-based rank as a column.
    """
    ties = [F.col(c).asc() if ascending_ties else F.col(c).desc() for c in _list(tie_break)]
    w = Window.partitionBy(*_list(group)).orderBy(F.col(score).desc(), *ties)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def with_position(spark: SparkSession, df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add each row's place, from 0, in the order of the whole table.

    Rows are sorted across tasks; only the number of rows per task is added up.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, spark, "sorted").withColumn("_task", F.shiftright("_at", 33))
    before = F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = placed.groupBy("_task").agg(F.count("*").alias("_rows"), F.min("_at").alias("_start"))
    tasks = tasks.select("_task", (F.coalesce(before, F.lit(0)) - F.col("_start")).alias("_shift"))
    return (placed.join(tasks, "_task").withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_at", "_task", "_shift"))
