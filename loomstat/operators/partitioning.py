"""Partition sizing for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Counting the distinct terms of so many short texts takes a task less than 300 MB.
DOCUMENTS_PER_TASK = 50_000


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None,
                       key: str | None = None, rows_per_task: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``min_partitions`` tasks (default: the cluster's cores).

    Small or non-splittable inputs (a single row group, a gzipped file) arrive as one
    task; tokenising them there would serialise the job. Inputs that already have enough
    partitions, as large tables do, are returned unchanged, with no shuffle. With ``key`` the
    rows are spread by that column, so a later grouping by it needs no further shuffle. With
    ``rows_per_task`` a larger table gets more tasks, for steps whose memory grows with a task's rows.

    Call this on a table as read: asking a grouped or joined one for its partitions would run it.
    """
    spark = df.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if rows_per_task:
        wanted = max(wanted, -(-df.count() // rows_per_task))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, key) if key else df.repartition(wanted)
