"""Grouped statistics.

Every aggregate here is algebraic (count, sum, min, max, mean), so Spark computes a partial
aggregate in each task before the shuffle: a key holding a third of all rows still sends
one row per task across the network, never its raw rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def group_count(df: DataFrame, key: str | Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(out))


def group_mean(df: DataFrame, key: str | Sequence[str], value: str, out: str = "mean") -> DataFrame:
    """Floating-point mean of ``value`` per key (nulls ignored)."""
    return df.groupBy(*_keys(key)).agg(F.avg(value).alias(out))


def group_mean_truncated(df: DataFrame, key: str | Sequence[str], value: str,
                         out: str = "mean") -> DataFrame:
    """Integer mean of ``value`` per key: a 64-bit sum divided by the count, truncated
    toward zero (3 and 4 give 3; -3 and -4 give -3). Nulls in ``value`` are ignored."""
    return (df.groupBy(*_keys(key))
            .agg(F.sum(F.col(value).cast("bigint")).alias("_total"), F.count(value).alias("_n"))
            .select(*_keys(key), F.expr("cast(CASE WHEN _n > 0 THEN _total div _n END as int)").alias(out)))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in ``cols`` is non-null (empty strings and NaN stay)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
