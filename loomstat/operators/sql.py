"""Running SQL text against DataFrames registered as temporary views."""

from __future__ import annotations

from typing import Any, Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str,
                   args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register each DataFrame under its name and run ``query`` with named parameters.

    Values are bound as parameters (``:name`` markers), never pasted into the SQL text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
