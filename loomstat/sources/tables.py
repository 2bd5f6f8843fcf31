"""Parquet tables stored one per file (or folder) under a common base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``.

    Nothing is selected here: callers project and filter, and Catalyst pushes both into
    the Parquet scan (column pruning, row-group skipping).
    """
    return spark.read.parquet(table_path(base_dir, name))
