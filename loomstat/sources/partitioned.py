"""Reading one partition folder of a partitioned Parquet dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}
"""Characters that Spark writes as % and two hexadecimal digits in partition folder names."""


def partition_folder(base_path: str, key: str, value: str) -> str:
    name = "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in value)
    return f"{base_path.rstrip('/')}/{key}={name}"


def scan_partition(spark: SparkSession, base_path: str, key: str | None = None,
                   value: str | None = None) -> DataFrame:
    """Read the dataset under ``base_path``, or only its ``key=value`` folder.

    With a folder, ``basePath`` tells the reader where partition discovery starts, so the
    partition column is kept (and equals ``value``). Only that folder is listed and read.
    """
    reader = spark.read.option("basePath", base_path)
    if key is None:
        return reader.parquet(base_path)
    return reader.parquet(partition_folder(base_path, key, value))
