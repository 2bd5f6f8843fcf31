"""Changes between two snapshots of a table, and a stored table kept up to date with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import path_exists


def snapshot_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that differ, with ``change`` in front: 'added', 'removed' or 'changed'.

    Both tables have the same columns and each ``key`` once, never null. Two nulls agree. Values are
    those of the new table, or of the old one if the row was removed.
    """
    columns = old.columns
    pairs = (old.select(key, F.struct(*columns).alias("old"))
             .join(new.select(key, F.struct(*columns).alias("new")), key, "full"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (pairs.where(~F.col("old").eqNullSafe(F.col("new")))
            .select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*"))


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` after ``changes``; applying them once more alters nothing."""
    kept = table.join(changes.select(key), key, "left_anti").select(*table.columns)
    return kept.union(changes.where("change <> 'removed'").select(*table.columns))


class StoredTable:
    """A table in a folder, one sub-folder per version. Readers of a version never see it change."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def latest(self) -> int:
        """Number of the last complete version, 0 if there is none."""
        version = 0
        while path_exists(self.spark, f"{self._folder(version + 1)}/_SUCCESS"):
            version += 1
        return version

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._folder(self.latest()))

    def write(self, table: DataFrame) -> None:
        """Store ``table`` as the next version; what a failed attempt left there is replaced."""
        table.write.mode("overwrite").parquet(self._folder(self.latest() + 1))

    def update(self, changes: DataFrame, key: str) -> None:
        self.write(apply_changes(self.read(), changes, key))
