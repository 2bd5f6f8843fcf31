"""Line-oriented text and CSV readers.

``scan_positional`` splits each line on a separator and picks fields by position, the way
header-less sheets are read: no quoting, no header, every other field ignored. It reads the
file as text and splits with a native expression, so it stays inside whole-stage codegen
and splits across any number of tasks for uncompressed input.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of the text file(s) at ``path``, in column ``value``.

    Line terminators are removed; everything else, leading and trailing white space
    included, is kept. Without ``line_sep`` the reader accepts ``\\n``, ``\\r\\n`` and ``\\r``.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


@dataclass(frozen=True)
class Field:
    """A field taken by position: 0-based ``position``, output ``name`` and Spark ``dtype``."""

    position: int
    name: str
    dtype: str = "string"


def _field_value(parts: Column, field: Field, strict: bool) -> Column:
    raw = F.get(parts, field.position)
    if field.dtype == "string":
        return raw
    return raw.cast(field.dtype) if strict else raw.try_cast(field.dtype)


def split_fields(lines: DataFrame, fields: Iterable[Field], sep: str = "\t", strict: bool = True,
                 value_col: str = "value") -> DataFrame:
    """Split each line on ``sep`` (a literal string) and keep ``fields`` by position.

    ``strict=True`` makes a missing field or an unparsable number fail the job, as a
    hand-written line parser would. ``strict=False`` turns both into nulls so that callers
    can reject such lines themselves.
    """
    fields = list(fields)
    parts = F.col("_parts")
    width = max(f.position for f in fields) + 1
    cols = []
    for f in fields:
        value = _field_value(parts, f, strict)
        if strict:
            short = F.raise_error(F.lit(f"line with fewer than {width} fields"))
            value = F.when(F.size(parts) < width, short.cast(f.dtype)).otherwise(value)
        cols.append(value.alias(f.name))
    return lines.select(F.split(F.col(value_col), re.escape(sep), -1).alias("_parts")).select(*cols)


def scan_positional(spark: SparkSession, path: str, fields: Iterable[Field], sep: str = "\t",
                    strict: bool = True, line_sep: str | None = None) -> DataFrame:
    """Read header-less delimited lines and pick typed fields by position."""
    return split_fields(scan_text_lines(spark, path, line_sep), fields, sep=sep, strict=strict)


@dataclass
class RejectedRows:
    """The rows a job left out, as a lazily evaluated count.

    Reading ``count`` runs one aggregation over the rejected rows only (the predicate is
    pushed into the scan); the job's own result never waits for it.
    """

    rejected: DataFrame

    @property
    def count(self) -> int:
        return int(self.rejected.agg(F.count(F.lit(1))).first()[0])


def reject_nulls(df: DataFrame, required: Iterable[str]) -> tuple[DataFrame, RejectedRows]:
    """Drop rows where any ``required`` column is null; also return the rejected rows."""
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    return df.where(~bad), RejectedRows(df.where(bad))


def scan_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType | str,
                         header: bool = True, multi_line: bool = True, escape: str = '"',
                         mode: str = "PERMISSIVE", enforce_schema: bool = True) -> DataFrame:
    """Read CSV (optionally compressed) binding columns to ``schema`` by position.

    ``multi_line`` allows quoted fields that span lines; ``escape='"'`` reads doubled quotes
    inside quoted fields as one quote. Compressed and multi-line files are read one task per
    file, so callers should repartition before heavy per-row work.
    """
    return (spark.read.schema(schema)
            .option("header", header)
            .option("multiLine", multi_line)
            .option("escape", escape)
            .option("mode", mode)
            .option("enforceSchema", enforce_schema)
            .csv(path))


def scan_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV with a header and let Spark infer each column's type from the data.

    Inference costs one extra pass over the input; pass a schema to
    ``scan_csv_with_schema`` when it is known.
    """
    return (spark.read.option("header", header).option("inferSchema", True)
            .option("escape", '"').csv(path))


def inferred_schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 0-based position, name and Spark SQL type name."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")
