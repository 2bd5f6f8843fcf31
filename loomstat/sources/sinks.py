"""CSV writers for job results.

CSV cannot hold arrays, so array columns are rendered as text first (``[a, b c]``,
``[3, 17]``, ``[0.5, 1.0E-5]``). Writers fail rather than overwrite an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Cast every array column to its bracketed text form; other columns are unchanged."""
    cols = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.ArrayType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as header-less CSV into the new folder ``path``."""
    (stringify_arrays(df).write.mode(mode).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_csv_by_key(df: DataFrame, path: str, key: str, header: bool = False,
                     mode: str = "errorifexists") -> None:
    """Write one CSV folder per value of ``key`` (``path/key=<value>/``) in a single pass.

    The rows keep the key's value as a column too, so each file is self-describing.
    """
    flat = stringify_arrays(df)
    in_file = [F.col(c).alias(f"{c}_value" if c == key else c) for c in flat.columns]
    out = flat.select(*in_file, F.col(key))
    (out.write.mode(mode).partitionBy(key).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
