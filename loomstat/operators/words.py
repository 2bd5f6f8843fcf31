"""Word occurrences, counts and relative frequencies over lines of text."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.functions.text import WORD_PATTERN, words


def word_occurrences(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
                     pattern: str = WORD_PATTERN) -> DataFrame:
    """One row per word occurrence (column ``word``), with the ``keep`` columns alongside."""
    return lines.select(*keep, F.explode(words(text_col, pattern)).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "value", group: Sequence[str] = (),
                pattern: str = WORD_PATTERN) -> DataFrame:
    """Occurrences ``n`` of each word (within each ``group``), combined per task first."""
    occ = word_occurrences(lines, text_col, keep=group, pattern=pattern)
    return occ.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n"))


def total_words(counts: DataFrame) -> DataFrame:
    """One row with ``total``, the sum of ``n`` (0 when there are no words)."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))


def with_frequency(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add ``frequency = n / total``, the total taken over all words (of the same group).

    Without groups the total is a scalar subquery: it is computed once, from the same
    aggregated counts (Spark reuses the exchange), and enters every row as a constant, with
    no join. With groups it is a grouped sum joined back on the group key.
    """
    if not group:
        total = counts.agg(F.sum("n")).scalar()
        return counts.withColumn("frequency", F.col("n") / total)
    totals = counts.groupBy(*group).agg(F.sum("n").alias("_total"))
    return (counts.join(totals, list(group))
            .withColumn("frequency", F.col("n") / F.col("_total")).drop("_total"))
