"""Sliding event-time windows: keyed counts, top-k per window and distinct keys per window.

Windows are epoch-aligned and half-open, ``[start, start + size)``, starting at every
multiple of ``slide``; each event falls in ``size / slide`` windows. The same functions
serve batch tables and micro-batches of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.operators.rank import top_k_per_group


def window_key_counts(events: DataFrame, time_col: str, key_col: str, size: str,
                      slide: str) -> DataFrame:
    """Occurrences ``n`` of each key in every sliding window: window_start, window_end, key, n.

    Spark expands each event into its windows and combines counts per task before the
    shuffle, so a hot key costs one row per (task, window) on the network.
    """
    win = F.window(time_col, size, slide)
    return (events.groupBy(win.alias("w"), key_col).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key_col, "n"))


def window_top_k(counts: DataFrame, key_col: str, k: int = 20) -> DataFrame:
    """Per window, the ``k`` keys with the highest ``n`` (ties by key, descending)."""
    return top_k_per_group(counts, "window_start", "n", k, tie_break=key_col,
                           ascending_ties=False)


def window_distinct_keys(counts: DataFrame) -> DataFrame:
    """Per window, ``n_keys``: the number of distinct keys (rows of the window counts)."""
    return (counts.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_keys")))


def window_distinct_keys_approx(events: DataFrame, time_col: str, key_col: str, size: str,
                                slide: str, rsd: float = 0.02) -> DataFrame:
    """Per window, an estimate of the number of distinct keys (HyperLogLog++).

    Each window keeps a fixed-size sketch per task instead of its key set, so the memory per
    window does not grow with the number of keys. ``rsd`` is the relative standard deviation.
    """
    win = F.window(time_col, size, slide)
    return (events.groupBy(win.alias("w"))
            .agg(F.approx_count_distinct(key_col, rsd).alias("n_keys_approx"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_keys_approx"))
