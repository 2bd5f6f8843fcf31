"""Hashtags on the rise: tags used much more in a minute than in the minute before.

One windowed count per tag covers both minutes: a span of two window lengths holds the
window and the one before it, so a single stateful step yields both counts and needs no
join between streams. A window is published once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.operators.rank import top_k_per_group
from loomstat.streaming.feed import read_post_feed
from loomstat.streaming.posts import StreamOutput
from loomstat.streaming.sinks import read_batches, start, stream_session, write_batch
from loomstat.streaming.trending import ALLOWED_LATENESS, tag_stream

WINDOW_SECONDS = 60
SLIDE_SECONDS = 10
TOP_K = 20
SURGE_SCHEMA = ("window_start timestamp, window_end timestamp, tag string, n bigint, "
                "n_before bigint, rise bigint")


def window_rises(tags: DataFrame, size: int = WINDOW_SECONDS,
                 slide: int = SLIDE_SECONDS) -> DataFrame:
    """Per window and tag: uses ``n``, uses ``n_before`` in the window that ends where this one
    starts, and their difference ``rise``. Tags that only occur before have ``n`` 0."""
    spans = tags.select(F.window("created_at", f"{2 * size} seconds", f"{slide} seconds").alias("span"),
                        "created_at", "tag")
    middle = F.col("span.start") + F.make_dt_interval(secs=F.lit(size))
    inside = F.when(F.col("created_at") >= middle, 1).otherwise(0)
    counts = spans.groupBy("span", "tag").agg(F.sum(inside).alias("n"),
                                              F.sum(1 - inside).alias("n_before"))
    return counts.select(middle.alias("window_start"), F.col("span.end").alias("window_end"), "tag",
                         "n", "n_before", (F.col("n") - F.col("n_before")).alias("rise"))


def largest_rises(rises: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` tags of each window with the largest rise above 0 (ties by tag)."""
    return top_k_per_group(rises.where(F.col("rise") > 0), "window_start", "rise", k, tie_break="tag")


def start_surge_report(spark: SparkSession, feed_path: str, out: StreamOutput,
                       trigger: dict | None = None, k: int = TOP_K,
                       lateness: str = ALLOWED_LATENESS, file_format: str = "parquet",
                       state_partitions: int | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Publish each complete window's ``k`` fastest rising tags."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(largest_rises(batch, k), out.result, batch_id)

    posts = read_post_feed(stream_session(spark, state_partitions), feed_path, files_per_batch, file_format)
    return start(window_rises(tag_stream(posts, lateness=lateness)), on_batch, out.checkpoint, trigger)


def read_surges(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.result, SURGE_SCHEMA)
