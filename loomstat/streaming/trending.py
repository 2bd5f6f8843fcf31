"""Trending hashtags over sliding windows of a post stream.

One streaming source feeds two reports: windows of 60 s sliding every 10 s and of 10 s
sliding every 2 s, by the post's event time. Each report is a windowed count per tag kept
in Spark's state store (running counts, not re-reduced on every slide) and emitted in
append mode once the watermark passes the window's end, i.e. once the window is complete.
Each emitted window is then ranked inside the micro-batch: its top tags and its number of
distinct tags. Each report has its own checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.functions.geo import BoundingBox, in_box
from loomstat.functions.text import flatten_whitespace, hashtags
from loomstat.operators.windows import window_distinct_keys, window_key_counts, window_top_k
from loomstat.streaming.feed import read_post_feed
from loomstat.streaming.sinks import read_batches, start, stream_session, write_batch

# (window length, slide, report label in seconds)
REPORTS = (("60 seconds", "10 seconds", 60), ("10 seconds", "2 seconds", 10))
TOP_K = 20
# Posts may arrive this long after their event time and still count.
ALLOWED_LATENESS = "30 minutes"
REPORT_SCHEMA = ("window_seconds int, window_start timestamp, window_end timestamp, tag string, "
                 "n bigint, n_keys bigint")


@dataclass
class ReportOutput:
    root: str

    def result(self, seconds: int) -> str:
        return f"{self.root}/report_{seconds}s/result"

    def checkpoint(self, seconds: int) -> str:
        return f"{self.root}/report_{seconds}s/checkpoint"


def tag_stream(posts: DataFrame, box: BoundingBox | None = None, flatten: bool = False,
               lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Raw tags with their event time; optionally only posts in ``box`` and on text whose
    line breaks and tabs were turned into spaces first."""
    timed = posts.withWatermark("created_at", lateness)
    if box is not None:
        timed = timed.where(in_box(box))
    text = flatten_whitespace("text") if flatten else F.col("text")
    return timed.select("created_at", F.explode(hashtags(text)).alias("tag"))


def rank_windows(window_counts: DataFrame, seconds: int, k: int = TOP_K) -> DataFrame:
    """Top ``k`` tags of each window with the window's number of distinct tags."""
    top = window_top_k(window_counts, "tag", k)
    keys = window_distinct_keys(window_counts).select("window_start", "n_keys")
    return (top.join(keys, "window_start")
            .select(F.lit(seconds).alias("window_seconds"), "window_start", "window_end", "tag",
                    "n", "n_keys"))


def start_trending_reports(spark: SparkSession, feed_path: str, out: ReportOutput,
                           box: BoundingBox | None = None, flatten: bool = False,
                           trigger: dict | None = None, k: int = TOP_K,
                           lateness: str = ALLOWED_LATENESS,
                           file_format: str = "parquet",
                           state_partitions: int | None = None, files_per_batch: int = 1) -> list[StreamingQuery]:
    """Start both window reports from one post stream; returns the running queries.
    ``state_partitions`` sizes each report's window state (see ``sinks.stream_session``)."""
    posts = read_post_feed(stream_session(spark, state_partitions), feed_path, files_per_batch, file_format)
    tags = tag_stream(posts, box, flatten, lateness)
    queries = []
    for size, slide, seconds in REPORTS:
        counts = window_key_counts(tags, "created_at", "tag", size, slide)

        def on_batch(batch: DataFrame, batch_id: int, seconds=seconds) -> None:
            # The ranking reads the closed windows twice (top tags, distinct tags); keep them
            # so the stateful step behind them runs once per micro-batch. Batches that close
            # no window publish nothing.
            batch = batch.persist()
            if not batch.isEmpty():
                write_batch(rank_windows(batch, seconds, k), out.result(seconds), batch_id)
            batch.unpersist()

        queries.append(start(counts, on_batch, out.checkpoint(seconds), trigger,
                             output_mode="append"))
    return queries


def read_reports(spark: SparkSession, out: ReportOutput) -> DataFrame:
    """Both reports' published rows."""
    parts = [read_batches(spark, out.result(seconds), REPORT_SCHEMA) for _, _, seconds in REPORTS]
    return parts[0].unionByName(parts[1])
