"""Posting sessions: each account's posts, cut where it was quiet for two minutes.

Sessions are session windows, so late posts extend or join sessions that are still in the state
store. Counts combine per task before the shuffle, and state holds one row per open session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.streaming.archive import ALLOWED_LATENESS
from loomstat.streaming.feed import read_post_feed
from loomstat.streaming.posts import StreamOutput
from loomstat.streaming.sinks import read_batches, start, stream_session, write_batch

QUIET_SECONDS = 120
SESSION_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, n bigint"


def posting_sessions(posts: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Per account the sessions between pauses of ``quiet_seconds`` or more: time of the first
    and the last post, and the number of rows, repeated deliveries included."""
    # A session window also takes in a post at its very end, so it ends just before the pause does.
    gap = f"{quiet_seconds * 1_000_000 - 1} microseconds"
    return (posts.groupBy("user_id", F.session_window("created_at", gap))
            .agg(F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
                 F.count(F.lit(1)).alias("n"))
            .select("user_id", "session_start", "session_end", "n"))


def start_session_report(spark: SparkSession, feed_path: str, out: StreamOutput,
                         trigger: dict | None = None, quiet_seconds: int = QUIET_SECONDS,
                         lateness: str = ALLOWED_LATENESS, file_format: str = "parquet",
                         state_partitions: int | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Publish each session once it has ended and no more late posts can belong to it."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out.result, batch_id)

    posts = read_post_feed(stream_session(spark, state_partitions), feed_path, files_per_batch, file_format)
    return start(posting_sessions(posts.withWatermark("created_at", lateness), quiet_seconds), on_batch,
                 out.checkpoint, trigger)


def read_sessions(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.result, SESSION_SCHEMA)
