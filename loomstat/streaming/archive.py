"""Archive of the post feed: every post once, although the feed repeats some.

Deliveries of a post agree in everything but their arrival time. They are grouped in the
state store and written once no more of them can arrive, with the earliest arrival time, so
state holds only the posts of the last half hour, however long the feed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.streaming.feed import POST_SCHEMA, read_post_feed
from loomstat.streaming.posts import StreamOutput
from loomstat.streaming.sinks import read_batches, start, stream_session, write_batch

# Posts arrive at most 30 minutes after their event time. A row exactly as old as the
# watermark counts as late, hence one minute more.
ALLOWED_LATENESS = "31 minutes"


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post with its earliest ``received_at``. Posts that share an id but differ
    in any other column all stay; two nulls agree."""
    content = [c for c in posts.columns if c != "received_at"]
    return posts.groupBy(*content).agg(F.min("received_at").alias("received_at")).select(*posts.columns)


def start_post_archive(spark: SparkSession, feed_path: str, out: StreamOutput,
                       trigger: dict | None = None, lateness: str = ALLOWED_LATENESS,
                       file_format: str = "parquet",
                       state_partitions: int | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Append every post to the Parquet table ``out.result`` once ``lateness`` has passed."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out.result, batch_id)

    posts = read_post_feed(stream_session(spark, state_partitions), feed_path, files_per_batch, file_format)
    return start(first_deliveries(posts.withWatermark("created_at", lateness)), on_batch,
                 out.checkpoint, trigger)


def read_archive(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.result, POST_SCHEMA)
