"""Delay of repeated deliveries: how long after the first one the feed delivers a post again.

The state store keeps only the arrival times of a post, and only until no more of its
deliveries can come. Then every time after the earliest is reported with its delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.streaming.archive import ALLOWED_LATENESS
from loomstat.streaming.feed import read_post_feed
from loomstat.streaming.posts import StreamOutput
from loomstat.streaming.sinks import read_batches, start, stream_session, write_batch

DELAY_SCHEMA = "post_id bigint, first_received_at timestamp, received_at timestamp, delay_seconds double"


def redelivery_delays(posts: DataFrame) -> DataFrame:
    """One row per delivery of a post after its first: both arrival times and the seconds between.

    Rows that agree in everything but ``received_at`` are deliveries of one post; two nulls agree.
    """
    content = [c for c in posts.columns if c != "received_at"]
    times = posts.groupBy(*content).agg(F.sort_array(F.collect_list("received_at")).alias("times"))
    later = times.select("post_id", F.col("times")[0].alias("first_received_at"),
                         F.explode(F.slice("times", F.lit(2), F.size("times"))).alias("received_at"))
    delay = F.unix_micros("received_at") - F.unix_micros("first_received_at")
    return later.withColumn("delay_seconds", delay / 1e6)


def start_redelivery_report(spark: SparkSession, feed_path: str, out: StreamOutput,
                            trigger: dict | None = None, lateness: str = ALLOWED_LATENESS,
                            file_format: str = "parquet",
                            state_partitions: int | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Report a post's repeated deliveries once ``lateness`` has passed since it was written."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out.result, batch_id)

    posts = read_post_feed(stream_session(spark, state_partitions), feed_path, files_per_batch, file_format)
    return start(redelivery_delays(posts.withWatermark("created_at", lateness)), on_batch,
                 out.checkpoint, trigger)


def read_redelivery_delays(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.result, DELAY_SCHEMA)
