"""Stateless post streams: the text of every post, a per-batch preview, and located text
for posts inside a bounding box."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomstat.functions.geo import PHILIPPINES_BOX, BoundingBox, in_box, location_label
from loomstat.functions.text import flatten_whitespace
from loomstat.streaming.feed import read_post_feed
from loomstat.streaming.sinks import preview_batch, read_batches, start, write_batch

TEXT_SCHEMA = "post_id bigint, text string"
PREVIEW_SCHEMA = "batch int, row_in_batch int, post_id bigint, text string"
LOCATED_SCHEMA = "post_id bigint, location string, text string"
PREVIEW_ROWS = 10


@dataclass
class StreamOutput:
    """Where a stream job writes: its result folder and its checkpoint folder."""

    root: str

    @property
    def result(self) -> str:
        return f"{self.root}/result"

    @property
    def preview(self) -> str:
        return f"{self.root}/preview"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def post_texts(posts: DataFrame) -> DataFrame:
    """post_id and text, unchanged."""
    return posts.select("post_id", "text")


def located_texts(posts: DataFrame, box: BoundingBox = PHILIPPINES_BOX) -> DataFrame:
    """Posts in ``box``: post_id, location label and whitespace-flattened text."""
    return posts.where(in_box(box)).select(
        "post_id", location_label().alias("location"), flatten_whitespace("text").alias("text"))


def _preview_frame(spark: SparkSession, rows, batch_id: int) -> DataFrame:
    data = [(int(batch_id), i + 1, r["post_id"], r["text"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, PREVIEW_SCHEMA)


def start_post_text_stream(spark: SparkSession, feed_path: str, out: StreamOutput,
                           trigger: dict | None = None, preview_rows: int = PREVIEW_ROWS,
                           file_format: str = "parquet", files_per_batch: int = 1) -> StreamingQuery:
    """Write the text of every arriving post, and keep the first ``preview_rows`` records of
    each micro-batch (logged and written to ``out.preview``)."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = preview_batch(batch, batch_id, preview_rows)
        write_batch(_preview_frame(spark, rows, batch_id), out.preview, batch_id)
        write_batch(batch, out.result, batch_id)
        batch.unpersist()

    stream = post_texts(read_post_feed(spark, feed_path, files_per_batch, file_format))
    return start(stream, on_batch, out.checkpoint, trigger)


def start_located_text_stream(spark: SparkSession, feed_path: str, out: StreamOutput,
                              box: BoundingBox = PHILIPPINES_BOX,
                              trigger: dict | None = None,
                              file_format: str = "parquet", files_per_batch: int = 1) -> StreamingQuery:
    """Write (post_id, location, flattened text) for every arriving post inside ``box``.
    The box test runs on each post as it arrives."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out.result, batch_id)

    stream = located_texts(read_post_feed(spark, feed_path, files_per_batch, file_format), box)
    return start(stream, on_batch, out.checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_post_texts(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.result, TEXT_SCHEMA)


def read_previews(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.preview, PREVIEW_SCHEMA)


def read_located_texts(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.result, LOCATED_SCHEMA)


__all__ = ["StreamOutput", "post_texts", "located_texts", "start_post_text_stream",
           "start_located_text_stream", "run_to_end", "read_post_texts", "read_previews",
           "read_located_texts"]
