"""The post feed: declared schema and the streaming reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("place_lat", T.DoubleType()),
    T.StructField("place_lon", T.DoubleType()),
])


def read_post_feed(spark: SparkSession, feed_path: str, files_per_batch: int = 1,
                   file_format: str = "parquet") -> DataFrame:
    """Stream the files arriving in ``feed_path`` (Parquet or JSON lines) with the declared
    schema. Files are taken oldest first, ``files_per_batch`` per micro-batch.

    A micro-batch takes some seconds however little it reads, so a feed whose posts arrive as
    many files at a time should have that number taken together.
    """
    return (spark.readStream.schema(POST_SCHEMA).format(file_format)
            .option("maxFilesPerTrigger", files_per_batch)
            .load(feed_path))
