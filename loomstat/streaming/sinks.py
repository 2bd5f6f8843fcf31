"""Micro-batch sinks that can be replayed safely, and helpers to run and read streams."""

from __future__ import annotations

import logging
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomstat.session import path_exists

log = logging.getLogger(__name__)

BatchFn = Callable[[DataFrame, int], None]


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def preview_batch(df: DataFrame, batch_id: int, n: int = 10, echo: bool = True) -> list:
    """The first ``n`` records of a micro-batch: printed (when ``echo``), logged and
    returned. Only those ``n`` rows reach the driver."""
    rows = df.limit(n).collect()
    log.info("batch %d: first %d records", batch_id, len(rows))
    if echo:
        print(f"-------- batch {batch_id} --------")
    for row in rows:
        log.info("  %s", row)
        if echo:
            print(row)
    return rows


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session to read a stream in, with the settings of ``spark``.

    ``state_partitions`` sets how many partitions a stateful step keeps its state in; it is
    fixed when the query first starts (later restarts read it from the checkpoint), so size
    it for the largest expected state. Without it the shuffle partition count applies.
    """
    if state_partitions is None:
        return spark
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return own


def start(stream: DataFrame, on_batch: BatchFn, checkpoint: str, trigger: dict | None = None,
          output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and its own checkpoint folder.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "2 seconds"}``); by default all available input is processed in
    micro-batches and the query stops.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``root`` (an empty table if none was written)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).drop("batch_id")
