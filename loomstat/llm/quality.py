"""Quality scores of texts from an additive model over surface statistics.

The model learns from documents that readers marked as good or bad. It sees only a text's own
statistics (length, letter case, symbols, repetition), never its language, source or id, so it
can score any document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.additive import AdditiveModel, fit_additive_model
from loomstat.sources.tables import read_table

TRAINING_ROWS = 50_000
"""Most labelled documents a model is fitted on; only their statistics reach the driver."""
ACCEPT_SCORE = 0.3
HELD_OUT_FOLDS = 5

FEATURES = ("log_bytes", "upper_share", "digit_share", "space_share", "sentence_mark_share",
            "symbol_share", "wide_share", "word_length", "log_words", "distinct_words",
            "repeated_neighbours", "short_words", "distinct_lines", "line_length", "compressed_share")

_SYMBOL_BYTES = rb"""#$%&*+/<=>@[\]^_`{|}~"""
_BYTE_CLASSES = np.zeros((256, 7))
for _column, _bytes in enumerate([
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:?'\"()-", _SYMBOL_BYTES,
        bytes(range(128, 256)), b"!"]):
    _BYTE_CLASSES[list(_bytes), _column] = 1


def text_features(text: str | None) -> np.ndarray:
    """Statistics of one whole text, in the order of ``FEATURES``; null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    size = max(len(data), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_CLASSES
    upper, digit, space, mark, symbol, wide, shout = counts / size
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return np.array([
        np.log1p(len(data)), upper, digit, space, mark, symbol + shout, wide,
        (len(text) - space * size) / n, np.log1p(len(words)), len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, sum(len(w) < 4 for w in words) / n,
        len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
        len(zlib.compress(data, 1)) / size])


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = [text_features(t.as_py()) for t in texts]
    return np.stack(rows) if rows else np.zeros((0, len(FEATURES)))


def _feature_batches(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        matrix = _feature_matrix(batch.column(0))
        values = pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES)).cast(
            pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([values, batch.column(1)], names=["features", "label"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality",
                      max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from the documents that ``labels`` (id, 0/1 label) marks.

    At most ``max_rows`` labelled ids take part, chosen by a hash of the id so that the choice
    repeats. Null labels and labels without a document are ignored; texts are used whole. Rows
    that share an id count as one, so the sample stays bounded however often an id repeats.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(chosen), "id").select("text", "label", "id"))
    rows = (marked.select("text", F.struct("label", "id").alias("label"))
            .mapInArrow(_feature_batches, "features array<double>, "
                        f"label struct<label:int,id:{marked.schema['id'].dataType.simpleString()}>")
            .groupBy("label").agg(F.min("features").alias("features"))
            .select("features", "label.label", "label.id").toPandas()
            .sort_values("id", kind="stable"))
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive_model(features, rows["label"].to_numpy())


def _score_batches(batches: Iterator[pa.RecordBatch], model: AdditiveModel):
    for batch in batches:
        scores = model.probability(_feature_matrix(batch.column(1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the chance (0 to 1) that it is good.

    Null texts score as empty ones; repeated rows score alike; other columns are ignored.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    return (slim.mapInArrow(partial(_score_batches, model=model),
                            f"id {slim.schema['id'].dataType.simpleString()}, score double")
            .withColumnRenamed("id", id_col))


def _accepted_batches(batches: Iterator[pa.RecordBatch], model: AdditiveModel, column: int,
                      accept: float):
    for batch in batches:
        good = model.probability(_feature_matrix(batch.column(column))) >= accept
        yield batch.filter(pa.array(good))


def accept_documents(docs: DataFrame, model: AdditiveModel, text_col: str = "text",
                     accept: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``accept``."""
    return docs.mapInArrow(partial(_accepted_batches, model=model, accept=accept,
                                   column=docs.columns.index(text_col)), docs.schema)


def held_out(id_col: str = "doc_id", folds: int = HELD_OUT_FOLDS) -> Column:
    """Whether a document is kept out of training: one part in ``folds``, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def document_quality_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all ``documents``, learning from the rows of ``labels`` that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    model = fit_quality_model(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
