"""Latent Dirichlet topic models fitted by expectation-maximisation.

Only the topics, a table of vocabulary terms by topics, go from one iteration to the next: every task
infers the mixtures of its documents anew from the topics so far and adds up their terms by topic. So
a fit keeps no state per document, and its memory is bounded by the size-capped vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Pseudo-counts of each term in each topic, and of all topics together in each document.
TERM_PRIOR = 0.1
DOCUMENT_PRIOR = 50.0
_MIXTURE_STEPS = 30
_SETTLED = 1e-3
_TREE_DEPTH = 3


@dataclass
class Topics:
    """``weights`` has one row per term index and one column per topic; columns sum to 1."""

    weights: np.ndarray


def _weights(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + TERM_PRIOR
    return smoothed / smoothed.sum(axis=0)


def _infer(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Topic proportions of each document, its terms, and their counts by topic."""
    k, n = weights.shape[1], batch.num_rows
    terms, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("indices", "values"))
    lengths = batch.column("indices").value_lengths().to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(n), lengths)
    likely, mixtures = np.take(weights.T, terms, axis=1), np.full((k, n), 1 / k)
    for _ in range(_MIXTURE_STEPS):
        shares = likely * np.take(mixtures, doc, axis=1)
        shares *= counts / shares.sum(axis=0)
        held = np.stack([np.bincount(doc, share, n) for share in shares]) + DOCUMENT_PRIOR / k
        before, mixtures = mixtures, held / held.sum(axis=0)
        if np.abs(mixtures - before).max(initial=0) < _SETTLED:
            break
    mixtures[:, lengths == 0] = 0
    return mixtures.T, terms, shares


def _count_terms(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's terms by topic, as one row."""
    total = np.zeros_like(weights)
    for batch in batches:
        _, terms, shares = _infer(batch, weights)
        for j in range(weights.shape[1]):
            total[:, j] += np.bincount(terms, shares[j], len(weights))
    yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})


def _mix(batches: Iterator[pa.RecordBatch], weights: np.ndarray, id_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mixtures = _infer(batch, weights)[0]
        yield pa.RecordBatch.from_pydict({id_col: batch.column(id_col), "topics": pa.array(list(mixtures), pa.list_(pa.float64()))})


def _entries(features: DataFrame, features_col: str, *keep: str) -> DataFrame:
    """Term indices and weights of sparse vectors."""
    vector = F.unwrap_udt(features_col)
    return features.select(*keep, vector["indices"].alias("indices"), vector["values"].alias("values"))


def fit_lda(features: DataFrame, n_terms: int, k: int = 3, seed: int = 4, max_iter: int = 20,
            features_col: str = "features") -> Topics:
    """A ``k``-topic model fitted by EM on the given (for example TF-IDF) weights of ``n_terms`` terms.

    ``features`` are sparse vectors. They are kept by the executors during the fit, on disk where
    memory is short; each iteration passes over them once.
    """
    weights = _weights(np.random.default_rng(seed).random((n_terms, k)))
    entries = _entries(features, features_col).persist()
    try:
        for _ in range(max_iter):
            rows = entries.mapInArrow(partial(_count_terms, weights=weights), "counts binary").rdd
            counts = rows.map(lambda r: np.frombuffer(r.counts).reshape(-1, k)).treeAggregate(
                np.zeros((n_terms, k)), add, add, depth=_TREE_DEPTH)
            weights = _weights(counts)
    finally:
        entries.unpersist()
    return Topics(weights)


def topic_terms(model: Topics, vocabulary: DataFrame, n_terms: int = 20) -> DataFrame:
    """topic, term_indices, term_weights and words of each topic's top ``n_terms`` terms.

    Indices are resolved to words with a join against the (size-capped) vocabulary,
    keeping each topic's order.
    """
    top = [(topic, pos, int(i), float(column[i])) for topic, column in enumerate(model.weights.T)
           for pos, i in enumerate(np.argsort(-column, kind="stable")[:n_terms])]
    pairs = vocabulary.sparkSession.createDataFrame(top, "topic int, pos int, i int, w double")
    named = vocabulary.select(F.col("term_index").alias("i"), "term").join(F.broadcast(pairs), "i")
    ordered = named.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("pos", "i", "w", "term"))).alias("s"))
    return ordered.select("topic", F.col("s.i").alias("term_indices"), F.col("s.w").alias("term_weights"),
                          F.col("s.term").alias("words"))


def topic_mixtures(model: Topics, features: DataFrame, id_col: str, features_col: str = "features") -> DataFrame:
    """Per document: its topic proportions in topic order, all 0 without any vocabulary term."""
    schema = StructType([features.schema[id_col], StructField("topics", ArrayType(DoubleType()))])
    return _entries(features, features_col, id_col).mapInArrow(
        partial(_mix, weights=model.weights, id_col=id_col), schema)
