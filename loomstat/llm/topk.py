"""Exact search for the vectors with the largest inner products.

Candidates are grouped into buckets of similar length, longest first. For each bucket, the
score a query must beat gives a cosine that any useful vector of the bucket must reach. Where
that cosine is high, the query's largest coordinates bound the same coordinates of useful
vectors; where it is low, only too short vectors can be left out. The products of all
remaining vectors are computed exactly.

Queries are taken in blocks of bounded size and meet every candidate where it is stored, so no
candidate is shuffled; only the best few results of each task are. They are written as a table
before the next block is read, so the memory in use does not depend on the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.session import materialize, scratch_path
from loomstat.sources.tables import read_table

QUERIES_PER_PASS = 8192
BUCKET_ROWS = 4096
BUCKET_LENGTHS = 0.9
"""The shortest vector of a bucket has at least this share of the longest one's length."""
COORDINATE_COSINE = 0.7
"""Local cosine from which a query is pruned by coordinate instead of by length."""
AHEAD = 32
"""One in so many candidates is compared before the buckets."""
FOCUS_AXES = 8
"""Coordinates by which candidates are pruned, those where the query is largest."""
QUERIES_PER_BOX = 16
QUERIES_PER_LENGTH = 1024
"""About how many similar queries share their bounds on coordinates, and on length."""

_ROWS_PER_BLOCK = 1 << 16
_SLACK = 1 - 1e-9
_EXACT_DOUBLE = 2.0 ** 53


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null unless all components are finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


class BestScores:
    """The best ``k`` candidates of each query of one size so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.limit = np.full(len(ids), -np.inf)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))
        self.computed = 0
        self.shares = vectors / np.maximum(self.lengths, 1e-300)[:, None]
        # Every so many queries one is a guide; those nearest to the same guide share their bounds.
        guides = self.shares[::QUERIES_PER_BOX]
        self.guide = (self.shares @ guides.T).argmax(1) if len(ids) else np.zeros(0, int)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in candidates, bucket by bucket from the longest to the shortest.

        The first time, a few candidates of all lengths go first, so that every bucket after them
        meets scores worth beating.
        """
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        if not len(self.found[0]):
            ahead = np.arange(len(order)) % AHEAD == 0
            first = order[ahead][np.argsort(ids[order[ahead]], kind="stable")]
            self._verify(np.arange(len(self.ids)), ids[first], vectors[first], np.ones(len(first), bool))
            order = order[~ahead]
        start = 0
        while start < len(order):
            longest = lengths[order[start]]
            stop = int(np.searchsorted(-lengths[order], -longest * BUCKET_LENGTHS, "right"))
            rows = order[start:min(stop, start + BUCKET_ROWS)]
            rows = rows[np.argsort(ids[rows], kind="stable")]
            self._add_bucket(ids[rows], vectors[rows], lengths[rows], longest)
            start += len(rows)

    def _add_bucket(self, ids, vectors, lengths, longest) -> None:
        reach = self.lengths * longest
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, self.limit * _SLACK / reach, -1.0)
            cosine = np.where(self.limit > 0, np.where(reach > 0, cosine, 2.0), -1.0)
        by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
        if len(by_length):
            needed = np.maximum(self.limit[by_length], 0) * _SLACK / np.maximum(self.lengths[by_length], 1e-300)
            order = np.argsort(needed)
            for some in np.array_split(order, -(-len(order) // QUERIES_PER_LENGTH)):
                self._verify(by_length[some], ids, vectors, lengths >= needed[some[0]])
        steep = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
        if len(steep):
            shares = vectors / lengths[:, None]
            steep = steep[np.argsort(self.guide[steep], kind="stable")]
            for some in np.split(steep, np.flatnonzero(np.diff(self.guide[steep])) + 1):
                self._verify(some, ids, vectors, self._inside_box(some, cosine[some], shares))

    def _inside_box(self, queries: np.ndarray, cosine: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Candidates whose coordinates allow the cosine that one of ``queries`` asks for.

        A vector within an angle of the query is within that angle on every axis too. The axes on
        which the queries are largest are tried, each on the candidates that the last one left.
        """
        opening = np.arccos(cosine) + 1e-6
        left = np.arange(len(shares))
        for axis in np.argsort(-np.abs(self.shares[queries]).mean(0))[:FOCUS_AXES]:
            angle = np.arccos(np.clip(self.shares[queries, axis], -1, 1))
            low = np.cos(np.minimum(np.pi, angle + opening)).min() - 1e-9
            high = np.cos(np.maximum(0, angle - opening)).max() + 1e-9
            share = shares[left, axis]
            left = left[(share >= low) & (share <= high)]
        return left

    def _verify(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, keep: np.ndarray) -> None:
        """Compute the products of the kept candidates and merge those that reach the limits."""
        ids, vectors = ids[keep], vectors[keep]
        if not len(ids):
            return
        self.computed += len(queries) * len(ids)
        for part in np.array_split(queries, -(-len(queries) * len(ids) // (1 << 22))):
            scores = _products(self.vectors[part], vectors)
            wanted = (scores >= self.limit[part, None]) & (ids != self.ids[part, None])
            if wanted.sum() > 4 * self.k * len(part):
                lowest = -np.inf if scores.dtype == float else np.iinfo(np.int64).min
                wanted &= self._best_of_each_row(np.where(wanted, scores, lowest))
            query, candidate = np.nonzero(wanted)
            self._merge(part[query], ids[candidate], scores[query, candidate].astype(np.int64))

    def _best_of_each_row(self, scores: np.ndarray) -> np.ndarray:
        """Mark ``k`` best scores per row; equal scores count from the left, by rising id."""
        if scores.shape[1] <= self.k:
            return np.ones(scores.shape, bool)
        edge = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        level = scores == edge
        return (scores > edge) | (level & (level.cumsum(1) <= self.k))

    def _merge(self, query, candidate, score) -> None:
        query, candidate, score = (np.concatenate(p) for p in zip(self.found, (query, candidate, score)))
        order = np.lexsort((candidate, ~score, query))
        query, candidate, score = query[order], candidate[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = tuple(x[place < self.k] for x in (query, candidate, score))
        last = place == self.k - 1
        self.limit[query[last]] = np.nextafter(score[last].astype(float), -np.inf)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products: through doubles where every sum fits them, else in integers.

    Products beyond 64 bits become the largest or smallest long.
    """
    largest = np.abs(left.astype(float)).max(initial=0) * np.abs(right.astype(float)).max(initial=0)
    if largest * max(left.shape[1], 1) < _EXACT_DOUBLE:
        return left.astype(float) @ right.astype(float).T
    if largest * left.shape[1] < 2.0 ** 62:
        return left @ right.T
    limits = np.iinfo(np.int64)
    return np.clip(left.astype(object) @ right.astype(object).T, limits.min, limits.max).astype(np.int64)


def _by_size(ids: np.ndarray, vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors as matrices, one per number of dimensions."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    spread = np.repeat(sizes, sizes)
    return {int(size): (ids[sizes == size], values[spread == size].reshape(-1 if size else count, int(size)))
            for size, count in zip(*np.unique(sizes, return_counts=True))}


def _search_batches(batches: Iterator[pa.RecordBatch], queries: dict, k: int):
    best = {size: BestScores(ids, vectors, k) for size, (ids, vectors) in queries.items()}

    def take(held: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        for size, (ids, vectors) in _by_size(table["id"].to_numpy(),
                                             table["vector"].combine_chunks()).items():
            if size in best:
                best[size].add(ids, vectors)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _ROWS_PER_BLOCK:
            take(held)
            held = []
    if held:
        take(held)
    for scores in best.values():
        query, candidate, score = scores.found
        yield pa.RecordBatch.from_arrays([pa.array(scores.ids[query]), pa.array(candidate), pa.array(score)],
                                         names=["query_id", "vec_id", "score"])


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` candidates with the largest inner products.

    Both tables have columns ``id`` (long) and ``vector`` (array of long). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by smaller id. A
    query never finds rows with its own id, and only vectors of equally many dimensions are
    compared. Rows with a null id or vector take no part. Queries with fewer than ``k`` other
    vectors return all of them. A repeated query id is one query, with the smallest of its
    vectors; repeated candidates each take a rank. Scores beyond 64 bits count as the largest or
    smallest long.
    """
    queries, candidates = (t.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
                           for t in (queries, candidates))
    spark = candidates.sparkSession
    queries = materialize(queries.groupBy("id").agg(F.min("vector").alias("vector")), spark, "search-queries")
    parts = max(1, -(-queries.count() // QUERIES_PER_PASS))
    found = scratch_path(spark, "search-results")
    for part in range(parts):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        vectors = block["vector"].combine_chunks() if block.num_rows else pa.array([], pa.list_(pa.int64()))
        (candidates.mapInArrow(partial(_search_batches, queries=_by_size(block["id"].to_numpy(), vectors), k=k),
                               "query_id long, vec_id long, score long")
         .write.mode("overwrite").parquet(f"{found}/block={part}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.parquet(found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest products of every fiftieth of the ``embeddings`` with all others."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), scaled_components(F.col("embedding")).alias("vector"))
    return top_products(vectors.where("id % 50 = 0"), vectors)
