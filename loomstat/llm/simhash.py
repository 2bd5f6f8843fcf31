"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint holds, for each bit, the majority over the hashes of its word
shingles, so texts that share most shingles differ in few bits. Documents whose fingerprints
differ in at most ``max_distance`` bits are linked, and linked documents form a group.

Distinct fingerprints are compared only inside buckets. The 64 bits are cut into
``max_distance + 2`` bands; two fingerprints within the distance agree on at least two of
them, so a bucket per pair of bands misses no link. Crowded buckets are split by further bits in
the same way. Inside a bucket the comparison is
bit-sliced: fingerprints are stored as bit planes, one machine word holds the same bit of 64
fingerprints, and binary counters held in further words add up 64 distances at once. A word
is given up as soon as all of its fingerprints exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.components import connected_components
from loomstat.session import materialize
from loomstat.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_BLOCK = 4096
"""Fingerprints of one bucket compared in one piece; larger buckets are split further."""

_ROWS_PER_PASS = 1 << 17
_WORDS_PER_PASS = 1 << 19
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)
# For each byte value, its eight bits spread over the eight bytes of a word, so that up to 255
# of them can be added without carries between bits.
_SPREAD = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
           .view(np.uint64).ravel())


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text as an unsigned 64-bit integer.

    ASCII letters are lower-cased and words are runs without ASCII white space. Shorter texts
    form one shingle; a null text or one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    columns = [words[k:k + count] for k in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in zip(*columns)), np.uint64, count)
    spread = _SPREAD[hashes.view(np.uint8).reshape(count, 8)]
    sums = np.add.reduceat(spread, np.arange(0, count, 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int):
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts),
                             np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                         names=["id", "fp"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (``id``, ``fp``) per row of ``docs``; ``fp`` is the fingerprint as a signed long."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words),
                           f"id {id_type}, fp long")


def _bucket_keys(max_distance: int) -> list:
    """One expression per pair of bands: the pair's number and the bits of both bands."""
    bands = [F.shiftrightunsigned("fp", int(bits[0])).bitwiseAND(F.lit((1 << len(bits)) - 1))
             for bits in np.array_split(np.arange(64), max_distance + 2)]
    return [F.struct(F.lit(n).alias("pair"), x.alias("x"), y.alias("y"))
            for n, (x, y) in enumerate(combinations(bands, 2))]


def _crowded(keyed: DataFrame, block: int) -> DataFrame:
    """Each ``key`` with more than ``block`` rows, and the number of ``blocks`` that hold them."""
    return (keyed.groupBy("key").count().where(F.col("count") > block)
            .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks")))


def _further_masks(max_distance: int) -> list[list[int]]:
    """For each pair of bands, the other bits cut into ``max_distance + 1`` masks (signed longs).

    Fingerprints within the distance that agree on the pair agree on at least one mask too.
    """
    bands = np.array_split(np.arange(64), max_distance + 2)
    masks = []
    for pair in combinations(range(len(bands)), 2):
        rest = np.setdiff1d(np.arange(64), np.concatenate([bands[b] for b in pair]))
        parts = np.array_split(rest, max_distance + 1)
        masks.append([int(np.bitwise_or.reduce(_ONE << p.astype(np.uint64)).view(np.int64)) for p in parts])
    return masks


def comparison_buckets(prints: DataFrame, max_distance: int, block: int) -> DataFrame:
    """Rows (``fp``, ``bucket``) such that all fingerprints within the distance meet in a bucket."""
    keyed = (prints.select("fp", F.explode(F.array(*_bucket_keys(max_distance))).alias("k"))
             .select("fp", F.col("k.pair").cast("byte").alias("pair"), F.xxhash64("k.pair", "k.x", "k.y").alias("key")))
    # A crowded bucket is first split by further bits, once for each mask.
    masks = F.array(*(F.array(*map(F.lit, m)) for m in _further_masks(max_distance)))
    finer = F.transform(masks[F.col("pair")], lambda mask, n: F.xxhash64("key", n, F.col("fp").bitwiseAND(mask)))
    split = (keyed.join(_crowded(keyed, block), "key", "left")
             .select("fp", F.col("blocks").isNotNull().alias("finer"),
                     F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(finer)).alias("key")))
    # What is still crowded is cut into blocks, and each pair of blocks becomes a group of its own.
    blocks = F.coalesce("blocks", F.lit(1))
    mine = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high")))
    return (split.join(_crowded(split.where("finer"), block), "key", "left")
            .select("fp", "key", F.explode(pairs).alias("p"))
            .select("fp", F.xxhash64("key", "p.low", "p.high").alias("bucket")))


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      block: int = BUCKET_BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fp``. A bucket returns a spanning set of links, not
    all its pairs: fingerprints within the distance always end up connected.
    """
    return (comparison_buckets(prints, max_distance, block).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(partial(_link_batches, max_distance=max_distance), "a long, b long"))


def _link_batches(batches: Iterator[pa.RecordBatch], max_distance: int):
    """Compare the rows of each bucket; buckets arrive one after another and stay whole."""
    held: list[np.ndarray] = []
    rows = 0
    for batch in batches:
        held.append(np.stack([batch.column("bucket").to_numpy(), batch.column("fp").to_numpy()]))
        rows += batch.num_rows
        if rows < _ROWS_PER_PASS:
            continue
        table = np.concatenate(held, axis=1)
        cut = int(np.searchsorted(table[0], table[0, -1]))
        held, rows = [table[:, cut:]], table.shape[1] - cut
        yield _links(table[:, :cut], max_distance)
    if held:
        yield _links(np.concatenate(held, axis=1), max_distance)


def _links(table: np.ndarray, max_distance: int) -> pa.RecordBatch:
    bucket, prints = table
    first = np.searchsorted(bucket, bucket, "left")
    end = np.searchsorted(bucket, bucket, "right")
    shared = end - first > 1
    prints = prints[shared]
    _, number, size = np.unique(bucket[shared], return_inverse=True, return_counts=True)
    end = np.cumsum(size)[number] if len(size) else np.zeros(0, np.int64)
    root = np.arange(len(prints))
    for left, right in near_pairs(prints.view(np.uint64), end, max_distance):
        root = _merge(root, left, right)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[root[moved]])],
                                      names=["a", "b"])


def near_pairs(prints: np.ndarray, end: np.ndarray, max_distance: int):
    """Yield index arrays (i, j), i < j < end[i], of fingerprints within ``max_distance`` bits.

    The comparison is bit-sliced, see the module's description.
    """
    n = len(prints)
    lanes = np.zeros((64, -(-n // 64) * 64), np.uint8)
    for bit in range(64):
        lanes[bit, :n] = (prints >> np.uint64(bit)) & _ONE
    planes = np.packbits(lanes, axis=1, bitorder="little").view(np.uint64)
    index = np.arange(n)
    words = (end - 1) // 64 - index // 64 + 1
    edges = np.cumsum(words)
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(edges, (edges[start - 1] if start else 0)
                                                  + _WORDS_PER_PASS, "right")))
        take = words[start:stop]
        query = np.repeat(index[start:stop], take)
        word = query // 64 + np.arange(len(query)) - np.repeat(np.cumsum(take) - take, take)
        yield _compare(prints, planes, query, word, end, max_distance)
        start = stop


def _compare(prints, planes, query, word, end, max_distance):
    """Compare each query with the 64 fingerprints of one word of the bit planes."""
    after = np.clip(query + 1 - word * 64, 0, 63).astype(np.uint64)
    valid = np.where(query + 1 - word * 64 > 63, np.uint64(0), _ALL << after)
    beyond = np.clip(64 - (end[query] - word * 64), 0, 63).astype(np.uint64)
    valid &= _ALL >> beyond
    width = max_distance.bit_length()
    # Counters start so that they overflow exactly when a distance exceeds the limit.
    bias = (1 << width) - 1 - max_distance
    counters = [np.full(len(query), _ALL if bias >> k & 1 else 0, np.uint64) for k in range(width)]
    for bit in range(64):
        wanted = np.uint64(0) - ((prints[query] >> np.uint64(bit)) & _ONE)
        carry = planes[bit][word] ^ wanted
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        valid &= ~carry
        if bit % 8 == 7:
            alive = np.flatnonzero(valid)
            query, word, valid = query[alive], word[alive], valid[alive]
            counters = [c[alive] for c in counters]
    hits = np.unpackbits(valid.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(hits)
    return query[row], word[row] * 64 + lane


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the sets of each pair; every element points at the smallest of its set."""
    while len(left):
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints connect by steps of at most ``max_distance`` bits.

    Returns one row per row of ``docs``: the id under its own name, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of the group. Null and empty
    texts share fingerprint 0 and so one group. Rows without an id get a group but never name
    one, unless no member has an id: then ``component_id`` is null. Other columns are ignored.

    Fingerprints and links are written as tables, so a lost executor never repeats the texts'
    hashing, and equal fingerprints are compared once however many documents share them.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle_words), spark, "fingerprints")
    prints = materialize(marked.groupBy("fp").agg(F.min("id").alias("first_id")), spark, "prints")
    labels = connected_components(spark, fingerprint_links(prints, max_distance))
    members = prints.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
    members = members.withColumn("root", F.coalesce("root", "fp"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "root").select("fp", "component_id")
    return (marked.join(named, "fp")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first_of_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose id names their near-duplicate group.

    Rows that share an id count as one document and stay or go together; rows without an id
    stay only if no member of their group has one.
    """
    groups = near_duplicate_groups(spark, docs, id_col, text_col)
    first = (groups.where(F.col(id_col).eqNullSafe(F.col("component_id")))
             .select(F.col(id_col).alias("first_of_group")).distinct())
    return docs.join(first, docs[id_col].eqNullSafe(first["first_of_group"]), "left_semi")


def near_duplicate_documents_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all ``documents`` by SimHash: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(spark, read_table(spark, base_dir, "documents"))
