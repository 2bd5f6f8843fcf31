"""Documents that share most of their word n-grams, by exact Jaccard similarity.

Two sets of n-grams that are similar enough differ in few elements. So each set is cut into
more segments than they can differ in, by the elements' hashes: similar sets have at least one
segment in common, and one short signature per segment finds them without comparing texts.
Only texts that share a signature are then compared, in a prefix tree (``prefix_tree``).

Texts with equal sets count as one set throughout. A large family of near copies is cut into
blocks of bounded size that have a few sets in common, which links the blocks; sets still apart
from one they share a signature with are compared once more, across all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.components import connected_components
from loomstat.llm.prefix_tree import similar_links
from loomstat.session import materialize
from loomstat.sources.tables import read_table

NGRAM_WORDS = 3
MIN_PERCENT = 90
BLOCK_NGRAMS = 1 << 18
"""N-grams compared in one piece; a longer text still forms a piece of its own."""
SHARED_PART = 16
"""One in so many sets of a block, on average, is compared in every block of its family."""

_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def ngram_set(text: bytes | None, words_each: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a UTF-8 text.

    ASCII letters are lower-cased and words are runs without ASCII white space. A shorter text
    is one n-gram; a null text or one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(words_each, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = _mixed(total * _MIX[0] + hashes[k:k + count])
    return np.unique(total)


@lru_cache
def _size_classes(percent: int) -> np.ndarray:
    """Smallest size of each class; similar sets lie in the same or in neighbouring classes."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent) + 1, int(bounds[-1] * 1.5)))
    return np.array(bounds)


def signatures(ngrams: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """Signatures of a set; any two similar sets have at least one in common.

    Sets of a size class differ in at most k elements if they are similar, and so agree in one
    of k + 1 segments. They may also agree in segments that are empty in both, which says
    nothing, so there are as many more segments as can be expected to stay empty. A set with
    still more empty ones is cut once more in another way, as its partner is then too.
    """
    if percent < 80:
        raise ValueError("signatures need a similarity of 80 % or more")
    bounds = _size_classes(percent)
    size = len(ngrams)
    own = int(np.searchsorted(bounds, size, "right")) - 1
    classes = [own, own + 1] if 100 * size >= percent * bounds[own + 1] else [own]
    found = []
    for number in classes if size else []:
        most_apart = (100 - percent) * 2 * (int(bounds[number + 1]) - 1) // (100 + percent)
        smallest = percent * int(bounds[number]) / 100
        spare = int(2 * (most_apart + 1) * exp(-smallest / (most_apart + 1)))
        segments, values = np.uint64(most_apart + 1 + spare), ngrams
        for cut in range(64):
            part = ((values >> np.uint64(32)) * segments) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=segments))
            label = part[starts] + np.uint64((number << 40) + (cut << 34))
            found.append(_mixed(np.add.reduceat(_mixed(values), starts) + label * _MIX[0]))
            if len(starts) + spare >= segments:
                break
            values = np.sort(_mixed(values + _MIX[0]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _mark_batches(batches: Iterator[pa.RecordBatch], words_each: int, percent: int):
    for batch in batches:
        sets = [ngram_set(t.as_py(), words_each) for t in batch.column(1).cast(pa.binary())]
        keys = [xxhash.xxh3_64_intdigest(s.tobytes()) if len(s) else None for s in sets]
        # Of equal sets one gets signatures, so that many copies don't crowd the search.
        first = {key: i for i, key in reversed(list(enumerate(keys)))}
        marks = [signatures(s if first[key] == i else s[:0], percent).view(np.int64)
                 for i, (key, s) in enumerate(zip(keys, sets))]
        values = np.concatenate([*marks, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(keys, pa.uint64()).view(pa.int64()),
             pa.ListArray.from_arrays(np.cumsum([0, *map(len, marks)], dtype=np.int32), values)],
            names=["id", "text", "n", "set", "marks"])


def _mark(texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Add the size, the hash (``set``) and the signatures (``marks``) of each text's set to ``id`` and ``text``."""
    columns = f"id {texts.schema['id'].dataType.simpleString()}, text string, n long, set long, marks array<long>"
    return texts.mapInArrow(partial(_mark_batches, words_each=words_each, percent=percent), columns)


def _link_batches(batches: Iterator[pa.RecordBatch], words_each: int, percent: int):
    """Compare the texts of each block; blocks arrive one after another and stay whole."""
    held: list = []
    last = None
    for batch in batches:
        for block, key, group, text in zip(*(batch.column(c) for c in ("block", "set", "group", "text"))):
            if block.as_py() != last:
                yield from _links(held, percent)
                held, last = [], block.as_py()
            held.append((key.as_py(), group.as_py(), ngram_set(text.cast(pa.binary()).as_py(), words_each)))
    yield from _links(held, percent)


def _links(rows: list, percent: int):
    if len(rows) < 2:
        return
    keys, groups, sets = zip(*rows)
    _, groups = np.unique(groups, return_inverse=True)
    links = similar_links(list(sets), percent, groups)
    if links:
        yield pa.RecordBatch.from_pydict({"a": [keys[i] for i, _ in links], "b": [keys[j] for _, j in links]},
                                         schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _compare(placed: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links between similar sets that share a ``block``. ``placed`` has ``block``, ``set``, ``group``, ``text``."""
    return (placed.select("block", "set", "group", "text").repartition("block").sortWithinPartitions("block")
            .mapInArrow(partial(_link_batches, words_each=words_each, percent=percent), "a long, b long"))


def _families(spark: SparkSession, marked: DataFrame, marks: DataFrame, block: int) -> DataFrame:
    """Sets connected by common signatures (``family``), each with one of its texts."""
    first = F.min("set").over(Window.partitionBy("mark").orderBy("set"))
    near = marks.select(F.col("set").alias("a"), first.alias("b")).where("a > b")
    families = connected_components(spark, near).select(F.col("node").alias("set"), F.col("root").alias("family"))
    one_each = marked.groupBy("set").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    members = families.join(one_each, "set")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    # A large corpus has too many members to broadcast; the hint gives small ones the same plan.
    members = members.join(sizes, "family").hint("merge").join(marked.select("row", "text"), "row")
    return materialize(members, spark, "families")


def _set_links(spark: SparkSession, marked: DataFrame, words_each: int, percent: int, block: int) -> DataFrame:
    """Links (``a``, ``b``) between sets, as spanning trees of all their similar pairs."""
    marks = marked.where("set is not null").select("set", F.explode("marks").alias("mark"))
    members = _families(spark, marked, marks, block)

    # In a family of several blocks, a few sets take part in each block and so link the blocks.
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    everywhere = F.pmod(F.xxhash64("set", F.lit("everywhere")), SHARED_PART * F.col("blocks")) == 0
    numbers = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    placed = members.select("set", F.col("set").alias("group"), "text", "family", F.explode(numbers).alias("number"))
    placed = placed.withColumn("block", F.xxhash64("family", "number"))
    links = materialize(_compare(placed, words_each, percent), spark, "similar")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    # Signatures are made again, for these texts only: fetching them would move those of all sets.
    large_marks = _mark(large.select(F.col("set").alias("id"), "text"), words_each, percent)
    large_marks = large_marks.select("set", F.explode("marks").alias("mark"))

    # What is still apart from a set with a common signature is compared across all blocks.
    groups = connected_components(spark, links).select(F.col("node").alias("set"), F.col("root").alias("group"))
    large = large.select("set", "family", "n").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    mark = Window.partitionBy("mark")
    apart = (large_marks.join(large.select("set", "group"), "set")
             .withColumn("differ", F.min("group").over(mark) < F.max("group").over(mark))
             .where("differ").select("set").distinct())
    apart = materialize(large.join(apart, "set"), spark, "apart")
    blocks = apart.groupBy("family").agg(F.ceil(2 * F.sum("n") / block).cast("int").alias("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    placed = apart.join(blocks, "family").select("set", "group", "family", F.explode(pairs).alias("p"))
    placed = (placed.withColumn("block", F.xxhash64("family", "p.low", "p.high"))
              .join(members.select("set", "text"), "set"))
    return links.union(materialize(_compare(placed, words_each, percent), spark, "similar"))


def similar_text_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        words_each: int = NGRAM_WORDS, percent: int = MIN_PERCENT,
                        block: int = BLOCK_NGRAMS) -> DataFrame:
    """Group documents linked by n-gram sets with a Jaccard similarity of ``percent`` % or more.

    Returns one row per row of ``docs``: the id under its own name, ``n_shingles`` (the size of
    its set) and ``component_id``, the smallest id of its group. Texts that are null or have no
    words are linked with nothing. Rows without an id get a group but never name one, unless no
    member has an id: then ``component_id`` is null. Other columns are ignored.

    Sets are told apart by 64-bit hashes.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = materialize(_mark(slim, words_each, percent).withColumn("row", F.monotonically_increasing_id()), spark, "ngram_sets")
    labels = connected_components(spark, _set_links(spark, marked, words_each, percent, block))
    sets = marked.where("set is not null").groupBy("set").agg(F.min("id").alias("first_id"))
    named = sets.join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").select("set", "component_id")
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (marked.select("id", "n", "set").join(named, "set", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id")))


def similar_documents_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all ``documents`` that share at least 90 % of their three-word shingles."""
    return similar_text_groups(spark, read_table(spark, base_dir, "documents"))
