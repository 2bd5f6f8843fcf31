"""Training documents that contain test items, exact, edited or paraphrased.

Runs of a few words (n-grams) that occur in a test item are looked up in every document, also with
a word put in between. Runs that hardly any item has lead straight to it; of the many items that
share a common run, only those are followed up whose own words the document holds too. There a
Smith-Waterman alignment of the words decides: it finds the best matching stretch and allows for
changed, added and missing words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial, reduce
from unicodedata import name

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, LongType

from loomstat.sources.tables import read_table

SEED_WORDS = 3
SEED_SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
"""Where the words of a run may lie in a document: side by side, or around an added word."""
MIN_SIMILARITY = 0.5
"""Alignment score at which an item counts as contained, as a share of the item's own score."""
ITEMS_PER_PASS = 5_000
"""Test items looked up in one scan of the documents; this bounds what each task holds."""
MATCH, MISMATCH, GAP = 2, -1, -1

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_FILTER_SHIFT = np.uint64(44)


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    table = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)
    table[ord("_")] = True
    return table


@lru_cache(maxsize=1)
def _unspaced_characters() -> np.ndarray:
    """Characters of scripts written without spaces; each counts as a word."""
    scripts = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR", "TIBETAN")
    return _word_characters() & np.fromiter((name(chr(c), "").startswith(scripts) for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order; case and punctuation make no difference.

    A running polynomial over the characters gives all words' hashes at once.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    inside = np.concatenate([[False], _word_characters()[codes], [False]])
    alone = np.concatenate([[False], _unspaced_characters()[codes], [False]])
    edge = (inside[1:] != inside[:-1]) | alone[1:] | alone[:-1]
    begin, end = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    size = 1 << max(16, len(codes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, size)[:len(codes)])])
    hashes = (sums[end] - sums[begin]) * _powers(_BASE_INVERSE, size)[begin]
    return hashes ^ (hashes >> np.uint64(31))


@dataclass
class ItemIndex:
    """A bounded set of test items, arranged for lookups by word and by run of words."""

    words: np.ndarray
    """Sorted hashes of all words; a word's number is its place, from 1, and 0 for other words."""
    leading: np.ndarray
    """Which leading bits occur among the words, to pass over most other words at once."""
    items: list[tuple[object, np.ndarray]]
    runs: np.ndarray
    """Sorted codes of all runs of ``width`` words."""
    places: np.ndarray
    """Run, item and word position of every run of every item, sorted by run."""
    short: dict[bytes, list[object]]
    """Items with fewer words than a run, by their words."""

    def find_runs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of a document, and the positions and indexes of the runs it shares."""
        numbers = np.zeros(len(hashes), np.int64)
        if not len(self.runs):
            return numbers, numbers[:0], numbers[:0]
        likely = np.flatnonzero(self.leading[hashes >> _FILTER_SHIFT])
        place = np.minimum(np.searchsorted(self.words, hashes[likely]), len(self.words) - 1)
        numbers[likely] = np.where(self.words[place] == hashes[likely], place + 1, 0)
        known, places, runs = numbers > 0, [], []
        for shape in SEED_SHAPES:
            count = max(0, len(hashes) - shape[-1])
            at = np.flatnonzero(np.logical_and.reduce([known[k:k + count] for k in shape]))
            codes = _run_codes(numbers, at, shape)
            found = np.minimum(np.searchsorted(self.runs, codes), len(self.runs) - 1)
            same = self.runs[found] == codes
            places.append(at[same])
            runs.append(found[same])
        return numbers, np.concatenate(places), np.concatenate(runs)

    def likely_items(self, numbers: np.ndarray, min_similarity: float) -> np.ndarray:
        """Whether a document holds enough of each item's words for an alignment to reach the score."""
        held = np.zeros(len(self.words) + 1, bool)
        held[numbers] = True
        held[0] = False
        sizes = np.array([len(words) for _, words in self.items])
        shared = np.add.reduceat(held[self.every_word], np.cumsum(sizes) - sizes, dtype=np.int64)
        return shared >= min_similarity * sizes

    @cached_property
    def every_word(self) -> np.ndarray:
        return np.concatenate([words for _, words in self.items])


def _run_codes(numbers: np.ndarray, at: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """One hash per run that starts at one of the given positions, its words lying as in ``shape``."""
    codes = np.zeros(len(at), np.uint64)
    for k in shape:
        codes = (codes ^ numbers[at + k].astype(np.uint64)) * np.uint64(_BASE)
        codes ^= codes >> np.uint64(29)
    return codes


def index_items(items: list[tuple[object, str]]) -> ItemIndex:
    """Index test items given as (id, text); those without words are left out."""
    every = [(key, hashes) for key, text in items if len(hashes := word_hashes(text))]
    short = defaultdict(list)
    for key, hashes in every:
        if len(hashes) < SEED_WORDS:
            short[hashes.tobytes()].append(key)
    hashed = [(key, hashes) for key, hashes in every if len(hashes) >= SEED_WORDS]
    words = np.unique(np.concatenate([h for _, h in hashed])) if hashed else np.zeros(0, np.uint64)
    leading = np.zeros(1 << 20, bool)
    leading[words >> _FILTER_SHIFT] = True
    coded = [(key, np.searchsorted(words, h) + 1) for key, h in hashed]
    codes = [_run_codes(n, np.arange(len(n) - SEED_WORDS + 1), SEED_SHAPES[0]) for _, n in coded]
    runs = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.uint64)
    places = [np.stack([np.searchsorted(runs, own), np.full(len(own), item), np.arange(len(own))])
              for item, own in enumerate(codes)]
    places = np.concatenate([*places, np.zeros((3, 0), np.int64)], axis=1)
    return ItemIndex(words, leading, coded, runs, places[:, np.argsort(places[0], kind="stable")], dict(short))


def align(document: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman over word numbers: best score as a share of a full match, and its end.

    Rows run over the item; a row's gaps inside the document are closed by a running maximum.
    """
    slope = -GAP * np.arange(len(document) + 1)
    above, best, end = np.zeros(len(document) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        step = above[:-1] + np.where(document == word, MATCH, MISMATCH)
        np.maximum(row[1:], step, out=row[1:])
        above = np.maximum.accumulate(row + slope) - slope
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best / (MATCH * len(item)), end


def _candidates(index: ItemIndex, numbers: np.ndarray, at: np.ndarray, found: np.ndarray, min_similarity: float):
    """Items that share a run with a document, with the places the runs suggest.

    A place is where the item's first word would lie in the document.
    """
    if not len(found):
        return
    likely = index.likely_items(numbers, min_similarity)
    first, last = (np.searchsorted(index.places[0], found, side) for side in ("left", "right"))
    origins: dict[int, set[int]] = defaultdict(set)
    for position, low, high in zip(at.tolist(), first.tolist(), last.tolist()):
        _, items, offsets = index.places[:, low:high]
        follow = likely[items]
        for item, offset in zip(items[follow].tolist(), offsets[follow].tolist()):
            origins[item].add(position - offset)
    for item, places in origins.items():
        yield item, sorted(places)


def _may_match(stretch: np.ndarray, item: np.ndarray, min_similarity: float) -> bool:
    """Whether enough of the item's words occur in the stretch for an alignment to reach the score."""
    words = set(stretch.tolist())
    return sum(word in words for word in item.tolist()) >= min_similarity * len(item)


def _windows(origins: list[int], size: int, limit: int):
    """Stretches of the document around the suggested places, overlapping ones joined."""
    begin = end = None
    for origin in origins:
        low, high = max(0, origin - size // 2), min(limit, origin + size + size // 2)
        if end is not None and low <= end:
            end = max(end, high)
            continue
        if end is not None:
            yield begin, end
        begin, end = low, high
    if end is not None:
        yield begin, end


def _matches(text: str | None, index: ItemIndex, min_similarity: float):
    """Yield (item id, similarity, words before the end of the match) for one document."""
    words = word_hashes(text)
    for item in index.short.get(words.tobytes(), ()) if len(words) < SEED_WORDS else ():
        yield item, 1.0, len(words)
    numbers, at, found = index.find_runs(words)
    for item, origins in _candidates(index, numbers, at, found, min_similarity):
        name, wanted = index.items[item]
        score, end = max(((score, low + end)
                          for low, high in _windows(origins, len(wanted), len(words))
                          if _may_match(numbers[low:high], wanted, min_similarity)
                          for score, end in [align(numbers[low:high], wanted)]),
                         key=lambda m: (m[0], -m[1]), default=(-1, 0))
        if score >= min_similarity:
            yield name, score, end


def _match_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema, **how):
    for batch in batches:
        rows = [(key, *match) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for match in _matches(text.as_py(), **how)]
        columns = list(zip(*rows)) or [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                         schema=schema)


def _clean_batches(batches: Iterator[pa.RecordBatch], column: int, **how):
    for batch in batches:
        yield batch.filter(pa.array([next(_matches(t.as_py(), **how), None) is None
                                     for t in batch.column(column)], pa.bool_()))


def _passes(items: DataFrame, item_col: str, item_text_col: str):
    """Yield an index for one bounded part of the items after another; the driver holds one part."""
    items = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    parts = -(-items.count() // ITEMS_PER_PASS)
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        yield index_items(sorted(map(tuple, mine.collect()), key=repr))


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id",
                           item_text_col: str = "text",
                           min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and test item that it contains.

    Returns the document's id, the item's id, ``similarity`` (alignment score, 1 for a
    complete copy) and ``end_word`` (words of the document up to the end of the match). Null
    and empty texts match nothing. Items of one or two words occur in many texts by chance, so
    they match only documents that hold nothing else. In scripts without spaces each character
    counts as a word. Repeated rows match each on their own. If both ids have the same name, the
    item's gets ``item_`` in front.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    item_name = f"item_{item_col}" if item_col == id_col else item_col
    kinds = {id_col: slim.schema["id"].dataType, item_name: items.schema[item_col].dataType,
             "similarity": DoubleType(), "end_word": LongType()}
    schema = pa.schema([(name, to_arrow_type(kind)) for name, kind in kinds.items()])
    columns = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in kinds.items())
    found = [slim.mapInArrow(partial(_match_batches, schema=schema, index=index,
                                     min_similarity=min_similarity), columns)
             for index in _passes(items, item_col, item_text_col)]
    return reduce(DataFrame.union, found) if found else slim.sparkSession.createDataFrame([], columns)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that contain no test item."""
    clean = docs
    for index in _passes(items, item_col, item_text_col):
        clean = clean.mapInArrow(partial(_clean_batches, column=docs.columns.index(text_col),
                                         index=index, min_similarity=min_similarity),
                                 docs.schema)
    return clean


def benchmark_leaks_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` that contain an item of ``benchmark``, with the item."""
    return contaminated_documents(read_table(spark, base_dir, "documents"),
                                  read_table(spark, base_dir, "benchmark"))
