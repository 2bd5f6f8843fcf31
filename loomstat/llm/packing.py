"""Packing of documents into fixed-length training sequences, in document order.

Each task joins the token ids of its documents into one stream and chooses where to cut it.
Cuts fall at the ends of documents or sentences. Inside a sentence they are so dear that they are
chosen only where much padding would be lost otherwise, or where a sentence exceeds a sequence.
Dynamic programming finds the cuts with the least padding plus penalties; the best
previous cut within one sequence length comes from a monotone queue, so the time grows with
the number of possible cuts only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loomstat.llm.tokens import load_encoding, sentence_ends, vocabulary_path
from loomstat.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
SENTENCE_PENALTY = 4
ROUGH_PENALTY = 48
"""Cost, in padding tokens, of a cut between two sentences and of one inside a sentence."""
SEQUENCE_COST = 8
"""Cost of each further sequence, which keeps short ones rare."""

_WINDOW_TOKENS = 1 << 20
_SEQUENCES_PER_TASK = 1 << 33


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Positions to cut at, first and last included, so that no part exceeds ``length``.

    ``positions`` rise from the start to the end of the stream with no gap above ``length``. A
    part is padded to ``length`` unless its own length is a power of two. The sum of padding
    and of the penalties of the chosen positions is the least possible.
    """
    ends, begins = _exact_parts(positions, length)
    edges = np.searchsorted(ends, np.arange(len(positions) + 1)).tolist()
    at, price, begins = positions.tolist(), (penalties + SEQUENCE_COST).tolist(), begins.tolist()
    cost, previous = [0] * len(at), [0] * len(at)
    # The queue lies between head and tail; its values rise, so the best cut is at the head.
    values, places, head, tail = [0] * len(at), [0] * len(at), 0, 0
    for j in range(1, len(at)):
        value = cost[j - 1] + at[j - 1]
        while tail > head and values[tail - 1] >= value:
            tail -= 1
        values[tail], places[tail] = value, j - 1
        tail += 1
        while at[places[head]] < at[j] - length:
            head += 1
        least, chosen = values[head] + length - at[j], places[head]
        for i in begins[edges[j]:edges[j + 1]]:
            if cost[i] < least:
                least, chosen = cost[i], i
        cost[j], previous[j] = least + price[j], chosen
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(previous[cuts[-1]])
    return positions[cuts[::-1]]


def _exact_parts(positions: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends and begins, as indexes ordered by end, of all parts whose length is a power of two
    below ``length``; they need no padding."""
    ends, begins, part = [positions[:0]], [positions[:0]], 1
    while part < length:
        before = np.searchsorted(positions, positions - part)
        found = np.flatnonzero(positions[before] == positions - part)
        ends.append(found)
        begins.append(before[found])
        part *= 2
    order = np.argsort(np.concatenate(ends), kind="stable")
    return np.concatenate(ends)[order], np.concatenate(begins)[order]


class _Packer:
    """The documents of one task that are not yet packed."""

    def __init__(self, length: int, closing: np.ndarray, task: int):
        self.length, self.closing = length, closing
        self.next_sequence = task * _SEQUENCES_PER_TASK
        self.keys: list = []
        self.ids: list[np.ndarray] = []
        self.before: list[int] = []
        self.waiting = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.ids.append(ids)
        self.before.append(0)
        self.waiting += len(ids)

    def pack(self, last: bool) -> dict[str, list]:
        """Cut the waiting documents; unless ``last``, the final sequence stays open."""
        stream = np.concatenate(self.ids)
        ends = np.cumsum([len(i) for i in self.ids])
        starts = ends - [len(i) for i in self.ids]
        penalty = np.full(len(stream) + 1, -1)
        penalty[::max(1, self.length // 32)] = ROUGH_PENALTY
        penalty[1:][self.closing[stream]] = SENTENCE_PENALTY
        penalty[ends] = penalty[0] = 0
        positions = np.flatnonzero(penalty >= 0)
        cuts = choose_cuts(positions, penalty[positions], self.length)
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1])
        begin = np.union1d(cuts[:-1], starts[starts < done])
        stop = np.append(begin[1:], done)
        document = np.searchsorted(starts, begin, "right") - 1
        sequence = np.searchsorted(cuts, begin, "right") - 1
        before = np.array(self.before)
        sizes = before + ends - starts
        pieces = {
            "id": [self.keys[d] for d in document],
            "start": begin - starts[document] + before[document],
            "length": stop - begin,
            "ids_crc32": [zlib.crc32(stream[a:b]) for a, b in zip(begin.tolist(), stop.tolist())],
            "doc_tokens": sizes[document],
            "sequence_id": self.next_sequence + sequence,
            "offset": begin - cuts[sequence],
        }
        self.next_sequence += len(cuts) - 1
        self._keep_from(done, starts, ends)
        return pieces

    def _keep_from(self, done: int, starts: np.ndarray, ends: np.ndarray) -> None:
        first = int(np.searchsorted(ends, done, "right"))
        self.keys, self.ids, self.before = self.keys[first:], self.ids[first:], self.before[first:]
        if self.ids and starts[first] < done:
            used = done - int(starts[first])
            self.ids[0], self.before[0] = self.ids[0][used:], self.before[0] + used
        self.waiting = int(ends[-1]) - done


def _pack_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, schema: pa.Schema):
    encoding = load_encoding(vocabulary)
    closing = np.zeros(encoding.size, bool)
    closing[list(sentence_ends(vocabulary))] = True
    packer = _Packer(length, closing, TaskContext.get().partitionId())

    def emit(last: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(packer.pack(last), schema=schema)

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoding.encode(text.as_py() or "")
            packer.add(key, np.array([*ids, END_OF_DOCUMENT], np.dtype("<u4")))
            if packer.waiting >= _WINDOW_TOKENS:
                yield emit(last=False)
    if packer.waiting:
        yield emit(last=True)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``length`` tokens.

    A document is its token ids followed by one end id. Every id lies in exactly one piece.
    Returns one row per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers),
    ``doc_tokens`` (ids of the whole document), ``sequence_id`` and ``offset`` in it.

    A null or empty text is a document of the end id alone. Repeated rows are packed each on
    their own. Tasks pack their own input splits, so nothing is shuffled and each task leaves
    one short sequence at most; a repeated task gives the same sequences again.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = slim.schema["id"].dataType
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([("id", to_arrow_type(id_type)), *((n, pa.int64()) for n in numbers)])
    packed = slim.mapInArrow(
        partial(_pack_batches, vocabulary=vocabulary, length=length, schema=schema),
        f"id {id_type.simpleString()}, " + ", ".join(f"{n} long" for n in numbers))
    return packed.withColumnRenamed("id", id_col)


def packed_documents_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), vocabulary_path())
