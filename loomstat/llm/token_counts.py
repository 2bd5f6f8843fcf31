"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments at places where the tokenizer always starts a new piece. A
segment tree over them keeps the characters and tokens of every subtree. An edit touches few
segments: only those, with the boundary characters next to them, are encoded anew, and the
sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.tokens import load_encoding

SEGMENT_CHARACTERS = 512

# Before a single space between two visible characters a new piece always starts.
_BREAK = re.compile(r"(?<=\S) (?=\S)")


class TokenTree:
    """Sums of characters and tokens over a document's segments.

    Node 1 is the root and node n has children 2n and 2n + 1; segments are the lowest nodes.
    """

    def __init__(self, characters: np.ndarray, tokens: np.ndarray):
        self.characters, self.tokens = characters, tokens
        self.width = len(tokens) // 2

    @classmethod
    def of_text(cls, text: str, count) -> TokenTree:
        """Build the tree of a text; ``count`` gives the number of tokens of a segment."""
        starts, at = [0], 0
        while found := _BREAK.search(text, at + SEGMENT_CHARACTERS):
            at = found.start()
            starts.append(at)
        ends = [*starts[1:], len(text)]
        width = 1 << (len(starts) - 1).bit_length()
        tree = cls(np.zeros(2 * width, np.int64), np.zeros(2 * width, np.int64))
        tree.characters[width:width + len(starts)] = np.subtract(ends, starts)
        tree.tokens[width:width + len(starts)] = [count(text[a:b]) for a, b in zip(starts, ends)]
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.characters, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The segment that holds the character at ``position``, and where the segment starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.characters[node] and self.characters[node + 1]:
                start += int(self.characters[node])
                node += 1
        return node, start

    def replace(self, first: int, last: int, characters: int, tokens: int) -> None:
        """Give segments ``first`` to ``last`` new totals, held by the first, and update the sums."""
        for sums, value in ((self.characters, characters), (self.tokens, tokens)):
            sums[first:last + 1] = 0
            sums[first] = value
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_up(node)


def apply_edit(text: str, tree: TokenTree, start: int, end: int, new: str, count) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new``, update ``tree``, and return the text and the number
    of characters that were encoded anew."""
    edited = text[:start] + new + text[end:]
    grown = len(new) - (end - start)
    first, left = tree.find(max(0, start - 1))
    # A segment's start stays a break only if the characters around it are untouched.
    while left and (left + 1 >= start or not _BREAK.match(edited, left)):
        first, left = tree.find(left - 1)
    last, right = tree.find(min(end + 1, max(0, len(text) - 1)))
    right += int(tree.characters[last])
    while right < len(text) and not (right > end and _BREAK.match(edited, right + grown)):
        last, right = tree.find(right)
        right += int(tree.characters[last])
    again = edited[left:right + grown]
    tree.replace(first, last, len(again), count(again))
    return edited, len(again)


def _counter(vocabulary: str):
    encode = load_encoding(vocabulary).encode
    return lambda text: len(encode(text))


def _tree_batches(batches: Iterator[pa.RecordBatch], vocabulary: str):
    count = _counter(vocabulary)
    for batch in batches:
        trees = [TokenTree.of_text(t.as_py() or "", count) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([int(t.tokens[1]) for t in trees], pa.int64()),
             pa.array([t.characters for t in trees], pa.list_(pa.int64())),
             pa.array([t.tokens for t in trees], pa.list_(pa.int64()))],
            names=["id", "text", "tokens", "tree_characters", "tree_tokens"])


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each row's tokens and keep its segment tree.

    Returns ``id``, ``text``, ``tokens`` and the tree's sums (``tree_characters``,
    ``tree_tokens``), to be stored and given to ``recount_tokens`` when edits arrive. Null and
    empty texts have no tokens.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(partial(_tree_batches, vocabulary=vocabulary), f"id {id_type}, text string, "
                           "tokens long, tree_characters array<long>, tree_tokens array<long>")


def _edit_batches(batches: Iterator[pa.RecordBatch], vocabulary: str):
    count = _counter(vocabulary)
    for batch in batches:
        rows = []
        for row in batch.select(["text", "tree_characters", "tree_tokens", "edits"]).to_pylist():
            text, tree = row["text"] or "", TokenTree(np.array(row["tree_characters"]), np.array(row["tree_tokens"]))
            before, again, applied, limit = int(tree.tokens[1]), 0, 0, len(text)
            for edit in reversed(row["edits"] or []):
                if 0 <= edit["start"] <= edit["end"] <= limit:
                    text, encoded = apply_edit(text, tree, edit["start"], edit["end"], edit["new"] or "", count)
                    again, applied, limit = again + encoded, applied + edit["count"], edit["start"]
            rows.append((before, int(tree.tokens[1]), applied, again))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in columns)],
                                         names=["id", "tokens_before", "tokens", "edits", "encoded_characters"])


def recount_tokens(counted: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Update the counts of ``count_tokens`` for ``edits`` (``id``, ``start``, ``end``, ``new``, and
    optionally ``number``).

    An edit replaces the characters from ``start`` up to ``end`` of the stored text by ``new``.
    Returns, per row of ``counted``, ``tokens_before``, ``tokens`` after its edits, the number of
    ``edits`` applied and the ``encoded_characters`` they needed. Edits are applied from the end
    of a text backwards; one that overlaps a later edit, or lies outside the text, is skipped.
    Insertions at one place are all made, in the order of their ``number`` or else of their new
    text; equal ones count once. Replacements of the same characters overlap, so only the first
    in that order is made. Insertions are joined first, so a document never gathers more edits
    than it has places.
    """
    number = F.col("number") if "number" in edits.columns else F.lit(0)
    change = F.struct(number.alias("number"), F.col("new").isNull().alias("empty"), F.col("new"))
    inserted = F.sort_array(F.collect_set(F.when(F.col("start") == F.col("end"), change)))
    replaced = F.min(F.when(F.col("start") != F.col("end"), change))
    places = (edits.where("id IS NOT NULL AND start IS NOT NULL AND end IS NOT NULL")
              .groupBy("id", "start", "end").agg(inserted.alias("inserted"), replaced.alias("replaced"))
              .select("id", "start", "end",
                      F.when(F.col("start") == F.col("end"), F.array_join("inserted.new", "")).otherwise(F.col("replaced.new")).alias("new"),
                      F.greatest(F.size("inserted"), F.lit(1)).alias("count"))
              .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "new", "count"))).alias("edits")))
    columns = (f"id {counted.schema['id'].dataType.simpleString()}, tokens_before long, tokens long, "
               "edits long, encoded_characters long")
    return (counted.select("id", "text", "tree_characters", "tree_tokens").join(places, "id", "left")
            .mapInArrow(partial(_edit_batches, vocabulary=vocabulary), columns))
