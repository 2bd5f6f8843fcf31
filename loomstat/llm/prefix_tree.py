"""Pairs of similar sets, found by walking a prefix tree of the sets.

The elements of all sets get one common order, most frequent first, so that similar sets start
alike and share a path of the tree. A walk counts the elements that a set has in common with
a path once for all sets below it, and leaves a branch when even a full match of what remains
could not make its sets similar enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CELLS_AT_ONCE = 1 << 25


@dataclass
class Branch:
    """Neighbouring sets ``low`` to ``high`` - 1 that agree in their first ``depth`` elements."""

    low: int
    high: int
    depth: int
    shortest: int
    longest: int
    below: list[Branch] | None = None


class PrefixTree:
    """Sets of 64-bit elements, sorted by their elements in the common order."""

    def __init__(self, sets: list[np.ndarray]):
        lengths = np.array([len(s) for s in sets])
        _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(count), np.int64)
        place[np.argsort(-count, kind="stable")] = np.arange(len(count))
        owner = np.repeat(np.arange(len(sets)), lengths)
        elements = np.sort(owner * len(count) + place[number]) - owner * len(count)
        parts = np.split(elements, np.cumsum(lengths)[:-1])
        # Big-endian bytes sort like the sequences of numbers that they hold.
        self.order = sorted(range(len(sets)), key=lambda i: parts[i].astype(">u4").tobytes())
        self.sets = [parts[i] for i in self.order]
        self.lengths = lengths[self.order]
        self.shared = np.array([0] + [_common_start(a, b) for a, b in zip(self.sets, self.sets[1:])])
        self.elements = len(count)
        self.root = self._branch(0, len(sets))

    def _branch(self, low: int, high: int) -> Branch:
        lengths = self.lengths[low:high]
        depth = lengths[0] if high - low == 1 else self.shared[low + 1:high].min()
        return Branch(low, high, int(depth), int(lengths.min()), int(lengths.max()))

    def below(self, branch: Branch) -> list[Branch]:
        """The branches into which the sets of ``branch`` part after its last element."""
        if branch.below is None:
            cuts = np.flatnonzero(self.shared[branch.low + 1:branch.high] == branch.depth) + branch.low + 1
            edges = [branch.low, *cuts.tolist(), branch.high]
            branch.below = [self._branch(a, b) for a, b in zip(edges, edges[1:])]
        return branch.below


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    first = int(differ.argmax()) if size else 0
    return first if size and differ[first] else size


def similar_links(sets: list[np.ndarray], percent: int, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets whose Jaccard similarity is ``percent`` % or more.

    ``sets`` are different, non-empty arrays of distinct 64-bit elements. Sets already known to
    be connected can share a ``group`` number. Pairs that are connected by then are not compared,
    so a family of similar sets gives a spanning set of links, not all its pairs.
    """
    tree = PrefixTree(sets)
    group = np.arange(len(sets)) if group is None else np.asarray(group)[tree.order]
    step = max(1, min(512, _CELLS_AT_ONCE // tree.elements))
    return [(tree.order[i], tree.order[j]) for first in range(0, len(sets), step)
            for i, j in _walk(tree, first, first + step, percent, group)]


def _walk(tree: PrefixTree, first: int, end: int, percent: int, group: np.ndarray):
    """Compare sets ``first`` to ``end`` - 1 with every set after them, all in one walk.

    ``group`` is brought up to date with each link. Sets are similar if they share at least
    percent / (100 + percent) of the sum of their lengths.
    """
    queries, lengths = tree.sets[first:end], tree.lengths[first:end]
    ends = np.cumsum(lengths)
    keys = np.concatenate(queries) + np.repeat(np.arange(len(queries)), lengths) * tree.elements
    holds = np.zeros((tree.elements, len(queries)), bool)
    holds[keys % tree.elements, keys // tree.elements] = True
    ahead = [(tree.root, 0, np.arange(len(queries)), np.zeros(len(queries), np.int64))]
    while ahead:
        branch, start, query, common = ahead.pop()
        below = group[max(branch.low, first):branch.high]
        if not len(below):
            continue
        apart = query + first < branch.high - 1
        if (below == below[0]).all():
            apart &= group[query + first] != below[0]
        query, common = query[apart], common[apart]
        if not len(query):
            continue
        path = tree.sets[branch.low]
        depth = branch.depth
        common = common + holds[path[start:depth, None], query].sum(0)
        size = lengths[query]
        if branch.high - branch.low == 1:
            found = query[(100 + percent) * common >= percent * (size + depth)] + first
            joined, one_each = np.unique(group[found], return_index=True)
            group[np.isin(group, joined)] = below[0]
            yield from ((int(i), branch.low) for i in found[one_each])
            continue
        left = size
        if depth:
            left = ends[query] - np.searchsorted(keys, query * tree.elements + path[depth - 1], "right")
        near = ((100 + percent) * (common + left) >= percent * (size + branch.shortest)) \
            & (100 * branch.longest >= percent * size + (100 + percent) * (depth - common))
        if near.any():
            ahead += [(b, depth, query[near], common[near]) for b in tree.below(branch)]
