"""Groups of documents with similar n-gram sets, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from loomstat.llm import similar_texts
from loomstat.llm.prefix_tree import similar_links


def plain_set(text, width=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def similar(a, b, percent=90):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def smallest_reachable(count, links):
    root = list(range(count))
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            if root[i] != low or root[j] != low:
                root[i] = root[j] = low
                changed = True
    return root


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_tree_links_connect_all_similar_sets(percent):
    rng = random.Random(percent)
    for _ in range(30):
        sets = {frozenset(rng.sample(range(40), rng.randint(1, 30))) for _ in range(rng.randint(1, 30))}
        base = rng.sample(range(1000), 60)
        sets |= {frozenset(rng.sample(base, rng.randint(54, 60)) + rng.sample(range(1000), 3)) for _ in range(20)}
        sets = list(sets)
        got = similar_links([np.sort(np.array(list(s), np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for s in sets], percent)
        want = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j], percent)]
        assert {(max(x), min(x)) for x in got} <= set(want)
        assert smallest_reachable(len(sets), got) == smallest_reachable(len(sets), want)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for size in [1, 8, 9, 10, 11, 12, 13, 19, 20, 38, 40, 100, 300, 1200, 30000] * 12:
        own = rng.integers(0, 2**63, size).astype(np.uint64)
        lost = int(rng.integers(0, size // 10 + 1))
        added = int((10 * (size - lost) - 9 * size) / 9)  # as many as the limit allows
        other = np.concatenate([own[lost:], rng.integers(0, 2**63, max(added, 0)).astype(np.uint64)])
        assert set(similar_texts.signatures(np.unique(own))) & set(similar_texts.signatures(np.unique(other)))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "One two", "one TWO", "one", "a b c", "A B  C"]
    for size in (9, 12, 40, 150):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [" ".join(edited(rng, base, rng.randint(0, size // 25 + 1))) for _ in range(25)]
    rng.shuffle(texts)
    sets = [plain_set(t) for t in texts]
    want = smallest_reachable(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if similar(sets[i], sets[j])])
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, set string, n int")
    for block in (1 << 20, 500):  # the small block cuts families, so that links between blocks count
        got = similar_texts.similar_text_groups(spark, docs, block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
            i: (len(s), root) for i, (s, root) in enumerate(zip(sets, want))}


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(100000))
    rows = [(None, "some words here now"), (None, "some words here now"), (7, long), (5, long + " end"), (5, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in similar_texts.similar_text_groups(spark, docs.where("doc_id is not null")).collect())
    assert got == [(5, 0, 5), (5, 99999, 5), (7, 99998, 5)]
    assert {r.component_id for r in similar_texts.similar_text_groups(spark, docs.where("doc_id is null")).collect()} == {None}
    assert similar_texts.similar_text_groups(spark, docs.limit(0)).collect() == []
