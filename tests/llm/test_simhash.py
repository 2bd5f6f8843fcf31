"""SimHash fingerprints and groups against plain reimplementations on small rows."""

import random

import numpy as np
import xxhash

from loomstat.llm import simhash
from loomstat.llm.components import connected_components


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable index per fingerprint, by comparing everything with everything."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_matches_plain_version():
    rng = random.Random(5)
    texts = ["", None, " \t\n", "One", "one TWO", "a b c", "É É é ß", "x y z w q"]
    texts += [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n))
              for n in (3, 4, 50, 255, 256, 257, 258, 3000)]
    for text in texts:
        got = simhash.fingerprint(None if text is None else text.encode())
        assert got == plain_fingerprint(text)


def test_hash_equals_sparks_hash(spark):
    from pyspark.sql import functions as F
    row = spark.createDataFrame([("some words é",)], "t string").select(F.xxhash64("t")).first()
    assert row[0] % 2**64 == xxhash.xxh64_intdigest("some words é".encode(), 42)


def near_copies(rng, base, n, most):
    return [base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, most))) for _ in range(n)]


def test_near_pairs_find_all_pairs():
    rng = random.Random(3)
    prints = np.array(near_copies(rng, rng.getrandbits(64), 150, 4)
                      + [rng.getrandbits(64) for _ in range(60)], np.uint64)
    ends = np.where(np.arange(210) < 100, 100, 210)
    for limit in (0, 1, 3, 5):
        got = {(int(i), int(j)) for a, b in simhash.near_pairs(prints, ends, limit)
               for i, j in zip(a, b)}
        want = {(i, j) for i in range(210) for j in range(i + 1, int(ends[i]))
                if bin(int(prints[i]) ^ int(prints[j])).count("1") <= limit}
        assert got == want


def test_links_connect_like_brute_force(spark):
    rng = random.Random(9)
    prints = [0]
    for size in (1, 2, 5, 40, 200):
        prints += near_copies(rng, rng.getrandbits(64), size, 5)
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    want = plain_groups([p % 2**64 for p in prints])
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for block in (16, 4096):  # the small block forces crowded buckets to be split
        labels = connected_components(spark, simhash.fingerprint_links(table, block=block))
        root = {r.node: r.root for r in labels.collect()}
        assert [prints.index(root.get(p, p)) for p in prints] == want


def test_crowded_bucket_is_split_by_further_bits(spark):
    rng = random.Random(4)
    shared = rng.getrandbits(26)  # the first two bands agree in all rows
    prints = [shared | rng.getrandbits(38) << 26 for _ in range(2000)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(26, 64), 3)) for p in prints[:500]]
    prints = np.unique(np.array(prints, np.uint64))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    block = 50
    assert simhash.comparison_buckets(table, 3, block).count() < 20 * len(prints)  # pairs of blocks alone: 50 and more
    root = np.arange(len(prints))
    for left, right in simhash.near_pairs(prints, np.full(len(prints), len(prints)), 3):
        root = simhash._merge(root, left, right)
    labels = connected_components(spark, simhash.fingerprint_links(table, block=block))
    found = {r.node: r.root for r in labels.collect()}
    groups = {}
    for p, r in zip(prints.view(np.int64).tolist(), root.tolist()):
        groups.setdefault(r, set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups) < len(prints)


def test_groups_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base, "x"), (9, base.upper(), "x"), (7, base + " tail", "x"),
            (11, "something else entirely here", "x"), (4, None, "x"), (2, "", "x"), (8, " \n", "x"),
            (None, base, "x"), (11, "something else entirely here", "x"), (20, "long " * 50000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = simhash.near_duplicate_groups(spark, docs).collect()
    assert len(got) == len(rows)
    groups = {(r.doc_id, r.component_id) for r in got}
    assert groups == {(5, 3), (3, 3), (9, 3), (7, 3), (None, 3), (11, 11), (4, 2), (2, 2), (8, 2), (20, 20)}
    assert {r.fingerprint for r in got if r.doc_id == 4} == {"0" * 16}
    assert simhash.near_duplicate_groups(spark, docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    nodes = list(range(60))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(spark, links).collect()}
    assert got == {**{n: 0 for n in range(60)}, 100: 100, 101: 100}
