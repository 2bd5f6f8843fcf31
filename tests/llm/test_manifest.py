"""Merkle manifests against a plain tree built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loomstat.llm.manifest import build_manifest, folded_root, proof_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and per leaf the (before, after) siblings of every level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            run = nodes[at // 8 * 8:at // 8 * 8 + 8]
            proofs[leaf].append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
            place[leaf] = at // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(rows):
    """(part, key, leaf) to (subroot, root, proof)."""
    parts = sorted({r[0] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree([r[2] for r in sorted((r for r in rows if r[0] == p), key=lambda r: (r[1] is not None, r[1], r[2]))])
             for p in parts}
    root, above = plain_tree([trees[p][0] for p in parts])
    found = []
    for p, tail in zip(parts, above):
        members = sorted((r for r in rows if r[0] == p), key=lambda r: (r[1] is not None, r[1], r[2]))
        found += [(*r, trees[p][0], root, proof + tail) for r, proof in zip(members, trees[p][1])]
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"b": 600, "é": 64, "": 1, "a": 65, None: 3},
                                   {f"p{n}": 1 for n in range(20)}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(p, i * 7 % n, plain_leaf(p, i)) for p, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "part string, key long, leaf string, root string, size long")
    got = build_manifest(spark, table.repartition(5), "key", "part")
    assert got.columns == ["part", "key", "leaf", "size", "subroot", "root", "proof"]
    got = got.withColumn("again", folded_root("leaf", "proof")).withColumn("siblings", proof_digest("proof")).collect()
    want = plain_manifest(rows)
    assert {(r.part, r.key, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got} == {
        (*w[:5], tuple(w[5])) for w in want}
    assert len(got) == len(rows) and all(r.again == r.root for r in got)
    assert {r.siblings for r in got} == {digest(*(x for level in w[5] for x in level)) for w in want}


def test_changed_rows_do_not_verify(spark):
    rows = [(i, None if i == 3 else f"text {i}", "x" if i % 2 else None) for i in range(100)] + [(5, "text 5", "x")] * 2
    docs = spark.createDataFrame(rows, "id long, text string, part string")
    changed = F.when(F.col("id") % 10 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    leaves = docs.select("id", "part", row_digest(["id", "text"]).alias("leaf"), row_digest(["id", changed]).alias("now"))
    result = build_manifest(spark, leaves, "id", "part").withColumn("same", folded_root("now", "proof") == F.col("root"))
    assert sorted(r.id for r in result.where("not same").collect()) == list(range(0, 100, 10))
    assert result.count() == len(rows)
    assert build_manifest(spark, leaves.limit(0), "id", "part").collect() == []


def test_row_digest_tells_rows_apart(spark):
    row = spark.createDataFrame([("é", None, 12)], "a string, b string, c int").select(row_digest(["a", "b", "c"])).first()
    assert row[0] == digest("2:é-2:12")
