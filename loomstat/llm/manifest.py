"""Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs.

Each row is hashed to a leaf. The leaves of a partition (a language, a source) form a tree in the
order of their keys, ``FANOUT`` nodes to a parent, and the partitions' roots form one more tree.
Whoever holds the root can check a single row with its proof alone.

A leaf's rank, written in digits of base ``FANOUT``, is its way through the tree. Leaves are
dealt out in bounded blocks of neighbouring ranks; inside a block one digit after another is
grouped away, each group nesting its members in a struct. Block roots are the leaves of the next,
much smaller tree. Proofs come from unfolding the nested structs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.session import materialize

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK_NODES = FANOUT ** BLOCK_LEVELS
PROOF_TYPE = "array<struct<before: string, after: string>>"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows read alike."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all sibling hashes of a proof, in their order."""
    proof = F.col(proof) if isinstance(proof, str) else proof
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def _ranked(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``rank`` in its ``tree`` by ``key`` (ties by hash), and the tree's ``size``.

    Rows are sorted across tasks; only the number of rows per task and tree is added up.
    """
    order = ["tree", "key", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumn("at", F.monotonically_increasing_id()), spark, "leaves")
    placed = placed.withColumn("task", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return (placed.join(runs, ["tree", "task"]).withColumn("rank", F.col("at") + F.col("shift"))
            .drop("at", "task", "shift"))


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks (``tree``, ``size``, ``rank``, ``digest``, ``members``) of up to BLOCK_NODES nodes.

    ``nodes`` has ``tree``, ``size``, ``rank``, ``digest`` and ``row``, a struct carried along.
    A level at which the tree is down to one node passes that node on unchanged.
    """
    digits = [f"digit{level}" for level in range(BLOCK_LEVELS)]
    nodes = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK_NODES).alias("block"), "digest",
                         F.col("row").alias("members"),
                         *[F.floor(F.col("rank") / FANOUT ** level % FANOUT).cast("int").alias(digit)
                           for level, digit in enumerate(digits)])
    nodes = nodes.repartition("tree", "size", "block")
    for level, digit in enumerate(digits):
        members = F.sort_array(F.collect_list(F.struct(digit, "digest", "members")))
        nodes = nodes.groupBy("tree", "size", "block", *digits[level + 1:]).agg(members.alias("members"))
        joined = F.sha2(F.array_join("members.digest", ""), 256)
        nodes = nodes.withColumn("digest", F.when(F.col("size") > FANOUT ** level, joined)
                                 .otherwise(F.col("members")[0]["digest"]))
    return nodes.select("tree", F.ceil(F.col("size") / BLOCK_NODES).alias("size"), F.col("size").alias("nodes"),
                        F.col("block").alias("rank"), "digest", "members")


def _unfolded(blocks: DataFrame, kept: list[str]) -> DataFrame:
    """One row per node of the blocks: ``digest``, ``row``, the columns ``kept`` and its ``proof``,
    which ends with the proof of its block."""
    rows = blocks
    for level in reversed(range(BLOCK_LEVELS)):
        rows = rows.select(*kept, "nodes", "proof", F.col("members.digest").alias("all"),
                           F.posexplode("members").alias("place", "member"))
        side = F.struct(F.array_join(F.slice("all", F.lit(1), F.col("place")), "").alias("before"),
                        F.array_join(F.slice("all", F.col("place") + 2, F.lit(FANOUT)), "").alias("after"))
        proof = F.when(F.col("nodes") > FANOUT ** level, F.concat(F.array(side), "proof")).otherwise(F.col("proof"))
        rows = rows.select(*kept, "nodes", proof.alias("proof"), F.col("member.digest").alias("digest"),
                           F.col("member.members").alias("members"))
    return rows.select(*kept, "digest", F.col("members").alias("row"), "proof")


def _proven(spark: SparkSession, nodes: DataFrame, together: bool) -> DataFrame:
    """Every node with its ``proof`` and ``root``, and the ``subroot`` of its tree.

    With ``together`` the trees' roots are joined in one more tree, in the order of ``tree``.
    """
    blocks = materialize(_nested(nodes), spark, "blocks")
    parents = blocks.select("tree", "size", "rank", "digest", F.struct("tree", "rank").alias("row"))
    if not blocks.where("size > 1").isEmpty():
        above = _proven(spark, parents, together)
    elif together:
        trees = parents.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", "row")
        above = _proven(spark, _ranked(spark, trees), together=False).withColumn("subroot", F.col("digest"))
    else:
        above = parents.select("row", F.expr(f"cast(array() as {PROOF_TYPE})").alias("proof"),
                               F.col("digest").alias("root"), F.col("digest").alias("subroot"))
    above = above.select("row.tree", "row.rank", "proof", "root", "subroot")
    return _unfolded(blocks.join(above, ["tree", "rank"]), ["root", "subroot"])


def build_manifest(spark: SparkSession, leaves: DataFrame, key_col: str, partition_col: str,
                   leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row of ``leaves``.

    ``leaf_col`` holds the row's hash (see ``row_digest``); further columns are carried along, so
    leave out long ones. Leaves are ordered by ``key_col`` (nulls first, ties by hash) within each
    value of ``partition_col``; partitions are ordered by their text, null first. ``proof`` lists,
    level by level from the leaf, the sibling hashes before and after the node, joined into one text each.
    An empty table has no rows and no root. Columns named like an added one are replaced.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition_col).cast("string")), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), F.col(key_col).alias("key"), F.col(leaf_col).alias("digest"),
                          F.struct("*").alias("row"))
    # Written first, so that the sort, which samples its input, doesn't hash the rows twice.
    nodes = _ranked(spark, materialize(nodes, spark, "hashes"))
    added = ["subroot", "root", "proof"]
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c not in added]
    return _proven(spark, nodes, together=True).select(*kept, *added)
