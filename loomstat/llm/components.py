"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Returns (``node``,
    ``root``), one row per node that has a link to another node.

    Each round points every node's larger neighbours at its smallest neighbour, then every
    node's smaller neighbours likewise, until all links lead straight to the smallest node of
    their component. Chains shrink by halves, so rounds grow with the logarithm of the longest
    chain. Links stay distributed: each round is written as a table, and only counts
    reach the driver.
    """
    current = materialize(_ordered(links), spark, "links")
    state = _signature(current)
    while state[0]:
        current = materialize(_small_star(_large_star(current)), spark, "links")
        previous, state = state, _signature(current)
        if state == previous:
            break
    return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(current.select("b", "b")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, loops removed."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = (both.groupBy("a").agg(F.min("b").alias("m"))
                .select("a", F.least("a", "m").alias("m")))
    moved = both.where(F.col("b") > F.col("a")).join(smallest, "a")
    return _ordered(moved.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(smallest.select("a", F.col("m").alias("b"))))


def _signature(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"] or 0
