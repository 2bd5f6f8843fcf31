"""Importance of the nodes of a weighted, undirected graph.

A node's score is ``(1 - damping) / N`` plus ``damping`` times the scores of its neighbours, each
shared out by the weights of its links. That is a linear system; Chebyshev iteration solves it in
about a third of the steps that passing scores on takes, and needs no sums over all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import materialize

DAMPING = 0.85
TOLERANCE = 5e-4


def centrality(spark: SparkSession, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``node``, ``n_partners`` and ``score`` of every node of ``links`` (``a``, ``b``, ``weight`` above 0).

    Each pair of nodes occurs once, in either direction. Every score is within ``tolerance`` of the
    exact one, relative to it: if no node misses its equation by more than ``tolerance * (1 - damping) / N``,
    the errors that this passes on add up to at most that share of each score.

    Links and scores stay distributed; each step is written as a table.
    """
    both = links.select("a", "b", "weight").union(links.select(F.col("b"), F.col("a"), F.col("weight")))
    both = materialize(both, spark, "links")
    nodes = both.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_partners"), F.sum("weight").alias("total"))
    count, total = nodes.agg(F.count("*"), F.sum("total")).first()
    base = (1 - damping) / max(count, 1)
    shares = both.join(nodes.select(F.col("node").alias("a"), "total"), "a").select(
        F.col("a").alias("node"), F.col("b").alias("to"), (F.col("weight") / F.col("total")).alias("share"))
    shares = materialize(shares, spark, "shares")

    # ``missing`` is what a score lacks to fulfil its equation, ``step`` the change to make next.
    start = base + damping * F.col("total") / F.lit(total)
    state = nodes.select("node", "n_partners", F.lit(0.0).alias("score"), F.lit(base).alias("missing"), start.alias("step"))
    ratio = damping
    while True:
        passed = (shares.join(state.select("node", "step"), "node").groupBy(F.col("to").alias("node"))
                  .agg((damping * F.sum(F.col("share") * F.col("step"))).alias("passed")))
        missing = F.col("missing") - F.col("step") + F.col("passed")
        following = 1 / (2 / damping - ratio)
        step = following * (ratio * F.col("step") + 2 / damping * missing)
        state = materialize(state.join(passed, "node").select(
            "node", "n_partners", (F.col("score") + F.col("step")).alias("score"), missing.alias("missing"),
            step.alias("step")), spark, "scores")
        ratio = following
        worst = state.agg(F.max(F.abs("missing"))).first()[0]
        if worst is None or worst <= tolerance * base:
            return state.select("node", "n_partners", "score")
