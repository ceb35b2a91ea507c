"""Weighted PageRank with a fixed number of iterations.

Each iteration gives all nodes the same base score, made up of the teleport probability and the
scores of dangling nodes. The base score is stored on a virtual node with a null id. An iteration is
then a single join and sum over a fixed transition table, with nothing to collect to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from skyrisk.session import truncate_lineage

_ROUNDS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from `edges` (`source`, `target`, `weight`).

    A node distributes its score over its outgoing edges by weight, or evenly over all nodes if
    it has none, so scores sum to one.
    """
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = truncate_lineage(
        _build_transitions(nodes, edges, damping, uniform_prob)
    )
    ranks = nodes.limit(1).select(
        _base_node().alias("node"), lit(uniform_prob).alias("value")
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            transitions.join(ranks, col("source").eqNullSafe(col("node")))
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("value") * col("share")).alias("value"))
        )
        if iteration % _ROUNDS_PER_CHECKPOINT == 0:
            ranks = truncate_lineage(ranks)
    base_score = ranks.filter(col("node").isNull()).select("value").scalar()
    with_base = nodes.withColumn("base", base_score).join(ranks, "node", "left")
    return with_base.select("node", (col("base") + zeroifnull("value")).alias("score"))


def _base_node() -> Column:
    return lit(None).cast("long")


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Return the `share` of each `source` value that is passed to a `target` per iteration."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    sources = nodes.select(col("node").alias("source")).join(
        out_weights, "source", "left"
    )
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("total")).alias("share")
    )
    teleport_prob = when(col("total").isNull(), 1).otherwise(1 - damping) * uniform_prob
    node_transitions = edge_transitions.union(
        sources.select("source", _base_node(), teleport_prob)
    )
    # The base is part of every node's score, so its transitions are the sum over all nodes.
    base_transitions = node_transitions.groupBy(_base_node(), "target").sum("share")
    return node_transitions.union(base_transitions)
