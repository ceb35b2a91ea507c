"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so skew from high-degree nodes is handled by partial
aggregation before the shuffle and by adaptive query execution after it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from skyrisk.llm.corpus import Materializer
from skyrisk.operators import aggregate_for_skew_join


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Given (`doc_id`, `root`) edges, label each linked `doc_id` with its component's minimum id."""
    edges_df = pairs_df.filter(col("doc_id") != col("root")).select(
        greatest("doc_id", "root").alias("child"),
        least("doc_id", "root").alias("parent"),
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _compress_paths(_link_to_min_parent(edges_df)).distinct()
        )
    roots_df = edges_df.select(col("parent").alias("child"), "parent").distinct()
    return edges_df.union(roots_df).toDF("doc_id", "component_id")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("child", "parent")).alias("end", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return nodes_df.filter((col("end") == 0) & (col("edges") > 1)).count() == 0


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges_df, ["child"], F.min("parent").alias("least"))


def _link_to_min_parent(edges_df: DataFrame) -> DataFrame:
    """Link each child and its other parents to its minimum parent (the small-star step)."""
    min_parents_df = _get_min_parents(edges_df)
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return edges_df.join(min_parents_df, "child").select(
        child.alias("child"), col("least").alias("parent")
    )


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    grandparents_df = _get_min_parents(edges_df).toDF("parent", "grandparent")
    parent = coalesce("grandparent", "parent").alias("parent")
    return edges_df.join(grandparents_df, "parent", "left").select("child", parent)
