"""Reusable DataFrame transformations used to compose the jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, keeping a later join on them eligible for AQE skew handling.

    AQE splits skewed partitions only if both join sides come directly from a shuffle. Also grouping
    by the hash of the keys leaves the result unchanged, but forces another shuffle before the join.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_hash")).agg(*aggregates).drop("_hash")
    )
