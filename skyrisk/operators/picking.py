"""Skew-tolerant deduplication and top-N selection.

Every operator reduces each group map-side, so a hot key shuffles only a few rows per task
regardless of the size of its group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from skyrisk.functions import ColumnOrName


def keep_min_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts first by `order`."""
    return _keep_extreme_by(rows, keys, order, F.min)


def keep_max_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts last by `order`."""
    return _keep_extreme_by(rows, keys, order, F.max)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def top_n(rows: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the first `count` rows overall, with a 1-based row number in `place`."""
    return _with_row_number(rows.orderBy(*order).limit(count), order)


def last_overall(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the last `count` rows overall, with a 1-based `place` in ascending `order`."""
    return _with_row_number(rows.orderBy(*map(desc, order)).limit(count), order)


def _with_row_number(
    limited_rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    return limited_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def _keep_extreme_by(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Compare whole rows as structs with the `order` fields first, so ties are deterministic."""
    value_columns = [name for name in rows.columns if name not in keys]
    order_columns = {name for name in order if isinstance(name, str)}
    row_struct = struct(
        *order, *[name for name in value_columns if name not in order_columns]
    )
    deduplicated = rows.groupBy(*keys).agg(agg_func(row_struct).alias("_row"))
    return deduplicated.select(*keys, *[f"_row.{name}" for name in value_columns])
