"""Skew-tolerant window operations that split each key across tasks.

A plain window partitioned by aircraft sorts its entire history in one task, and a shared address
can account for a third of all rows. These operators split each key's sequence into slices,
process them in parallel, and pass only the required state across boundaries. Results are exact.

Each operator leaves a row's slice in `SLICE_COLUMN`. The output is already partitioned by key and
slice, so a subsequent `aggregate_consecutive_rows` does not shuffle it again.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    first,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from skyrisk.functions import ColumnOrName, as_column
from skyrisk.functions.times import DAY, floor_to

SLICE_COLUMN = "sequence_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate that can also combine its own partial results: sum, min or max."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def earlier(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    time: ColumnOrName,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns from `build_columns`, which may look back at most `lookback` seconds.

    Rows near the end of a slice are replicated into the next one. `time` is in whole seconds, so
    with one row per key and time, a slice's duration bounds its row count.
    """
    time = as_column(time)
    slice_width = _slice_seconds(lookback)
    primary_slice = floor_to(time, slice_width)
    target_slices = sequence(
        primary_slice, floor_to(time + lookback, slice_width), lit(slice_width)
    )
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time)
    sliced = df.withColumn(SLICE_COLUMN, explode(target_slices))
    return sliced.withColumns(build_columns(window)).filter(
        col(SLICE_COLUMN) == primary_slice
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_gap: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add `previous`: the preceding row's `time` and `carried` columns, if within `max_gap`."""

    def build_previous(window: WindowSpec) -> dict[str, Column]:
        previous_row = lag(struct(time, *carried)).over(window)
        return {
            "previous": when(
                col(time) - lag(time).over(window) <= max_gap, previous_row
            )
        }

    return with_lookback_columns(df, keys, time, max_gap, build_previous)


def with_next_time(
    df: DataFrame, keys: Sequence[str], time: str, max_gap: int
) -> DataFrame:
    """Add `next_time`: the `time` of the following row, if it is within `max_gap`."""

    def build_next_time(descending_window: WindowSpec) -> dict[str, Column]:
        next_time = lag(time).over(descending_window)
        return {"next_time": when(next_time - col(time) <= max_gap, next_time)}

    return with_lookback_columns(df, keys, -col(time), max_gap, build_next_time)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sliced_by: Column,
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates per key, with unbounded lookback.

    `before` columns cover strictly preceding rows and are null for the first row; `overall`
    columns cover all rows of the key. `sliced_by` must be non-decreasing in `order`.

    Each slice is first reduced to one row of partial aggregates. A small window over those rows
    computes a seed row for each slice, so the slices can then be processed independently.
    """
    overall = overall or {}
    folds = {**before, **overall}
    agg_inputs = {name: as_column(agg.value) for name, agg in folds.items()}
    df = df.withColumns({SLICE_COLUMN: sliced_by, **agg_inputs})

    # Read the same columns in both branches of the union so they reuse the input's last shuffle.
    passthrough_columns = [
        name for name in df.columns if name not in (*keys, SLICE_COLUMN, *folds)
    ]
    partial_aggs = df.groupBy(*keys, SLICE_COLUMN).agg(
        *_merge_expressions(folds),
        *[first(name).alias(name) for name in passthrough_columns],
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = partial_aggs.withColumns(
        {
            name: agg.combine(name).over(earlier(key_window))
            for name, agg in before.items()
        }
        | {
            name: agg.combine(name).over(unbounded_window)
            for name, agg in overall.items()
        }
        | {"_is_row": lit(False)}
    )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_is_row", *order)
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(seed_rows)
        .withColumns(
            {
                name: agg.combine(name).over(earlier(slice_window))
                for name, agg in before.items()
            }
            | {name: first(name).over(earlier(slice_window)) for name in overall}
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def aggregate_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    continues: Column,
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Return the keys and `folds` aggregates of each run of consecutive rows (gaps and islands).

    `continues` is true when a row belongs to the same run as the preceding row in `order`. `df`
    must come from another operator in this module. Runs are aggregated within each slice; only
    a slice's first and last segments are then merged across slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order)
    start_flag = when(continues, 0).otherwise(1)
    with_segment_ids = df.select(
        *keys,
        SLICE_COLUMN,
        F.sum(start_flag).over(_cumulative_window(slice_window)).alias("_piece"),
        lead(SLICE_COLUMN).over(slice_window).isNull().alias("_ends_slice"),
        *[as_column(agg.value).alias(name) for name, agg in folds.items()],
    )
    segments = with_segment_ids.groupBy(*keys, SLICE_COLUMN, "_piece").agg(
        F.max("_ends_slice").alias("_ends_slice"), *_merge_expressions(folds)
    )

    starts_run = col("_piece") > 0
    segments = segments.withColumn(
        "_inside", when(starts_run & ~col("_ends_slice"), col(SLICE_COLUMN))
    )
    merge_window = Window.partitionBy(*keys, "_inside").orderBy(SLICE_COLUMN, "_piece")
    return (
        segments.withColumn(
            "_run", count_if(starts_run).over(_cumulative_window(merge_window))
        )
        .groupBy(*keys, "_inside", "_run")
        .agg(*_merge_expressions(folds))
        .drop("_inside", "_run")
    )


def _slice_seconds(lookback: int) -> int:
    """Return 32x `lookback`, capped at a day, but at least 4x to limit replication to 25%."""
    return max(min(32 * lookback, DAY), 4 * lookback)


def _merge_expressions(folds: Mapping[str, MergeableAggregate]) -> list[Column]:
    return [agg.combine(name).alias(name) for name, agg in folds.items()]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
