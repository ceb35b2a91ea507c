"""Tests that sliced sequence operators match a single pass over all rows of each key."""

from itertools import accumulate, pairwise
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from skyrisk.operators.sampling import Sampling, flag_sampled_rows
from skyrisk.operators.sequences import (
    SLICE_COLUMN,
    MergeableAggregate,
    aggregate_consecutive_rows,
    with_running_aggregates,
    with_next_time,
    with_previous,
)
from tests.builders import create_dataframe, state
from tests.compare import assert_rows

REACH = 3


@pytest.fixture(scope="module")
def times():
    """Return increasing times per key: one multi-slice run, series with gaps, and a single row."""
    rng = Random(1)
    gaps = {"unbroken": [1, 2, 3], "broken": [1, 1, 3, 3, 4, 500], None: [3, 4]}
    series = {
        key: list(accumulate(rng.choices(steps, k=800), initial=-700))
        for key, steps in gaps.items()
    }
    return series | {"lone": [5]}


@pytest.fixture(scope="module")
def rows(spark, times):
    pdf = pd.DataFrame([(key, time) for key in times for time in times[key]])
    return spark.createDataFrame(pdf, "key string, time long").repartition(5).cache()


def test_lag_and_lead_cross_slice_boundaries(rows, times):
    expected = [
        (key, a, b) for key in times for a, b in pairwise(times[key]) if b - a <= REACH
    ]
    lag_df = with_previous(rows, ["key"], "time", REACH)
    lead_df = with_next_time(rows, ["key"], "time", REACH)

    assert lag_df.count() == lead_df.count() == rows.count()
    pairs_df = lag_df.select("key", col("previous.time").alias("before"), "time")
    assert_rows(pairs_df.dropna(subset="before"), expected)
    assert_rows(
        lead_df.select("key", "time", "next_time").dropna(subset="next_time"), expected
    )


def test_hot_key_is_split_into_bounded_slices(rows):
    sliced_df = with_previous(rows.where("key = 'unbroken'"), ["key"], "time", REACH)
    (max_slice_size,) = (
        sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()
    )
    assert max_slice_size <= 32 * REACH


def test_running_aggregates_accumulate_across_gaps(rows, times):
    result = with_running_aggregates(
        rows,
        keys=["key"],
        order=["time"],
        sliced_by=floor(col("time") / 50),
        before={
            "total": MergeableAggregate(F.sum, "time"),
            "last": MergeableAggregate(F.max, "time"),
        },
        overall={"rows": MergeableAggregate(F.sum, lit(1))},
    )
    expected = [
        (
            key,
            time,
            sum(series[:n]) if n else None,
            series[n - 1] if n else None,
            len(series),
        )
        for key, series in times.items()
        for n, time in enumerate(series)
    ]
    assert_rows(result.drop(SLICE_COLUMN), expected)


def test_consecutive_rows_are_aggregated_across_slices(rows, times):
    expected = []
    for key, series in times.items():
        boundaries = [
            n + 1 for n, (a, b) in enumerate(pairwise(series)) if b - a > REACH
        ]
        for start, stop in pairwise([0, *boundaries, len(series)]):
            expected.append((key, series[start], stop - start))

    runs = aggregate_consecutive_rows(
        with_previous(rows, ["key"], "time", REACH),
        keys=["key"],
        order="time",
        continues=col("previous").isNotNull(),
        folds={
            "start": MergeableAggregate(F.min, "time"),
            "rows": MergeableAggregate(F.sum, lit(1)),
        },
    )
    assert_rows(runs, expected)


@pytest.mark.parametrize(
    ("candidates", "sampling", "taken"),
    [
        (10, Sampling(3), [0, 3, 6]),
        (5, Sampling(3), [0, 1, 2]),
        (2, Sampling(3), [0, 1]),
        (2, Sampling(3, skip_short=True), []),
        (3, Sampling(3, skip_short=True), [0, 1, 2]),
    ],
)
def test_row_and_array_sampling_select_same_indices(spark, candidates, sampling, taken):
    sparse_df = create_dataframe(
        spark, "flight_states", [state(pos=50_000 * n) for n in range(candidates)]
    )
    sample = flag_sampled_rows(sparse_df.select("snapshot_id", "pos"), sampling).where(
        "sampled"
    )
    assert sorted(row.pos // 50_000 for row in sample.collect()) == taken
    (array_sample,) = (
        spark.range(1).select(sampling.of_list(lit(list(range(candidates))))).first()
    )
    assert array_sample == taken
