"""Systematic sampling of evenly spaced flights from each snapshot."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, zeroifnull

from skyrisk.functions.times import floor_to
from skyrisk.operators.sequences import (
    SLICE_COLUMN,
    MergeableAggregate,
    with_running_aggregates,
)

_POSITIONS_PER_SLICE = 2**16


@dataclass(frozen=True)
class Sampling:
    """Sample `size` of n candidates at an interval of n // size, starting with the first.

    A snapshot with fewer than `size` candidates yields all of them, or none if `skip_short`.
    """

    size: int
    skip_short: bool = False

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"the sample size must be at least 1, not {self.size}")

    def takes(self, index: Column, candidate_count: Column) -> Column:
        """Return whether the candidate at the 0-based `index` is in the sample."""
        step = greatest(floor(candidate_count / self.size), lit(1))
        is_sampled = (index % step == 0) & (index < step * self.size)
        return (
            is_sampled & (candidate_count >= self.size)
            if self.skip_short
            else is_sampled
        )

    def of_list(self, candidates: Column) -> Column:
        """Return the sampled elements of an array column."""
        return F.filter(
            candidates, lambda _, index: self.takes(index, F.size(candidates))
        )


# The live producer enriches ten flights per poll and skips polls that have fewer.
LIVE_SAMPLING = Sampling(10, skip_short=True)


def flag_sampled_rows(candidates: DataFrame, sampling: Sampling) -> DataFrame:
    """Index the candidates of each `snapshot_id` by `pos` and add a boolean `sampled` column.

    Also adds `candidate_index` and the snapshot's candidate count as `candidates`.
    """
    row_count = MergeableAggregate(F.sum, lit(1))
    indexed = with_running_aggregates(
        candidates,
        keys=["snapshot_id"],
        order=["pos"],
        sliced_by=floor_to("pos", _POSITIONS_PER_SLICE),
        before={"candidate_index": row_count},
        overall={"candidates": row_count},
    )
    index = zeroifnull("candidate_index")
    sample_columns = {
        "candidate_index": index,
        "sampled": sampling.takes(index, col("candidates")),
    }
    return indexed.withColumns(sample_columns).drop(SLICE_COLUMN)
