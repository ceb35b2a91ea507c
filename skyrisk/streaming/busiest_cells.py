"""Approximate the busiest airspace grid cells with a fixed-size heavy-hitters summary."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skyrisk.functions.geo import grid_index
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import filter_locatable_airborne
from skyrisk.operators.picking import top_n
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.messages import decode_flights
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.topics import raw_topic
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_batches

CELL_DEGREES = 0.5

_CELL_KEY = ("cell_row", "cell_col")


class BusiestCells(StreamingJob):
    """Finds the grid cells that account for at least `share` of all locatable airborne messages.

    The state is a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each batch's
    exact counts are merged in, then all counters are decremented until at most `capacity` remain.
    After N messages, a cell is undercounted by less than `share * N / 4`, regardless of batching.
    Every cell that reaches `share` is reported, and none below three quarters of `share`.
    """

    def __init__(self, raw: DataFrame, folder: str, share: float = 0.002) -> None:
        super().__init__(raw.sparkSession, folder)
        flights_df = filter_locatable_airborne(
            decode_flights(raw, "on_ground", "latitude", "longitude")
        )
        self._cells = flights_df.select(
            grid_index("latitude", CELL_DEGREES).alias("cell_row"),
            grid_index("longitude", CELL_DEGREES).alias("cell_col"),
            lit(1).cast("long").alias("messages"),
        )
        self._share = share
        self.capacity = math.ceil(4 / share)
        # One row with a null cell key accumulates the decrements, preserving the total count.
        self.counters = MergeTable(self.spark, f"{folder}/counters", self._cells.schema)

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("counters", to_batches(self._cells, self._add))]

    def read(self) -> DataFrame:
        total = F.sum("messages").over(Window.partitionBy())
        counters_df = filter_not_null(
            self.counters.read().withColumn("total", total), *_CELL_KEY
        )
        min_share = self._share - 1 / self.capacity
        return counters_df.filter(col("messages") >= col("total") * min_share)

    def _add(self, cells_df: DataFrame, batch_label: str) -> None:
        if self.counters.has_load(batch_label):
            return
        combined_df = self.counters.read().union(cells_df)
        with cached(
            combined_df.groupBy(*_CELL_KEY).agg(F.sum("messages").alias("messages"))
        ) as counts_df:
            self.counters.replace(
                _decrement_counters(counts_df, self.capacity), batch_label
            )


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-degree cells with about 0.2% or more of the raw topic's airborne messages."""
    raw_df = raw_topic(data_dir).stream(spark)
    return BusiestCells(raw_df, new_scratch_path(spark, "busiest-cells")).catch_up()


def _decrement_counters(counts_df: DataFrame, capacity: int) -> DataFrame:
    """Subtract the count ranked `capacity + 1` from every cell and keep the positive counters.

    The removed counts are added to the null-key row, so the total is preserved.
    """
    message_count = col("messages")
    top_cells_df = top_n(
        filter_not_null(counts_df, *_CELL_KEY), [message_count.desc()], capacity + 1
    )
    decrement = F.max(when(col("place") > capacity, message_count).otherwise(0)).over(
        Window.partitionBy()
    )
    retained_df = top_cells_df.select(
        *_CELL_KEY, (message_count - decrement).alias("messages")
    ).filter(message_count > 0)
    signed_counts_df = counts_df.union(
        retained_df.withColumn("messages", -message_count)
    )
    residual_df = signed_counts_df.agg(F.sum(message_count).alias("messages"))
    return retained_df.unionByName(residual_df, allowMissingColumns=True)
