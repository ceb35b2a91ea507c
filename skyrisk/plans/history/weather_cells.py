"""Validity intervals of the weather observations in each one-degree grid cell."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, unix_seconds

from skyrisk.functions.times import utc_date
from skyrisk.operators.weather import (
    MAX_AGE_SECONDS,
    select_with_cell,
    with_validity_intervals,
)
from skyrisk.session import new_scratch_path
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.tables import read_table

_SCHEMA = """
    cell_lat int, cell_lon int, valid_from timestamp, valid_to timestamp, observation_id bigint,
    temperature double, wind_speed double, weather_code int, valid_date date
"""
_MEASURES = ("temperature", "wind_speed", "weather_code")


class CellHistory:
    """Table of validity intervals per grid cell, partitioned by interval start date.

    A late-arriving observation shortens or replaces a stored interval. Loads are idempotent, and
    the result is independent of their order and of how observations are batched.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, _SCHEMA, partition_by="valid_date")

    def load(self, observations: DataFrame) -> None:
        """Merge observations, overwriting only the date partitions they can affect."""
        fetch_seconds = unix_seconds("fetch_time")
        affected_date = explode(
            array(utc_date(fetch_seconds - MAX_AGE_SECONDS), utc_date(fetch_seconds))
        )
        days = self.table.partitions_of(
            observations.select(affected_date.alias("valid_date"))
        )
        if not days:
            return
        # Also read the next day, whose observations close each day's last intervals.
        existing = self.table.read({*days, *(day + timedelta(days=1) for day in days)})
        incoming = select_with_cell(observations, *_MEASURES)
        combined = (
            existing.withColumnRenamed("valid_from", "fetch_time")
            .select(*incoming.columns)
            .union(incoming)
        )
        intervals = with_validity_intervals(combined).withColumn(
            "valid_date", utc_date(fetch_seconds)
        )
        updated = intervals.filter(col("valid_date").isin(days))
        self.table.replace(updated.withColumnRenamed("fetch_time", "valid_from"))

    def read(self) -> DataFrame:
        """Return all intervals; `valid_from` is inclusive and `valid_to` is exclusive."""
        return self.table.read().drop("valid_date")


def split_into_loads(observations: DataFrame, count: int) -> list[DataFrame]:
    """Split observations into `count` batches by ascending `observation_id` range."""
    min_id, max_id = observations.agg(
        F.min("observation_id"), F.max("observation_id")
    ).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id - min_id + 1) * index // count for index in range(count + 1)
    ]
    observation_id = col("observation_id")
    return [
        observations.filter(observation_id.between(start, stop - 1))
        for start, stop in pairwise(bounds)
    ]


def weather_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each grid cell's observation history from three incremental loads."""
    history = CellHistory(spark, new_scratch_path(spark, "cell-history"))
    for batch in split_into_loads(
        read_table(spark, data_dir, "weather_observations"), 3
    ):
        history.load(batch)
    return history.read()
