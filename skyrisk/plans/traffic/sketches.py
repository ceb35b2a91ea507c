"""Approximate traffic statistics computed from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from skyrisk.functions.times import utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import filter_airborne, with_imperial_units
from skyrisk.session import new_scratch_path
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.tables import read_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The rank error is at most 0.05%. Every scan task shuffles one sketch per country for merging,
# so keep the accuracy no higher than needed.
_QUANTILE_ACCURACY = 2000


class AircraftSketches:
    """Table of HyperLogLog sketches of the distinct aircraft per day and country."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "flight_date date, origin_country string, sketch binary"
        self.table = MergeTable(spark, path, schema, partition_by="flight_date")

    def add(self, states: DataFrame) -> None:
        """Merge flight records into the stored sketches. This operation is idempotent."""
        sketches = (
            filter_not_null(states, "icao24")
            .groupBy(utc_date("snapshot_time").alias("flight_date"), "origin_country")
            .agg(hll_sketch_agg(xxhash64("icao24"), _SKETCH_PRECISION).alias("sketch"))
        )
        self.table.merge(sketches, _merge_sketches)

    def estimate(self) -> DataFrame:
        """Estimate distinct aircraft per day and country, per day, per country and overall."""
        scopes = lit(["day_country", "day", "country", "all"])
        return (
            self.table.read()
            .cube("flight_date", "origin_country")
            .agg(
                get(scopes, grouping_id().cast("int")).alias("scope"),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
            )
            .select("scope", "flight_date", "origin_country", "aircraft")
        )


def estimate_quantiles(states: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of airborne altitude and speed per country."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    readings = with_imperial_units(filter_airborne(states)).unpivot(
        "origin_country", ["altitude_ft", "speed_mph"], "measure", "value"
    )
    return (
        filter_not_null(readings, "value")
        .groupBy("origin_country", "measure")
        .agg(
            count("*").alias("readings"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft by day and country from stored daily sketches."""
    sketches = AircraftSketches(spark, new_scratch_path(spark, "aircraft-sketches"))
    sketches.add(read_table(spark, data_dir, "flight_states"))
    return sketches.estimate()


def approx_flight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-country altitude and speed quantiles, which are robust to outliers."""
    return estimate_quantiles(read_table(spark, data_dir, "flight_states"))


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    return sketches.groupBy("flight_date", "origin_country").agg(merged_sketch)
