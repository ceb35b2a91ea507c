"""Weather enrichment, coverage gaps and sampling bias for stored flights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from skyrisk.functions.geo import CELL_KEYS, cell_columns
from skyrisk.functions.risk import delay_probability, risk_level
from skyrisk.functions.times import HOUR, ceil_seconds, floor_to, hour_start, utc_date
from skyrisk.functions.weather_codes import weather_main
from skyrisk.operators import aggregate_for_skew_join
from skyrisk.operators.flights import deduplicate_records, filter_locatable_airborne
from skyrisk.operators.sampling import LIVE_SAMPLING, Sampling, flag_sampled_rows
from skyrisk.operators.weather import (
    attach_weather,
    select_with_cell,
    explode_to_neighbor_cells,
)
from skyrisk.sources.tables import read_tables

_TABLES = ("flight_states", "weather_observations")


def enrich_states(states: DataFrame, observations: DataFrame) -> DataFrame:
    """Add weather and delay risk to each locatable airborne record with a matching observation."""
    flights = deduplicate_records(
        filter_locatable_airborne(states),
        "icao24",
        "latitude",
        "longitude",
        "snapshot_time",
    )
    labels = (weather_main().alias("weather_main"), risk_level().alias("risk_level"))
    enriched = attach_weather(
        flights, observations, "temperature", "wind_speed", "clouds", *labels
    )
    return enriched.drop("observed_at").withColumn(
        "delay_probability", delay_probability()
    )


def measure_sampling_bias(
    states: DataFrame, observations: DataFrame, sampling: Sampling = LIVE_SAMPLING
) -> DataFrame:
    """Compare counts and shares between all flights and the sample, per day and risk level."""
    flights = deduplicate_records(
        filter_locatable_airborne(states), "latitude", "longitude", "snapshot_time"
    )
    counts = (
        attach_weather(
            flag_sampled_rows(flights, sampling),
            observations,
            risk_level().alias("level"),
        )
        .groupBy(
            utc_date("snapshot_time").alias("flight_date"),
            col("level").alias("risk_level"),
        )
        .agg(count("*").alias("all_rows"), count_if("sampled").alias("sampled_rows"))
    )

    def daily_share(count_col: str) -> Column:
        return try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("flight_date"))
        )

    return counts.withColumns(
        {
            "all_share": daily_share("all_rows"),
            "sampled_share": daily_share("sampled_rows"),
        }
    )


def find_coverage_gaps(states: DataFrame, observations: DataFrame) -> DataFrame:
    """Find the grid cells and hours in which flights had no current weather observation.

    `near_covered` counts the uncovered positions with a current observation in an adjacent cell.
    """
    states_with_cell = filter_locatable_airborne(states).withColumns(cell_columns())
    flights = deduplicate_records(
        states_with_cell, "icao24", "snapshot_time", *CELL_KEYS
    ).withColumn("hour", floor_to("snapshot_time", HOUR))

    def is_covered(prefix: str) -> Column:
        time = col("snapshot_time")
        return (
            (time < col(f"{prefix}_until")) | (time >= col(f"{prefix}_from"))
        ).eqNullSafe(True)

    is_uncovered = ~is_covered("own")
    return (
        flights.join(
            _compute_hourly_coverage(observations), [*CELL_KEYS, "hour"], "left"
        )
        .groupBy(*CELL_KEYS, hour_start("hour").alias("hour_start"))
        .agg(
            count("*").alias("positions"),
            count_if(is_uncovered).alias("uncovered"),
            count_distinct(when(is_uncovered, col("icao24"))).alias("aircraft"),
            count_if(is_uncovered & is_covered("near")).alias("near_covered"),
        )
        .filter(col("uncovered") > 0)
    )


def enrich_flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather and delay risk at the position and time of each airborne record."""
    return enrich_states(*read_tables(spark, data_dir, *_TABLES))


def sampling_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily risk distribution of ten flights per snapshot with that of all flights."""
    return measure_sampling_bias(*read_tables(spark, data_dir, *_TABLES))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather coverage gaps for flights and whether a neighbouring cell could fill them."""
    return find_coverage_gaps(*read_tables(spark, data_dir, *_TABLES))


def _compute_hourly_coverage(observations: DataFrame) -> DataFrame:
    """Compute hourly coverage bounds for each cell (`own`) and its neighbourhood (`near`).

    An observation is valid for exactly one hour, so two bounds fully describe an hour's coverage:
    `until` the previous hour's last observation expires, and `from` this hour's first observation.
    """
    fetch_seconds = ceil_seconds("fetch_time")
    hourly_bounds = (
        select_with_cell(observations)
        .groupBy(*CELL_KEYS, floor_to(fetch_seconds, HOUR).alias("hour"))
        .agg(F.min(fetch_seconds).alias("first"), F.max(fetch_seconds).alias("last"))
    )
    exploded = explode_to_neighbor_cells(hourly_bounds).withColumn(
        "later", explode(lit([0, HOUR]))
    )
    is_own = col("is_own")
    covered_from = when(col("later") == 0, col("first"))
    covered_until = when(col("later") == HOUR, col("last") + HOUR)
    return aggregate_for_skew_join(
        exploded.withColumn("hour", col("hour") + col("later")),
        [*CELL_KEYS, "hour"],
        F.min(when(is_own, covered_from)).alias("own_from"),
        F.max(when(is_own, covered_until)).alias("own_until"),
        F.min(covered_from).alias("near_from"),
        F.max(covered_until).alias("near_until"),
    )
