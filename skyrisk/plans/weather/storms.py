"""Storm systems: connected components of HIGH risk weather in space and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    timestamp_seconds,
    unix_seconds,
)

from skyrisk.functions.geo import CELL_KEYS, cell_columns
from skyrisk.functions.risk import HIGH, risk_level
from skyrisk.functions.times import HOUR, hour_start
from skyrisk.operators import aggregate_for_skew_join
from skyrisk.operators.flights import deduplicate_records, filter_locatable_airborne
from skyrisk.operators.picking import keep_max_by
from skyrisk.operators.regions import label_regions
from skyrisk.operators.weather import RECENCY_ORDER, select_with_cell
from skyrisk.sources.tables import read_table, read_tables


def find_storms(observations: DataFrame) -> DataFrame:
    """Assign a storm system to each cell-hour whose latest observation is HIGH risk.

    Cell-hours are adjacent if they are at most one step apart in latitude, longitude and hour.
    `system_id` is the minimum ID among the latest observations of the system's cell-hours.
    """
    hour = floor(unix_seconds("fetch_time") / HOUR).alias("hour")
    classified = select_with_cell(
        observations, hour, (risk_level() == HIGH).alias("is_high")
    )
    high_risk_cells = keep_max_by(
        classified, [*CELL_KEYS, "hour"], RECENCY_ORDER
    ).filter("is_high")
    storm_cells = label_regions(
        high_risk_cells, [*CELL_KEYS, "hour"], "observation_id"
    ).select(
        *CELL_KEYS,
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        col("region").alias("system_id"),
    )
    system_stats = aggregate_for_skew_join(
        storm_cells,
        ["system_id"],
        count("*").alias("system_size"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
    )
    return storm_cells.join(system_stats, "system_id").select(
        *storm_cells.columns, *system_stats.columns[1:]
    )


def measure_storm_traffic(states: DataFrame, storms: DataFrame) -> DataFrame:
    """Count positions and distinct flights for each `find_storms` system that had traffic."""
    states_with_cell = filter_locatable_airborne(states).withColumns(
        {**cell_columns(), "hour_start": hour_start("snapshot_time")}
    )
    return (
        deduplicate_records(
            states_with_cell, "icao24", "callsign", *CELL_KEYS, "hour_start"
        )
        .join(storms, [*CELL_KEYS, "hour_start"])
        .groupBy("system_id", "system_size", "first_hour", "last_hour")
        .agg(
            count("*").alias("positions"),
            count_distinct("icao24", "callsign").alias("flights"),
        )
    )


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every HIGH risk cell-hour with the size and time span of its storm system."""
    return find_storms(read_table(spark, data_dir, "weather_observations"))


def storm_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each storm system's impact as the number of flights that flew through it."""
    states, observations = read_tables(
        spark, data_dir, "flight_states", "weather_observations"
    )
    return measure_storm_traffic(states, find_storms(observations))
