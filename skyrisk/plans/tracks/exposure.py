"""Flight time per aircraft at each risk level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from skyrisk.functions.risk import LEVEL_COLUMNS, risk_level
from skyrisk.functions.times import utc_date
from skyrisk.operators.flights import (
    deduplicate_by_aircraft_time,
    filter_locatable_airborne,
)
from skyrisk.operators.sequences import with_next_time
from skyrisk.operators.weather import attach_weather
from skyrisk.sources.tables import read_tables


def measure_exposure(
    states: DataFrame, observations: DataFrame, max_gap: int = 300
) -> DataFrame:
    """Sum airborne seconds per aircraft and day for each risk level and for unknown weather.

    A position's duration is the time until the aircraft's next record. An interval longer than
    `max_gap` seconds is treated as lost coverage and contributes zero.
    """
    series = deduplicate_by_aircraft_time(states, "on_ground", "latitude", "longitude")
    airborne = filter_locatable_airborne(
        with_next_time(series, ["icao24"], "snapshot_time", max_gap)
    )
    scored = attach_weather(
        airborne, observations, risk_level().alias("level"), how="left"
    )
    seconds = zeroifnull(col("next_time") - col("snapshot_time"))
    totals = [
        F.sum(seconds * col("level").eqNullSafe(level).cast("int")).alias(
            f"{name}_seconds"
        )
        for name, level in {**LEVEL_COLUMNS, "unknown": None}.items()
    ]
    return scored.groupBy("icao24", utc_date("snapshot_time").alias("flight_date")).agg(
        *totals
    )


def aircraft_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each aircraft's daily flight time in LOW, MEDIUM and HIGH risk weather."""
    return measure_exposure(
        *read_tables(spark, data_dir, "flight_states", "weather_observations")
    )
