"""Windowed message statistics and alerts for both batch and streaming DataFrames.

Windows use `msg_time`, the broker ingestion time. It approximates processing time but gives
deterministic results when a topic is replayed. For wall-clock windows, pass
`current_timestamp()` as `time`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window

from skyrisk.functions import ColumnOrName
from skyrisk.operators.flights import filter_airborne, with_imperial_units
from skyrisk.sources.messages import (
    MESSAGE_ID,
    decode_enriched,
    decode_flights,
    decode_high_risk,
)

WINDOW_LENGTH = "30 seconds"

COUNTRY_FIELDS = ("origin_country", "on_ground", "baro_altitude", "velocity")


def country_statistics(
    flights: DataFrame, time: ColumnOrName, window_length: str = WINDOW_LENGTH
) -> DataFrame:
    """Aggregate airborne traffic, altitude and speed per country and tumbling window on `time`."""
    statistics = (
        with_imperial_units(filter_airborne(flights))
        .groupBy("origin_country", window(time, window_length))
        .agg(
            count("*").alias("flight_count"),
            avg("altitude_ft").alias("avg_altitude_ft"),
            avg("speed_mph").alias("avg_speed_mph"),
            F.max("altitude_ft").alias("max_altitude_ft"),
        )
    )
    return _with_window_bounds(statistics)


def country_windows(
    raw: DataFrame, window_length: str = WINDOW_LENGTH, time: ColumnOrName = "msg_time"
) -> DataFrame:
    """Decode raw messages and compute their `country_statistics`."""
    return country_statistics(decode_flights(raw, *COUNTRY_FIELDS), time, window_length)


def risk_windows(
    enriched: DataFrame,
    window_length: str = WINDOW_LENGTH,
    time: ColumnOrName = "msg_time",
) -> DataFrame:
    """Compute message counts and weather averages per reported risk level and window.

    Malformed messages are grouped under a null risk level.
    """
    fields = ("risk_level", "delay_probability", "temperature", "wind_speed")
    statistics = (
        decode_enriched(enriched, *fields, keep_malformed=True)
        .groupBy("risk_level", window(time, window_length))
        .agg(
            count("*").alias("flight_count"),
            avg("delay_probability").alias("avg_delay_prob"),
            avg("temperature").alias("avg_temp"),
            avg("wind_speed").alias("avg_wind_speed"),
        )
    )
    return _with_window_bounds(statistics)


def alerts(enriched: DataFrame) -> DataFrame:
    """Return one alert for each HIGH risk message."""
    flight_fields = ("callsign", "origin_country", "latitude", "longitude")
    fields = (
        *flight_fields,
        "temperature",
        "wind_speed",
        "weather_main",
        "delay_probability",
    )
    high_risk = decode_high_risk(enriched, *fields).select(*MESSAGE_ID, *fields)
    return high_risk.withColumnRenamed("weather_main", "weather_condition")


def _with_window_bounds(statistics: DataFrame) -> DataFrame:
    group_key, _, *metric_cols = statistics.columns
    bounds = (
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    return statistics.select(group_key, *bounds, *metric_cols)
