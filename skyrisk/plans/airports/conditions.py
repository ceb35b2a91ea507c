"""Airport weather and delay risk: current conditions, hourly history and high-risk periods."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skyrisk.functions.geo import CELL_KEYS
from skyrisk.functions.risk import HIGH, delay_probability, risk_level
from skyrisk.functions.times import HOUR, ceil_seconds, hour_start
from skyrisk.functions.weather_codes import weather_main
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import deduplicate_records
from skyrisk.operators.picking import keep_max_by
from skyrisk.operators.proximity import with_nearest_airport
from skyrisk.operators.sequences import MergeableAggregate, aggregate_consecutive_rows
from skyrisk.operators.weather import (
    airport_cells,
    select_with_cell,
    get_hourly_weather,
    with_validity_intervals,
)
from skyrisk.plans.weather.reports import format_reports
from skyrisk.session import truncate_lineage, new_scratch_path
from skyrisk.sources.outcomes import OK
from skyrisk.sources.tables import read_tables
from skyrisk.sources.weather_answers import decode_weather

log = logging.getLogger(__name__)

TERMINAL_AREA_KM = 50

_POSITION_COLUMNS = ["latitude", "longitude"]


def check_airports(
    airports: DataFrame, responses: DataFrame, report_path: str
) -> DataFrame:
    """Return the weather from each airport's latest request; write it as text to `report_path`.

    Failed lookups are reported as failures: an older response would show stale weather as current.
    """
    airport_responses = responses.join(airports, _POSITION_COLUMNS, "left_semi")
    latest = decode_weather(
        keep_max_by(airport_responses, _POSITION_COLUMNS, ["fetch_time", "request_id"])
    )
    checks = truncate_lineage(
        airports.join(latest, _POSITION_COLUMNS, "left").fillna(
            {"outcome": "not_asked"}
        )
    )
    _format_report_lines(checks).write.text(report_path)
    log.info("airport weather report saved to %s", report_path)

    has_weather = col("outcome") == OK
    return checks.select(
        "airport_id",
        "airport_name",
        "request_id",
        has_weather.alias("weather_found"),
        "temperature",
        "wind_speed",
        "wind_gusts",
        "clouds",
        "rain",
        "snowfall",
        "weather_code",
        when(has_weather, weather_main()).alias("weather_main"),
        when(has_weather, risk_level()).alias("risk_level"),
        when(has_weather, delay_probability(risk_level())).alias("delay_probability"),
    )


def filter_to_airport_cells(
    cell_observations: DataFrame, airports: DataFrame
) -> DataFrame:
    """Filter observations to grid cells that contain an airport."""
    return cell_observations.join(airport_cells(airports), list(CELL_KEYS), "left_semi")


def hourly_conditions(airports: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each airport's weather at every full hour of the observed period, null if missing."""
    start = ceil_seconds(F.min("fetch_time"), HOUR)
    end = unix_seconds(F.max("fetch_time"))
    hours = observations.agg(when(start <= end, sequence(start, end, lit(HOUR))))
    airport_hours = (
        airport_cells(airports)
        .withColumn("hours", hours.scalar())
        .withColumn("hour", explode("hours"))
        .withColumn("check_time", timestamp_seconds("hour"))
    )
    assessed = select_with_cell(
        observations, "temperature", "wind_speed", risk_level().alias("risk_level")
    )
    weather = get_hourly_weather(filter_to_airport_cells(assessed, airports))
    has_weather = col("observation_id").isNotNull()
    return airport_hours.join(weather, [*CELL_KEYS, "check_time"], "left").select(
        "airport_id",
        "check_time",
        has_weather.alias("weather_found"),
        "observation_id",
        "temperature",
        "wind_speed",
        "risk_level",
        when(has_weather, delay_probability()).alias("delay_probability"),
    )


def find_high_risk_periods(airports: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the continuous periods of HIGH risk weather at each airport."""
    assessed = select_with_cell(
        observations, "wind_gusts", (risk_level() == HIGH).alias("is_high")
    )
    intervals = with_validity_intervals(
        filter_to_airport_cells(assessed, airports), carried=["is_high"]
    )
    successor = col("successor")
    periods = aggregate_consecutive_rows(
        intervals.filter("is_high"),
        keys=CELL_KEYS,
        order=desc("fetch_time"),
        continues=successor.is_high & (successor.fetch_time == col("valid_to")),
        folds={
            "spell_start": MergeableAggregate(F.min, "fetch_time"),
            "spell_end": MergeableAggregate(F.max, "valid_to"),
            "observations": MergeableAggregate(F.sum, lit(1)),
            "max_wind_gusts": MergeableAggregate(F.max, "wind_gusts"),
        },
    )
    return airport_cells(airports).join(periods, list(CELL_KEYS)).drop(*CELL_KEYS)


def hourly_traffic(
    states: DataFrame,
    airports: DataFrame,
    observations: DataFrame,
    radius_km: float = TERMINAL_AREA_KM,
) -> DataFrame:
    """Aggregate traffic by nearest airport and hour, with the share of HIGH risk observations."""
    flights = deduplicate_records(
        filter_not_null(states, *_POSITION_COLUMNS),
        *_POSITION_COLUMNS,
        "icao24",
        "on_ground",
        "snapshot_time"
    )
    traffic = (
        filter_not_null(
            with_nearest_airport(flights, airports, radius_km), "airport_id"
        )
        .groupBy("airport_id", hour_start("snapshot_time").alias("hour_start"))
        .agg(
            count("*").alias("positions"),
            count_if("on_ground").alias("grounded"),
            count_distinct("icao24").alias("aircraft"),
        )
    )
    weather = (
        filter_to_airport_cells(
            select_with_cell(observations, (risk_level() == HIGH).alias("is_high")),
            airports,
        )
        .groupBy(*CELL_KEYS, hour_start(unix_seconds("fetch_time")).alias("hour_start"))
        .agg(
            count("*").alias("observations"),
            (count_if("is_high") / count("*")).alias("high_share"),
        )
        .join(airport_cells(airports), list(CELL_KEYS))
        .drop(*CELL_KEYS)
    )
    return traffic.join(weather, ["airport_id", "hour_start"], "left").fillna(
        {"observations": 0}
    )


def airport_weather_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current weather and delay risk of every airport, including failed lookups."""
    airports, responses = read_tables(spark, data_dir, "airports", "weather_payloads")
    return check_airports(
        airports, responses, new_scratch_path(spark, "airport-report")
    )


def airport_conditions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather and delay risk of every airport at every full hour."""
    return hourly_conditions(
        *read_tables(spark, data_dir, "airports", "weather_observations")
    )


def airport_high_risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods of HIGH risk weather at each airport."""
    return find_high_risk_periods(
        *read_tables(spark, data_dir, "airports", "weather_observations")
    )


def airport_traffic_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's hourly traffic and weather risk."""
    tables = read_tables(
        spark, data_dir, "flight_states", "airports", "weather_observations"
    )
    return hourly_traffic(*tables)


def _format_report_lines(checks: DataFrame) -> DataFrame:
    """Format one line of text per airport, sorted by name. Null measurements are omitted."""

    def format_measure(prefix: str, measure: str, suffix: str = "") -> Column:
        return concat(lit(prefix), col(measure).cast("string"), lit(suffix))

    weather_text = concat_ws(
        " | ",
        "conditions",
        format_measure("", "temperature", "°C"),
        format_measure("pressure ", "pressure", "hPa"),
        format_measure("humidity ", "humidity", "%"),
        format_measure("wind ", "wind"),
        format_measure("from ", "wind_direction", "°"),
        format_measure("gusts ", "gusts"),
        format_measure("cloud cover ", "clouds", "%"),
        format_measure("precipitation ", "precipitation_mm", "mm"),
        format_measure("rain ", "rain_mm", "mm"),
        format_measure("snow ", "snowfall_mm", "mm"),
        format_string("%s risk, %d%% chance of delay", "risk_level", "delay_percent"),
        "remarks",
    )
    failure_text = format_string("lookup failed: %s", "outcome")
    summary = when(col("outcome") == OK, weather_text).otherwise(failure_text)
    raw_measures = ("temperature", "pressure", "humidity", "clouds")
    reports = format_reports(checks, "airport_name", "outcome", *raw_measures)
    line = format_string("%s %s: %s", "airport_name", "location", summary)
    return reports.select(line.alias("line")).orderBy("line")
