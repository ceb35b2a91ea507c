"""Detection of flight legs, implausible position jumps and holding patterns in aircraft tracks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from skyrisk.functions.flights import is_airborne
from skyrisk.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    heading_change_centidegrees,
)
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import (
    AIRCRAFT_KEYS,
    RECORD_KEYS,
    filter_airborne,
    deduplicate_by_aircraft_time,
)
from skyrisk.operators.sequences import (
    MergeableAggregate,
    aggregate_consecutive_rows,
    with_previous,
)
from skyrisk.sources.tables import read_table

LEG_MAX_GAP_SECONDS = 900
MAX_PLAUSIBLE_SPEED_MS = 400

TURN_MAX_SECONDS = 120
TURN_MIN_DEGREES = 20
HOLDING_MIN_DEGREES = 360

_HALF_CIRCUMFERENCE_M = math.pi * EARTH_RADIUS_KM * 1000


def step_distance_km() -> Column:
    """Return the great-circle distance from the `previous` position to the current one."""
    return great_circle_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )


def build_leg_points(
    states: DataFrame, *columns: str, keys: Sequence[str] = AIRCRAFT_KEYS
) -> DataFrame:
    """Return each aircraft's airborne positions with the `previous` position in the same leg.

    A leg ends when the aircraft lands, changes callsign or has a reporting gap longer than
    `LEG_MAX_GAP_SECONDS`. Both the points and `previous` also include `columns`.
    """
    required_columns = ("on_ground", "latitude", "longitude")
    lag_columns = ("callsign", *required_columns, *columns)
    series = deduplicate_by_aircraft_time(
        filter_not_null(states, *required_columns), *lag_columns, keys=keys
    )
    previous = col("previous")
    same_leg = ~previous.on_ground & (previous.callsign == col("callsign"))
    return (
        with_previous(series, keys, "snapshot_time", LEG_MAX_GAP_SECONDS, lag_columns)
        .filter(is_airborne())
        .withColumn("previous", when(same_leg, previous))
    )


def summarise_legs(
    points: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    keys: Sequence[str] = AIRCRAFT_KEYS,
) -> DataFrame:
    """Reduce `build_leg_points` output to one row per leg, with its time span and `aggregates`."""
    span = {
        "start_time": MergeableAggregate(F.min, "snapshot_time"),
        "end_time": MergeableAggregate(F.max, "snapshot_time"),
    }
    same_leg = col("previous").isNotNull()
    return aggregate_consecutive_rows(
        points, keys, "snapshot_time", same_leg, {**span, **aggregates}
    )


def segment_legs(states: DataFrame) -> DataFrame:
    """Return each aircraft's flight legs with their time span, distance and maximum altitude."""
    aggregates = {
        "callsign": MergeableAggregate(F.min, "callsign"),
        "points": MergeableAggregate(F.sum, lit(1)),
        "distance_km": MergeableAggregate(F.sum, zeroifnull(step_distance_km())),
        "max_altitude_m": MergeableAggregate(F.max, "baro_altitude"),
    }
    return summarise_legs(build_leg_points(states, "baro_altitude"), aggregates)


def find_position_jumps(
    states: DataFrame, max_speed_ms: float = MAX_PLAUSIBLE_SPEED_MS
) -> DataFrame:
    """Return position reports whose implied speed since the previous one exceeds `max_speed_ms`."""
    # Any point on Earth is reachable within this time, so older reports cannot indicate a jump.
    lookback_seconds = math.ceil(_HALF_CIRCUMFERENCE_M / max_speed_ms)
    position = ("latitude", "longitude")
    series = deduplicate_by_aircraft_time(
        filter_not_null(states, *position), *position, time="time_position"
    )
    steps = with_previous(
        series, AIRCRAFT_KEYS, "time_position", lookback_seconds, position
    ).select(
        "icao24",
        "time_position",
        *RECORD_KEYS,
        *position,
        (col("time_position") - col("previous.time_position")).alias("gap_seconds"),
        step_distance_km().alias("distance_km"),
    )
    speed = 1000 * col("distance_km") / col("gap_seconds")
    return steps.withColumn("implied_speed_ms", speed).filter(speed > max_speed_ms)


def find_holding_patterns(states: DataFrame) -> DataFrame:
    """Find runs of consecutive sharp turns in one direction that total at least a full circle."""
    lag_columns = ("callsign", "true_track")
    series = deduplicate_by_aircraft_time(
        filter_not_null(filter_airborne(states), "true_track"), *lag_columns
    )
    steps = with_previous(
        series, AIRCRAFT_KEYS, "snapshot_time", TURN_MAX_SECONDS, lag_columns
    ).select(
        "icao24",
        col("previous.snapshot_time").alias("start_time"),
        col("snapshot_time").alias("end_time"),
        "previous.callsign",
        heading_change_centidegrees("previous.true_track", "true_track").alias("turn"),
    )
    turns = steps.filter(F.abs("turn") >= TURN_MIN_DEGREES * 100)

    previous, turn = col("previous"), col("turn")
    turn_runs = aggregate_consecutive_rows(
        with_previous(turns, AIRCRAFT_KEYS, "end_time", TURN_MAX_SECONDS, ["turn"]),
        keys=AIRCRAFT_KEYS,
        order="end_time",
        continues=(previous.end_time == col("start_time")) & (previous.turn * turn > 0),
        folds={
            "opening": MergeableAggregate(F.min, struct("start_time", "callsign")),
            "end_time": MergeableAggregate(F.max, "end_time"),
            "turn": MergeableAggregate(F.sum, "turn"),
        },
    )
    return turn_runs.filter(F.abs(turn) >= HOLDING_MIN_DEGREES * 100).select(
        "icao24",
        "opening.start_time",
        "end_time",
        "opening.callsign",
        when(turn > 0, "right").otherwise("left").alias("direction"),
        (F.abs(turn) / 100).alias("turned_degrees"),
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every aircraft's positions into flight legs."""
    return segment_legs(read_table(spark, data_dir, "flight_states"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positions that are implausibly far from the aircraft's previous position."""
    return find_position_jumps(read_table(spark, data_dir, "flight_states"))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holding patterns, a direct indicator of airborne delay."""
    return find_holding_patterns(read_table(spark, data_dir, "flight_states"))
