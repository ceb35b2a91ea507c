"""Reconciliation of flight plans with actual tracks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds, when

from skyrisk.operators import filter_not_null
from skyrisk.operators.flight_plans import (
    join_active_plans,
    get_latest_plans,
    with_airport,
)
from skyrisk.operators.flights import AIRCRAFT_CALLSIGN_KEYS, RECORD_KEYS
from skyrisk.operators.proximity import POSITION_COLUMNS, with_nearest_airport
from skyrisk.plans.airports.network import AIRPORT_RADIUS_KM
from skyrisk.session import truncate_lineage
from skyrisk.sources.tables import read_tables


def reconcile_plans(
    plans: DataFrame, states: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the actual take-off, landing, delays and `status` for each flight's latest plan.

    The status is `unseen` if the flight was never observed airborne, `unresolved` if its landing
    or destination matches no known airport, and otherwise `arrived` or `diverted`. The take-off
    time is null unless the aircraft was first observed on the ground.
    """
    latest_plans = truncate_lineage(get_latest_plans(plans))
    movements = _find_actual_movements(latest_plans, states)
    actual = with_nearest_airport(
        movements, airports, AIRPORT_RADIUS_KM, name="landed_id"
    )
    status = (
        when(col("first_airborne").isNull(), "unseen")
        .when(col("landed_id").isNull() | col("destination").isNull(), "unresolved")
        .when(col("landed_id") == col("destination_id"), "arrived")
        .otherwise("diverted")
    )
    planned = with_airport(latest_plans, airports, "destination", "left")
    return planned.join(actual, "plan_id", "left").select(
        "plan_id",
        status.alias("status"),
        "takeoff_time",
        "landing_time",
        "landed_id",
        _delay_seconds("takeoff_time", "scheduled_departure").alias(
            "departure_delay_seconds"
        ),
        _delay_seconds("landing_time", "scheduled_arrival").alias(
            "arrival_delay_seconds"
        ),
    )


def flight_plan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all flight plans, reporting actual times, delays, diversions and unseen flights."""
    plans, flight_states, tracked_states, airports = read_tables(
        spark, data_dir, "flight_plans", "flight_states", "tracked_states", "airports"
    )
    return reconcile_plans(plans, flight_states.union(tracked_states), airports)


def _find_actual_movements(plans: DataFrame, states: DataFrame) -> DataFrame:
    """Return the take-off time, landing time and landing position per `plan_id` with a track.

    Uses two aggregations instead of a window to avoid sorting a large track in a single task.
    The second aggregation reads only the small subset of on-ground records.
    """
    schedule = plans.select("plan_id", *AIRCRAFT_CALLSIGN_KEYS, "scheduled_departure")
    tracks = join_active_plans(
        filter_not_null(states, "on_ground", *POSITION_COLUMNS),
        schedule,
        "snapshot_time",
    )
    point = struct("snapshot_time", *RECORD_KEYS, *POSITION_COLUMNS)
    on_ground = col("on_ground")
    first_points = truncate_lineage(
        tracks.groupBy("plan_id").agg(
            F.min(when(on_ground, point)).alias("first_grounded"),
            F.min(when(~on_ground, point)).alias("first_airborne"),
        )
    )
    ground_points = tracks.filter(on_ground).select("plan_id", point.alias("stop"))
    first_airborne = col("first_airborne")
    landings = (
        ground_points.join(first_points, "plan_id")
        .filter(col("stop") > first_airborne)
        .groupBy("plan_id")
        .agg(F.min("stop").alias("landing"))
    )
    takeoff_time = when(
        col("first_grounded") < first_airborne, first_airborne.snapshot_time
    )
    return first_points.join(landings, "plan_id", "left").select(
        "plan_id",
        "first_airborne",
        takeoff_time.alias("takeoff_time"),
        col("landing.snapshot_time").alias("landing_time"),
        "landing.latitude",
        "landing.longitude",
    )


def _delay_seconds(actual: str, scheduled: str) -> Column:
    return col(actual) - unix_seconds(scheduled)
