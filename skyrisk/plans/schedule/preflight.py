"""Weather delay risk of planned flights as of their scheduled departure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    unix_seconds,
    when,
)

from skyrisk.functions.geo import great_circle_km
from skyrisk.functions.risk import (
    HIGH,
    delay_probability,
    severity_to_level,
    risk_level,
    severity,
)
from skyrisk.operators import aggregate_for_skew_join, filter_not_null
from skyrisk.operators.flight_plans import get_latest_plans, with_airport
from skyrisk.operators.proximity import POSITION_COLUMNS
from skyrisk.operators.weather import attach_weather
from skyrisk.session import truncate_lineage
from skyrisk.sources.tables import read_tables

POINT_SPACING_KM = 50

_DEPARTURE_KEY = ["origin_id", "destination_id", "departure"]


def assess_routes(
    plans: DataFrame,
    airports: DataFrame,
    observations: DataFrame,
    spacing_km: float = POINT_SPACING_KM,
) -> DataFrame:
    """Score origin, destination and route risk for plans with a departure time and known airports.

    Each route is sampled at points at most `spacing_km` apart and takes their highest risk level.
    Flights are deduplicated by route and departure time before scoring, so a busy route is
    scored at most once per departure minute.
    """
    latest_plans = get_latest_plans(plans).withColumn(
        "departure", unix_seconds("scheduled_departure")
    )
    departures = truncate_lineage(
        filter_not_null(latest_plans, *_DEPARTURE_KEY).select(
            "plan_id", *_DEPARTURE_KEY
        )
    )
    points = _interpolate_route_points(
        departures.select(*_DEPARTURE_KEY).distinct(), airports, spacing_km
    )
    scored_points = attach_weather(
        points, observations, risk_level().alias("level"), time="departure", how="left"
    )
    level = col("level")
    max_level = severity_to_level(F.max(severity("level")))
    route_risk = aggregate_for_skew_join(
        scored_points,
        _DEPARTURE_KEY,
        count("*").cast("int").alias("points"),
        count(level).cast("int").alias("known_points"),
        count_if(level == HIGH).cast("int").alias("high_points"),
        F.max(when(col("step") == 0, level)).alias("origin_level"),
        F.max(when(col("step") == col("steps"), level)).alias("destination_level"),
        max_level.alias("route_level"),
        when(max_level.isNotNull(), delay_probability(max_level)).alias(
            "delay_probability"
        ),
    )
    return departures.join(route_risk, _DEPARTURE_KEY).drop(*_DEPARTURE_KEY)


def preflight_route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each planned flight's weather delay risk at origin, at destination and en route."""
    tables = read_tables(
        spark, data_dir, "flight_plans", "airports", "weather_observations"
    )
    return assess_routes(*tables)


def _interpolate_route_points(
    departures: DataFrame, airports: DataFrame, spacing_km: float
) -> DataFrame:
    """Linearly interpolate each route's latitude and longitude for `step` from 0 to `steps`."""
    routes = with_airport(
        with_airport(departures, airports, "origin"), airports, "destination"
    )
    distance_km = great_circle_km(
        "origin.latitude",
        "origin.longitude",
        "destination.latitude",
        "destination.longitude",
    )

    def interpolate(axis: str) -> Column:
        start = col("origin")[axis]
        end = col("destination")[axis]
        # Round so that floating-point error cannot move a boundary point into the adjacent cell.
        return F.round(start + (end - start) * col("step") / col("steps"), 8).alias(
            axis
        )

    return (
        routes.withColumn("steps", greatest(ceil(distance_km / spacing_km), lit(1)))
        .withColumn("step", explode(sequence(lit(0), "steps")))
        .select(*_DEPARTURE_KEY, "step", "steps", *map(interpolate, POSITION_COLUMNS))
    )
