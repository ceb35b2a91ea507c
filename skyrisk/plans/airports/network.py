"""Take-offs, landings and the route network derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    lag,
    last,
    lit,
    percentile,
    struct,
    when,
    zeroifnull,
)

from skyrisk.functions.risk import risk_level
from skyrisk.functions.times import DAY, HOUR, floor_to
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import deduplicate_by_aircraft_time
from skyrisk.operators.pagerank import page_rank
from skyrisk.operators.proximity import with_nearest_airport
from skyrisk.operators.sequences import (
    MergeableAggregate,
    earlier,
    with_lookback_columns,
    with_running_aggregates,
    with_previous,
)
from skyrisk.operators.weather import attach_weather
from skyrisk.session import truncate_lineage
from skyrisk.sources.tables import read_tables

AIRPORT_RADIUS_KM = 10
MOVEMENT_MAX_GAP_SECONDS = 300
TRIP_MAX_SECONDS = 6 * HOUR
SLOW_TRIP_SECONDS = 900

_POSITION_COLUMNS = ("on_ground", "latitude", "longitude")


def find_movements(states: DataFrame, airports: DataFrame) -> DataFrame:
    """Detect take-offs and landings with their airport and, for take-offs, the turnaround time."""
    positions = deduplicate_by_aircraft_time(
        filter_not_null(states, *_POSITION_COLUMNS), "callsign", *_POSITION_COLUMNS
    )
    on_ground = col("on_ground")
    previous = col("previous")
    transitions = (
        with_previous(
            positions,
            ["icao24"],
            "snapshot_time",
            MOVEMENT_MAX_GAP_SECONDS,
            _POSITION_COLUMNS,
        )
        .filter(on_ground != previous.on_ground)
        .select(
            "icao24",
            col("snapshot_time").alias("movement_time"),
            when(on_ground, "landing").otherwise("takeoff").alias("movement"),
            "callsign",
            when(on_ground, col("latitude"))
            .otherwise(previous.latitude)
            .alias("latitude"),
            when(on_ground, col("longitude"))
            .otherwise(previous.longitude)
            .alias("longitude"),
        )
    )
    with_airport = with_nearest_airport(transitions, airports, AIRPORT_RADIUS_KM)
    # This small result is read twice below, and recomputing it would rescan every position.
    movements = truncate_lineage(with_airport.drop("latitude", "longitude"))
    with_previous_movement = with_running_aggregates(
        movements,
        keys=["icao24"],
        order=["movement_time"],
        sliced_by=floor_to("movement_time", DAY),
        before={
            "previous": MergeableAggregate(
                F.max, struct("movement_time", "movement", "airport_id")
            )
        },
    )
    is_turnaround = (
        (col("movement") == "takeoff")
        & (previous.movement == "landing")
        & (previous.airport_id == col("airport_id"))
    )
    ground_seconds = when(is_turnaround, col("movement_time") - previous.movement_time)
    return with_previous_movement.select(
        *movements.columns, ground_seconds.alias("ground_seconds")
    )


def compare_ground_times(
    movements: DataFrame, airports: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate turnarounds by airport and risk level at take-off (null if weather is missing)."""
    take_offs = filter_not_null(movements, "ground_seconds").join(
        airports, "airport_id"
    )
    risk_column = risk_level().alias("risk_level")
    return (
        attach_weather(
            take_offs, observations, risk_column, time="movement_time", how="left"
        )
        .groupBy("airport_id", "risk_level")
        .agg(
            count("*").alias("turnarounds"),
            avg("ground_seconds").alias("avg_ground_seconds"),
            F.max("ground_seconds").alias("max_ground_seconds"),
        )
    )


def find_trips(states: DataFrame, airports: DataFrame) -> DataFrame:
    """Return ground-to-ground trips as `icao24`, `origin_id`, `destination_id` and `seconds`."""
    on_ground = col("on_ground")

    def build_departure_columns(window: WindowSpec) -> dict[str, Column]:
        ground_position = when(
            on_ground, struct("snapshot_time", "latitude", "longitude")
        )
        return {
            "departure": last(ground_position, ignorenulls=True).over(earlier(window)),
            "was_grounded": lag(on_ground).over(window),
        }

    positions = deduplicate_by_aircraft_time(
        filter_not_null(states, *_POSITION_COLUMNS), *_POSITION_COLUMNS
    )
    trips = (
        with_lookback_columns(
            positions,
            ["icao24"],
            "snapshot_time",
            TRIP_MAX_SECONDS,
            build_departure_columns,
        )
        .withColumn("seconds", col("snapshot_time") - col("departure.snapshot_time"))
        .filter(on_ground & ~col("was_grounded") & (col("seconds") <= TRIP_MAX_SECONDS))
    )
    endpoints = {
        "origin_id": ("departure.latitude", "departure.longitude"),
        "destination_id": ("latitude", "longitude"),
    }
    for name, position_columns in endpoints.items():
        trips = with_nearest_airport(
            trips, airports, AIRPORT_RADIUS_KM, position_columns, name
        )
    return filter_not_null(trips, *endpoints).select("icao24", *endpoints, "seconds")


def summarise_routes(trips: DataFrame) -> DataFrame:
    """Return each route's trip count, aircraft count, exact median duration and slow trip count.

    Durations are whole seconds up to `TRIP_MAX_SECONDS`, so even the busiest route can be
    represented by a histogram of bounded size.
    """
    route_keys = ["origin_id", "destination_id"]
    counts = trips.groupingSets(
        [[*route_keys, "seconds"], [*route_keys, "icao24"]],
        *route_keys,
        "seconds",
        "icao24"
    ).agg(count("*").alias("count"))
    duration_bin = when(col("seconds").isNotNull(), struct("seconds", "count"))
    routes = counts.groupBy(*route_keys).agg(
        F.sum(duration_bin["count"]).alias("trips"),
        count("icao24").alias("aircraft"),
        percentile("seconds", 0.5, col("count")).alias("median_seconds"),
        collect_list(duration_bin).alias("histogram"),
    )

    def add_if_slow(acc: Column, duration_bin: Column) -> Column:
        is_slow = duration_bin.seconds >= col("median_seconds") + SLOW_TRIP_SECONDS
        return acc + when(is_slow, duration_bin["count"]).otherwise(0)

    slow_trips = aggregate("histogram", lit(0).cast("long"), add_if_slow)
    return routes.withColumn("slow_trips", slow_trips).drop("histogram")


def rank_hubs(trips: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airport's departures, arrivals and PageRank `score` in the route network."""
    endpoints = (
        col("origin_id").alias("source"),
        col("destination_id").alias("target"),
    )
    routes = truncate_lineage(trips.groupBy(*endpoints).agg(count("*").alias("weight")))
    ranks = page_rank(airports.select(col("airport_id").alias("node")), routes)
    endpoint_weights = routes.unpivot("weight", ["source", "target"], "end", "node")
    traffic = (
        endpoint_weights.groupBy("node")
        .pivot("end", ["source", "target"])
        .sum("weight")
    )
    return ranks.join(traffic, "node", "left").select(
        col("node").alias("airport_id"),
        zeroifnull("source").alias("departures"),
        zeroifnull("target").alias("arrivals"),
        "score",
    )


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return take-offs and landings with their airports and turnaround times."""
    return find_movements(*read_tables(spark, data_dir, "flight_states", "airports"))


def ground_time_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's turnaround times across weather risk levels."""
    states, airports, observations = read_tables(
        spark, data_dir, "flight_states", "airports", "weather_observations"
    )
    return compare_ground_times(
        find_movements(states, airports), airports, observations
    )


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic, median duration and slow trip count of each route flown."""
    return summarise_routes(
        find_trips(*read_tables(spark, data_dir, "flight_states", "airports"))
    )


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by network centrality to show where delays would propagate most."""
    states, airports = read_tables(spark, data_dir, "flight_states", "airports")
    return rank_hubs(find_trips(states, airports), airports)
