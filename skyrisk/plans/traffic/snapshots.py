"""Flight profiles, samples, previews and incident reports from stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, min_by, struct, when

from skyrisk.functions.flights import altitude_category, has_position
from skyrisk.functions.geo import GLOBAL_BOX
from skyrisk.functions.times import utc_date
from skyrisk.functions.units import round_to_integer
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import (
    RECORD_KEYS,
    filter_airborne,
    deduplicate_records,
    with_imperial_units,
    filter_locatable_airborne,
    filter_by_bbox,
)
from skyrisk.operators.picking import top_n_per_group
from skyrisk.operators.proximity import find_close_pairs
from skyrisk.operators.sampling import Sampling, flag_sampled_rows
from skyrisk.sources.tables import read_table

# Transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

# Standard separation: five nautical miles horizontally, or about 1,000 feet vertically.
SEPARATION_KM = 9.26
SEPARATION_M = 300.0


def profile_airborne(states: DataFrame) -> DataFrame:
    """Return each airborne record's altitude in feet, speed in mph and altitude category."""
    return with_imperial_units(filter_airborne(states)).select(
        *RECORD_KEYS,
        "icao24",
        "origin_country",
        "altitude_ft",
        "speed_mph",
        altitude_category().alias("altitude_category"),
    )


def sample_snapshots(states: DataFrame, sample_size: int = 20) -> DataFrame:
    """Sample up to `sample_size` evenly spaced locatable airborne records per snapshot."""
    output_cols = ("icao24", "callsign", "latitude", "longitude")
    flagged = flag_sampled_rows(
        deduplicate_records(filter_locatable_airborne(states), *output_cols),
        Sampling(sample_size),
    )
    return flagged.filter("sampled").select(
        *RECORD_KEYS, "candidate_index", "candidates", *output_cols
    )


def preview_snapshots(states: DataFrame, count: int = 10) -> DataFrame:
    """Take the first `count` records of each snapshot, then drop those on the ground."""
    flight_cols = ("callsign", "origin_country", "latitude", "longitude")
    motion_cols = (
        "baro_altitude",
        "velocity",
        "true_track",
        "vertical_rate",
        "on_ground",
    )
    records = deduplicate_records(states, *flight_cols, *motion_cols)
    snapshot_counts = records.groupBy("snapshot_id").agg(
        F.count("*").alias("total_flights")
    )
    return (
        with_imperial_units(top_n_per_group(records, ["snapshot_id"], ["pos"], count))
        .filter(~col("on_ground").eqNullSafe(True))
        .join(snapshot_counts, "snapshot_id")
        .select(
            "snapshot_id",
            col("place").alias("flight_number"),
            "total_flights",
            *flight_cols,
            round_to_integer("altitude_ft").alias("altitude_ft"),
            round_to_integer("speed_mph").alias("speed_mph"),
            "true_track",
            "vertical_rate",
        )
    )


def find_encounters(
    states: DataFrame,
    distance_km: float = SEPARATION_KM,
    altitude_gap_m: float = SEPARATION_M,
) -> DataFrame:
    """Find airborne pairs in the same snapshot that are closer than both separation thresholds."""
    airborne = filter_not_null(
        filter_by_bbox(filter_locatable_airborne(states), GLOBAL_BOX), "baro_altitude"
    )
    flights = deduplicate_records(
        airborne, "icao24", "latitude", "longitude", "baro_altitude"
    )
    is_lower_first = col("pos") < col("upper_pos")
    lower_icao24 = col("icao24")
    upper_icao24 = col("upper_icao24")
    return find_close_pairs(flights, distance_km, altitude_gap_m).select(
        "snapshot_id",
        least("pos", "upper_pos").alias("pos_a"),
        greatest("pos", "upper_pos").alias("pos_b"),
        when(is_lower_first, lower_icao24).otherwise(upper_icao24).alias("icao24_a"),
        when(is_lower_first, upper_icao24).otherwise(lower_icao24).alias("icao24_b"),
        "distance_km",
        "altitude_gap_m",
    )


def find_emergencies(states: DataFrame) -> DataFrame:
    """Return the time span and first known position per flight, day and emergency code."""
    emergencies = filter_not_null(states, "icao24").filter(
        col("squawk").isin(*EMERGENCY_SQUAWKS)
    )
    group_keys = ("icao24", "callsign", "squawk")
    first_position = min_by(
        struct("latitude", "longitude"),
        when(has_position(), struct("snapshot_time", *RECORD_KEYS)),
    )
    return (
        deduplicate_records(
            emergencies,
            *group_keys,
            "snapshot_time",
            "latitude",
            "longitude",
            "on_ground",
        )
        .groupBy(*group_keys, utc_date("snapshot_time").alias("flight_date"))
        .agg(
            F.count("*").alias("records"),
            F.min("snapshot_time").alias("first_time"),
            F.max("snapshot_time").alias("last_time"),
            first_position.latitude.alias("latitude"),
            first_position.longitude.alias("longitude"),
            (count_if("on_ground") > 0).alias("seen_on_ground"),
        )
    )


def airborne_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every airborne record in feet and mph, with its altitude category."""
    return profile_airborne(read_table(spark, data_dir, "flight_states"))


def systematic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 evenly spaced airborne flights per snapshot for weather lookups."""
    return sample_snapshots(read_table(spark, data_dir, "flight_states"))


def flight_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airborne flights among the first ten records of each snapshot."""
    return preview_snapshots(read_table(spark, data_dir, "flight_states"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aircraft pairs that are closer than standard separation within a snapshot."""
    return find_encounters(read_table(spark, data_dir, "flight_states"))


def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights that sent an emergency transponder code, with the start time and position."""
    return find_emergencies(read_table(spark, data_dir, "flight_states"))
