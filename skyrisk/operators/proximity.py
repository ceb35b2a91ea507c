"""Distance joins using a spatial grid index of cubes in earth-centred (ECEF) coordinates.

A chord is never longer than its arc, so points within a given great-circle distance are also
within that distance on each of the three axes. One side of a join is keyed by its own cube and
the other is replicated to every cube in range. Only rows that share a cube are compared, each
pair once, and the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    floor,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from skyrisk.functions.geo import EARTH_RADIUS_KM, to_ecef_km, great_circle_km

POSITION_COLUMNS = ("latitude", "longitude")


def with_nearest_airport(
    locations: DataFrame,
    airports: DataFrame,
    radius_km: float,
    position_columns: tuple[str, str] = POSITION_COLUMNS,
    name: str = "airport_id",
) -> DataFrame:
    """Add the id of the nearest airport within `radius_km`, or null. Ties go to the lowest id.

    The few airports per cube are collected into an array, so the join has no fan-out and needs no
    regrouping. Spark broadcasts that index if the airport table is small, and shuffles by cube
    otherwise.
    """
    cube_size_km = 2 * radius_km
    nearby_airports = collect_list(struct("airport_id", *POSITION_COLUMNS)).alias(
        "_nearby"
    )
    airport_index = (
        _explode_nearby_cubes(airports, cube_size_km, radius_km)
        .groupBy("_cube")
        .agg(nearby_airports)
    )

    def match_within_radius(airport: Column) -> Column:
        distance_km = great_circle_km(
            *position_columns, airport.latitude, airport.longitude
        )
        return when(
            distance_km <= radius_km,
            struct(distance_km.alias("km"), airport.airport_id.alias("id")),
        )

    return (
        _assign_cube(locations, cube_size_km, position_columns)
        .join(airport_index, "_cube", "left")
        .withColumn(name, array_min(transform("_nearby", match_within_radius))["id"])
        .drop("_cube", "_nearby")
    )


def find_close_pairs(
    flights: DataFrame, max_distance_km: float, max_gap_m: float
) -> DataFrame:
    """Find flight pairs in a snapshot closer than `max_distance_km` and, vertically, `max_gap_m`.

    Returns one row per pair: the lower flight's columns, the other's prefixed with `upper_`, and
    their `distance_km` and `altitude_gap_m`. Cubes are subdivided into altitude bands. Only the
    lower flight is replicated across bands, and only upwards.
    """
    cube_size_km = 3 * max_distance_km
    band_height_m = 2 * max_gap_m
    altitude = col("baro_altitude")
    altitude_band = zeroifnull(floor(altitude / band_height_m))
    search_bands = explode(
        sequence(altitude_band, floor((altitude + max_gap_m) / band_height_m))
    )
    lower = _explode_nearby_cubes(flights, cube_size_km, max_distance_km).withColumn(
        "_band", search_bands
    )
    rename_map = {
        name: f"upper_{name}" for name in flights.columns if name != "snapshot_id"
    }
    upper = (
        _assign_cube(flights, cube_size_km)
        .withColumn("_band", altitude_band)
        .withColumnsRenamed(rename_map)
    )

    gap_m = col("upper_baro_altitude") - altitude
    is_above = (gap_m > 0) | ((gap_m == 0) & (col("upper_pos") > col("pos")))
    # The distance along a meridian is a cheap lower bound that needs no trigonometry.
    meridian_km = F.abs(col("upper_latitude") - col("latitude")) * math.radians(
        EARTH_RADIUS_KM
    )
    distance_km = great_circle_km(
        *POSITION_COLUMNS, "upper_latitude", "upper_longitude"
    )
    # Force a sort-merge join: both sides grow with the data and Spark cannot estimate the fan-out.
    return (
        lower.join(upper.hint("merge"), ["_cube", "_band", "snapshot_id"])
        .filter(
            is_above
            & (gap_m < max_gap_m)
            & (meridian_km <= max_distance_km)
            & (distance_km < max_distance_km)
        )
        .withColumns({"distance_km": distance_km, "altitude_gap_m": gap_m})
        .drop("_cube", "_band")
    )


def _assign_cube(
    df: DataFrame,
    cube_size_km: float,
    position_columns: tuple[str, str] = POSITION_COLUMNS,
) -> DataFrame:
    """Add the `_cube` join key. Null positions map to the Earth's centre and match nothing."""
    indexes = [
        zeroifnull(floor(coord / cube_size_km))
        for coord in to_ecef_km(*position_columns)
    ]
    return df.withColumn("_cube", _cube_id(indexes, cube_size_km))


def _explode_nearby_cubes(
    df: DataFrame, cube_size_km: float, radius_km: float
) -> DataFrame:
    axes = ("_x", "_y", "_z")
    df = df.withColumns(dict(zip(axes, to_ecef_km(*POSITION_COLUMNS))))
    for name in axes:
        min_index, max_index = (
            floor((col(name) + offset) / cube_size_km)
            for offset in (-radius_km, radius_km)
        )
        df = df.withColumn(name, explode(sequence(min_index, max_index)))
    return df.withColumn("_cube", _cube_id(list(map(col, axes)), cube_size_km)).drop(
        *axes
    )


def _cube_id(indexes: Sequence[Column], cube_size_km: float) -> Column:
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / cube_size_km) + 3
    return reduce(lambda acc, index: acc * cubes_per_axis + index, indexes)
