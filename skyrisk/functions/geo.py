"""Geospatial helpers for bounding boxes, grid cells and distances."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    floor,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    try_multiply,
)

from skyrisk.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
CELL_KEYS = ("cell_lat", "cell_lon")


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def __post_init__(self) -> None:
        if self.min_lat > self.max_lat or self.min_lon > self.max_lon:
            raise ValueError(f"a minimum exceeds its maximum in {self}")

    def contains(
        self, latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
    ) -> Column:
        """Check whether a position is within the box; never true if a coordinate is null."""
        within_latitudes = as_column(latitude).between(self.min_lat, self.max_lat)
        return within_latitudes & as_column(longitude).between(
            self.min_lon, self.max_lon
        )


# The default coverage box: the contiguous United States.
COVERAGE_BOX = BoundingBox(24.396308, 49.384358, -125.0, -66.93457)
GLOBAL_BOX = BoundingBox(-90.0, 90.0, -180.0, 180.0)


def grid_index(coordinate: ColumnOrName, degrees: float | Column = 1) -> Column:
    """Return a coordinate's row or column index in a grid with cells `degrees` wide."""
    return floor(as_column(coordinate) / degrees).try_cast("int")


def grid_edge(coordinate: ColumnOrName, degrees: int | Column) -> Column:
    """Return the southern or western edge of a coordinate's grid cell, in whole degrees."""
    return try_multiply(grid_index(coordinate, degrees), lit(degrees))


def cell_columns(degrees: float = 1) -> dict[str, Column]:
    """Build the `CELL_KEYS` columns from `latitude` and `longitude`, for `withColumns`."""
    return {
        "cell_lat": grid_index("latitude", degrees),
        "cell_lon": grid_index("longitude", degrees),
    }


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the haversine distance between two positions; null if any coordinate is null."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    # Floating-point error can push the haversine slightly outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def to_ecef_km(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert a position to ECEF x, y, z, which are continuous at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)]


def heading_change_centidegrees(
    track_before: ColumnOrName, track_after: ColumnOrName
) -> Column:
    """Return the shortest heading change in hundredths of a degree; right turns are positive."""
    delta = F.round((as_column(track_after) - as_column(track_before)) * 100)
    return (pmod(delta + 18_000, lit(36_000)) - 18_000).cast("long")
