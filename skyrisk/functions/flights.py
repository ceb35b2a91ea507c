"""Predicates and normalization expressions for flight record columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, nullif, regexp_extract, when

from skyrisk.functions import ColumnOrName, as_column

NO_CALLSIGN = "N/A"
UNKNOWN_COUNTRY = "Unknown"

# Upper limits of the altitude categories, in metres.
LOW_ALTITUDE_M = 3000
MEDIUM_ALTITUDE_M = 10_000

# The highest Unicode whitespace code point is the ideographic space, U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Trim whitespace from a callsign; return `N/A` for null or empty input."""
    callsign = as_column(callsign)
    return when(callsign != "", btrim(callsign, lit(_WHITESPACE))).otherwise(
        NO_CALLSIGN
    )


def is_airborne() -> Column:
    """Check whether an aircraft reports being airborne; null if `on_ground` is null."""
    return ~col("on_ground")


def has_position() -> Column:
    """Check whether both coordinates are non-null."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def is_locatable_airborne(
    on_ground: ColumnOrName = "on_ground",
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Check whether `on_ground` is false or null and the position is usable for a weather lookup.

    Coordinates of exactly zero are rejected because receivers report them when they have no fix.
    """
    has_position_fix = (as_column(latitude) != 0) & (as_column(longitude) != 0)
    return ~as_column(on_ground).eqNullSafe(True) & has_position_fix


def altitude_category(altitude: ColumnOrName = "baro_altitude") -> Column:
    """Classify an altitude as `Low`, `Medium` or `High`; null maps to `High`."""
    altitude = as_column(altitude)
    return (
        when(altitude < LOW_ALTITUDE_M, "Low")
        .when(altitude < MEDIUM_ALTITUDE_M, "Medium")
        .otherwise("High")
    )


def extract_airline_code(callsign: ColumnOrName = "callsign") -> Column:
    """Extract the three-letter airline code from a callsign like `ABC123`; null if no match."""
    return nullif(regexp_extract(callsign, r"\A([A-Z]{3})[0-9]", 1), lit(""))
