"""Unit conversions and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, format_string, lit, when

from skyrisk.functions import ColumnOrName, as_column

# Conversion factors. Statistics use the precise speed factor; display strings use the rounded one.
FEET_PER_METRE = 3.28084
MPH_PER_MS = 2.23694
MPH_PER_MS_SHORT = 2.237

_PLAIN_DECIMAL_PATTERN = "0.0" + "#" * 40


def metres_to_feet(metres: ColumnOrName) -> Column:
    """Convert metres to feet."""
    return as_column(metres) * FEET_PER_METRE


def ms_to_mph(metres_per_second: ColumnOrName, factor: float = MPH_PER_MS) -> Column:
    """Convert metres per second to miles per hour."""
    return as_column(metres_per_second) * factor


def round_to_integer(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(value).try_cast("long")


def format_decimal(value: ColumnOrName) -> Column:
    """Format a number with as few decimals as needed (at least one), no exponent: 6.0, 0.0004."""
    return call_function("format_number", as_column(value), lit(_PLAIN_DECIMAL_PATTERN))


def format_wind_speed(metres_per_second: ColumnOrName) -> Column:
    """Format a wind speed like `5.0m/s (11mph)`; null if the input is null."""
    speed = as_column(metres_per_second)
    text = format_string("%.1fm/s (%.0fmph)", speed, ms_to_mph(speed, MPH_PER_MS_SHORT))
    return when(speed.isNotNull(), text)
