"""UTC time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from skyrisk.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def ceil_seconds(timestamp: ColumnOrName, step: int = 1) -> Column:
    """Round a timestamp up to a multiple of `step` seconds and return it as epoch seconds."""
    micros = -floor_to(-unix_micros(timestamp), step * MICROS_PER_SECOND)
    return unix_seconds(timestamp_micros(micros))


def is_valid_epoch(epoch_seconds: ColumnOrName) -> Column:
    """Check that epoch seconds fall in years 1 to 9999, to catch milliseconds passed by mistake."""
    return as_column(epoch_seconds).between(*_VALID_EPOCH_RANGE)


def is_between(timestamp: ColumnOrName, start: int, end: int) -> Column:
    """Build an inclusive time range filter from epoch seconds that supports predicate pushdown."""
    return as_column(timestamp).between(
        lit(start).cast("timestamp"), lit(end).cast("timestamp")
    )


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date; null if out of range."""
    days = floor(as_column(epoch_seconds) / DAY).try_cast("int")
    return when(is_valid_epoch(epoch_seconds), date_from_unix_date(days))


def hour_start(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour; null if out of range."""
    return timestamp_seconds(
        when(is_valid_epoch(epoch_seconds), floor_to(epoch_seconds, HOUR))
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microseconds and no time zone suffix."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    date_time = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)).cast("string")
    return concat(
        replace(date_time, lit(" "), lit("T")), lit("."), lpad(micros, 6, "0")
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC string produced by `format_iso_timestamp`; null if it cannot be parsed."""
    return concat(text, lit("Z")).try_cast("timestamp")


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's UTC time of day as HH:mm:ss."""
    return substring(
        format_iso_timestamp(timestamp), len("yyyy-MM-ddT") + 1, len("HH:mm:ss")
    )
