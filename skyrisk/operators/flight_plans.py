"""Flight plan deduplication and joins to airports and positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, struct, unix_seconds

from skyrisk.functions.times import HOUR, floor_to, is_valid_epoch
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import AIRCRAFT_CALLSIGN_KEYS, FLIGHT_KEYS
from skyrisk.operators.picking import keep_max_by

PLAN_VERSION_ORDER = ("filed_at", "plan_id")

# The time window before and after scheduled departure in which a position can match a plan.
EARLIEST_SECONDS = 2 * HOUR
LATEST_SECONDS = 10 * HOUR

_BUCKET_SECONDS = 6 * HOUR


def get_latest_plans(plans: DataFrame) -> DataFrame:
    """Return the most recently filed plan for each flight, breaking ties by highest `plan_id`."""
    return keep_max_by(
        filter_not_null(plans, *FLIGHT_KEYS), FLIGHT_KEYS, PLAN_VERSION_ORDER
    )


def with_airport(
    plans: DataFrame, airports: DataFrame, endpoint: str, how: str = "inner"
) -> DataFrame:
    """Add the coordinates of the `origin` or `destination` airport as a struct of that name.

    A plan with no match in `airports` is dropped, or gets null if `how` is `left`.
    """
    position = struct("latitude", "longitude").alias(endpoint)
    airport_lookup = airports.select(
        col("airport_id").alias(f"{endpoint}_id"), position
    )
    return plans.join(airport_lookup, f"{endpoint}_id", how)


def join_active_plans(positions: DataFrame, plans: DataFrame, time: str) -> DataFrame:
    """Join each position to the plans for its aircraft and callsign that are active at its `time`.

    The join key includes a time bucket, so a shared ICAO address or a callsign reused daily is
    compared only with plans close in time rather than with the full history.
    """
    departure = unix_seconds("scheduled_departure")
    window_start = departure - EARLIEST_SECONDS
    window_end = departure + LATEST_SECONDS
    buckets = sequence(
        floor_to(window_start, _BUCKET_SECONDS), window_end, lit(_BUCKET_SECONDS)
    )
    bucketed_plans = plans.withColumn("_bucket", explode(buckets))
    bucketed_positions = positions.filter(is_valid_epoch(time)).withColumn(
        "_bucket", floor_to(time, _BUCKET_SECONDS)
    )
    # Avoid a broadcast join: plans grow with the data and Spark cannot estimate their exploded size.
    joined = bucketed_positions.join(
        bucketed_plans.hint("merge"), [*AIRCRAFT_CALLSIGN_KEYS, "_bucket"]
    )
    return joined.filter(col(time).between(window_start, window_end)).drop("_bucket")
