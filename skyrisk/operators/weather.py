"""Weather risk scoring and point-in-time weather lookups.

The weather at a location and time is the latest observation in the location's grid cell that is
less than `MAX_AGE_SECONDS` old. Ties between simultaneous observations go to the highest id.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_add,
    unix_seconds,
)

from skyrisk.functions import ColumnOrName
from skyrisk.functions.geo import CELL_KEYS, cell_columns, grid_index
from skyrisk.functions.risk import delay_probability, risk_factors, risk_level
from skyrisk.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_seconds,
    floor_to,
    is_between,
    is_valid_epoch,
    format_iso_timestamp,
)
from skyrisk.functions.weather_codes import weather_description, weather_main
from skyrisk.operators.picking import keep_max_by
from skyrisk.operators.sequences import (
    SLICE_COLUMN,
    MergeableAggregate,
    with_running_aggregates,
    with_next_time,
)
from skyrisk.schemas import ASSESSMENT, MEASURES, WEATHER_RECORD

MAX_AGE_SECONDS = HOUR
RECENCY_ORDER = ("fetch_time", "observation_id")

_BUCKET_SECONDS = 300
_MAX_SCAN_RANGES = 16
# The (cell, hour) join keys for this many flights take about 20 MB as a hash table.
_MAX_BROADCAST_FLIGHTS = 200_000


def describe_weather_code(weather: DataFrame) -> DataFrame:
    """Add `weather_main` and `weather_description`."""
    return weather.withColumns(
        {"weather_main": weather_main(), "weather_description": weather_description()}
    )


def assess_conditions(weather: DataFrame) -> DataFrame:
    """Add `risk_level`, `risk_factors` and `delay_probability`."""
    assessed = weather.withColumns(
        {"risk_level": risk_level(), "risk_factors": risk_factors()}
    )
    return assessed.withColumn("delay_probability", delay_probability())


def select_with_cell(
    observations: DataFrame, *columns: ColumnOrName, cell_degrees: float = 1
) -> DataFrame:
    """Select `columns` from observations along with `CELL_KEYS` and `RECENCY_ORDER`."""
    return observations.withColumns(cell_columns(cell_degrees)).select(
        *CELL_KEYS, *RECENCY_ORDER, *columns
    )


def airport_cells(airports: DataFrame) -> DataFrame:
    """Return each `airport_id` with its `CELL_KEYS`."""
    return airports.withColumns(cell_columns()).select("airport_id", *CELL_KEYS)


def explode_to_neighbor_cells(df: DataFrame, radius: int = 1) -> DataFrame:
    """Replicate each row to all cells within `radius` steps; `is_own` flags its original cell."""
    offsets = explode(sequence(lit(-radius), lit(radius)))
    shifted_columns = {
        "is_own": (col("_north") == 0) & (col("_east") == 0),
        "cell_lat": try_add("cell_lat", "_north"),
        "cell_lon": try_add("cell_lon", "_east"),
    }
    exploded = df.withColumn("_north", offsets).withColumn("_east", offsets)
    return exploded.withColumns(shifted_columns).drop("_north", "_east")


def attach_weather(
    locations: DataFrame,
    observations: DataFrame,
    *columns: ColumnOrName,
    time: str = "snapshot_time",
    how: str = "inner",
    cell_degrees: float = 1,
    max_age: int = MAX_AGE_SECONDS,
) -> DataFrame:
    """As-of join locations to weather, adding `observation_id`, `observed_at` and `columns`.

    `time` holds epoch seconds. Each row matches at most one observation; unmatched rows are
    dropped, or kept with nulls if `how` is `left`.

    Observations are converted to disjoint validity intervals, at most one per cell and second
    regardless of density. The equi-join keys are cell and five-minute bucket, so each row is
    compared with at most 300 intervals and a hot cell is spread over its buckets. Adaptive query
    execution splits any bucket that is still skewed, which it could not do for a window.
    """
    intervals = _explode_time_buckets(
        select_with_cell(observations, *columns, cell_degrees=cell_degrees), max_age
    )
    join_conditions = [
        grid_index("latitude", cell_degrees) == col("_during.cell_lat"),
        grid_index("longitude", cell_degrees) == col("_during.cell_lon"),
        floor_to(time, _BUCKET_SECONDS) == col("_during.bucket"),
        col(time).between(col("_during.first_second"), col("_during.last_second")),
    ]
    # Force a sort-merge join: both sides grow with the data and Spark underestimates their size.
    return locations.join(intervals.hint("merge"), join_conditions, how).drop("_during")


def enrich_with_weather(flights: DataFrame, observations: DataFrame) -> DataFrame:
    """Enrich flight records with weather and a delay assessment, dropping unmatched records.

    The coordinates in the `weather` struct are the flight's, as used for the lookup.
    """
    matched = attach_weather(flights, observations, *MEASURES.names, time="timestamp")
    weather_fields = [name for name in WEATHER_RECORD.names if name != "fetch_time"]
    return assess_conditions(describe_weather_code(matched)).select(
        *flights.columns,
        "observation_id",
        struct(
            *weather_fields, format_iso_timestamp("observed_at").alias("fetch_time")
        ).alias("weather"),
        struct(*ASSESSMENT.names).alias("delay_assessment"),
    )


def prune_observations(observations: DataFrame, flights: DataFrame) -> DataFrame:
    """Filter observations to the cells and hours that the flight records could match.

    Time ranges are pushed down to the scan, so a micro-batch reads hours of weather, not the full
    history, even if a message arrives days late. `flights` is read twice and should be cached.
    """
    valid_flights = flights.filter(is_valid_epoch("timestamp"))
    daily_stats = valid_flights.groupBy(floor_to("timestamp", DAY)).agg(
        F.min("timestamp") - MAX_AGE_SECONDS, F.max("timestamp"), F.count("*")
    )
    daily_ranges = sorted(daily_stats.collect())
    if not daily_ranges:
        return observations.limit(0)
    scan_ranges = _merge_closest_ranges(
        [(start, end) for _, start, end, _ in daily_ranges]
    )
    time_filters = [is_between("fetch_time", *bounds) for bounds in scan_ranges]
    start_hour = floor_to(col("timestamp") - MAX_AGE_SECONDS, HOUR)
    hours = explode(sequence(start_hour, "timestamp", lit(HOUR))).alias("hour")
    cell_hours = valid_flights.withColumns(cell_columns()).select(*CELL_KEYS, hours)
    can_broadcast = sum(count for *_, count in daily_ranges) <= _MAX_BROADCAST_FLIGHTS
    join_conditions = [
        grid_index("latitude") == col("cell_lat"),
        grid_index("longitude") == col("cell_lon"),
        floor_to(unix_seconds("fetch_time"), HOUR) == col("hour"),
    ]
    lookup_keys = broadcast(cell_hours) if can_broadcast else cell_hours.distinct()
    return observations.filter(reduce(or_, time_filters)).join(
        lookup_keys, join_conditions, "left_semi"
    )


def get_hourly_weather(cell_observations: DataFrame) -> DataFrame:
    """Return each cell's latest valid observation, if any, at each full hour (`check_time`).

    An observation can be valid at only one full hour, so no interval join is needed.
    """
    check_time = timestamp_seconds(ceil_seconds("fetch_time", HOUR))
    return keep_max_by(
        cell_observations.withColumn("check_time", check_time),
        [*CELL_KEYS, "check_time"],
        RECENCY_ORDER,
    )


def with_validity_intervals(
    cell_observations: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate observations by cell and `fetch_time`, and add `valid_to`.

    An observation is valid until it expires or is superseded by its `successor` in the cell, a
    struct of `fetch_time` and the `carried` columns. Each cell is processed in descending time
    order, in one-minute slices.
    """
    latest = keep_max_by(
        cell_observations, [*CELL_KEYS, "fetch_time"], ["observation_id"]
    )
    with_successor = with_running_aggregates(
        latest,
        keys=CELL_KEYS,
        order=[desc("fetch_time")],
        sliced_by=-floor_to(unix_seconds("fetch_time"), MINUTE),
        before={"successor": MergeableAggregate(F.min, struct("fetch_time", *carried))},
    )
    expiry = col("fetch_time") + timedelta(seconds=MAX_AGE_SECONDS)
    return with_successor.withColumn("valid_to", least("successor.fetch_time", expiry))


def _merge_closest_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `_MAX_SCAN_RANGES`, preserving the widest gaps."""
    gaps = [(end, start) for (_, end), (start, _) in pairwise(ranges) if end < start]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _explode_time_buckets(cell_observations: DataFrame, max_age: int) -> DataFrame:
    """Explode each observation to the time buckets it is valid in, with join fields in `_during`."""
    with_start = cell_observations.withColumn(
        "first_second", ceil_seconds("fetch_time")
    )
    latest = keep_max_by(with_start, [*CELL_KEYS, "first_second"], RECENCY_ORDER)
    intervals = with_next_time(latest, CELL_KEYS, "first_second", max_age).withColumn(
        "last_second", coalesce("next_time", col("first_second") + max_age) - 1
    )
    buckets = sequence(
        floor_to("first_second", _BUCKET_SECONDS),
        floor_to("last_second", _BUCKET_SECONDS),
        lit(_BUCKET_SECONDS),
    )
    join_columns = [*CELL_KEYS, "bucket", "first_second", "last_second"]
    return (
        intervals.withColumn("bucket", explode(buckets))
        .withColumn("_during", struct(*join_columns))
        .withColumnRenamed("fetch_time", "observed_at")
        .drop(*join_columns, "next_time", SLICE_COLUMN)
    )
