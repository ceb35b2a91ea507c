"""Live arrival estimates for planned flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds, when

from skyrisk.functions.flights import is_airborne
from skyrisk.functions.geo import great_circle_km
from skyrisk.functions.times import MINUTE, is_between, is_valid_epoch, utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.flight_plans import (
    EARLIEST_SECONDS,
    LATEST_SECONDS,
    join_active_plans,
    get_latest_plans,
    with_airport,
)
from skyrisk.operators.flights import AIRCRAFT_CALLSIGN_KEYS, filter_locatable_airborne
from skyrisk.plans.risk.labels import DELAYED_MINUTES
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.messages import MESSAGE_ID, decode_flights
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.tables import read_tables
from skyrisk.sources.topics import CACHEABLE_BATCH_BYTES, raw_topic
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_batches

_POSITION_FIELDS = (
    *AIRCRAFT_CALLSIGN_KEYS,
    "timestamp",
    "latitude",
    "longitude",
    "velocity",
)
_ESTIMATE_COLUMNS = ("remaining_km", "estimated_arrival", "delay_seconds")
_ESTIMATES_SCHEMA = """
    plan_id bigint, departure_date date, position_time bigint, msg_partition bigint,
    msg_offset bigint, remaining_km double, estimated_arrival bigint, delay_seconds bigint,
    first_late_time bigint
"""


class ArrivalEstimates(StreamingJob):
    """Maintains each planned flight's ETA from remaining great-circle distance and current speed.

    The estimate uses the latest position, and `first_late_time` is the earliest position time
    with a predicted delay of at least 15 minutes. Both merges are order-independent and
    idempotent, so late and duplicate messages are safe. Plans are loaded once per run; a
    superseded plan is excluded from the result on the next run.
    """

    def __init__(
        self, raw: DataFrame, plans: DataFrame, airports: DataFrame, folder: str
    ) -> None:
        super().__init__(raw.sparkSession, folder)
        airborne = filter_locatable_airborne(
            decode_flights(raw, "on_ground", *_POSITION_FIELDS)
        )
        moving = airborne.filter(is_airborne() & (col("velocity") > 0))
        self._fixes = moving.select(*_POSITION_FIELDS, *MESSAGE_ID)
        time_cols = ("scheduled_departure", "scheduled_arrival")
        scheduled_plans = with_airport(
            filter_not_null(get_latest_plans(plans), *time_cols),
            airports,
            "destination",
        )
        self._timetable = scheduled_plans.select(
            "plan_id", *AIRCRAFT_CALLSIGN_KEYS, *time_cols, "destination"
        )
        self._plans = MergeTable(self.spark, f"{folder}/plans", self._timetable.schema)
        self._estimates = MergeTable(
            self.spark, f"{folder}/estimates", _ESTIMATES_SCHEMA, "departure_date"
        )

    def prepare(self) -> None:
        """Write plans sorted by departure time so each micro-batch scans only its time range."""
        self._plans.replace(self._timetable.orderBy("scheduled_departure"))

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("estimates", to_batches(self._fixes, self._update))]

    def read(self) -> DataFrame:
        current_estimates = self._estimates.read().join(
            self._plans.read(), "plan_id", "left_semi"
        )
        return current_estimates.select(
            "plan_id", "position_time", *_ESTIMATE_COLUMNS, "first_late_time"
        )

    def _update(self, positions: DataFrame, batch_label: str) -> None:
        with cached(positions.filter(is_valid_epoch("timestamp"))) as valid_positions:
            min_time, max_time = valid_positions.agg(
                F.min("timestamp"), F.max("timestamp")
            ).first()
            if min_time is None:
                return
            departure_range = (min_time - LATEST_SECONDS, max_time + EARLIEST_SECONDS)
            is_in_range = is_between("scheduled_departure", *departure_range)
            matched_positions = join_active_plans(
                valid_positions, self._plans.read().filter(is_in_range), "timestamp"
            )
            self._estimates.merge(
                _merge_estimates(_estimate_arrivals(matched_positions)),
                _merge_estimates,
                batch_label,
            )


def stream_arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned flight's latest ETA and the time it was first predicted to be late."""
    raw = raw_topic(data_dir, CACHEABLE_BATCH_BYTES).stream(spark)
    plans, airports = read_tables(spark, data_dir, "flight_plans", "airports")
    return ArrivalEstimates(
        raw, plans, airports, new_scratch_path(spark, "arrivals")
    ).catch_up()


def _estimate_arrivals(matched_positions: DataFrame) -> DataFrame:
    """Estimate the arrival time and delay for each position matched to a flight plan.

    If the speed is so low that the arrival time overflows a long, the estimate is null and the
    flight is still flagged as late.
    """
    remaining_km = great_circle_km(
        "latitude", "longitude", "destination.latitude", "destination.longitude"
    )
    arrival_time = col("timestamp") + F.round(
        1000 * col("remaining_km") / col("velocity")
    )
    delay = arrival_time - unix_seconds("scheduled_arrival")
    return matched_positions.withColumn("remaining_km", remaining_km).withColumns(
        {
            "departure_date": utc_date(unix_seconds("scheduled_departure")),
            "position_time": col("timestamp"),
            "estimated_arrival": arrival_time.try_cast("long"),
            "delay_seconds": delay.try_cast("long"),
            "first_late_time": when(
                delay >= DELAYED_MINUTES * MINUTE, col("timestamp")
            ),
        }
    )


def _merge_estimates(estimates: DataFrame) -> DataFrame:
    merged = estimates.groupBy("plan_id", "departure_date").agg(
        F.max(struct("position_time", *MESSAGE_ID, *_ESTIMATE_COLUMNS)).alias("newest"),
        F.min("first_late_time").alias("first_late_time"),
    )
    return merged.select("plan_id", "departure_date", "newest.*", "first_late_time")
