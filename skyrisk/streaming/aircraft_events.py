"""Per-aircraft event detection: risk changes, alert episodes and lost contacts.

These jobs keep their state in tables instead of Spark's per-key state store, which would send all
of a batch's messages for a hot key (a shared ICAO address) to one task. Each batch is first
pre-aggregated in parallel. Events are committed before the state, so a replayed batch sees the
same starting state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lag,
    lit,
    struct,
    unix_micros,
    unix_seconds,
)

from skyrisk.functions.flights import is_airborne
from skyrisk.functions.risk import LEVELS, severity
from skyrisk.functions.times import DAY, MICROS_PER_SECOND, floor_to, utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.picking import keep_min_by
from skyrisk.operators.sequences import (
    MergeableAggregate,
    aggregate_consecutive_rows,
    earlier,
    with_lookback_columns,
    with_running_aggregates,
)
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.messages import (
    ARRIVAL_ORDER,
    decode_enriched,
    decode_flights,
    decode_high_risk,
)
from skyrisk.sources.outputs import AppendTable, MergeTable
from skyrisk.sources.topics import Topic, enriched_topic, raw_topic
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_batches
from skyrisk.streaming.replay import OrderedJob

EPISODE_MAX_GAP_SECONDS = 300
CONTACT_TIMEOUT_SECONDS = 300

_RISK_CHANGES_SCHEMA = """
    icao24 string, change_time bigint, callsign string, from_level string, to_level string,
    gap_seconds bigint, worsened boolean
"""
_LOST_CONTACTS_SCHEMA = """
    icao24 string, last_heard timestamp, callsign string, latitude double, longitude double,
    baro_altitude double
"""
_CONTACT_FIELDS = ("callsign", "latitude", "longitude", "baro_altitude", "on_ground")
_EPISODE_AGGREGATES = {
    "start_time": MergeableAggregate(F.min, "start_time"),
    "end_time": MergeableAggregate(F.max, "end_time"),
    "alerts": MergeableAggregate(F.sum, "alerts"),
    "max_wind_speed": MergeableAggregate(F.max, "max_wind_speed"),
}


class RiskChanges(OrderedJob):
    """Appends an event whenever an aircraft's risk level changes.

    A message is accepted only if its timestamp is newer than that of all earlier arrivals, so late
    and duplicate messages emit no events. The state is the last accepted message per aircraft.
    """

    def __init__(self, spark: SparkSession, enriched: Topic, folder: str) -> None:
        super().__init__(spark, folder)
        messages = self.in_arrival_order("enriched", enriched)
        fields = ("icao24", "timestamp", "callsign", "risk_level")
        records = filter_not_null(
            decode_enriched(messages, *fields), "icao24", "timestamp"
        )
        self._levels = records.filter(col("risk_level").isin(*LEVELS)).select(
            *fields, struct(*ARRIVAL_ORDER).alias("arrival")
        )
        self._changes = AppendTable(
            self.spark, f"{folder}/changes", _RISK_CHANGES_SCHEMA
        )
        self._accepted = MergeTable(
            self.spark, f"{folder}/last_levels", self._levels.schema
        )

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("changes", to_batches(self._levels, self._advance))]

    def read(self) -> DataFrame:
        return self._changes.read()

    def _advance(self, levels: DataFrame, label: str) -> None:
        if self._accepted.has_load(label):
            return
        combined = self._accepted.read().unionByName(levels)
        successor = col("successor")
        with (
            cached(
                keep_min_by(combined, ["icao24", "timestamp"], ["arrival"])
            ) as deduplicated,
            cached(_find_level_boundaries(deduplicated)) as boundaries,
        ):
            changes = filter_not_null(boundaries, "successor").select(
                "icao24",
                successor.timestamp.alias("change_time"),
                successor.callsign.alias("callsign"),
                col("risk_level").alias("from_level"),
                successor.risk_level.alias("to_level"),
                (successor.timestamp - col("timestamp")).alias("gap_seconds"),
                (severity(successor.risk_level) > severity()).alias("worsened"),
            )
            self._changes.append(changes, label)
            self._accepted.replace(boundaries.filter(successor.isNull()), label)


class AlertEpisodes(StreamingJob):
    """Sessionizes each aircraft's HIGH risk messages into episodes, split at gaps over `max_gap`.

    Episodes are partitioned by date, so an arbitrarily late message rewrites only its own
    partition, where it may extend an episode or merge two. Episodes that span midnight are merged
    on read.
    """

    def __init__(
        self, enriched: DataFrame, folder: str, max_gap: int = EPISODE_MAX_GAP_SECONDS
    ) -> None:
        super().__init__(enriched.sparkSession, folder)
        high_risk = decode_high_risk(enriched, "icao24", "timestamp", "wind_speed")
        self._alerts = filter_not_null(high_risk, "icao24", "timestamp").select(
            "icao24",
            col("timestamp").alias("start_time"),
            col("timestamp").alias("end_time"),
            lit(1).cast("long").alias("alerts"),
            col("wind_speed").alias("max_wind_speed"),
            utc_date("timestamp").alias("episode_date"),
        )
        self._max_gap = max_gap
        self._table = MergeTable(
            self.spark,
            f"{folder}/episodes",
            self._alerts.schema,
            partition_by="episode_date",
        )

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("episodes", to_batches(self._alerts, self._fold_in))]

    def read(self) -> DataFrame:
        return self._join_close(self._table.read(), ["icao24"])

    def _fold_in(self, alerts: DataFrame, label: str) -> None:
        keys = ["icao24", "episode_date"]

        def merge_episodes(intervals: DataFrame) -> DataFrame:
            aggs = {
                name: agg
                for name, agg in _EPISODE_AGGREGATES.items()
                if name != "start_time"
            }
            agg_exprs = [agg.combine(name).alias(name) for name, agg in aggs.items()]
            return self._join_close(
                intervals.groupBy(*keys, "start_time").agg(*agg_exprs), keys
            )

        self._table.merge(alerts, merge_episodes, label)

    def _join_close(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        """Merge intervals that overlap or are at most `max_gap` seconds apart.

        Each interval must be at most a day long and have a unique start time within its key.
        """

        def previous_max_end(window: WindowSpec) -> dict[str, Column]:
            return {"reached": F.max("end_time").over(earlier(window))}

        ordered = with_lookback_columns(
            intervals, keys, "start_time", DAY + self._max_gap, previous_max_end
        )
        within_gap = col("start_time") - col("reached") <= self._max_gap
        return aggregate_consecutive_rows(
            ordered, keys, "start_time", within_gap, _EPISODE_AGGREGATES
        )


class LostContacts(OrderedJob):
    """Appends an event whenever an airborne aircraft sends no message for over `timeout` seconds.

    The latest arrival time on the topic acts as the watermark, so a lost contact is reported
    without waiting for the aircraft's next message. The state holds only the aircraft seen within
    the last `timeout` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Topic,
        folder: str,
        timeout: int = CONTACT_TIMEOUT_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        arrivals = self.in_arrival_order("raw", raw)
        messages = decode_flights(
            arrivals, "icao24", *_CONTACT_FIELDS, keep_malformed=True
        )
        self._contacts = messages.select("icao24", *ARRIVAL_ORDER, *_CONTACT_FIELDS)
        self._silence = timeout
        self._losses = AppendTable(
            self.spark, f"{folder}/losses", _LOST_CONTACTS_SCHEMA
        )
        self._pending = MergeTable(
            self.spark, f"{folder}/pending", self._contacts.schema
        )

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("losses", to_batches(self._contacts, self._advance))]

    def read(self) -> DataFrame:
        return self._losses.read()

    def _advance(self, contacts: DataFrame, label: str) -> None:
        """Detect lost contacts in a micro-batch and update the pending state.

        Messages are grouped into time buckets as long as the timeout, since only the last message
        in such a bucket can precede a lost contact.
        """
        if self._pending.has_load(label):
            return
        arrival_micros = unix_micros("msg_time")
        buckets = (
            self._pending.read()
            .unionByName(contacts)
            .groupBy(
                "icao24",
                floor_to(unix_seconds("msg_time"), self._silence).alias("slot"),
            )
            .agg(
                F.min(arrival_micros).alias("first_heard"),
                F.max(struct(*ARRIVAL_ORDER, *_CONTACT_FIELDS)).alias("last"),
            )
            .select("icao24", "slot", "first_heard", "last.*")
        )

        def next_arrival(descending_window: WindowSpec) -> dict[str, Column]:
            return {"next_heard": lag("first_heard").over(descending_window)}

        deadline = arrival_micros + self._silence * MICROS_PER_SECOND
        with_next = with_lookback_columns(
            buckets, ["icao24"], -col("slot"), self._silence, next_arrival
        )
        with cached(
            with_next.filter(~(col("next_heard") <= deadline).eqNullSafe(True))
        ) as gaps:
            (watermark,) = gaps.agg(F.max(arrival_micros)).first()
            lost = filter_not_null(gaps, "icao24").filter(
                is_airborne() & (deadline < watermark)
            )
            self._losses.append(lost.withColumnRenamed("msg_time", "last_heard"), label)
            self._pending.replace(gaps.filter(deadline >= watermark), label)


def stream_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per change in an aircraft's risk level."""
    folder = new_scratch_path(spark, "risk-changes")
    return RiskChanges(spark, enriched_topic(data_dir), folder).catch_up()


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each aircraft's repeated HIGH risk alerts into episodes, for one notification each."""
    enriched = enriched_topic(data_dir).stream(spark)
    return AlertEpisodes(enriched, new_scratch_path(spark, "alert-episodes")).catch_up()


def stream_lost_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event each time an airborne aircraft sent no message for over five minutes."""
    folder = new_scratch_path(spark, "lost-contacts")
    return LostContacts(spark, raw_topic(data_dir), folder).catch_up()


def _find_level_boundaries(levels: DataFrame) -> DataFrame:
    """Return the accepted messages whose `successor` is null or has a different risk level.

    A message's successor is the earliest arrival with a newer timestamp. The message is accepted
    if it arrived before its successor, which is then the next accepted message.
    """
    earliest = MergeableAggregate(
        F.min, struct("arrival", "timestamp", "callsign", "risk_level")
    )
    with_successor = with_running_aggregates(
        levels,
        keys=["icao24"],
        order=[desc("timestamp")],
        sliced_by=-floor(col("timestamp") / DAY),
        before={"successor": earliest},
    )
    successor = col("successor")
    is_accepted = col("arrival") < successor.arrival
    level_changed = col("risk_level") != successor.risk_level
    return with_successor.filter(successor.isNull() | (is_accepted & level_changed))
