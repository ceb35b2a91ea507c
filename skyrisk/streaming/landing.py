"""Streaming ingestion of the raw topic into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from skyrisk.functions.times import utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import RECORD_KEYS
from skyrisk.operators.picking import keep_min_by
from skyrisk.schemas import DATE, FLIGHT_RECORD, LONG, MESSAGE, TIMESTAMP, record
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.messages import ARRIVAL_ORDER, MESSAGE_ID, decode_flights
from skyrisk.sources.outputs import AppendTable, MergeTable
from skyrisk.sources.tables import read_table
from skyrisk.sources.topics import Topic, raw_topic
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_batches
from skyrisk.streaming.replay import OrderedJob

_RECORD_KEY = ("icao24", "callsign", "timestamp")
_LANDING_SCHEMA = record(
    FLIGHT_RECORD,
    flight_date=DATE,
    msg_time=TIMESTAMP,
    msg_partition=LONG,
    msg_offset=LONG,
)
_STATE_FIELDS = (
    "callsign",
    "origin_country",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "on_ground",
)


class DedupedFlights(OrderedJob):
    """Appends the first message per aircraft, callsign and timestamp to a date-partitioned table.

    Duplicates can arrive days later, beyond any watermark, so each micro-batch is deduplicated
    against the target table. Only keys in the batch's date partitions and time range are read.
    """

    def __init__(self, spark: SparkSession, raw: Topic, folder: str) -> None:
        super().__init__(spark, folder)
        ordered_messages = self.in_arrival_order("raw", raw)
        is_invalid = col("icao24").isNull() | col("timestamp").isNull()
        self._messages = decode_flights(
            ordered_messages, keep_malformed=True
        ).withColumns(
            {
                "flight_date": utc_date("timestamp"),
                "skipped": is_invalid,
                "msg_value": when(is_invalid, col("msg_value")),
            }
        )
        self.records = AppendTable(
            self.spark, f"{folder}/records", _LANDING_SCHEMA, "flight_date"
        )
        self.set_aside = AppendTable(self.spark, f"{folder}/set_aside", MESSAGE)

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("landing", to_batches(self._messages, self._land))]

    def read(self) -> DataFrame:
        return self.records.read()

    def _land(self, messages: DataFrame, batch_label: str) -> None:
        with cached(messages):
            self.set_aside.append(messages.filter("skipped"), batch_label)
            valid_records = messages.filter(~col("skipped")).select(
                *_LANDING_SCHEMA.names
            )
            deduped = keep_min_by(valid_records, _RECORD_KEY, ARRIVAL_ORDER)
            time_range = valid_records.agg(
                F.min("timestamp"), F.max("timestamp")
            ).first()
            existing = self.records.read_touched_by(valid_records).filter(
                col("timestamp").between(*time_range)
            )
            join_condition = [
                deduped[key].eqNullSafe(existing[key]) for key in _RECORD_KEY
            ]
            self.records.append(
                deduped.join(existing, join_condition, "left_anti"), batch_label
            )


class LatestStates(StreamingJob):
    """Maintains each aircraft's latest state, seeded from `history` and upserted from the raw topic.

    All state fields come from the record with the latest event time, so late and replayed records
    never overwrite newer state. On ties, topic messages take precedence over historical records,
    and later messages over earlier ones.
    """

    def __init__(self, history: DataFrame, raw: DataFrame, folder: str) -> None:
        super().__init__(raw.sparkSession, folder)
        messages = decode_flights(raw, "icao24", "timestamp", *_STATE_FIELDS)
        self._updates = _to_state_rows(
            messages, "timestamp", MESSAGE_ID, from_topic=True
        )
        self._history = _to_state_rows(
            history, "snapshot_time", RECORD_KEYS, from_topic=False
        )
        self._table = MergeTable(self.spark, f"{folder}/aircraft", self._updates.schema)

    def prepare(self) -> None:
        if not self._table.load_count():
            self._table.replace(_merge_states(self._history))

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("upsert", to_batches(self._updates, self._upsert))]

    def read(self) -> DataFrame:
        source = when(col("origin.from_topic"), "topic").otherwise("history")
        return self._table.read().withColumn("source", source).drop("origin")

    def _upsert(self, updates: DataFrame, batch_label: str) -> None:
        self._table.merge(updates, _merge_states, batch_label)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic into a date-partitioned table and return the deduplicated records."""
    job = DedupedFlights(spark, raw_topic(data_dir), new_scratch_path(spark, "landed"))
    position_cols = ("latitude", "longitude", "baro_altitude", "on_ground")
    return job.catch_up().select(
        *_RECORD_KEY, "flight_date", *MESSAGE_ID, *position_cols
    )


def aircraft_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each aircraft from the stored history and the raw topic."""
    history = read_table(spark, data_dir, "flight_states")
    raw = raw_topic(data_dir).stream(spark)
    return LatestStates(
        history, raw, new_scratch_path(spark, "latest-states")
    ).catch_up()


def _to_state_rows(
    records: DataFrame, time_col: str, tiebreak_cols: tuple[str, str], from_topic: bool
) -> DataFrame:
    """Project records onto the state schema; `origin` identifies the source and breaks ties."""
    origin = struct(
        lit(from_topic).alias("from_topic"), array(*tiebreak_cols).alias("place")
    )
    return filter_not_null(records, "icao24", time_col).select(
        "icao24",
        col(time_col).alias("first_time"),
        col(time_col).alias("state_time"),
        *_STATE_FIELDS,
        origin.alias("origin"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    latest = F.max(struct("state_time", "origin", *_STATE_FIELDS)).alias("latest")
    merged = states.groupBy("icao24").agg(
        F.min("first_time").alias("first_time"), latest
    )
    return merged.select("icao24", "first_time", "latest.*")
