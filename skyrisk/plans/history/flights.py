"""Date-partitioned history tables for enriched records and position reports."""

import calendar
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from skyrisk.functions.times import utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import RECORD_KEYS, deduplicate_records
from skyrisk.operators.picking import keep_max_by
from skyrisk.schemas import DATE, ENRICHED_RECORD, LONG, TEXT, record
from skyrisk.session import cached, truncate_lineage, new_scratch_path
from skyrisk.sources.archives import (
    list_archives,
    parse_archives,
    read_archives,
    explode_archives,
)
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.tables import read_table

log = logging.getLogger(__name__)

ARCHIVES_PER_LOAD = 10_000

_FLIGHT_RECORD_KEY = ("icao24", "callsign", "timestamp")
_POSITION_KEY = ("icao24", "time_position", "latitude", "longitude")


class EnrichedHistory:
    """History table of archived enriched records, partitioned by `flight_date`.

    Records are deduplicated by aircraft, callsign and timestamp, keeping the first occurrence in
    the latest archive. Loads are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        schema = record(ENRICHED_RECORD, flight_date=DATE, file_name=TEXT, pos=LONG)
        self.records = MergeTable(
            spark, f"{folder}/records", schema, partition_by="flight_date"
        )
        self.files = MergeTable(
            spark, f"{folder}/files", "file_name string, readable boolean"
        )

    def load(self, archive_files: DataFrame) -> None:
        """Upsert archive contents into `records` and track each file's read status in `files`."""
        with cached(parse_archives(archive_files).drop("file_text")) as archives:
            records = filter_not_null(explode_archives(archives), "icao24", "timestamp")
            updates = records.withColumn("flight_date", utc_date("timestamp"))
            self.records.merge(
                updates.select(*self.records.schema.names), _deduplicate_records
            )
            self.files.merge(
                archives.select("file_name", "readable"), _get_latest_status
            )

    def load_folder(self, archive_dir: str) -> None:
        """Load the enriched archives in `archive_dir` that have not yet been read successfully.

        Pending files are first marked unreadable, and empty files keep that status. A backlog is
        loaded in batches of `ARCHIVES_PER_LOAD`, so a failure loses only the current batch.
        """
        all_files = list_archives(self.spark, archive_dir)
        loaded_files = self.files.read().filter("readable")
        pending = truncate_lineage(
            all_files.join(loaded_files, "file_name", "left_anti")
        )
        self.files.merge(pending.withColumn("readable", lit(False)), _get_latest_status)
        while names := [
            name for (name,) in pending.orderBy("file_name").take(ARCHIVES_PER_LOAD)
        ]:
            log.info(
                "loading %d archives of %s, up to %s",
                len(names),
                archive_dir,
                names[-1],
            )
            self.load(read_archives(self.spark, archive_dir, names))
            pending = pending.filter(col("file_name") > names[-1])

    def unreadable_files(self) -> DataFrame:
        """Return the file names of archives that could not be loaded."""
        return self.files.read().filter(~col("readable")).select("file_name")


def compact_positions(states: DataFrame) -> DataFrame:
    """Deduplicate position reports, adding occurrence counts and first and last seen times."""
    detail_cols = ("callsign", "baro_altitude", "velocity", "on_ground")
    reports = deduplicate_records(
        filter_not_null(states, *_POSITION_KEY),
        *_POSITION_KEY,
        "snapshot_time",
        *detail_cols,
    )
    first_report = F.min(struct("snapshot_time", *RECORD_KEYS, *detail_cols))
    return reports.groupBy(*_POSITION_KEY).agg(
        utc_date("time_position").alias("position_date"),
        count("*").alias("sightings"),
        first_report.snapshot_time.alias("first_seen"),
        F.max("snapshot_time").alias("last_seen"),
        *[first_report[name].alias(name) for name in detail_cols],
    )


def write_position_history(
    states: DataFrame, path: str, since: date | None = None
) -> MergeTable:
    """Rebuild the position history from all stored `states`, optionally from `since` onward."""
    if since:
        states = states.filter(
            col("time_position") >= calendar.timegm(since.timetuple())
        )
    positions = compact_positions(states)
    history = MergeTable(
        states.sparkSession, path, positions.schema, partition_by="position_date"
    )
    history.replace(positions)
    return history


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all enriched archives into a date-partitioned history; reruns replace records."""
    history = EnrichedHistory(spark, new_scratch_path(spark, "enriched-history"))
    history.load(read_table(spark, data_dir, "archive_files"))
    return history.records.read().select(
        *_FLIGHT_RECORD_KEY,
        "flight_date",
        "file_name",
        "latitude",
        "longitude",
        "weather.temperature",
        "weather.wind_speed",
        "delay_assessment.risk_level",
    )


def position_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated, date-partitioned position history and read it back."""
    states = read_table(spark, data_dir, "flight_states")
    return write_position_history(
        states, new_scratch_path(spark, "position-history")
    ).read()


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return keep_max_by(records, _FLIGHT_RECORD_KEY, ["file_name", -col("pos")])


def _get_latest_status(files: DataFrame) -> DataFrame:
    return keep_max_by(files, ["file_name"], ["is_change", ~col("readable")])
