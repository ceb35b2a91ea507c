"""Jobs that publish stored records and archives to a topic."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, current_timestamp, lit

from skyrisk.functions.risk import UNKNOWN_LEVEL
from skyrisk.functions.times import format_iso_timestamp
from skyrisk.operators.flights import RECORD_KEYS
from skyrisk.schemas import FLIGHT_RECORD, LONG, TEXT
from skyrisk.session import new_scratch_path
from skyrisk.sources.archives import (
    parse_archive_records_with_json,
    filter_enriched_archives,
)
from skyrisk.sources.messages import decode_enriched, encode_messages, record_json
from skyrisk.sources.tables import read_table
from skyrisk.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


def publish_states(states: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish stored flight records and return the `published` and `refused` counts.

    A record is rejected if its message key, `icao24`, is null.
    """
    records = states.withColumns(
        {
            "timestamp": col("snapshot_time"),
            "fetch_time": format_iso_timestamp("fetch_time"),
        }
    )
    return _publish(
        records.withColumn("json", record_json(FLIGHT_RECORD)), topic, RECORD_KEYS
    )


def publish_archives(files: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish the records of readable enriched archives unchanged, including any extra fields."""
    return _publish(
        parse_archive_records_with_json(files, "icao24"), topic, ("file_name", "pos")
    )


def filter_latest_archive(files: DataFrame) -> DataFrame:
    """Filter to the enriched archive whose file name sorts last, without parsing file contents."""
    (latest_name,) = filter_enriched_archives(files).agg(F.max("file_name")).first()
    return files.filter(col("file_name") == (latest_name or ""))


def publish_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored flight records as keyed JSON messages and read them back."""
    topic = FolderTopic(new_scratch_path(spark, "raw-topic"))
    publish_states(read_table(spark, data_dir, "flight_states"), topic)
    return topic.read(spark, snapshot_id=LONG, pos=LONG).select(
        *RECORD_KEYS, col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def republish_latest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records of the latest enriched archive to a topic and read them back.

    If that archive is unreadable, nothing is published: falling back to an older one would
    present stale data as current.
    """
    topic = FolderTopic(new_scratch_path(spark, "enriched-topic"))
    publish_archives(
        filter_latest_archive(read_table(spark, data_dir, "archive_files")), topic
    )
    fields = ("callsign", "timestamp", "temperature", "wind_speed")
    messages = topic.read(spark, file_name=TEXT, pos=LONG)
    return decode_enriched(messages, *fields, "risk_level").select(
        "file_name",
        "pos",
        col("msg_key").cast("string"),
        *fields,
        coalesce("risk_level", lit(UNKNOWN_LEVEL)).alias("risk_level"),
    )


def _publish(
    records: DataFrame, topic: Topic, extra_cols: tuple[str, ...]
) -> dict[str, int]:
    """Publish the `json` column. Rows are counted separately, as not every sink reports metrics."""
    messages = encode_messages(records, col("json"), current_timestamp(), extra_cols)
    topic.publish(messages, uuid.uuid4().hex)
    null_keys = count_if(col("icao24").isNull())
    counts = records.agg(
        count("icao24").alias("published"), null_keys.alias("refused")
    ).first()
    log.info("published %d records, refused %d without a key", *counts)
    return counts.asDict()
