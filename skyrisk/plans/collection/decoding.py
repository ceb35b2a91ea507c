"""Jobs that decode raw API responses and messages into typed tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from skyrisk.functions.weather_codes import weather_description, weather_main
from skyrisk.operators.features import FEATURE_SOURCES, build_feature_table
from skyrisk.schemas import MEASURES
from skyrisk.session import new_scratch_path
from skyrisk.sources.feature_csv import read_feature_csv, write_feature_csv
from skyrisk.sources.messages import MESSAGE_ID, decode_enriched, decode_flights
from skyrisk.sources.outcomes import OK, UNREADABLE
from skyrisk.sources.tables import read_table
from skyrisk.sources.weather_answers import decode_weather

log = logging.getLogger(__name__)

_FLIGHT_FIELDS = (
    "icao24",
    "callsign",
    "origin_country",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
)


def write_by_outcome(df: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by `outcome`, log the failure count, and return the valid rows.

    Valid and failed rows are split in a single pass, so the input is parsed only once.
    """
    counts = Observation()
    failed_count = count_if(col("outcome") != OK).alias("failed")
    observed = df.observe(counts, failed_count, count("*").alias("total"))
    observed.write.partitionBy("outcome").parquet(path)
    log.info(
        "set %d of %d rows aside under %s",
        counts.get["failed"],
        counts.get["total"],
        path,
    )
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.filter(col("outcome") == OK).drop("outcome")


def write_weather(responses: DataFrame, path: str) -> DataFrame:
    """Write one weather record per request, partitioning failed requests by failure reason."""
    records = decode_weather(responses).select(
        "request_id",
        "latitude",
        "longitude",
        *MEASURES.names,
        weather_main().alias("weather_main"),
        weather_description().alias("weather_description"),
        "fetch_time",
        "outcome",
    )
    return write_by_outcome(records, path)


def write_enriched(messages: DataFrame, path: str) -> DataFrame:
    """Write flattened enriched messages, quarantining malformed ones with their raw bytes."""
    nested_fields = (
        "temperature",
        "wind_speed",
        "clouds",
        "weather_main",
        "risk_level",
    )
    fields = (*_FLIGHT_FIELDS, *nested_fields, "delay_probability")
    is_malformed = col("malformed")
    decoded = decode_enriched(messages, *fields, keep_malformed=True).select(
        *MESSAGE_ID,
        *fields,
        when(is_malformed, col("msg_value")).alias("unreadable_value"),
        when(is_malformed, UNREADABLE).otherwise(OK).alias("outcome"),
    )
    renamed = decoded.withColumnRenamed("weather_main", "weather_condition")
    return write_by_outcome(renamed, path).drop("unreadable_value")


def export_features(messages: DataFrame, path: str) -> None:
    """Build the feature table from all valid enriched messages and write it as CSV."""
    fields = [source.rpartition(".")[2] for source in FEATURE_SOURCES.values()]
    write_feature_csv(build_feature_table(decode_enriched(messages, *fields)), path)


def decode_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed weather record for every successful weather request."""
    responses = read_table(spark, data_dir, "weather_payloads")
    stored = write_weather(responses, new_scratch_path(spark, "weather-records"))
    return stored.drop("weather_description")


def decode_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw topic; malformed messages become flagged rows with null fields."""
    fields = (*_FLIGHT_FIELDS, "vertical_rate", "true_track", "on_ground", "timestamp")
    messages = read_table(spark, data_dir, "flight_messages")
    decoded = decode_flights(messages, *fields, keep_malformed=True)
    return decoded.select(*MESSAGE_ID, "malformed", *fields)


def decode_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid enriched messages with their weather and assessment fields flattened."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return write_enriched(messages, new_scratch_path(spark, "enriched-records"))


def feature_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched topic's feature table to CSV and read it back."""
    path = new_scratch_path(spark, "features")
    export_features(read_table(spark, data_dir, "enriched_messages"), path)
    return read_feature_csv(spark, path)
