"""Flights labelled with their reported delays.

A flight is keyed by aircraft, callsign and UTC date.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyrisk.functions.times import utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import FLIGHT_KEYS
from skyrisk.operators.picking import keep_max_by, keep_min_by
from skyrisk.sources.messages import ARRIVAL_ORDER, decode_enriched

# Minimum delay (inclusive) for a flight to be labelled as delayed.
DELAYED_MINUTES = 15


def get_final_delays(reports: DataFrame) -> DataFrame:
    """Return the latest report per flight, dropping flights whose latest delay is null."""
    latest = keep_max_by(
        filter_not_null(reports, *FLIGHT_KEYS),
        FLIGHT_KEYS,
        ["reported_at", "report_id"],
    )
    known_delays = filter_not_null(latest, "delay_minutes")
    return known_delays.withColumn("delayed", col("delay_minutes") >= DELAYED_MINUTES)


def label_flights(messages: DataFrame, reports: DataFrame, *fields: str) -> DataFrame:
    """Join each flight's known delay to the `fields` of its first message with weather data.

    The first message reflects the data available while a prediction was still useful.
    """
    records = decode_enriched(
        messages, "icao24", "callsign", "timestamp", "weather_code", *fields
    )
    valid_records = filter_not_null(
        records.withColumn("flight_date", utc_date("timestamp")),
        *FLIGHT_KEYS,
        "weather"
    )
    first_records = keep_min_by(
        valid_records.select(*FLIGHT_KEYS, *ARRIVAL_ORDER, *fields),
        FLIGHT_KEYS,
        ARRIVAL_ORDER,
    )
    return first_records.drop(*ARRIVAL_ORDER).join(
        get_final_delays(reports), list(FLIGHT_KEYS)
    )
