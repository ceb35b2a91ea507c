"""Dashboard panels: totals, country ranking and lists of the latest messages.

Panels take the output of `decode_dashboard_records`. All counts are of messages, not aircraft.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from skyrisk.functions.flights import NO_CALLSIGN, UNKNOWN_COUNTRY
from skyrisk.functions.risk import HIGH, MEDIUM, UNKNOWN_LEVEL, count_levels
from skyrisk.functions.times import hour_start
from skyrisk.functions.units import (
    MPH_PER_MS_SHORT,
    metres_to_feet,
    ms_to_mph,
    round_to_integer,
)
from skyrisk.functions.weather_codes import UNKNOWN_WEATHER
from skyrisk.operators.picking import top_n, last_overall
from skyrisk.operators.sequences import (
    MergeableAggregate,
    earlier,
    with_running_aggregates,
)
from skyrisk.session import truncate_lineage
from skyrisk.sources.messages import ARRIVAL_ORDER, decode_enriched
from skyrisk.sources.tables import read_table

TOP_COUNTRIES = 5
MAX_ALERTS = 10
MAX_RECENT_FLIGHTS = 100
MAX_FEED_ENTRIES = 20

_OVERFETCH_FACTOR = 100

# Display defaults for missing fields.
DEFAULTS = {
    "callsign": NO_CALLSIGN,
    "origin_country": UNKNOWN_COUNTRY,
    "weather_main": UNKNOWN_WEATHER,
    "risk_level": UNKNOWN_LEVEL,
    "baro_altitude": 0.0,
    "velocity": 0.0,
    "temperature": 0.0,
    "wind_speed": 0.0,
    "delay_probability": 0.0,
}


def decode_dashboard_records(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode valid enriched messages to arrival columns and `fields`, with defaults for nulls."""
    fields = fields or tuple(DEFAULTS)
    records = decode_enriched(messages, *fields).select(*ARRIVAL_ORDER, *fields)
    return fill_defaults(records)


def fill_defaults(records: DataFrame) -> DataFrame:
    """Fill nulls with the dashboard defaults, leaving empty strings unchanged."""
    return records.fillna(
        {name: DEFAULTS[name] for name in records.columns if name in DEFAULTS}
    )


def count_by_country(records: DataFrame) -> DataFrame:
    """Return total and per-level message counts and the `first_arrival` for each `country`."""
    return records.groupBy(col("origin_country").alias("country")).agg(
        F.count("*").alias("messages"),
        *count_levels(),
        F.min(struct(*ARRIVAL_ORDER)).alias("first_arrival"),
    )


def top_countries(counts: DataFrame, count: int = TOP_COUNTRIES) -> DataFrame:
    """Return the top `count` rows of `count_by_country` by messages, with their rank as `place`.

    Ties are broken by earliest arrival.
    """
    return top_n(counts, [desc("messages"), "first_arrival"], count)


def rank_countries(counts: DataFrame) -> DataFrame:
    """Rank all countries using the same ordering as `top_countries`.

    Country names are free text, so cardinality may be very high.
    """
    first_hour = hour_start(unix_seconds("first_arrival.msg_time"))
    ranked = with_running_aggregates(
        counts,
        keys=[],
        order=[desc("messages"), "first_arrival"],
        sliced_by=struct(-col("messages"), first_hour),
        before={"ahead": MergeableAggregate(F.sum, lit(1))},
    )
    return ranked.select(
        *counts.columns, (zeroifnull("ahead") + 1).cast("int").alias("place")
    )


def alert_rows(records: DataFrame) -> DataFrame:
    """Select the arrival columns and alert list fields for each HIGH risk message."""
    return records.filter(col("risk_level") == HIGH).select(
        *ARRIVAL_ORDER,
        "callsign",
        col("origin_country").alias("country"),
        col("temperature").alias("temp"),
        col("wind_speed").alias("wind"),
        col("weather_main").alias("condition"),
        (col("delay_probability") * 100).alias("probability"),
    )


def recent_rows(records: DataFrame) -> DataFrame:
    """Select the arrival columns and the fields shown in the recent flights list."""
    return records.select(
        *ARRIVAL_ORDER,
        "callsign",
        col("baro_altitude").alias("altitude"),
        "velocity",
        col("risk_level").alias("risk"),
        col("temperature").alias("temp"),
    )


def get_latest_entries(
    messages: DataFrame, to_entries: Callable[[DataFrame], DataFrame], count: int
) -> DataFrame:
    """Return a stored topic's latest `count` list entries, numbered oldest first in `place`.

    The tail of the topic is located using only arrival times and is parsed first. If it yields
    too few entries, the whole topic is parsed as a fallback; the result is the same either way.
    """
    tail = _get_topic_tail(messages, count * _OVERFETCH_FACTOR)
    latest = truncate_lineage(
        last_overall(to_entries(decode_dashboard_records(tail)), ARRIVAL_ORDER, count)
    )
    if latest.count() == count:
        return latest
    return last_overall(
        to_entries(decode_dashboard_records(messages)), ARRIVAL_ORDER, count
    )


def format_feed(recent: DataFrame, count: int = MAX_FEED_ENTRIES) -> DataFrame:
    """Format the latest `count` of `recent_rows` in feet and mph with a badge, newest first."""
    risk = col("risk")
    badge = when(risk == HIGH, "badge-high").when(risk == MEDIUM, "badge-medium")
    return top_n(recent, [desc(name) for name in ARRIVAL_ORDER], count).select(
        "place",
        "callsign",
        round_to_integer(metres_to_feet("altitude")).alias("altitude_ft"),
        round_to_integer(ms_to_mph("velocity", MPH_PER_MS_SHORT)).alias("speed_mph"),
        F.round("temp", 1).alias("temp_c"),
        "risk",
        badge.otherwise("badge-low").alias("badge"),
    )


def risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched messages overall and per risk level for the dashboard summary."""
    records = _read_records(spark, data_dir, "risk_level")
    return records.agg(F.count("*").alias("total_flights"), *count_levels("_risk"))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by enriched message count, flagging the top five as `on_chart`."""
    records = _read_records(spark, data_dir, "origin_country", "risk_level")
    ranked = rank_countries(count_by_country(records))
    on_chart = col("place") <= TOP_COUNTRIES
    return ranked.select("country", "messages", "place", on_chart.alias("on_chart"))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest HIGH risk messages, oldest first."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return _select_display_columns(get_latest_entries(messages, alert_rows, MAX_ALERTS))


def recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest enriched messages, oldest first."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return _select_display_columns(
        get_latest_entries(messages, recent_rows, MAX_RECENT_FLIGHTS)
    )


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest enriched messages, newest first, formatted for display."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return format_feed(get_latest_entries(messages, recent_rows, MAX_FEED_ENTRIES))


def _read_records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return decode_dashboard_records(
        read_table(spark, data_dir, "enriched_messages"), *fields
    )


def _get_topic_tail(messages: DataFrame, min_messages: int) -> DataFrame:
    """Return the shortest tail of the topic, in whole seconds, that covers `min_messages`."""
    counts_by_second = messages.groupBy(
        unix_seconds("msg_time").alias("second")
    ).count()
    later_count = zeroifnull(
        F.sum("count").over(earlier(Window.orderBy(desc("second"))))
    )
    tail_seconds = (
        counts_by_second.orderBy(desc("second"))
        .limit(min_messages)
        .withColumn("later", later_count)
        .filter(col("later") < min_messages)
    )
    (cutoff,) = tail_seconds.agg(zeroifnull(F.min("second"))).first()
    return messages.filter(col("msg_time") >= timestamp_seconds(lit(cutoff)))


def _select_display_columns(ranked: DataFrame) -> DataFrame:
    display_cols = [
        name for name in ranked.columns if name not in ("place", *ARRIVAL_ORDER)
    ]
    return ranked.select("place", *display_cols)
