"""Stated delay risk aggregated by country, grid cell, hour and airline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from skyrisk.functions.flights import UNKNOWN_COUNTRY, extract_airline_code
from skyrisk.functions.geo import CELL_KEYS, cell_columns, grid_edge
from skyrisk.functions.risk import HIGH, LEVEL_COLUMNS, count_levels
from skyrisk.functions.times import HOUR, floor_to, utc_date
from skyrisk.operators import filter_not_null
from skyrisk.sources.messages import decode_enriched
from skyrisk.sources.tables import read_table

ZOOM_DEGREES = (1, 5, 10)


def roll_up_countries(messages: DataFrame) -> DataFrame:
    """Roll up messages, aircraft and mean delay probability by day, country and risk level.

    `depth` is the number of grouping columns, which distinguishes subtotals from null-key groups.
    """
    dimensions = ("flight_date", "origin_country", "risk_level")
    records = decode_enriched(
        messages,
        "timestamp",
        "icao24",
        "origin_country",
        "risk_level",
        "delay_probability",
    ).withColumn("flight_date", utc_date("timestamp"))
    depth = len(dimensions) - bit_count(grouping_id())
    return (
        records.rollup(*dimensions)
        .agg(
            depth.alias("depth"),
            count("*").alias("messages"),
            count_distinct("icao24").alias("aircraft"),
            avg("delay_probability").alias("avg_delay_prob"),
        )
        .select("depth", *dimensions, "messages", "aircraft", "avg_delay_prob")
    )


def build_risk_map(
    messages: DataFrame, zoom_degrees: Sequence[int] = ZOOM_DEGREES
) -> DataFrame:
    """Return the risk distribution and most frequent weather per non-empty cell and zoom level.

    Cell sizes are whole degrees. Messages are pre-aggregated once by one-degree cell, and those
    counts are summed for each zoom level.
    """
    records = decode_enriched(
        messages,
        "latitude",
        "longitude",
        "weather_main",
        "risk_level",
        "delay_probability",
    )
    base_cells = (
        filter_not_null(records, "latitude", "longitude")
        .withColumns(cell_columns())
        .groupBy(*CELL_KEYS, "weather_main")
        .agg(
            count("*").alias("messages"),
            *count_levels(),
            F.sum("delay_probability").alias("probability_sum"),
            count("delay_probability").alias("probabilities"),
        )
    )
    counts = [F.sum(name).alias(name) for name in ("messages", *LEVEL_COLUMNS)]
    size = col("cell_degrees")
    by_condition = (
        base_cells.withColumn("cell_degrees", explode(lit(list(zoom_degrees))))
        .withColumns(
            {"south": grid_edge("cell_lat", size), "west": grid_edge("cell_lon", size)}
        )
        .groupBy("cell_degrees", "south", "west", "weather_main")
        .agg(
            *counts,
            *[F.sum(name).alias(name) for name in ("probability_sum", "probabilities")],
        )
    )
    frequency_order = when(
        col("weather_main").isNotNull(), struct(-col("messages"), "weather_main")
    )
    return by_condition.groupBy("cell_degrees", "south", "west").agg(
        *counts,
        try_divide(F.sum("probability_sum"), F.sum("probabilities")).alias(
            "avg_delay_prob"
        ),
        min_by("weather_main", frequency_order).alias("main_condition"),
    )


def compute_hourly_country_trends(messages: DataFrame) -> DataFrame:
    """Return gap-filled hourly HIGH risk counts per country, with 24-hour share and change.

    The windows run over hourly aggregates, so even the busiest country has only 24 rows per day.
    """
    counts = (
        decode_enriched(messages, "origin_country", "risk_level")
        .groupBy(
            coalesce("origin_country", lit(UNKNOWN_COUNTRY)).alias("country"),
            floor_to(unix_seconds("msg_time"), HOUR).alias("active_hour"),
        )
        .agg(
            count("*").alias("messages"),
            count_if(col("risk_level") == HIGH).alias("high"),
        )
    )
    next_active = lead("active_hour").over(
        Window.partitionBy("country").orderBy("active_hour")
    )
    is_active = (col("hour") == col("active_hour")).cast("int")
    gap_filled = (
        counts.withColumn("until", coalesce(next_active - HOUR, "active_hour"))
        .withColumn("hour", explode(sequence("active_hour", "until", lit(HOUR))))
        .withColumns({name: col(name) * is_active for name in ("messages", "high")})
    )
    country_window = Window.partitionBy("country").orderBy("hour")
    trailing_24h = country_window.rowsBetween(-23, Window.currentRow)
    return gap_filled.select(
        "country",
        timestamp_seconds("hour").alias("hour_start"),
        "messages",
        "high",
        try_divide(
            F.sum("high").over(trailing_24h), F.sum("messages").over(trailing_24h)
        ).alias("high_share_24h"),
        (col("high") - lag("high", 24).over(country_window)).alias("high_change_24h"),
    )


def rank_operators(messages: DataFrame) -> DataFrame:
    """Rank airlines per day by the share of their flights that encountered HIGH risk.

    Three-letter codes allow at most 17,576 airlines, which bounds each daily window partition.
    """
    records = decode_enriched(messages, "icao24", "callsign", "timestamp", "risk_level")
    keyed_records = records.withColumns(
        {"flight_date": utc_date("timestamp"), "operator": extract_airline_code()}
    )
    operator_stats = (
        filter_not_null(keyed_records, "icao24", "timestamp", "operator")
        .groupBy("flight_date", "operator", "icao24", "callsign")
        .agg(bool_or(col("risk_level") == HIGH).alias("met_high"))
        .groupBy("flight_date", "operator")
        .agg(count("*").alias("flights"), count_if("met_high").alias("high_flights"))
        .withColumn("high_share", col("high_flights") / col("flights"))
    )
    rank_order = (desc("high_share"), desc("flights"), "operator")
    rank = row_number().over(Window.partitionBy("flight_date").orderBy(*rank_order))
    return operator_stats.withColumn("place", rank)


def country_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enriched traffic by day, country and risk level, with subtotals and a grand total."""
    return roll_up_countries(read_table(spark, data_dir, "enriched_messages"))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay risk by grid cell at resolutions of one, five and ten degrees."""
    return build_risk_map(read_table(spark, data_dir, "enriched_messages"))


def hourly_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly HIGH risk counts per country, with trailing 24-hour share and daily change."""
    return compute_hourly_country_trends(
        read_table(spark, data_dir, "enriched_messages")
    )


def operator_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily airline ranking by share of flights that encountered HIGH risk."""
    return rank_operators(read_table(spark, data_dir, "enriched_messages"))
