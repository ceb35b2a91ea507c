"""Summaries and previews of archived collection runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from skyrisk.functions.risk import (
    HIGH,
    LEVEL_COLUMNS,
    count_levels,
    format_risk_factors,
)
from skyrisk.operators.picking import top_n_per_group
from skyrisk.sources.archives import parse_archive_records
from skyrisk.sources.tables import read_table


def risk_mix(level_col: str = "risk_level", counted: str = "*") -> list[Column]:
    """Return aggregates for the `total` count of `counted` and per-level counts and percentages."""
    total = F.count(counted)

    def percentage(level: str) -> Column:
        return F.round(try_divide(100 * count_if(col(level_col) == level), total), 1)

    percentages = [
        percentage(level).alias(f"{name}_pct") for name, level in LEVEL_COLUMNS.items()
    ]
    return [total.alias("total"), *count_levels("_risk", level_col), *percentages]


def summarise_runs(files: DataFrame) -> DataFrame:
    """Return the risk distribution per readable archive; empty archives have null percentages."""
    records = parse_archive_records(files, "risk_level", keep_empty=True)
    return records.groupBy("file_name").agg(*risk_mix(counted="pos"))


def preview_high_risk_flights(files: DataFrame, count: int = 3) -> DataFrame:
    """Return the first `count` HIGH risk flights of each archive, with their risk factors."""
    display_fields = (
        "callsign",
        "latitude",
        "longitude",
        "baro_altitude",
        "weather_description",
    )
    records = parse_archive_records(
        files, *display_fields, "risk_level", "risk_factors"
    )
    high_risk = records.filter(col("risk_level") == HIGH)
    return top_n_per_group(high_risk, ["file_name"], ["pos"], count).select(
        "file_name",
        "place",
        "callsign",
        F.round("latitude", 2).alias("latitude"),
        F.round("longitude", 2).alias("longitude"),
        col("baro_altitude").alias("altitude_m"),
        col("weather_description").alias("description"),
        format_risk_factors().alias("risk_factors"),
    )


def preview_features(files: DataFrame, count: int = 10) -> DataFrame:
    """Return the five main features for the first `count` records of each archive."""
    records = parse_archive_records(
        files, "callsign", "temperature", "wind_speed", "weather_main", "risk_level"
    )
    return top_n_per_group(records, ["file_name"], ["pos"], count).select(
        "file_name",
        (col("place") - 1).cast("long").alias("pos"),
        "callsign",
        col("temperature").alias("temperature_c"),
        col("wind_speed").alias("wind_speed_ms"),
        col("weather_main").alias("weather_condition"),
        col("risk_level").alias("delay_risk"),
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each risk level per archived collection run."""
    return summarise_runs(read_table(spark, data_dir, "archive_files"))


def high_risk_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three HIGH risk flights of each archived collection run."""
    return preview_high_risk_flights(read_table(spark, data_dir, "archive_files"))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten feature rows of each archived collection run."""
    return preview_features(read_table(spark, data_dir, "archive_files"))
