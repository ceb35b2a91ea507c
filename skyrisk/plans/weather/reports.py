"""Labels, risk assessments and human-readable reports for weather observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, when

from skyrisk.functions.risk import LOW, format_risk_factors
from skyrisk.functions.units import format_wind_speed
from skyrisk.operators.weather import assess_conditions, describe_weather_code
from skyrisk.sources.tables import read_table

NO_RISK_REMARK = "Good flying conditions"


def format_reports(weather: DataFrame, *leading_cols: str) -> DataFrame:
    """Format each row's weather and delay risk for display, with any `leading_cols` first.

    Gusts, precipitation, rain and snowfall are null unless positive.
    """
    remarks = when(col("risk_level") == LOW, NO_RISK_REMARK).otherwise(
        format_risk_factors()
    )
    return assess_conditions(describe_weather_code(weather)).select(
        *leading_cols,
        format_string("(%.2f, %.2f)", "latitude", "longitude").alias("location"),
        concat_ws(" - ", "weather_main", "weather_description").alias("conditions"),
        format_wind_speed("wind_speed").alias("wind"),
        format_wind_speed(_positive_or_null("wind_gusts")).alias("gusts"),
        "wind_direction",
        _positive_or_null("precipitation").alias("precipitation_mm"),
        _positive_or_null("rain").alias("rain_mm"),
        _positive_or_null("snowfall").alias("snowfall_mm"),
        "risk_level",
        F.round(col("delay_probability") * 100).cast("int").alias("delay_percent"),
        remarks.alias("remarks"),
    )


def describe_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observation's weather code to its condition group and description."""
    observations = read_table(spark, data_dir, "weather_observations")
    return describe_weather_code(observations.select("observation_id", "weather_code"))


def assess_weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level, risk factors and delay probability of each observation."""
    observations = read_table(spark, data_dir, "weather_observations")
    return assess_conditions(describe_weather_code(observations)).select(
        "observation_id",
        "weather_main",
        "risk_level",
        format_risk_factors().alias("risk_factors"),
        "delay_probability",
    )


def weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable weather and delay report for each observation."""
    return format_reports(
        read_table(spark, data_dir, "weather_observations"), "observation_id"
    )


def _positive_or_null(col_name: str) -> Column:
    return when(col(col_name) > 0, col(col_name))
