"""The flat feature table built from enriched records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maps the 20 feature columns, in table order, to their source fields in an enriched record.
FEATURE_SOURCES = {
    "callsign": "callsign",
    "origin_country": "origin_country",
    "latitude": "latitude",
    "longitude": "longitude",
    "altitude_m": "baro_altitude",
    "velocity_ms": "velocity",
    "vertical_rate_ms": "vertical_rate",
    "heading_deg": "true_track",
    "temperature_c": "weather.temperature",
    "humidity_pct": "weather.humidity",
    "pressure_hpa": "weather.pressure",
    "wind_speed_ms": "weather.wind_speed",
    "wind_gusts_ms": "weather.wind_gusts",
    "cloud_cover_pct": "weather.clouds",
    "precipitation_mm": "weather.precipitation",
    "weather_condition": "weather.weather_main",
    "delay_risk": "delay_assessment.risk_level",
    "delay_probability": "delay_assessment.delay_probability",
    "timestamp": "timestamp",
    "fetch_time": "fetch_time",
}


def build_feature_table(enriched: DataFrame, *leading_columns: str) -> DataFrame:
    """Flatten enriched records into the feature columns, preceded by any `leading_columns`."""
    features = [col(source).alias(name) for name, source in FEATURE_SOURCES.items()]
    return enriched.select(*leading_columns, *features)
