"""Batch equivalents of the streaming analytics queries, for replaying stored topics.

They need neither state nor checkpoints, which makes them the cheaper way to backfill history.
"""

from pyspark.sql import DataFrame, SparkSession

from skyrisk.plans.dashboard.monitoring import alerts, country_windows, risk_windows
from skyrisk.sources.tables import read_table


def country_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored raw messages' traffic, altitude and speed per country and 30s window."""
    return country_windows(read_table(spark, data_dir, "flight_messages"))


def risk_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored enriched messages and average their weather per risk level and 30s window."""
    return risk_windows(read_table(spark, data_dir, "enriched_messages"))


def high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every HIGH risk message in the stored enriched topic."""
    return alerts(read_table(spark, data_dir, "enriched_messages"))
