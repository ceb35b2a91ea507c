"""Aircraft telemetry and weather-driven delay risk on Apache Spark."""

__version__ = "0.1.0"
