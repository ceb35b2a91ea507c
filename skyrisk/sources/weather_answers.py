"""Parse raw weather API responses: JSON objects with the measurements under `current`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyrisk.schemas import MEASURES, record
from skyrisk.sources.outcomes import OK, classify_response
from skyrisk.sources.strict_json import parse_json_object

# Maps column names to API field names where they differ.
_API_NAME_OVERRIDES = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "pressure": "pressure_msl",
    "wind_speed": "wind_speed_10m",
    "wind_direction": "wind_direction_10m",
    "wind_gusts": "wind_gusts_10m",
    "clouds": "cloud_cover",
}
_API_FIELD_NAMES = {
    name: _API_NAME_OVERRIDES.get(name, name) for name in MEASURES.names
}
_PAYLOAD_SCHEMA = record(
    current=record(
        **{_API_FIELD_NAMES[field.name]: field.dataType for field in MEASURES}
    )
)


def decode_weather(responses: DataFrame) -> DataFrame:
    """Add each response's measurements and its `outcome`: `ok` or the failure reason.

    Measurements are null for failed lookups.
    """
    parsed = parse_json_object(responses, col("payload"), _PAYLOAD_SCHEMA)
    has_weather = col("current").isNotNull()
    classified = parsed.withColumn(
        "outcome", classify_response(has_weather, "no_weather")
    )
    weather = when(col("outcome") == OK, col("current"))
    measures = {name: weather[api_name] for name, api_name in _API_FIELD_NAMES.items()}
    return classified.withColumns(measures).drop("payload", "current", "malformed")
