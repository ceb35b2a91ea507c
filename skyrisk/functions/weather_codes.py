"""Labels for WMO weather codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at

from skyrisk.functions import ColumnOrName, as_column

UNKNOWN_WEATHER = "Unknown"

# WMO weather interpretation codes and their descriptions, by condition group.
CONDITIONS = {
    "Clear": {0: "Clear sky", 1: "Mainly clear"},
    "Clouds": {2: "Partly cloudy", 3: "Overcast"},
    "Fog": {45: "Foggy", 48: "Depositing rime fog"},
    "Drizzle": {51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle"},
    "Rain": {
        61: "Slight rain",
        63: "Moderate rain",
        65: "Heavy rain",
        80: "Slight rain showers",
        81: "Moderate rain showers",
        82: "Violent rain showers",
    },
    "Snow": {
        71: "Slight snow",
        73: "Moderate snow",
        75: "Heavy snow",
        77: "Snow grains",
        85: "Slight snow showers",
        86: "Heavy snow showers",
    },
    "Thunderstorm": {
        95: "Thunderstorm",
        96: "Thunderstorm with slight hail",
        99: "Thunderstorm with heavy hail",
    },
}


def is_condition(*groups: str, code: ColumnOrName = "weather_code") -> Column:
    """Check whether a weather code belongs to any of the given condition groups."""
    return as_column(code).isin(
        [wmo_code for group in groups for wmo_code in CONDITIONS[group]]
    )


def weather_main(code: ColumnOrName = "weather_code") -> Column:
    """Map a weather code to its condition group, such as `Rain`."""
    return _lookup_label(
        code,
        {wmo_code: group for group, codes in CONDITIONS.items() for wmo_code in codes},
    )


def weather_description(code: ColumnOrName = "weather_code") -> Column:
    """Map a weather code to its description, such as `Heavy rain`."""
    labels = {
        wmo_code: label
        for codes in CONDITIONS.values()
        for wmo_code, label in codes.items()
    }
    return _lookup_label(code, labels)


def _lookup_label(code: ColumnOrName, labels: dict[int, str]) -> Column:
    entries = ", ".join(f"{wmo_code}, '{label}'" for wmo_code, label in labels.items())
    matched_label = try_element_at(expr(f"map({entries})"), as_column(code))
    return coalesce(matched_label, lit(UNKNOWN_WEATHER))
