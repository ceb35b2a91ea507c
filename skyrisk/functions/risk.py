"""The seven delay risk rules, as column expressions over weather measurements.

Rules are ordered, and the last matching rule sets the level, even if it is lower: heavy rain
downgrades a gale's HIGH to MEDIUM. A null measurement never triggers a rule.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count_if,
    format_string,
    get,
    lit,
    when,
)

from skyrisk.functions import ColumnOrName, as_column
from skyrisk.functions.units import format_decimal, format_wind_speed
from skyrisk.functions.weather_codes import is_condition, weather_main

LOW, MEDIUM, HIGH = LEVELS = ("LOW", "MEDIUM", "HIGH")
UNKNOWN_LEVEL = "UNKNOWN"

# Delay probability for each risk level.
DELAY_PROBABILITY = {HIGH: 0.7, MEDIUM: 0.3, LOW: 0.1}

# Maps each report column to the risk level it counts.
LEVEL_COLUMNS = {"high": HIGH, "medium": MEDIUM, "low": LOW}

RULE_MEASURES = (
    "clouds",
    "wind_speed",
    "wind_gusts",
    "weather_code",
    "rain",
    "snowfall",
)


class RiskThresholds(NamedTuple):
    """Exclusive rule thresholds for cloud cover (%), wind and gales (m/s) and rain (mm)."""

    cloud: float | Column = 90
    wind: float | Column = 15
    gale: float | Column = 20
    rain: float | Column = 5


DEFAULT_RISK_THRESHOLDS = RiskThresholds()


def rule_levels(
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
) -> dict[str, Column]:
    """Return each rule's risk level, in rule order; null where the rule does not match."""
    wind = col("wind_speed")
    return {
        "cloud": when(col("clouds") > thresholds.cloud, MEDIUM),
        "wind": when(wind > thresholds.gale, HIGH).when(wind > thresholds.wind, MEDIUM),
        "gusts": when(col("wind_gusts") > thresholds.gale, HIGH),
        "severe": when(is_condition("Thunderstorm", "Snow"), HIGH),
        "rain": when(is_condition("Rain") & (col("rain") > thresholds.rain), MEDIUM),
        "fog": when(is_condition("Fog"), HIGH),
        "snowfall": when(col("snowfall") > 0, HIGH),
    }


def risk_level(thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS) -> Column:
    """Return the level of the last matching rule, or LOW if none match."""
    return coalesce(*reversed(rule_levels(thresholds).values()), lit(LOW))


def risk_factors(thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS) -> Column:
    """Return an array with one explanation per matching rule, in rule order."""
    # Explanation message for each rule.
    explanations = {
        "cloud": format_string("Heavy cloud cover: %s%%", "clouds"),
        "wind": format_string("High winds: %s", format_wind_speed("wind_speed")),
        "gusts": format_string("Wind gusts: %s", format_wind_speed("wind_gusts")),
        "severe": format_string("Severe weather: %s", weather_main()),
        "rain": format_string("Heavy rain: %smm/h", format_decimal("rain")),
        "fog": lit("Low visibility: Fog"),
        "snowfall": format_string("Snowfall: %smm", format_decimal("snowfall")),
    }
    factors = [
        when(level.isNotNull(), explanations[rule])
        for rule, level in rule_levels(thresholds).items()
    ]
    return array_compact(array(*factors))


def format_risk_factors(factors: ColumnOrName = "risk_factors") -> Column:
    """Join an array of risk factors into a comma-separated string."""
    return array_join(factors, ", ")


def delay_probability(level: ColumnOrName = "risk_level") -> Column:
    """Map a risk level to its fixed delay probability; unknown levels are treated as LOW."""
    level = as_column(level)
    return (
        when(level == HIGH, DELAY_PROBABILITY[HIGH])
        .when(level == MEDIUM, DELAY_PROBABILITY[MEDIUM])
        .otherwise(DELAY_PROBABILITY[LOW])
    )


def severity(level: ColumnOrName = "risk_level") -> Column:
    """Map LOW, MEDIUM and HIGH to 0, 1 and 2; null for any other value."""
    level = as_column(level)
    return when(level == LOW, 0).when(level == MEDIUM, 1).when(level == HIGH, 2)


def severity_to_level(rank: ColumnOrName) -> Column:
    """Map a `severity` rank back to its risk level."""
    return get(lit(list(LEVELS)), as_column(rank).cast("int"))


def count_levels(suffix: str = "", level: ColumnOrName = "risk_level") -> list[Column]:
    """Build a row count aggregate per level, aliased `high`, `medium` and `low` plus `suffix`."""
    return [
        count_if(as_column(level) == level_value).alias(name + suffix)
        for name, level_value in LEVEL_COLUMNS.items()
    ]
