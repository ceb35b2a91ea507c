"""Tests for delay risk rules and risk factor descriptions, using manually computed cases."""

from pyspark.sql.functions import col, size

from skyrisk.functions.risk import RiskThresholds, risk_level
from skyrisk.operators.weather import assess_conditions
from skyrisk.plans.weather.reports import format_reports
from skyrisk.sources.tables import read_table
from tests.builders import CALM_WEATHER, create_dataframe, observation

GALE_AND_RAIN = {
    "weather_code": 65,
    "clouds": 95,
    "wind_speed": 25,
    "wind_gusts": 30,
    "rain": 6,
}
AT_ALL_THRESHOLDS = {
    "weather_code": 63,
    "clouds": 90,
    "wind_speed": 15,
    "wind_gusts": 20,
    "rain": 5,
}
CASES = [
    ({}, "LOW", []),
    (dict.fromkeys(CALM_WEATHER), "LOW", []),
    (AT_ALL_THRESHOLDS, "LOW", []),
    ({"clouds": 91}, "MEDIUM", ["Heavy cloud cover: 91%"]),
    ({"wind_speed": 15.35}, "MEDIUM", ["High winds: 15.4m/s (34mph)"]),
    ({"wind_speed": 20.0}, "MEDIUM", ["High winds: 20.0m/s (45mph)"]),
    ({"wind_speed": 20.1}, "HIGH", ["High winds: 20.1m/s (45mph)"]),
    ({"wind_gusts": 20.1}, "HIGH", ["Wind gusts: 20.1m/s (45mph)"]),
    ({"weather_code": 95, "rain": 9.0}, "HIGH", ["Severe weather: Thunderstorm"]),
    ({"weather_code": 45}, "HIGH", ["Low visibility: Fog"]),
    ({"weather_code": 55, "rain": 9.0}, "LOW", []),
    ({"weather_code": 66, "rain": 9.0}, "LOW", []),
    ({"snowfall": 0.0004}, "HIGH", ["Snowfall: 0.0004mm"]),
    (
        {"weather_code": 65, "rain": 6.0, "snowfall": 0.14},
        "HIGH",
        ["Heavy rain: 6.0mm/h", "Snowfall: 0.14mm"],
    ),
]


def collect_risk_assessments(spark, *conditions: dict):
    rows = [observation(i, **overrides) for i, overrides in enumerate(conditions)]
    scored = assess_conditions(create_dataframe(spark, "weather_observations", rows))
    return scored.orderBy("observation_id").collect()


def test_each_rule_sets_risk_level_and_risk_factors(spark):
    rows = collect_risk_assessments(spark, *[overrides for overrides, _, _ in CASES])
    assert [(row.risk_level, row.risk_factors) for row in rows] == [
        case[1:] for case in CASES
    ]


def test_heavy_rain_rule_overrides_earlier_wind_rules(spark):
    (row,) = collect_risk_assessments(spark, GALE_AND_RAIN)
    assert (row.risk_level, row.delay_probability) == ("MEDIUM", 0.3)
    assert row.risk_factors == [
        "Heavy cloud cover: 95%",
        "High winds: 25.0m/s (56mph)",
        "Wind gusts: 30.0m/s (67mph)",
        "Heavy rain: 6.0mm/h",
    ]


def test_thresholds_are_configurable(spark):
    weather = create_dataframe(
        spark, "weather_observations", [observation(1, wind_speed=11.0)]
    )
    assert tuple(
        weather.select(risk_level(), risk_level(RiskThresholds(wind=10))).first()
    ) == (
        "LOW",
        "MEDIUM",
    )


def test_level_is_low_exactly_when_no_rule_fires(spark, sample_data):
    scored = assess_conditions(read_table(spark, sample_data, "weather_observations"))
    assert scored.filter(
        (col("risk_level") == "LOW") != (size("risk_factors") == 0)
    ).isEmpty()


def test_report_rounds_half_away_from_zero_and_omits_zero_gusts_and_rain(spark):
    calm = observation(
        1, latitude=1.005, longitude=-73.695, wind_speed=0.25, wind_gusts=0.0
    )
    report = format_reports(
        create_dataframe(spark, "weather_observations", [calm])
    ).first()
    assert (report.location, report.wind) == ("(1.01, -73.70)", "0.3m/s (1mph)")
    assert (report.gusts, report.rain_mm) == (None, None)
    assert (report.delay_percent, report.remarks) == (10, "Good flying conditions")
