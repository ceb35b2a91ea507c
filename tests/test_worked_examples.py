"""Tests for reports on small edge-case inputs with hand-calculated expected results."""

from datetime import date

import pytest

from skyrisk.plans.airports.network import ground_time_by_risk
from skyrisk.plans.dashboard import replays
from skyrisk.plans.dashboard.panels import risk_totals
from skyrisk.plans.quality import feeds, topics
from skyrisk.plans.risk import breakdowns, evidence
from skyrisk.plans.tracks.exposure import aircraft_risk_exposure
from skyrisk.plans.weather import coverage, rules
from skyrisk.plans.weather.storms import storm_traffic_impact
from tests.builders import (
    T0,
    airport,
    at,
    enriched_record,
    flight_record,
    message,
    messages,
    observation,
    poll,
    report,
    state,
    vector,
    write_tables,
)
from tests.compare import assert_rows

DAY_BEFORE = date(2025, 2, 28)
FIRST_DAY = date(2025, 3, 1)
FOG = {"weather_code": 45}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables; all others are empty."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_rollup_distinguishes_subtotals_from_null_groups(run):
    topic = messages(
        enriched_record(0, None), enriched_record(0), enriched_record(-1, icao24=None)
    )
    assert_rows(
        run(breakdowns.country_risk_rollup, enriched_messages=topic).drop(
            "avg_delay_prob"
        ),
        [
            (0, None, None, None, 3, 1),
            (1, DAY_BEFORE, None, None, 1, 0),
            (2, DAY_BEFORE, "Testland", None, 1, 0),
            (3, DAY_BEFORE, "Testland", "LOW", 1, 0),
            (1, FIRST_DAY, None, None, 2, 1),
            (2, FIRST_DAY, "Testland", None, 2, 1),
            (3, FIRST_DAY, "Testland", None, 1, 1),
            (3, FIRST_DAY, "Testland", "LOW", 1, 1),
        ],
    )


def test_heatmap_floors_coordinates_and_breaks_condition_ties_alphabetically(run):
    fog_record = enriched_record(
        0, "HIGH", {"weather_main": "Fog"}, latitude=44.9, longitude=-105.0
    )
    topic = messages(
        fog_record, enriched_record(latitude=40.0, longitude=-100.1), {"latitude": 40}
    )
    assert_rows(
        run(breakdowns.risk_heatmap, enriched_messages=topic),
        [
            (1, 44, -105, 1, 1, 0, 0, 0.1, "Fog"),
            (1, 40, -101, 1, 0, 0, 1, 0.1, "Clear"),
            (5, 40, -105, 2, 1, 0, 1, 0.1, "Clear"),
            (10, 40, -110, 2, 1, 0, 1, 0.1, "Clear"),
        ],
    )


def test_hourly_history_fills_gaps_and_uses_24_hour_rolling_window(run):
    topic = [
        message(0, enriched_record(level="HIGH"), 3599),
        message(1, enriched_record(), 86_400),
    ]
    assert_rows(
        run(breakdowns.hourly_risk_history, enriched_messages=topic).drop("country"),
        [
            (at(0), 1, 1, 1.0, None),
            *((at(3600 * hour), 0, 0, 1.0, None) for hour in range(1, 24)),
            (at(86_400), 1, 0, 0.0, -1),
        ],
    )


def test_operator_ranking_breaks_ties_by_flight_count_then_name(run):
    risk_levels = [
        ("ZZZ1", "HIGH"),
        ("ZZZ1", "LOW"),
        ("ZZZ2", "HIGH"),
        ("BBB1", "HIGH"),
    ]
    risk_levels += [("AAA1", "HIGH"), ("CCC1", "high"), ("N123", "HIGH")]
    topic = messages(
        *(
            enriched_record(level=level, callsign=callsign)
            for callsign, level in risk_levels
        )
    )
    assert_rows(
        run(breakdowns.operator_risk_ranking, enriched_messages=topic).drop(
            "flight_date"
        ),
        [
            ("ZZZ", 2, 2, 1.0, 1),
            ("AAA", 1, 1, 1.0, 2),
            ("BBB", 1, 1, 1.0, 3),
            ("CCC", 1, 0, 0.0, 4),
        ],
    )


def test_correlation_skips_incomplete_pairs_and_requires_nonzero_variance(run):
    readings = [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (99.0, None)]
    topic = messages(
        *(enriched_record(baro_altitude=x, velocity=y) for x, y in readings)
    )
    correlations = {
        row[:2]: row[2:]
        for row in run(evidence.feature_correlations, enriched_messages=topic).collect()
    }
    assert correlations["baro_altitude", "velocity"] == (3, pytest.approx(0.5))
    assert (
        correlations["baro_altitude", "clouds"] == (4, None) and len(correlations) == 91
    )


def test_backtest_uses_first_risk_level_and_latest_report(run):
    topic = messages(
        *(
            enriched_record(0, level, callsign=callsign)
            for level in ("HIGH", "LOW")
            for callsign in "AB"
        )
    )
    reports = [
        report(9, 0, callsign="A"),
        report(1, 15, 60, callsign="A"),
        report(2, 14, callsign="B"),
    ]
    assert_rows(
        run(
            evidence.rule_accuracy_backtest,
            enriched_messages=topic,
            delay_reports=reports,
        ),
        [("HIGH", 0.7, 2, 1, 0.5, 1, (0.09 + 0.49) / 2, 14.5)],
    )


def test_punctuality_excludes_flights_whose_latest_delay_is_null(run):
    delays = [("TST1", 14), ("TST2", 15), ("TST3", 500), ("TST3", None), ("N123", 99)]
    reports = [
        report(n, minutes, callsign=callsign)
        for n, (callsign, minutes) in enumerate(delays)
    ]
    result_df = run(evidence.operator_punctuality, delay_reports=reports)
    assert_rows(result_df, [(FIRST_DAY, "TST", 2, 0.5, 14.5, 15)])


def test_poll_validation_reports_outcome_and_invalid_vector_counts(run):
    states = [vector(), vector()[:16], vector(icao24=None), vector(latitude="n/a")]
    polls = [poll(1, {"states": states}), poll(2, {"states": states}, status=429)]
    polls += [poll(3, {"time": T0, "states": []}), poll(4, "<html>")]
    assert_rows(
        run(feeds.poll_validation_report, state_payloads=polls),
        [
            (1, "ok", 4, 1, 1, 1, False),
            (2, "rate_limited", 0, 0, 0, 0, None),
            (3, "no_states", 0, 0, 0, 0, None),
            (4, "unreadable", 0, 0, 0, 0, None),
        ],
    )


def test_records_are_flagged_stale_or_late_only_above_thresholds(run):
    at_threshold = state(time_position=T0 - 30, fetch_time=at(600), latitude=90.0)
    above_threshold = state(
        pos=1, time_position=T0 - 31, fetch_time=at(600.000001), latitude=90.1
    )
    incomplete = state(
        pos=2,
        icao24="A00001",
        callsign="",
        latitude=None,
        longitude=0.0,
        baro_altitude=None,
    )
    states = [at_threshold, above_threshold, above_threshold, incomplete]
    (daily_metrics,) = run(feeds.flight_data_quality, flight_states=states).collect()
    fields_not_equal_to_one = {
        name: count for name, count in daily_metrics.asDict().items() if count != 1
    }
    assert fields_not_equal_to_one == {
        "flight_date": FIRST_DAY,
        "records": 3,
        "shared_address": 2,
    }


def test_delivery_audit_counts_offset_gaps_and_duplicates_per_partition(run):
    raw_messages = [
        message(5, {}),
        message(6, {}),
        message(9, None),
        message(200_000, None) | {"msg_key": None},
    ]
    assert_rows(
        run(
            topics.topic_delivery_audit,
            flight_messages=[*raw_messages, message(7, {}, partition=1)],
        ),
        [
            ("raw", 0, 4, 5, 200_000, 199_992, 199_990, 1, 2, 1),
            ("raw", 1, 1, 7, 7, 0, 0, 0, 0, 0),
        ],
    )


def test_rescore_audit_classifies_risk_level_mismatches(run):
    cases = [("LOW", 15.0), ("LOW", 15.1), ("HIGH", 20.0), ("high", 20.1)]
    records = [
        enriched_record(0, level, {"wind_speed": wind_speed})
        for level, wind_speed in cases
    ]
    result_df = run(
        topics.risk_rescore_audit,
        enriched_messages=messages(*records, {"weather": None}),
    )
    assert_rows(
        result_df.drop("msg_partition", "icao24"),
        [
            (1, "LOW", "MEDIUM", "understated"),
            (2, "HIGH", "MEDIUM", "overstated"),
            (3, "high", "HIGH", "invalid"),
        ],
    )


def test_observation_is_valid_from_fetch_time_and_expires_at_one_hour(run):
    states = [state(seconds) for seconds in (-1, 0, 0, 3599, 3600)]
    result_df = run(
        coverage.enrich_flights_with_weather,
        flight_states=states,
        weather_observations=[observation(1, **FOG)],
    )
    assert_rows(
        result_df.select("snapshot_id", "risk_level", "delay_probability"),
        [(0, "HIGH", 0.7), (3599, "HIGH", 0.7)],
    )


def test_systematic_sampling_can_miss_all_high_risk_flights(run):
    states = [state(pos=pos, latitude=40.5 + pos % 2) for pos in range(20)]
    weather = [observation(1), observation(2, latitude=41.5, **FOG)]
    assert_rows(
        run(
            coverage.sampling_bias_report,
            flight_states=states,
            weather_observations=weather,
        ),
        [(FIRST_DAY, "LOW", 10, 10, 0.5, 1.0), (FIRST_DAY, "HIGH", 10, 0, 0.5, 0.0)],
    )


def test_diagonal_cell_counts_as_fallback_from_its_fetch_time(run):
    weather = [
        observation(1, -3500),
        observation(2, 200, latitude=41.9, longitude=-99.1),
    ]
    states = [state(seconds) for seconds in (99, 100, 199, 200)]
    result_df = run(
        coverage.weather_coverage_gaps,
        flight_states=states,
        weather_observations=weather,
    )
    assert_rows(result_df, [(40, -101, at(0), 4, 3, 1, 1)])


def test_heavy_rain_rule_downgrades_high_wind_risk(run):
    weather = [
        observation(n, wind_speed=21.0, weather_code=63, rain=rain)
        for n, rain in enumerate([5.0, 5.1, 5.1])
    ]
    assert_rows(
        run(
            rules.risk_rule_combinations,
            weather_observations=[*weather, observation(9)],
        ),
        [
            ("", "LOW", "LOW", 1, 0.25, False),
            ("2", "HIGH", "HIGH", 1, 0.25, False),
            ("2,5", "MEDIUM", "HIGH", 2, 0.5, True),
        ],
    )


def test_threshold_sweep_uses_exclusive_thresholds(run):
    sweep_df = run(
        rules.risk_threshold_sweep,
        weather_observations=[observation(1, wind_speed=12.0)],
    )
    assert sweep_df.count() == 54
    by_wind_limit_df = sweep_df.select(
        "wind_limit", "high", "medium", "low", "changed"
    ).distinct()
    assert_rows(
        by_wind_limit_df, [(10, 0, 1, 0, 1), (12, 0, 0, 1, 0), (15, 0, 0, 1, 0)]
    )


def test_exposure_counts_gaps_of_up_to_five_minutes(run):
    states = [state(seconds) for seconds in (-40, 0, 300, 601, 661)]
    weather = [observation(1, **FOG), observation(2, 500)]
    result_df = run(
        aircraft_risk_exposure, flight_states=states, weather_observations=weather
    )
    assert_rows(
        result_df,
        [("a00001", DAY_BEFORE, 0, 0, 0, 40), ("a00001", FIRST_DAY, 300, 0, 60, 0)],
    )


def test_risk_windows_are_end_exclusive_and_include_malformed_messages(run):
    warm_record = enriched_record(measures={"temperature": 20.0})
    topic = [
        message(0, enriched_record()),
        message(1, warm_record, 29.999),
        message(2, None, 30),
    ]
    assert_rows(
        run(replays.risk_window_stats, enriched_messages=topic),
        [
            ("LOW", at(0), at(30), 2, 0.1, 15.0, 3.0),
            (None, at(30), at(60), 1, None, None, None),
        ],
    )


def test_country_windows_count_only_flights_known_to_be_airborne(run):
    airborne_records = [
        flight_record(baro_altitude=1000.0, velocity=None),
        flight_record(baro_altitude=3000.0),
    ]
    topic = messages(
        *airborne_records, flight_record(on_ground=None), flight_record(on_ground=True)
    )
    result_df = run(replays.country_window_stats, flight_messages=topic)
    assert_rows(result_df, [("Testland", at(0), at(30), 2, 6561.68, 447.388, 9842.52)])


def test_alerts_require_exact_level_match_and_are_not_deduplicated(run):
    topic = messages(
        *(enriched_record(level=level) for level in ("HIGH", "high", "HIGH", "SEVERE"))
    )
    assert_rows(
        run(replays.high_risk_alerts, enriched_messages=topic).select("msg_offset"),
        [(0,), (2,)],
    )


def test_risk_totals_include_unknown_levels_and_exclude_malformed_messages(run):
    topic = messages(enriched_record(level="HIGH"), enriched_record(), {}, None)
    assert_rows(run(risk_totals, enriched_messages=topic), [(3, 1, 0, 1)])


def test_storm_impact_counts_only_traffic_in_storm_cells_and_hours(run):
    weather = [observation(7, 10, **FOG), observation(3, 3600, latitude=41.5, **FOG)]
    states = [state(0), state(0), state(3600), state(7199, latitude=41.5)]
    result_df = run(
        storm_traffic_impact, flight_states=states, weather_observations=weather
    )
    assert_rows(result_df, [(3, 2, at(0), at(3600), 2, 1)])


def test_turnarounds_are_grouped_by_risk_level_at_takeoff(run):
    on_ground_by_time = {0: False, 60: True, 360: False, 420: True, 500: False}
    result_df = run(
        ground_time_by_risk,
        flight_states=[
            state(seconds, on_ground=value)
            for seconds, value in on_ground_by_time.items()
        ],
        airports=[airport(1)],
        weather_observations=[observation(1, 361, **FOG)],
    )
    assert_rows(result_df, [(1, None, 1, 300.0, 300), (1, "HIGH", 1, 80.0, 80)])
