"""Tests for non-obvious report rules, using manually computed expected values."""

import pytest

from skyrisk.plans.airports.conditions import find_high_risk_periods
from skyrisk.plans.airports.network import find_movements, find_trips, summarise_routes
from skyrisk.plans.dashboard.panels import (
    alert_rows,
    count_by_country,
    decode_dashboard_records,
    get_latest_entries,
    rank_countries,
)
from skyrisk.plans.dashboard.trend import build_trend_history
from skyrisk.plans.tracks.motion import (
    segment_legs,
    find_holding_patterns,
    find_position_jumps,
)
from skyrisk.plans.traffic.snapshots import preview_snapshots, profile_airborne
from tests.builders import (
    T0,
    airport,
    at,
    enriched_record,
    create_dataframe,
    message,
    messages,
    observation,
    state,
)
from tests.compare import assert_rows


@pytest.fixture
def states(spark):
    return lambda rows: create_dataframe(spark, "flight_states", rows)


@pytest.fixture
def airports(spark):
    return create_dataframe(
        spark, "airports", [airport(2), airport(1), airport(3, latitude=45.0)]
    )


def test_altitude_categories_include_lower_bound_and_null_is_high(states):
    altitudes = [2999.9, 3000, 9999.9, 10_000, None]
    rows = [
        state(pos=pos, baro_altitude=altitude) for pos, altitude in enumerate(altitudes)
    ]
    profile = profile_airborne(states([*rows, state(pos=9, on_ground=None)]))
    categories = ["Low", "Medium", "Medium", "High", "High"]
    assert_rows(profile.select("pos", "altitude_category"), enumerate(categories))


def test_preview_applies_limit_before_filtering_on_ground_flights(states):
    rows = [state(pos=0, on_ground=True), state(pos=5), state(pos=5), state(pos=7)]
    preview = preview_snapshots(states(rows), count=2)
    assert_rows(preview.select("flight_number", "total_flights"), [(2, 3)])


def test_trend_counts_are_as_of_first_message_in_each_second(spark):
    arrivals = [(0.1, "HIGH"), (0.9, "LOW"), (2, "MEDIUM")]
    rows = [
        message(n, enriched_record(level=level), t)
        for n, (t, level) in enumerate(arrivals)
    ]
    records = decode_dashboard_records(
        create_dataframe(spark, "enriched_messages", rows)
    )
    assert_rows(
        build_trend_history(records, points_shown=1),
        [(at(0), "00:00:00", 1, 0, 0, False), (at(2), "00:00:02", 1, 1, 1, True)],
    )


def test_tied_countries_rank_by_first_arrival(spark):
    rows = messages(*[{"origin_country": name} for name in ["B", "A", None, "A", "B"]])
    counts = count_by_country(
        decode_dashboard_records(create_dataframe(spark, "enriched_messages", rows))
    )
    ranked = rank_countries(counts).select("place", "country")
    assert_rows(ranked, [(1, "B"), (2, "A"), (3, "Unknown")])


def test_latest_alerts_have_no_lookback_limit(spark):
    alerts = [
        enriched_record(level="HIGH", callsign=name)
        for name in ("OLDEST", "OLD", "NEW")
    ]
    messages_df = create_dataframe(
        spark, "enriched_messages", messages(*alerts[:2], *[{}] * 1000, alerts[2])
    )
    latest = get_latest_entries(messages_df, alert_rows, count=2)
    assert_rows(latest.select("place", "callsign"), [(1, "OLD"), (2, "NEW")])


def test_legs_span_days_and_split_on_gap_landing_or_callsign_change(states):
    rows = [state(seconds) for seconds in range(-180_000, 1, 900)]
    rows += [
        state(901),
        state(960, on_ground=True),
        state(1000),
        state(1060, callsign="TST2"),
    ]
    legs = segment_legs(states(rows))
    assert_rows(
        legs.select(legs.start_time - T0, "points"),
        [(-180_000, 201), (901, 1), (1000, 1), (1060, 1)],
    )


@pytest.mark.parametrize(("seconds", "jumps"), [(50_037, 1), (50_038, 0)])
def test_antipodal_jump_is_flagged_only_above_max_speed(states, seconds, jumps):
    rows = [state(0), state(seconds, latitude=-40.5, longitude=79.5)]
    assert find_position_jumps(states(rows)).count() == jumps


def test_holding_pattern_requires_full_circle_in_one_direction(states):
    left_circle = [10, 250, 130, 10]
    partial_right_circle = [130, 250, 9.99]
    headings = enumerate(left_circle + partial_right_circle)
    patterns = find_holding_patterns(
        states([state(120 * n, true_track=heading) for n, heading in headings])
    )
    assert_rows(patterns, [("a00001", T0, T0 + 360, "TST1", "left", 360.0)])


def test_ground_time_spans_days_at_the_same_airport(states, airports):
    ground_states = [
        (0, False),
        (300, True),
        (500_000, True),
        (500_060, False),
        (500_361, True),
    ]
    rows = [state(seconds, on_ground=on_ground) for seconds, on_ground in ground_states]
    movements = find_movements(states(rows), airports)
    assert_rows(
        movements.select("movement", "airport_id", "ground_seconds"),
        [("landing", 1, None), ("takeoff", 1, 499_760)],
    )


def test_route_median_averages_two_middle_durations(states, airports):
    rows = []
    for pos, seconds in enumerate([1000, 1000, 2001, 21_600, 21_601]):
        aircraft = {"pos": pos, "icao24": f"a0000{pos}"}
        rows += [state(-10, on_ground=True, **aircraft), state(60, **aircraft)]
        rows.append(state(seconds - 10, on_ground=True, latitude=45.05, **aircraft))
    routes = summarise_routes(find_trips(states(rows), airports))
    assert_rows(routes, [(1, 3, 4, 4, 1500.5, 1)])


def test_high_risk_period_allows_gaps_up_to_one_hour_and_ends_at_calm_weather(
    spark, airports
):
    codes = {0: 45, 3600: 45, 7200.001: 45, 7300: 0}
    rows = [
        observation(n, t, weather_code=code)
        for n, (t, code) in enumerate(codes.items())
    ]
    periods = find_high_risk_periods(
        airports, create_dataframe(spark, "weather_observations", rows)
    )
    assert_rows(
        periods.filter("airport_id = 1").select(
            "spell_start", "spell_end", "observations"
        ),
        [(at(0), at(7200), 2), (at(7200.001), at(7300), 1)],
    )
