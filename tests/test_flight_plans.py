"""Test flight plan reconciliation and preflight route risk against hand-computed results."""

from skyrisk.plans.schedule.preflight import preflight_route_risk
from skyrisk.plans.schedule.reconciliation import flight_plan_reconciliation
from tests.builders import T0, airport, at, observation, plan, state, write_tables
from tests.compare import assert_rows

AIRPORTS = [airport(1), airport(2, latitude=42.5), airport(3, latitude=45.5)]


def track(callsign: str, *positions: tuple[int, bool, float]) -> list[dict]:
    return [
        state(
            seconds,
            len(callsign),
            callsign=callsign,
            on_ground=on_ground,
            latitude=latitude,
        )
        for seconds, on_ground, latitude in positions
    ]


def test_reconciliation_statuses_and_time_window_boundaries(spark, tmp_path):
    callsigns = ["A", "BB", "CCC", "DDDD"]
    plans = [
        plan(plan_id, callsign=callsign)
        for plan_id, callsign in enumerate(callsigns, 1)
    ]
    superseded = [plan(0, callsign="A"), plan(9, callsign="A", filed_at=at(-30_000))]
    input_dir = write_tables(
        tmp_path,
        airports=AIRPORTS,
        flight_plans=[*plans, *plans, *superseded],
        flight_states=[
            *track("A", (-7200, True, 40.5), (300, False, 41.0)),
            *track("BB", (-7201, True, 40.5), (0, False, 41.0), (36_000, True, 45.5)),
            *track("CCC", (0, False, 41.0), (60, True, 42.6), (120, True, 42.5)),
            *track("DDDD", (0, True, 40.5), (36_001, False, 41.0)),
        ],
        tracked_states=track("A", (3540, True, 42.58)) * 2,
    )
    assert_rows(
        flight_plan_reconciliation(spark, input_dir),
        [
            (1, "arrived", T0 + 300, T0 + 3540, 2, 300, -60),
            (2, "diverted", None, T0 + 36_000, 3, None, 32_400),
            (3, "unresolved", None, T0 + 60, None, None, -3540),
            (4, "unseen", None, None, None, None, None),
        ],
    )


def test_route_risk_is_max_point_risk_at_departure(spark, tmp_path):
    plans = [
        plan(1),
        plan(2, callsign="LOCAL", destination_id=1),
        plan(3, 7200, callsign="LATER"),
        plan(4, callsign="UNLISTED", destination_id=9),
    ]
    fog = {"weather_code": 45}
    weather = [
        observation(1, 0),
        observation(2, 0.001, **fog),
        observation(3, -3599.999, latitude=41.0, **fog),
        observation(4, -3600, latitude=42.5),
    ]
    input_dir = write_tables(
        tmp_path, airports=AIRPORTS, flight_plans=plans, weather_observations=weather
    )
    # The 222 km route has six sample points, two per grid cell at 40, 41 and 42 degrees north.
    assert_rows(
        preflight_route_risk(spark, input_dir),
        [
            (1, 6, 4, 2, "LOW", None, "HIGH", 0.7),
            (2, 2, 2, 0, "LOW", "LOW", "LOW", 0.1),
            (3, 6, 0, 0, None, None, None, None),
        ],
    )
