"""Generate small tables covering the edge cases allowed in the input data.

Timestamps fall on and around every threshold, positions include the poles and the antimeridian,
a third of the rows share one ICAO address, and fields may be missing or mistyped. All data,
including the corrupted text, is synthetic.
"""

import json
from datetime import timedelta
from random import Random

from tests import builders
from tests.builders import T0, at

POSITIONS = [
    (40.5, -100.5),
    (40.55, -100.45),
    (41.0, -100.0),
    (41.5, -101.5),
    (39.99, -99.01),
    (24.396308, -125.0),
    (49.384358, -66.93457),
    (-33.9, 151.2),
    (10.5, 179.99),
    (10.5, -179.99),
    (89.99, 20.0),
    (89.99, -160.0),
]
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (40.5, 0.0),
    (139.5, 79.5),
    (40.5, 259.5),
    (None, -100.5),
    (40.5, None),
]
ICAO_ADDRESSES = ["000000", "000000", "a00001", "A00001", "b00002", "c0003\n"]
CALLSIGNS = ["ABC1", "ABC22", "XYZ9", "abc1", " ABC1", "N/A", ""]
COUNTRIES = [
    "Testland",
    "testland ",
    'The "Isles", North',
    "Åland",
    "Åland",
    "Two\r\nLines",
    "",
]
LEVELS = ["LOW", "MEDIUM", "HIGH", "HIGH", "HIGH", "high", "SEVERE", "UNKNOWN"]
GAP_SECONDS = [
    0,
    1,
    29,
    30,
    60,
    60,
    60,
    60,
    60,
    60,
    120,
    121,
    300,
    301,
    900,
    901,
    3600,
    21_600,
]
WRONG_TYPES = ["n/a", "12", 7, 2.5, True, [], {"a": 1}]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[]",
    b"[{}]",
    b"42",
    b"null",
    b"{'a': 1}",
    b"{} {}",
    b'{"a": "\xff"}',
]
MEASURE_VALUES = {
    "temperature": [-0.05, 10.25, 21.35],
    "humidity": [20, 55, 100],
    "pressure": [990.5, 1013.0],
    "wind_speed": [0.0, 10.0, 12.5, 15.0, 15.25, 15.35, 20.0, 20.1, 26.0],
    "wind_gusts": [0.0, 5.0, 17.0, 20.0, 20.05],
    "clouds": [0, 80, 90, 91, 96],
    "precipitation": [0.0, 6.0],
    "rain": [0.0, 2.0, 5.0, 5.25, 6.0],
    "snowfall": [0.0, 0.0, 0.0, 0.0, 0.14],
    "weather_code": [0, 1, 2, 3, 45, 55, 63, 65, 66, 75, 95],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = Random(seed)
    states = _generate_states(rng)
    raw, enriched = _generate_topics(rng, states)
    return {
        "flight_states": states,
        "state_payloads": _polls(rng, states),
        "weather_observations": _generate_observations(rng, states),
        "weather_payloads": _generate_weather_responses(rng),
        "flight_messages": raw,
        "enriched_messages": enriched,
        "archive_files": _generate_archives(rng, states),
        "delay_reports": _generate_reports(rng),
        "airports": [
            builders.airport(n, *coords)
            for n, coords in enumerate([*POSITIONS, POSITIONS[0]])
        ],
        "tracked_states": [
            row | {"snapshot_id": -1 - row["snapshot_id"]}
            for row in _generate_states(rng)
        ],
        "flight_plans": _plans(rng, states),
        "service_reports": [
            row | {"report_id": -1 - row["report_id"]} for row in _generate_reports(rng)
        ],
    }


def _generate_states(rng: Random) -> list[dict]:
    fleet = [{"icao24": address, "true_track": 0.0} for address in ICAO_ADDRESSES * 2]
    rows, seconds = [], -4000
    for snapshot_id in range(150):
        seconds += rng.choice(GAP_SECONDS) if snapshot_id % 30 > 10 else 60
        fetch_time = at(seconds + rng.choice([1.5, 2, 600, 600.000001, 86_400]))
        for index, aircraft in enumerate(fleet[: rng.choice([3, 10, 12, 12, 12])]):
            _advance_aircraft(rng, aircraft)
            fields = {name: value for name, value in aircraft.items() if name != "turn"}
            fields["time_position"] = T0 + seconds - rng.choice([0, 0, 30, 31, 60])
            row = builders.state(seconds, index * 25_000, **_with_nulls(rng, fields))
            row.update(
                snapshot_id=snapshot_id,
                callsign=aircraft["callsign"],
                fetch_time=fetch_time,
            )
            rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _advance_aircraft(rng: Random, aircraft: dict) -> None:
    transitions = {
        "callsign": (0.05, CALLSIGNS),
        "origin_country": (0.1, COUNTRIES),
        "on_ground": (0.3, [False, False, True]),
        "baro_altitude": (
            0.5,
            [-10.0, 2999.9, 3000.0, 3299.9, 3300.0, 10_000.0, 12_500.0],
        ),
        "velocity": (0.5, [0.0, 120.25, 500.0]),
        "squawk": (0.1, ["1200", "1200", "7500", "7700", "7700 "]),
        "turn": (0.1, [0, 19.99, 20, 90, -90, 180, -179.99]),
    }
    for name, (probability, values) in transitions.items():
        if name not in aircraft or rng.random() < probability:
            aircraft[name] = rng.choice(values)
    aircraft.update(
        _random_position(rng, POSITIONS[:5] * 9 + POSITIONS + EDGE_CASE_POSITIONS)
    )
    aircraft["true_track"] = round((aircraft["true_track"] + aircraft["turn"]) % 360, 2)


def _random_position(rng: Random, positions: list[tuple]) -> dict:
    return dict(zip(("latitude", "longitude"), rng.choice(positions)))


def _with_nulls(rng: Random, fields: dict) -> dict:
    return {
        name: None if rng.random() < 0.03 else value for name, value in fields.items()
    }


def _corrupt_fields(rng: Random, fields: dict) -> dict:
    retained = {name: value for name, value in fields.items() if rng.random() > 0.02}
    mistyped = {
        name: rng.choice(WRONG_TYPES) for name in retained if rng.random() < 0.02
    }
    return _with_nulls(rng, retained | mistyped)


def _random_measures(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in MEASURE_VALUES.items()}


def _seconds(row: dict) -> int:
    return row["snapshot_time"] - T0


def _flight_fields(row: dict) -> dict:
    return {name: row[name] for name in builders.CRUISING_FLIGHT}


def _enriched(rng: Random, row: dict) -> dict:
    weather = _random_measures(rng) | {
        "weather_main": rng.choice(["Rain", "Fog", "Éclair", ""])
    }
    record = builders.enriched_record(
        _seconds(row), rng.choice(LEVELS), weather, **_flight_fields(row)
    )
    record["delay_assessment"].update(
        risk_factors=rng.choice([[], ["Fog"], ["Wind, high", "Snow"]]),
        delay_probability=rng.choice([0.1, 0.3, 0.7]),
    )
    for nested_field in ("weather", "delay_assessment"):
        record[nested_field] = _corrupt_fields(rng, record[nested_field])
    return _corrupt_fields(rng, record)


def _generate_observations(rng: Random, states: list[dict]) -> list[dict]:
    rows = []
    for observation_id in rng.sample(range(10_000), 700):
        age = rng.choice([-0.000001, 0, 0, 0.4, 0.6, 1800, 3599.999999, 3600, 3600.5])
        base_time = rng.choice(
            [_seconds(rng.choice(states)), 3600 * rng.randrange(-2, 30)]
        )
        coords = _random_position(rng, POSITIONS[:5] * 3 + POSITIONS)
        fields = _with_nulls(rng, _random_measures(rng)) | coords
        rows.append(builders.observation(observation_id, base_time - age, **fields))
    return rows


def _generate_topics(rng: Random, states: list[dict]) -> tuple[list[dict], list[dict]]:
    raw, enriched = [], []
    for row in rng.sample(states, 900):
        sent_at = _seconds(row) + rng.choice(
            [0, 0, 0, 0.001, 2, 2, 600, 600.001, -7200, 90_000]
        )
        record = _corrupt_fields(
            rng, builders.flight_record(_seconds(row), **_flight_fields(row))
        )
        raw += [
            (record, sent_at + delay)
            for delay in rng.choice([[0], [0], [0], [0, 0, 300]])
        ]
        if rng.random() < 0.7:
            lag = rng.choice([-0.001, 0, 0.25, 3, 600, 600.001])
            enriched += [(_enriched(rng, row), sent_at + lag)] * rng.choice(
                [1, 1, 1, 2]
            )
    return _simulate_delivery(rng, raw), _simulate_delivery(rng, enriched)


def _simulate_delivery(rng: Random, events: list[tuple[dict, float]]) -> list[dict]:
    truncated = json.dumps(events[0][0]).encode()[:-1]
    malformed = [
        (value, rng.choice(events)[1])
        for value in [*MALFORMED_PAYLOADS, truncated, {}] * 2
    ]
    malformed.append((truncated, max(seconds for _, seconds in events) + 300.001))
    rows, offset = [], 0
    for value, seconds in sorted(events + malformed, key=lambda event: event[1]):
        offset += rng.choice([1] * 50 + [2**20])
        row = builders.message(offset, value, seconds, rng.randrange(3))
        rows.append(row | {"msg_key": rng.choice([b"key", b"", None])})
    rng.shuffle(rows)
    return rows


def _polls(rng: Random, states: list[dict]) -> list[dict]:
    def build_corrupt_vector(row: dict) -> object:
        callsign = rng.choice([None, "", "  ", "\tABC1 ", "A B  "])
        sensors = rng.choice([None, [], [3, 14]])
        fields = _corrupt_fields(
            rng, _flight_fields(row) | {"callsign": callsign, "sensors": sensors}
        )
        values = [fields.get(name) for name in builders.CRUISING_FLIGHT]
        malformed = [values[:7], values[:16], [*values, 1], [], None, 5, {}]
        return rng.choice([values] * 30 + malformed)

    payloads = [
        None,
        "",
        "<html>",
        "[]",
        '{"states": [[',
        {},
        {"states": None},
        {"states": "x"},
    ]
    polls = [
        builders.poll(poll_id, payload) for poll_id, payload in enumerate(payloads)
    ]
    for size in [0, 1, 9, 14, 20, 25, 30, 45, 70, 200] * 3:
        seconds = _seconds(rng.choice(states))
        time = rng.choice([T0 + seconds] * 6 + [None, "soon", 1.5])
        vectors = [build_corrupt_vector(row) for row in rng.sample(states, size)]
        payload = {"states": vectors, "time": time}
        status = rng.choice([200] * 12 + [None, 429, 503])
        polls.append(builders.poll(len(polls), payload, seconds + 1.000123, status))
    return polls


def _generate_weather_responses(rng: Random) -> list[dict]:
    api_names = {
        "temperature": "temperature_2m",
        "wind_speed": "wind_speed_10m",
        "wind_gusts": "wind_gusts_10m",
        "clouds": "cloud_cover",
    }
    rows = []
    for request_id in range(80):
        current = {
            api_names.get(name, name): value
            for name, value in _random_measures(rng).items()
        }
        well_formed = {"latitude": 1.0, "current": _corrupt_fields(rng, current)}
        payload = rng.choice(
            [well_formed] * 12 + [None, "{", {}, {"current": {}}, {"current": [1]}]
        )
        status = rng.choice([200] * 9 + [None, 500])
        response = builders.poll(request_id, payload, rng.choice([0, 60]), status)
        rows.append(
            {
                **response,
                "request_id": request_id,
                **_random_position(rng, POSITIONS[:-1]),
            }
        )
    return rows


def _generate_archives(rng: Random, states: list[dict]) -> list[dict]:
    def sample_records(size: int) -> list[dict]:
        return [_enriched(rng, row) for row in rng.choices(states[:40], k=size)]

    contents = ["", "[", "{}", "[] []", [], [{}], [*sample_records(3), 5], [None]]
    contents += map(sample_records, [3, 16, 30, 8, 20])
    files = [
        builders.archive(100 + index, content) for index, content in enumerate(contents)
    ]
    invalid_names = [
        "enriched_flights_999.json.tmp",
        "sample_flights_999.json",
        "Enriched_flights_9.json",
    ]
    return files + [
        builders.archive(0, sample_records(3)) | {"file_name": name}
        for name in invalid_names
    ]


def _generate_reports(rng: Random) -> list[dict]:
    rows = []
    for report_id in range(250):
        flight = {
            "icao24": rng.choice(ICAO_ADDRESSES),
            "callsign": rng.choice(CALLSIGNS),
        }
        row = _with_nulls(
            rng, flight | {"delay_minutes": rng.choice([-5, 0, 14, 15, 240])}
        )
        day = at(0).date() + timedelta(days=rng.randrange(-1, 3))
        row.update(
            report_id=report_id, flight_date=day, reported_at=at(rng.choice([0, 60]))
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _plans(rng: Random, states: list[dict]) -> list[dict]:
    rows = []
    for plan_id in rng.sample(range(10_000), 400):
        state = rng.choice(states)
        departure = _seconds(state) // 60 * 60 + rng.choice(
            [0, 7200, 7260, -36_000, -35_940]
        )
        fields = {
            "icao24": state["icao24"],
            "callsign": state["callsign"],
            "origin_id": rng.randrange(len(POSITIONS) + 2),
            "destination_id": rng.choice([0, 1, 2, rng.randrange(len(POSITIONS) + 2)]),
            "scheduled_departure": at(departure),
            "scheduled_arrival": at(departure + rng.choice([-600, 3600, 40_020])),
        }
        day = at(0).date() + timedelta(days=rng.randrange(-1, 3))
        version = {"flight_date": day, "filed_at": at(rng.choice([0, 0.000001]))}
        rows += [
            builders.plan(plan_id, **_with_nulls(rng, fields), **version)
        ] * rng.randint(1, 2)
    return rows
