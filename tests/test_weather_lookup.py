"""Tests for the as-of join of flights to weather observations by grid cell and time."""

import math
from random import Random

import pytest

from skyrisk.operators.weather import (
    attach_weather,
    enrich_with_weather,
    prune_observations,
)
from skyrisk.schemas import ENRICHED_RECORD
from skyrisk.sources.polls import decode_state_vectors
from tests.builders import T0, at, create_dataframe, observation, poll, state, vector
from tests.compare import assert_rows


def test_observation_is_valid_from_fetch_time_and_expires_at_one_hour(spark):
    flights_df = create_dataframe(
        spark, "flight_states", map(state, [-1, 0, 3599, 3600, 10_000, 10_001, 13_600])
    )
    fetch_times = {1: 0, 2: 0, 9: 10_000.2, 3: 10_000.5}
    rows = [
        observation(observation_id, seconds)
        for observation_id, seconds in fetch_times.items()
    ]
    joined_df = attach_weather(
        flights_df, create_dataframe(spark, "weather_observations", rows), how="left"
    )
    assert_rows(
        joined_df.select("snapshot_id", "observation_id"),
        [
            (-1, None),
            (0, 2),
            (3599, 2),
            (3600, None),
            (10_000, None),
            (10_001, 3),
            (13_600, 3),
        ],
    )


@pytest.mark.parametrize(("cell_degrees", "max_age"), [(1, 3600), (0.5, 100), (5, 7)])
def test_lookup_matches_brute_force_search(spark, cell_degrees, max_age):
    rng = Random(2)

    def random_position() -> dict:
        return {"latitude": rng.uniform(-1, 1), "longitude": rng.uniform(-101, -99)}

    def get_grid_cell(row: dict) -> list[int]:
        return [
            math.floor(row[name] / cell_degrees) for name in ("latitude", "longitude")
        ]

    flights = [
        state(rng.randrange(9000), pos, **random_position()) for pos in range(300)
    ]
    observations = [
        observation(n, rng.randrange(20_000) / 4, **random_position())
        for n in range(600)
    ]
    expected = []
    for flight in flights:
        candidates = [
            (obs["fetch_time"], obs["observation_id"])
            for obs in observations
            if get_grid_cell(obs) == get_grid_cell(flight)
            and 0
            <= (flight["fetch_time"] - obs["fetch_time"]).total_seconds()
            < max_age
        ]
        if candidates:
            expected.append((flight["pos"], max(candidates)[1]))

    joined_df = attach_weather(
        create_dataframe(spark, "flight_states", flights),
        create_dataframe(spark, "weather_observations", observations),
        cell_degrees=cell_degrees,
        max_age=max_age,
    )
    assert expected
    assert_rows(joined_df.select("pos", "observation_id"), expected)


@pytest.fixture
def one_flight(spark):
    polls = [poll(1, {"time": T0 + 3600, "states": [vector(latitude=40.9)]})]
    return decode_state_vectors(create_dataframe(spark, "state_payloads", polls))


def test_enriched_record_uses_flight_position_and_observation_fetch_time(
    spark, one_flight
):
    fog_df = create_dataframe(
        spark, "weather_observations", [observation(1, 0.5, weather_code=45)]
    )
    enriched_df = enrich_with_weather(one_flight, fog_df).select(*ENRICHED_RECORD.names)
    assert enriched_df.schema.simpleString() == ENRICHED_RECORD.simpleString()

    record = enriched_df.first()
    assert (record.weather.latitude, record.weather.weather_description) == (
        40.9,
        "Foggy",
    )
    assert record.weather.fetch_time == at(0.5).isoformat()
    assert tuple(record.delay_assessment) == ("HIGH", ["Low visibility: Fog"], 0.7)


def test_prunes_expired_and_future_observations(spark, one_flight):
    rows = [
        observation(n, seconds) for n, seconds in enumerate([-1, 0.5, 3600, 3600.5])
    ]
    pruned_df = prune_observations(
        create_dataframe(spark, "weather_observations", rows), one_flight
    )
    assert_rows(pruned_df.select("observation_id"), [(1,), (2,)])
