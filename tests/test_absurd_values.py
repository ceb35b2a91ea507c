"""A well-formed record with extreme values must never fail a job. All records are synthetic."""

import pytest

from skyrisk.catalog import named_queries
from tests import builders
from tests.awkward import generate_edge_case_tables
from tests.background import run_selected
from tests.builders import T0

EXTREME_TIMESTAMPS = [0, -1, T0 * 1000, T0 * 10**9, -T0 * 10**9]
EXTREME_NUMBERS = [-1e15, 1e15, 3e9, 1e-300, -0.0]
POSITION_AND_MOTION = (
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "true_track",
)


@pytest.fixture(scope="module")
def row_counts(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables()
    outliers = [
        {name: value} for name in POSITION_AND_MOTION for value in EXTREME_NUMBERS
    ]
    outliers += [
        dict.fromkeys(["timestamp", "snapshot_time", "time_position"], t)
        for t in EXTREME_TIMESTAMPS
    ]
    for row_id, overrides in enumerate(outliers, 10**9):
        weather = {
            "wind_speed": EXTREME_NUMBERS[row_id % len(EXTREME_NUMBERS)],
            "snowfall": 1e15,
        }
        record = builders.enriched_record(level="HIGH", measures=weather, **overrides)
        vectors = [[record[name] for name in builders.CRUISING_FLIGHT]] * 10
        payload = {"time": record["timestamp"], "states": vectors}
        new_rows = {
            "flight_states": builders.state(
                row_id % 100, snapshot_id=row_id, **overrides
            ),
            "state_payloads": builders.poll(row_id, payload),
            "weather_observations": builders.observation(
                row_id, **weather, **overrides
            ),
            "flight_messages": builders.message(row_id, record),
            "enriched_messages": builders.message(row_id, record),
            "archive_files": builders.archive(row_id, [record]),
        }
        for table, row in new_rows.items():
            tables[table].append(row)
    input_dir = builders.write_tables(tmp_path_factory.mktemp("absurd"), **tables)
    yield from run_selected(
        request, lambda name: len(named_queries()[name](spark, input_dir).toArrow())
    )


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_extreme_values(row_counts, name):
    assert row_counts[name].result() > 0
