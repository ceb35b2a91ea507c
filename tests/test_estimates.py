"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyrisk.definitions import load_sql_definition
from skyrisk.plans.traffic.sketches import (
    QUANTILES,
    AircraftSketches,
    approx_distinct_aircraft,
    approx_flight_quantiles,
)
from skyrisk.sources.topics import FolderTopic
from skyrisk.streaming.busiest_cells import BusiestCells, approx_busiest_cells
from tests.builders import add_file, messages
from tests.compare import collect_sorted_rows, run_sql


def test_approx_distinct_aircraft_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        """
        SELECT
            ['day_country', 'day', 'country', 'all'][1 + grouping(day, origin_country)],
            day, origin_country, count(DISTINCT icao24) AS aircraft
        FROM (SELECT *, make_timestamp(snapshot_time * 1000000)::DATE AS day FROM flight_states)
        GROUP BY CUBE (day, origin_country)
        HAVING aircraft > 0
        """,
        data_dir,
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_distinct_aircraft(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in collect_sorted_rows(exact)}, rel=0.05, abs=2
    )


def test_sketches_deduplicate_aircraft_across_overlapping_loads(spark, tmp_path):
    sketches = AircraftSketches(spark, str(tmp_path))
    for start_id, day in [(0, 0), (50_000, 0), (100_000, 1), (0, 0)]:
        sketches.add(
            spark.range(start_id, start_id + 100_000).select(
                F.hex("id").alias("icao24"),
                lit("Testland").alias("origin_country"),
                lit(day * 86_400).alias("snapshot_time"),
            )
        )
    overall = sketches.estimate().filter("scope = 'all'").first()
    assert overall.aircraft == pytest.approx(200_000, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        """
        SELECT origin_country, measure, list(value ORDER BY value)
        FROM (
            SELECT
                origin_country,
                baro_altitude * 3.28084 AS altitude_ft,
                velocity * 2.23694 AS speed_mph
            FROM flight_states WHERE NOT on_ground
        ) UNPIVOT (value FOR measure IN (altitude_ft, speed_mph))
        GROUP BY ALL
        """,
        data_dir,
    )
    readings = {row[:2]: row[2] for row in collect_sorted_rows(exact)}
    for row in approx_flight_quantiles(spark, data_dir).collect():
        values = readings.pop((row.origin_country, row.measure))
        assert row.readings == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]
    assert not readings


def assert_finds_busy_cells(result_df, counts: Counter, share: float) -> None:
    total = counts.total()
    reported = {(row.cell_row, row.cell_col): row for row in result_df.collect()}
    assert {cell for cell, count in counts.items() if count >= share * total} <= set(
        reported
    )
    for cell, row in reported.items():
        assert row.total == total
        assert counts[cell] >= 0.75 * share * total
        assert 0 <= counts[cell] - row.messages <= share * total / 4


def test_busiest_cells_stay_within_error_bounds_on_raw_topic(spark, data_dir):
    cells_sql = f"""
        SELECT floor(2 * latitude)::INT, floor(2 * longitude)::INT
        FROM ({load_sql_definition("raw_records")})
        WHERE on_ground IS NOT true AND latitude <> 0 AND longitude <> 0
    """
    counts = Counter(collect_sorted_rows(run_sql(cells_sql, data_dir)))
    assert_finds_busy_cells(approx_busiest_cells(spark, data_dir), counts, share=0.002)


def test_busiest_cells_stay_within_error_bounds_after_counter_eviction(spark, tmp_path):
    rng, counts = Random(5), Counter()
    for hot_row in (3, 4, 4):
        cell_rows = [hot_row] * 150 + [9] * 40 + rng.choices(range(10, 170), k=500)
        counts.update((row, 2) for row in cell_rows)
        values = [{"latitude": row / 2, "longitude": 1} for row in cell_rows]
        topic = FolderTopic(add_file(tmp_path, "flight_messages", messages(*values)))
        job = BusiestCells(topic.stream(spark), str(tmp_path / "job"), share=0.1)

        assert_finds_busy_cells(job.catch_up(), counts, share=0.1)
        assert job.counters.read().count() <= job.capacity + 1 < len(counts)
