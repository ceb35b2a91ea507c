"""Test region labeling, PageRank, routing and track simplification against reference results."""

import math
from collections import defaultdict
from itertools import permutations, product
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from skyrisk.definitions import load_sql_definition
from skyrisk.operators.pagerank import page_rank
from skyrisk.operators.regions import label_regions
from skyrisk.plans.airports.routing import least_risk_routes
from skyrisk.plans.tracks.simplification import simplify_tracks, track_simplification
from skyrisk.plans.traffic.snapshots import close_encounters
from tests.builders import T0, create_dataframe, state, write_tables
from tests.compare import assert_matches_definition, assert_rows, run_sql


def test_label_regions_matches_flood_fill_across_tiles(spark):
    rng = Random(3)
    occupied = [
        cell for cell in product(range(-15, 15), repeat=2) if rng.random() < 0.4
    ]
    ids = dict(zip(occupied, rng.sample(range(10_000), len(occupied))))
    regions = {}
    for seed in sorted(ids, key=ids.get):
        frontier = [seed]
        while frontier:
            x, y = cell = frontier.pop()
            if cell in ids and cell not in regions:
                regions[cell] = ids[seed]
                frontier += product((x - 1, x, x + 1), (y - 1, y, y + 1))

    cells_df = spark.createDataFrame(
        [(*cell, ids[cell]) for cell in ids], "x int, y int, id long"
    )
    labeled_df = label_regions(cells_df, ["x", "y"], "id", tile_side=3)
    assert_rows(labeled_df, [(*cell, region) for cell, region in regions.items()])


@pytest.mark.parametrize(
    "iterations, scores",
    [
        (0, [1 / 3] * 3),
        (1, [7 / 18, 25 / 72, 19 / 72]),
        (2, [166 / 432, 154 / 432, 112 / 432]),
    ],
)
def test_page_rank_with_dangling_node_matches_hand_computed_scores(
    spark, iterations, scores
):
    # The damping factor is 0.5. Node 1 gets 3/4 of node 0's outgoing weight; node 2 is dangling.
    edges_df = spark.sql(
        "VALUES (0L, 1L, 3), (0L, 2L, 1), (1L, 0L, 5) AS t(source, target, weight)"
    )
    assert_rows(
        page_rank(spark.range(3).toDF("node"), edges_df, iterations, 0.5),
        enumerate(scores),
    )


def test_close_encounters_are_found_across_grid_boundaries(spark, tmp_path):
    rng = Random(4)
    clusters = [(40, -100, 0.3), (0.01, 0.01, 0.3), (-20, 180, 0.3), (89.8, 0, 180)]
    states = [
        state(
            pos=pos,
            latitude=latitude + rng.uniform(-0.2, 0.2),
            longitude=(longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360
            - 180,
            baro_altitude=150.0 * rng.randrange(-2, 9),
        )
        for pos, (latitude, longitude, lon_spread) in enumerate(clusters * 200)
    ]
    input_dir = write_tables(tmp_path, flight_states=states)
    pairs = close_encounters(spark, input_dir).toArrow()
    assert pairs.num_rows > 1000
    assert_matches_definition(pairs, "close_encounters", input_dir)


def test_least_risk_routes_match_bellman_ford(spark, data_dir):
    # Encode the cost and move count in one number: cost * cost_scale + moves.
    cost_scale = 100_000
    entry_costs = np.full((26, 59), 3 * cost_scale + 1)
    observations = run_sql(
        load_sql_definition("scored_observations"), data_dir
    ).to_pylist()

    def get_grid_index(row: dict) -> tuple[int, int] | None:
        lat_idx = math.floor(row["latitude"]) - 24
        lon_idx = math.floor(row["longitude"]) + 125
        return (lat_idx, lon_idx) if 0 <= lat_idx < 26 and 0 <= lon_idx < 59 else None

    for row in sorted(
        filter(get_grid_index, observations),
        key=itemgetter("fetch_us", "observation_id"),
    ):
        entry_costs[get_grid_index(row)] = {"HIGH": 7, "MEDIUM": 3, "LOW": 1}[
            row["risk_level"]
        ] * cost_scale + 1

    def compute_min_costs(start: tuple[int, int]) -> np.ndarray:
        costs = np.full(entry_costs.shape, np.inf)
        prev_costs = None
        costs[start] = 0
        while not np.array_equal(costs, prev_costs):
            padded = np.pad(costs, 1, constant_values=np.inf)
            neighbor_min = np.lib.stride_tricks.sliding_window_view(
                padded, entry_costs.shape
            ).min(axis=(0, 1))
            costs, prev_costs = np.minimum(costs, neighbor_min + entry_costs), costs
        return costs

    airports = run_sql("FROM airports", data_dir).to_pylist()
    cells = {
        row["airport_id"]: get_grid_index(row)
        for row in filter(get_grid_index, airports)
    }
    min_costs = {
        airport_id: compute_min_costs(cell) for airport_id, cell in cells.items()
    }
    expected = [
        (
            origin,
            destination,
            *divmod(int(min_costs[origin][cells[destination]]), cost_scale),
        )
        for origin, destination in permutations(cells, 2)
    ]
    assert_rows(least_risk_routes(spark, data_dir), expected)


def douglas_peucker(points: list[tuple]) -> list[tuple]:
    if len(points) < 3:
        return points
    (_, y1, x1), (_, y2, x2) = points[0], points[-1]

    def distance_to_segment(index: int) -> float:
        _, y, x = points[index]
        length_sq = (x2 - x1) ** 2 + (y2 - y1) ** 2
        fraction = (
            ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length_sq
            if length_sq
            else 0
        )
        fraction = min(1, max(0, fraction))
        return round(
            math.hypot(x - x1 - fraction * (x2 - x1), y - y1 - fraction * (y2 - y1)), 9
        )

    farthest = max(range(1, len(points) - 1), key=distance_to_segment)
    if distance_to_segment(farthest) <= 0.01:
        return [points[0], points[-1]]
    return douglas_peucker(points[: farthest + 1])[:-1] + douglas_peucker(
        points[farthest:]
    )


def test_track_simplification_matches_recursive_douglas_peucker(spark, data_dir):
    positions_sql = "FROM flight_states WHERE icao24 IS NOT NULL AND latitude + longitude IS NOT NULL"
    tracks = defaultdict(dict)
    for row in run_sql(
        f"{positions_sql} ORDER BY snapshot_time, snapshot_id, pos", data_dir
    ).to_pylist():
        time = row["snapshot_time"]
        track = tracks[row["icao24"], row["callsign"], time // 86_400]
        track.setdefault(time, (time, row["latitude"], row["longitude"]))

    expected = [
        (icao24, callsign, *point)
        for (icao24, callsign, _), track in tracks.items()
        for point in douglas_peucker(list(track.values()))
    ]
    assert_rows(track_simplification(spark, data_dir), expected)


def test_simplification_keeps_earlier_point_on_tie_and_drops_points_at_tolerance(spark):
    tracks = {"TIED": [40, 40.012, 40.012, 40], "EDGE": [40, 40.01, 40.01, 40]}
    states = [
        state(second, pos, callsign=callsign, latitude=latitude, longitude=second)
        for pos, (callsign, latitudes) in enumerate(tracks.items())
        for second, latitude in enumerate(latitudes)
    ]
    simplified_df = simplify_tracks(create_dataframe(spark, "flight_states", states))
    assert_rows(
        simplified_df.select("callsign", simplified_df.snapshot_time - T0),
        [("TIED", 0), ("TIED", 1), ("TIED", 3), ("EDGE", 0), ("EDGE", 3)],
    )
