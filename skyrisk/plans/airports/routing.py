"""Minimum-risk routes between airports over the weather grid."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import astuple
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyrisk.functions.geo import CELL_KEYS, COVERAGE_BOX, BoundingBox
from skyrisk.functions.risk import HIGH, LOW, MEDIUM, risk_level
from skyrisk.operators.picking import keep_max_by
from skyrisk.operators.weather import RECENCY_ORDER, airport_cells, select_with_cell
from skyrisk.session import pickle_module_by_value
from skyrisk.sources.tables import read_tables

pickle_module_by_value(__name__)

# Cost of entering a cell, by risk level. Cells without observations default to MEDIUM.
ENTRY_COST = {HIGH: 7, MEDIUM: 3, LOW: 1}

Cell = tuple[int, int]


def find_safest_routes(
    airports: DataFrame, observations: DataFrame, box: BoundingBox = COVERAGE_BOX
) -> DataFrame:
    """Return the minimum `risk_cost` per airport pair in `box`, breaking ties by fewest `moves`.

    A move goes to one of the eight adjacent one-degree cells. Spark aggregates the observations to
    the latest risk level per cell. The grid has a fixed size (1,534 cells for the default box), so
    each task can search the whole grid from the origin airports in its partition.
    """
    grid = BoundingBox(*map(math.floor, astuple(box)))
    in_grid = grid.contains(*CELL_KEYS)
    levels = select_with_cell(observations, risk_level().alias("level")).filter(in_grid)
    latest = (
        keep_max_by(levels, CELL_KEYS, RECENCY_ORDER)
        .select(*CELL_KEYS, "level")
        .collect()
    )
    cells = product(
        range(grid.min_lat, grid.max_lat + 1), range(grid.min_lon, grid.max_lon + 1)
    )
    costs = dict.fromkeys(cells, ENTRY_COST[MEDIUM])
    costs.update({(lat, lon): ENTRY_COST[level] for lat, lon, level in latest})

    endpoints = airport_cells(airports).filter(in_grid)
    routes = endpoints.repartition(*CELL_KEYS).mapInArrow(
        partial(_search_from_origins, costs=costs),
        "origin_id long, cell_lat long, cell_lon long, risk_cost long, moves long",
    )
    return (
        routes.join(
            endpoints.withColumnRenamed("airport_id", "destination_id"), list(CELL_KEYS)
        )
        .filter(col("origin_id") != col("destination_id"))
        .select("origin_id", "destination_id", "risk_cost", col("moves").cast("int"))
    )


def least_risk_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum-risk route for every airport pair using the latest weather."""
    return find_safest_routes(
        *read_tables(spark, data_dir, "airports", "weather_observations")
    )


def _search_from_origins(
    origins: Iterator[pa.RecordBatch], costs: dict[Cell, int]
) -> Iterator[pa.RecordBatch]:
    column_names = ["origin_id", *CELL_KEYS, "risk_cost", "moves"]
    for batch in origins:
        for origin in batch.to_pylist():
            distances = _dijkstra((origin["cell_lat"], origin["cell_lon"]), costs)
            rows = [
                (origin["airport_id"], *cell, *dist) for cell, dist in distances.items()
            ]
            yield pa.record_batch(list(zip(*rows)), column_names)


def _dijkstra(start: Cell, costs: dict[Cell, int]) -> dict[Cell, tuple[int, int]]:
    """Return the minimum (cost, moves) from `start` to every cell.

    All edges into a cell have the same weight, so the first path found to it is optimal.
    """
    distances = {start: (0, 0)}
    frontier = [(0, 0, start)]
    while frontier:
        cost, moves, (lat, lon) = heapq.heappop(frontier)
        for cell in product((lat - 1, lat, lat + 1), (lon - 1, lon, lon + 1)):
            if cell not in distances and cell in costs:
                distances[cell] = (cost + costs[cell], moves + 1)
                heapq.heappush(frontier, (*distances[cell], cell))
    return distances
