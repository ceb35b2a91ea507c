"""Track simplification for map rendering with the Douglas-Peucker algorithm."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct

from skyrisk.functions.times import utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import deduplicate_by_aircraft_time
from skyrisk.session import pickle_module_by_value
from skyrisk.sources.tables import read_table

pickle_module_by_value(__name__)

TOLERANCE_DEGREES = 0.01

_FLIGHT_KEY = ("icao24", "callsign")
_POINT_COLUMNS = ("snapshot_time", "latitude", "longitude")
# Distances are rounded to this many decimals so that floating-point error does not break ties.
_DECIMALS = 9


def simplify_tracks(
    states: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Keep the points needed to approximate each track to within `tolerance` degrees.

    Tracks are keyed by aircraft, callsign and UTC day, and deduplicated to one point per second.
    This bounds each track at 86,400 points, even if multiple aircraft share an address.
    """
    positions = filter_not_null(states, "latitude", "longitude")
    points = deduplicate_by_aircraft_time(
        positions, *_POINT_COLUMNS, keys=_FLIGHT_KEY
    ).select(*_FLIGHT_KEY, *_POINT_COLUMNS)
    tracks = points.groupBy(*_FLIGHT_KEY, utc_date("snapshot_time").alias("day")).agg(
        sort_array(collect_list(struct(*_POINT_COLUMNS))).alias("points")
    )
    return tracks.mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), points.schema
    )


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify every flight's track for map rendering."""
    return simplify_tracks(read_table(spark, data_dir, "flight_states"))


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["points"].value_lengths().to_numpy()
        points = pa.RecordBatch.from_struct_array(batch["points"].flatten())
        coords = points["longitude"].to_numpy() + 1j * points["latitude"].to_numpy()
        ends = np.cumsum(lengths)
        keep_indices = _douglas_peucker(coords, ends - lengths, ends - 1, tolerance)
        flight_keys = batch.select(_FLIGHT_KEY).take(
            np.searchsorted(ends, keep_indices, side="right")
        )
        yield pa.record_batch(
            [*flight_keys.columns, *points.take(keep_indices).columns],
            [*_FLIGHT_KEY, *_POINT_COLUMNS],
        )


def _douglas_peucker(
    coords: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices of the points to keep from `coords`, an array of complex coordinates.

    `first` and `last` hold each track's inclusive index bounds. Each iteration is vectorised
    over the remaining segments of all tracks.
    """
    keep_mask = np.zeros(len(coords), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(first)), sizes)
        interior = (
            np.arange(len(segment_ids)) - offsets[segment_ids] + first[segment_ids] + 1
        )

        distance = _distance_to_segment(
            coords[interior], coords[first][segment_ids], coords[last][segment_ids]
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        candidates = np.where(
            distance == max_distance[segment_ids], interior, len(coords)
        )
        split_mask = max_distance > tolerance
        farthest = np.minimum.reduceat(candidates, offsets)[split_mask]

        keep_mask[farthest] = True
        first = np.r_[first[split_mask], farthest]
        last = np.r_[farthest, last[split_mask]]
    return np.flatnonzero(keep_mask)


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction, offset = end - start, point - start
    length_squared = direction.real**2 + direction.imag**2
    projection = (offset * direction.conj()).real / np.where(
        length_squared > 0, length_squared, 1
    )
    return np.abs(offset - projection.clip(0, 1) * direction).round(_DECIMALS)
