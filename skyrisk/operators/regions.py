"""Connected-component labelling of occupied cells on an integer grid."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit

from skyrisk.session import truncate_lineage, pickle_module_by_value

pickle_module_by_value(__name__)


def label_regions(
    cells: DataFrame, axes: Sequence[str], id_column: str, tile_side: int = 32
) -> DataFrame:
    """Return each cell's `axes` and `region`: the minimum `id_column` in its connected component.

    Cells are adjacent if they differ by at most one on every axis.

    Regions are first labelled within tiles of `tile_side` cells per side. Each later pass scales
    the tiles by the same factor and processes only the edges that cross the previous tile
    boundaries. No task has to hold a whole region, and the number of passes is logarithmic in the
    grid's extent regardless of a region's size or shape.
    """
    labelled = truncate_lineage(cells.select(*axes, col(id_column).alias("region")))
    min_coords, max_coords = labelled.agg(
        array(*map(F.min, axes)), array(*map(F.max, axes))
    ).first()
    if None in min_coords:
        return labelled
    origin = dict(zip(axes, min_coords))
    extent = max(high - low + 1 for low, high in zip(min_coords, max_coords))

    side_length = 1
    while side_length < extent:
        side_length *= tile_side
        links = _find_intra_tile_links(labelled, origin, side_length)
        region_roots = links.groupBy("tile").applyInArrow(
            _merge_linked_regions, "region long, root long"
        )
        region = coalesce("root", "region").alias("region")
        labelled = truncate_lineage(
            labelled.join(region_roots, "region", "left").select(*axes, region)
        )
    return labelled


def _find_intra_tile_links(
    labelled: DataFrame, origin: dict[str, int], side_length: int
) -> DataFrame:
    """Return the distinct pairs of adjacent regions within each tile."""
    axes = list(origin)
    zero_offset = (0,) * len(axes)
    forward_offsets = [
        list(offset)
        for offset in product((-1, 0, 1), repeat=len(axes))
        if offset > zero_offset
    ]

    def tile_key() -> Column:
        return array(
            *[floor((col(axis) - origin[axis]) / side_length) for axis in axes]
        )

    with_offsets = labelled.withColumns({"tile": tile_key()}).withColumn(
        "step", explode(lit(forward_offsets))
    )
    shifted = with_offsets.withColumns(
        {axis: col(axis) + col("step")[index] for index, axis in enumerate(axes)}
    )
    return (
        shifted.join(labelled.withColumnRenamed("region", "neighbour"), axes)
        .filter((col("tile") == tile_key()) & (col("region") != col("neighbour")))
        .select("tile", "region", "neighbour")
        .distinct()
    )


def _merge_linked_regions(links: pa.Table) -> pa.Table:
    """Map each linked region to the minimum region id in its component, using union-find."""
    endpoints = np.stack([links["region"].to_numpy(), links["neighbour"].to_numpy()])
    regions, inverse = np.unique(endpoints, return_inverse=True)
    left, right = inverse.reshape(endpoints.shape)
    root = np.arange(len(regions))
    while (root[left] != root[right]).any():
        min_root, max_root = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, max_root, min_root)
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"region": regions, "root": regions[root]})
