"""Find connected components within groups of any size, using tiles of bounded size.

A small group fits in one tile. A large group is processed in two passes:

1. The group is hash-partitioned into chunks, and a few hub members are replicated to every chunk.
   In a cluster of near-duplicates, this connects almost every member to one main root.
2. Unresolved members, those not connected to the main root, are compared with all others, one
   chunk pair at a time. Resolved members need no further comparison with each other.

This preserves connectivity while processing a cluster of near-duplicates in linear time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skyrisk.llm.batches import split_batches
from skyrisk.llm.corpus import Materializer
from skyrisk.operators import aggregate_for_skew_join

NUM_HUBS = 8

# Member roles within a tile, in order of priority for root selection.
_SETTLED, _HUB, _ORDINARY = range(3)
_RESULT_SCHEMA = "group long, doc_id long, weight double, chunks long, root long"

# Callback that takes a batch of complete tiles, each row's tile id, and labels to merge in place.
Connector = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], None]


def spanning_links(
    members: DataFrame, payloads: DataFrame, connect: Connector, store: Materializer
) -> DataFrame:
    """Return (`doc_id`, `root`) edges spanning the components `connect` finds in each group.

    `members` has `group`, `doc_id` and `weight`, the fraction of a tile that the member occupies.
    `payloads` has one row per `doc_id` with the columns that `connect` reads.
    """
    labelled = store(
        _label_tile_components(_assign_hub_tiles(members), payloads, connect)
    )
    multi_chunk = labelled.filter(col("chunks") > 1)
    if not multi_chunk.isEmpty():
        labelled = labelled.union(
            _label_tile_components(
                _assign_unresolved_tiles(multi_chunk, store), payloads, connect
            )
        )
    return labelled.filter(col("doc_id") != col("root")).select("doc_id", "root")


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    group_sizes = aggregate_for_skew_join(
        members,
        ["group"],
        count("*").alias("n_members"),
        ceil(F.sum("weight")).alias("chunks"),
    )
    is_hub = pmod(xxhash64("doc_id"), "n_members") < NUM_HUBS
    hub_tiles = when(is_hub, _index_range(col("chunks")))
    return members.join(group_sizes, "group").withColumns(
        {
            "role": when(is_hub, _HUB).otherwise(_ORDINARY),
            "tiles": hub_tiles.otherwise(array(_hash_to_chunk(col("chunks")))),
        }
    )


def _assign_unresolved_tiles(labelled: DataFrame, store: Materializer) -> DataFrame:
    """Assign tiles pairing each unresolved chunk (numbered first) with every later chunk."""
    root_counts = labelled.groupBy("group", "root").count()
    main_roots = aggregate_for_skew_join(
        root_counts, ["group"], F.max(struct("count", "root")).root.alias("main")
    )
    members = (
        store(labelled.join(main_roots, "group"))
        .groupBy("group", "doc_id", "weight")
        .agg(bool_or(col("root") == col("main")).alias("settled"))
    )
    is_resolved = col("settled")
    chunk_counts = aggregate_for_skew_join(
        members,
        ["group"],
        ceil(F.sum(when(~is_resolved, col("weight")))).alias("open_chunks"),
        ceil(F.sum(when(is_resolved, col("weight")))).alias("settled_chunks"),
    )
    unresolved_chunks = col("open_chunks")
    num_chunks = unresolved_chunks + col("settled_chunks")
    chunk_id = when(
        is_resolved, unresolved_chunks + _hash_to_chunk(col("settled_chunks"))
    )
    chunk_id = chunk_id.otherwise(_hash_to_chunk(unresolved_chunks))
    other_ids = array_remove(
        _index_range(when(is_resolved, unresolved_chunks).otherwise(num_chunks)),
        chunk_id,
    )
    tiles = transform(
        other_ids,
        lambda other_id: least(chunk_id, other_id) * num_chunks
        + greatest(chunk_id, other_id),
    )
    return members.join(
        chunk_counts.filter(unresolved_chunks > 0), "group"
    ).withColumns(
        {
            "role": when(is_resolved, _SETTLED).otherwise(_ORDINARY),
            "chunks": num_chunks,
            "tiles": tiles,
        }
    )


def _hash_to_chunk(num_chunks: Column) -> Column:
    return pmod(xxhash64("group", "doc_id"), num_chunks)


def _index_range(end: Column) -> Column:
    return sequence(lit(0).cast("long"), end - 1)


def _label_tile_components(
    assignments: DataFrame, payloads: DataFrame, connect: Connector
) -> DataFrame:
    """Repartition by tile and label each member with the root of its component in that tile."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            _, tile_starts, tiles = np.unique(
                batch["tile"], return_index=True, return_inverse=True
            )
            is_resolved = batch["role"].to_numpy() == _SETTLED
            labels = np.where(is_resolved, tile_starts[tiles], np.arange(len(tiles)))
            connect(batch, tiles, labels)
            members = batch.select(["group", "doc_id", "weight", "chunks"])
            yield members.append_column("root", batch["doc_id"].take(labels))

    exploded = assignments.select(
        "group", "doc_id", "weight", "chunks", "role", explode("tiles").alias("tile")
    )
    with_payloads = exploded.withColumn("tile", xxhash64("group", "tile")).join(
        payloads, "doc_id"
    )
    sorted_by_tile = with_payloads.repartition("tile").sortWithinPartitions(
        "tile", "role", "doc_id"
    )
    return sorted_by_tile.mapInArrow(label_partition, _RESULT_SCHEMA)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that small tiles share a batch and no tile is split."""
    buffer: list[pa.RecordBatch] = []
    for batch in split_batches(batches, max_rows=2048):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or buffer and buffer[-1]["tile"][0].as_py() != tiles[0]:
            yield pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.concat_batches(buffer)
