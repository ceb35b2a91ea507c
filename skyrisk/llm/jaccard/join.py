"""Cluster documents by the Jaccard similarity of their word shingles.

1. Signatures: each document is represented by a vector of shingle counts per hash group.
   Documents with identical shingle sets are deduplicated to one representative.
2. Candidate generation: documents are blocked on their rarest shingles, so any matching pair
   shares a blocking key. Within each block, an R-tree self-join finds the pairs whose overlap
   upper bound meets the threshold. Only vectors are shuffled, not texts.
3. Verification: texts are shuffled once to their connected component of candidate pairs. An R-tree
   of tighter vectors prunes the pairs again, and the remaining ones are verified exactly.

Nothing is capped or sampled, and the full set of pairs is never materialized: each stage emits
only spanning edges. The result is exact except for collisions of 59-bit shingle hashes.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from skyrisk.llm.batches import (
    Columns,
    map_chunks,
    split_batches,
    aggregate_text_counters,
)
from skyrisk.llm.corpus import (
    Materializer,
    filter_to_ids,
    select_texts,
    exclude_ids,
    deduplicate_by_id,
    workspace,
)
from skyrisk.llm.jaccard import shingles
from skyrisk.llm.jaccard.components import connected_components
from skyrisk.llm.jaccard.rtree import CountRTree
from skyrisk.llm.jaccard.shingles import SimilarityConfig
from skyrisk.llm.jaccard.tiles import spanning_links
from skyrisk.operators import aggregate_for_skew_join
from skyrisk.session import truncate_lineage

TILE_ROWS = 1024
# A text counts as one tile row per this many bytes.
_BYTES_PER_TILE_ROW = 8192


def similarity_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and `component_size`.

    `component_id` is the minimum id in the document's connected component. Words are split on
    ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width yields one
    shingle; a null or empty text yields none and matches nothing. The threshold is inclusive.
    `tile_rows` controls how much data a task holds in memory and does not affect the result.
    """
    texts = select_texts(documents)
    with workspace(documents.sparkSession, "jaccard") as materialize:
        signatures = materialize(_build_signatures(texts, similarity))
        min_id_by_digest = aggregate_for_skew_join(
            signatures, ["digest"], F.min("doc_id").alias("original")
        )
        canonical_ids = materialize(
            signatures.join(min_id_by_digest, "digest", "left")
            .groupBy("doc_id")
            .agg(F.max("size").alias("n_shingles"), F.min("original").alias("original"))
        )
        deduplicated = exclude_ids(
            signatures, canonical_ids.filter(col("original") != col("doc_id"))
        )
        candidate_components = _find_candidate_components(
            deduplicated, similarity, tile_rows, materialize
        )
        verified = _verify_candidates(
            candidate_components, texts, similarity, tile_rows, materialize
        )

        component_id = coalesce("component_id", "original", "doc_id").alias(
            "component_id"
        )
        assignments = canonical_ids.join(
            verified.toDF("original", "component_id"), "original", "left"
        )
        assignments = assignments.select("doc_id", "n_shingles", component_id)
        sizes = aggregate_for_skew_join(
            assignments, ["component_id"], count("*").alias("component_size")
        )
        result = assignments.join(sizes, "component_id").select(
            *assignments.columns, "component_size"
        )
        return truncate_lineage(result)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the minimum id in each component, unchanged.

    Empty texts and rows with a null id are all kept. Repeated rows are deduplicated.
    """
    components = similarity_components(documents, similarity)
    duplicates = components.filter(col("doc_id") != col("component_id"))
    return exclude_ids(deduplicate_by_id(documents), duplicates)


def _build_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's `size`, `digest` (null if empty), `counts` (max 255) and `routes`."""
    width = similarity.shingle_words

    def count_shingles(counters: np.ndarray, chunk: pa.Array) -> None:
        np.add.at(
            counters,
            shingles.counter_indices(shingles.hash_shingles(chunk, width)[0]),
            1,
        )

    frequency_levels = shingles.compute_frequency_levels(
        aggregate_text_counters(texts, count_shingles, shingles.NUM_COUNTERS)
    )

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = shingles.shingle_sets(batch["text"], width)
        counts = [
            shingles.count_vector(hashes, similarity.groups(len(hashes)))
            for hashes in sets
        ]
        blocking_keys = [
            shingles.select_rarest_shingles(
                hashes, similarity.prefix_length(len(hashes)), frequency_levels
            ).view(np.int64)
            for hashes in sets
        ]
        return {
            "doc_id": batch["doc_id"],
            "size": [len(hashes) for hashes in sets],
            "digest": [_digest(hashes) for hashes in sets],
            "counts": [
                np.minimum(vector, 255).astype(np.uint8).tobytes() for vector in counts
            ],
            "routes": blocking_keys,
        }

    schema = "doc_id long, size long, digest binary, counts binary, routes array<long>"
    return map_chunks(texts, compute_signatures, schema)


def _digest(hashes: np.ndarray) -> bytes | None:
    return blake2b(hashes, digest_size=16).digest() if len(hashes) else None


def _generate_blocking_keys(
    points: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return the blocking keys (`group`) of each `doc_id` that pass the positional filter.

    If a key is the first shingle two sets share, its position bounds the size of a matching set.
    This prunes pages that share long boilerplate but have too much unique content to match.
    """
    exploded = points.select(
        "doc_id", "size", posexplode("routes").alias("place", "group")
    )
    key_counts = aggregate_for_skew_join(
        exploded, ["group"], count("*").alias("visits")
    )
    shared_keys = materialize(
        exploded.join(key_counts.filter(col("visits") > 1), "group", "left_semi")
    )

    size, (numerator, denominator) = (
        col("size"),
        similarity.threshold.as_integer_ratio(),
    )
    max_match_size = (
        floor((size - col("place")) * (numerator + denominator) / numerator) - size
    )
    size_bounds = aggregate_for_skew_join(
        shared_keys,
        ["group"],
        F.min(size).alias("least"),
        F.max(max_match_size).alias("room"),
    )
    within_bounds = (col("least") <= max_match_size) & (size <= col("room"))
    return materialize(
        shared_keys.join(size_bounds, "group")
        .filter(within_bounds)
        .select("group", "doc_id")
    )


def _find_candidate_components(
    points: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the components of pairs that share a blocking key and pass the overlap bound."""
    blocking_keys = _generate_blocking_keys(points, similarity, materialize)
    # Near-duplicates share many blocking keys, so keep only one block per distinct member set.
    members_hash = F.sum(xxhash64("doc_id").cast("decimal(28)")).alias("roster")
    blocks = blocking_keys.groupBy("group").agg(
        members_hash, count("*").alias("visits")
    )
    distinct_blocks = (
        blocks.filter(col("visits") > 1)
        .groupBy("roster")
        .agg(F.min("group").alias("group"))
    )
    members = materialize(blocking_keys.join(distinct_blocks, "group", "left_semi"))

    vectors = points.select("doc_id", "size", "counts")
    weighted = members.withColumn("weight", lit(1 / tile_rows))
    edges = spanning_links(
        weighted, vectors, partial(_connect_candidates, similarity), materialize
    )
    return connected_components(edges, materialize)


def _connect_candidates(
    similarity: SimilarityConfig,
    rows: pa.RecordBatch,
    tiles: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Merge the labels of candidate pairs in place.

    The R-tree indexes vectors folded to a common width. The wider vectors of large sets are then
    used to tighten the overlap bound.
    """
    sizes = rows["size"].to_numpy()
    vectors = [np.frombuffer(counts, np.uint8) for counts in rows["counts"].to_pylist()]
    counts = np.array(
        [
            shingles.fold_count_vector(vector, shingles.NUM_HASH_GROUPS)
            for vector in vectors
        ],
        int,
    )
    # Counts lost to clipping go into an extra dimension, which keeps the bound valid.
    overflow = sizes - counts.sum(axis=1)

    def is_candidate_pair(left: int, right: int) -> bool:
        num_groups = min(len(vectors[left]), len(vectors[right]))
        minima = np.minimum(
            *(
                shingles.fold_count_vector(vectors[row], num_groups)
                for row in (left, right)
            )
        )
        max_overlap = int(minima.sum()) + min(overflow[left], overflow[right])
        return similarity.reached(max_overlap, sizes[left] + sizes[right])

    tree = CountRTree(tiles, sizes, np.column_stack([counts, overflow]))
    tree.connect(similarity, labels, is_candidate_pair)


def _verify_candidates(
    candidate_components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the components of verified matches, which all lie within candidate components."""
    candidates = materialize(filter_to_ids(texts, candidate_components))
    row_cost = greatest(octet_length("text") / _BYTES_PER_TILE_ROW, lit(1.0))
    weights = candidates.select(
        "doc_id", least(row_cost / tile_rows, lit(1.0)).alias("weight")
    )
    members = materialize(
        weights.join(candidate_components.toDF("doc_id", "group"), "doc_id")
    )
    edges = spanning_links(
        members, candidates, partial(_connect_verified, similarity), materialize
    )
    return connected_components(edges, materialize)


def _connect_verified(
    similarity: SimilarityConfig,
    rows: pa.RecordBatch,
    tiles: np.ndarray,
    labels: np.ndarray,
) -> None:
    sets = []
    for batch in split_batches([rows]):
        sets += shingles.shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])

    def is_match(left: int, right: int) -> bool:
        overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
        return similarity.reached(overlap, sizes[left] + sizes[right])

    CountRTree(tiles, sizes, _shared_counts(sets, sizes)).connect(
        similarity, labels, is_match
    )


def _shared_counts(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build count vectors, excluding shingles that occur in only one set."""
    all_hashes = np.concatenate(sets)
    order = np.argsort(all_hashes)
    duplicates = np.flatnonzero(np.diff(all_hashes[order]) == 0)
    is_shared = np.zeros(len(all_hashes), bool)
    is_shared[order[duplicates]] = is_shared[order[duplicates + 1]] = True
    masks = np.split(is_shared, np.cumsum(sizes)[:-1])
    return np.array(
        [shingles.count_vector(hashes[mask]) for hashes, mask in zip(sets, masks)]
    )
