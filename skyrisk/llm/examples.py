"""Collect bounded samples of labelled documents as feature matrices for classifier training."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from skyrisk.llm.batches import (
    Columns,
    deserialize_matrix,
    map_chunks,
    serialize_matrix,
)
from skyrisk.llm.corpus import select_texts
from skyrisk.session import truncate_lineage

# Limit rows per chunk, since dense features take kilobytes even for short texts.
FEATURE_ROWS = 1024


def sampling_key() -> Column:
    """Return a deterministic pseudorandom value in [0, 1) derived from `doc_id`."""
    return pmod(xxhash64(col("doc_id").cast("long")), lit(1 << 52)) / (1 << 52)


def collect_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    featurize: Callable[[pa.Array], np.ndarray],
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of at most `max_examples` documents, ordered by `turn`.

    `labels` has one row per `doc_id`, with its `label` and the sort key `turn`; the lowest `turn`
    values are sampled. `featurize` extracts `num_features` features from each full text on the
    executors, and these are collected as float16.
    """

    def featurize_chunk(chunk: pa.RecordBatch) -> Columns:
        features = serialize_matrix(featurize(chunk["text"]).astype(np.float16))
        return {
            "features": features,
            **{name: chunk[name] for name in ("doc_id", "label", "turn")},
        }

    sample_df = truncate_lineage(labels.orderBy("turn", "doc_id").limit(max_examples))
    texts_df = select_texts(documents).join(broadcast(sample_df), "doc_id")
    schema = f"doc_id long, label {dict(labels.dtypes)['label']}, turn double, features binary"
    features_df = map_chunks(texts_df, featurize_chunk, schema, max_rows=FEATURE_ROWS)
    examples = features_df.dropDuplicates(["doc_id"]).toArrow()
    order = np.lexsort((examples["doc_id"].to_numpy(), examples["turn"].to_numpy()))
    features = deserialize_matrix(examples["features"], np.float16, num_features)
    return features[order], examples["label"].to_numpy()[order]
