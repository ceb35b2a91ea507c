"""Build training batches with minimal padding using optimal length bucketing.

Documents are split into sequences of at most `max_length` tokens. Dynamic programming over the
sequence length histogram finds the bucket boundaries that minimise total padding, and each
bucket is divided into batches that fill a token budget.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    row_number,
    shiftright,
    size,
    substr,
    when,
    xxhash64,
)

from skyrisk.llm.batches import Columns, map_chunks
from skyrisk.llm.corpus import select_texts, deduplicate_by_id
from skyrisk.llm.words import Words, concat_ranges
from skyrisk.session import truncate_lineage

# Rows are numbered within 2**10 hash slices per bucket, so no task processes a whole bucket.
_SLICE_BITS = 10

# Returns the token count of each text and the start offset of every token, in code points.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace, which requires no vocabulary."""
    words = Words.of(texts, fold_case=False)
    text_offsets = words.code_points_before(words.text_starts)[words.owners()]
    return words.counts(), words.code_points_before(words.starts) - text_offsets


def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """Load a tokenizer from a `tokenizers` JSON file. The tokenizer is sent to the executors."""
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer.encode_special_tokens = True
        encodings = [
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        ]
        starts = (start for encoding in encodings for start, _ in encoding.offsets)
        return np.fromiter(map(len, encodings), np.int64), np.fromiter(starts, np.int64)

    return tokenize


@dataclass(frozen=True)
class PackingConfig:
    """Batching settings. `token_budget` is the maximum tokens per batch, including padding."""

    max_length: int = 2048
    token_budget: int = 65_536
    buckets: int = 16
    seed: int = 0
    tokenizer: Tokenizer = word_tokens

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_length <= self.token_budget
            or not 1 <= self.buckets <= 1000
        ):
            raise ValueError(
                "need 1 <= max_length <= token_budget and 1 to 1000 buckets"
            )


def find_optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` padded lengths that minimise padding for a length histogram.

    `lengths` must be in ascending order. Ties are broken in favour of lower boundaries.
    """
    cum_counts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    # costs[end]: minimum padded token count for the first `end` lengths with the buckets so far.
    costs = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cum_counts), np.int64)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        prev_costs = costs.copy()
        splits = np.zeros(len(cum_counts), np.int64)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_costs[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            splits[end] = candidate_costs.argmin()
            costs[end] = candidate_costs[splits[end]]
        backpointers.append(splits)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def split_into_sequences(
    documents: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split texts into rows of `doc_id`, `part`, `n_tokens` and code point offsets `start`, `end`.

    The parts cover the entire text. A text without tokens yields one part with 0 tokens.
    """
    max_length = config.max_length
    tokenize = config.tokenizer

    def split_chunk(chunk: pa.RecordBatch) -> Columns:
        counts, token_starts = tokenize(chunk["text"])
        n_parts = np.maximum(1, -(-counts // max_length))
        doc_idx = np.repeat(np.arange(len(n_parts)), n_parts)
        part = concat_ranges(np.zeros_like(n_parts), n_parts)
        first_token = (np.cumsum(counts) - counts)[doc_idx] + part * max_length
        continuation_idx = np.flatnonzero(part)
        starts = np.zeros(len(part), np.int64)
        ends = pc.utf8_length(chunk["text"]).to_numpy().astype(np.int64)[doc_idx]
        starts[continuation_idx] = ends[continuation_idx - 1] = token_starts[
            first_token[continuation_idx]
        ]
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "part": part,
            "n_tokens": np.minimum(max_length, counts[doc_idx] - part * max_length),
            "start": starts,
            "end": ends,
        }

    schema = "doc_id long, part long, n_tokens long, start long, end long"
    return map_chunks(select_texts(documents), split_chunk, schema)


def plan_batches(
    documents: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return the `split_into_sequences` rows with `bucket`, `padded_length`, `batch_id` and `seat`.

    `seat` is the position within a batch. Batch ids are consecutive from 0, and only the last batch
    of a bucket may be partial. Sequence order depends only on the ids and the seed. No tokens are
    dropped, duplicate rows are packed once, and these four columns are null for tokenless documents.
    """
    sequences = truncate_lineage(split_into_sequences(documents, config).distinct())
    non_empty = sequences.filter(col("n_tokens") > 0)
    histogram = sorted(non_empty.groupBy("n_tokens").count().collect())
    lengths = [row[0] for row in histogram]
    counts = [row[1] for row in histogram]
    boundaries = lit(find_optimal_boundaries(lengths, counts, config.buckets)).cast(
        "array<long>"
    )
    bucket = size(F.filter(boundaries, lambda boundary: boundary < col("n_tokens")))
    bucketed = non_empty.withColumn("bucket", bucket).withColumn(
        "padded_length", get(boundaries, "bucket")
    )
    empty = sequences.filter(col("n_tokens") == 0)
    return _assign_batches(bucketed, config).unionByName(
        empty, allowMissingColumns=True
    )


def _assign_batches(sequences: DataFrame, config: PackingConfig) -> DataFrame:
    """Assign `batch_id` and `seat` from per-slice row numbers and slice offsets.

    Only the slice counts, a bounded number of rows, pass through a single partition.
    """
    sort_key = xxhash64(lit(config.seed), "doc_id", "part")
    sliced = sequences.withColumn("slice", shiftright(sort_key, 64 - _SLICE_BITS))
    batch_size = floor(config.token_budget / col("padded_length"))

    slice_counts = sliced.groupBy("bucket", "padded_length", "slice").count()
    bucket_window = Window.partitionBy("bucket").orderBy("slice")
    batches_per_bucket = ceil(
        F.sum("count").over(Window.partitionBy("bucket")) / batch_size
    )
    preceding_buckets = Window.orderBy("bucket").rangeBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slice_counts.select(
        "bucket",
        "slice",
        (F.sum("count").over(bucket_window) - col("count")).alias("ahead"),
        when(row_number().over(bucket_window) == 1, batches_per_bucket).alias(
            "batches"
        ),
    ).withColumn(
        "first_batch", coalesce(F.sum("batches").over(preceding_buckets), lit(0))
    )

    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        sort_key, "doc_id", "part"
    )
    numbered = sliced.withColumn("in_slice", row_number().over(slice_window) - 1)
    position_in_bucket = col("ahead") + col("in_slice")
    return numbered.join(broadcast(offsets), ["bucket", "slice"]).select(
        *sequences.columns,
        (col("first_batch") + floor(position_in_bucket / batch_size)).alias("batch_id"),
        (position_in_bucket % batch_size).alias("seat"),
    )


def pack_documents(
    documents: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return the `plan_batches` rows with the `text` of each sequence."""
    plan = plan_batches(documents, config)
    texts = deduplicate_by_id(select_texts(documents))
    text = substr("text", col("start") + 1, col("end") - col("start"))
    return plan.join(texts, "doc_id").withColumn("text", text)
