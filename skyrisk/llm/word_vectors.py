"""Learn word vectors by random indexing and pool them into document vectors.

Each word has a sparse random index vector derived from its hash. Its learned vector is the sum of
its neighbours' index vectors over the whole corpus, so words in similar contexts get similar
vectors. Words are hashed into a fixed-size table in two views: by spelling, and by word shape
(length, character class of the first byte, last two bytes), which generalises to unseen words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyrisk.llm.batches import aggregate_text_counters
from skyrisk.llm.corpus import select_texts
from skyrisk.llm.words import Words, mix64

DIMENSIONS = 32
ROWS_PER_VIEW = 1 << 15
VIEWS = 2
# Mean, standard deviation and three repetition features per view, plus the text length.
POOLED_WIDTH = VIEWS * (2 * DIMENSIONS + 3) + 1

_BYTE_KINDS = np.frombuffer(
    bytes.maketrans(
        b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        b"a" * 26 + b"A" * 26 + b"0" * 10,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of unit vectors. Rows never seen in training are all zeros."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all words of each text into `POOLED_WIDTH` features, or zeros if it has no words."""
        words = Words.of(texts, fold_case=False)
        views = _embedding_indices(words)
        bounds = words.bounds.tolist()
        pooled = np.zeros((len(texts), POOLED_WIDTH))
        for text_idx, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if end > start:
                parts = [
                    part
                    for indices in views
                    for part in self._pool_view(indices[start:end])
                ]
                pooled[text_idx] = np.concatenate([*parts, [np.log(end - start + 1)]])
        return pooled

    def _pool_view(self, indices: np.ndarray) -> tuple[np.ndarray, ...]:
        vectors = self.table.take(indices, axis=0)
        count = len(indices)
        weights = np.full(count, 1 / count, np.float32)
        mean = weights @ vectors
        std = np.sqrt(np.maximum(weights @ (vectors * vectors) - mean * mean, 0))
        adjacent_similarity = np.vdot(vectors[1:], vectors[:-1])
        bigrams = indices[1:] * len(self.table) + indices[:-1]
        return (
            mean,
            std,
            np.array(
                [
                    adjacent_similarity,
                    _count_duplicates(indices),
                    _count_duplicates(bigrams),
                ]
            )
            / count,
        )


def _count_duplicates(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])


def _embedding_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's embedding table index in the spelling and word shape views."""
    lengths = words.ends - words.starts
    word_shape = np.minimum(lengths, 16) << 8 | _BYTE_KINDS[words.data[words.starts]]
    word_shape = word_shape << 8 | words.data[np.maximum(words.ends - 2, words.starts)]
    word_shape = word_shape << 8 | words.data[words.ends - 1]
    spelling_idx, shape_idx = (
        (hashes & (ROWS_PER_VIEW - 1)).astype(np.intp)
        for hashes in (words.hashes(), mix64(word_shape))
    )
    return spelling_idx, shape_idx + ROWS_PER_VIEW


def _accumulate_contexts(sums: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of each word's neighbours to `sums` in place.

    An index vector has two entries of 1 or -1, at different positions for left and right context.
    """
    words = Words.of(texts, fold_case=False)
    right_idx = np.flatnonzero(words.places())
    for indices in _embedding_indices(words):
        hash_bytes = mix64(indices).view(np.uint8).reshape(-1, 8)
        row_offsets = indices * DIMENSIONS
        for side, (word, neighbour) in enumerate(
            [(right_idx, right_idx - 1), (right_idx - 1, right_idx)]
        ):
            for bits in hash_bytes[neighbour, 2 * side : 2 * side + 2].T:
                signs = (bits >> 7).astype(np.int64) * 2 - 1
                np.add.at(sums, row_offsets[word] + (bits & (DIMENSIONS - 1)), signs)


def fit_word_vectors(documents: DataFrame) -> WordVectors:
    """Learn word vectors from the full text of every row. No labels are needed."""
    sums = aggregate_text_counters(
        select_texts(documents),
        _accumulate_contexts,
        VIEWS * ROWS_PER_VIEW * DIMENSIONS,
    )
    table = sums.reshape(-1, DIMENSIONS).astype(np.float32)
    return WordVectors(
        table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    )
