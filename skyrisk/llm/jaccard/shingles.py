"""Shingle sets, count vectors, and selection of rare shingles as blocking keys."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from skyrisk.llm.words import Words, extend_hashes, concat_ranges

NUM_HASH_GROUPS = 128
NUM_COUNTERS = 1 << 20

_SHORTNESS_BITS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their shingle sets have Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")
        if not isinstance(self.threshold, Fraction):
            raise TypeError(
                "give the threshold as a Fraction, so that ties are decided exactly"
            )

    def reached(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray:
        """Return whether `overlap` meets the threshold for sets whose sizes sum to `total_size`."""
        union = total_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def prefix_length(self, size: int) -> int:
        """Return the prefix-filter length for a set of `size` shingles.

        Under any fixed ordering, the prefixes of two matching sets share at least one shingle.
        """
        return size - math.ceil(self.threshold * size) + 1

    def groups(self, size: int) -> int:
        """Return the number of hash groups for a set of `size` shingles.

        `NUM_HASH_GROUPS` is doubled until the overlap bound can reject unrelated sets. With n
        shingles per group, the counts of unrelated sets differ by a fraction of about
        1.13 / sqrt(n), which must stay well above the difference allowed between matching sets.
        """
        max_difference = 2 * (1 - float(self.threshold)) / (1 + float(self.threshold))
        min_groups = size * min(max((max_difference / 0.8) ** 2, 1 / 32), 1)
        return NUM_HASH_GROUPS << math.ceil(
            math.log2(max(min_groups / NUM_HASH_GROUPS, 1))
        )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per shingle, including duplicates, and the shingle count per text.

    A text with fewer than `width` words yields one shingle. The top bits of each hash encode how
    short the words are, so that shingles of long words, which are rare, sort first.
    """
    words = Words.of(texts)
    word_hashes = words.hashes()
    word_counts = words.counts()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    last_word = first_word + np.repeat(
        np.minimum(word_counts, width) - 1, shingle_counts
    )
    hashes = (last_word - first_word).astype(np.uint64)
    for offset in range(width):
        hashes = extend_hashes(
            hashes, word_hashes[np.minimum(first_word + offset, last_word)]
        )
    cumulative_bytes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    scaled_length = (
        3 * (cumulative_bytes[last_word + 1] - cumulative_bytes[first_word]) // width
    )
    shortness = np.maximum((1 << _SHORTNESS_BITS) - 1 - scaled_length, 0).astype(
        np.uint64
    )
    return (
        shortness << (64 - _SHORTNESS_BITS) | hashes >> _SHORTNESS_BITS,
        shingle_counts,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    hashes, counts = hash_shingles(texts, width)
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[ends] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return np.split(hashes[unique_indices], np.searchsorted(unique_indices, ends))[:-1]


def count_vector(shingles: np.ndarray, num_groups: int = NUM_HASH_GROUPS) -> np.ndarray:
    """Count shingles per hash group. In each group, two sets share at most the smaller count."""
    return np.bincount(
        (shingles & (num_groups - 1)).astype(np.intp), minlength=num_groups
    )


def fold_count_vector(counts: np.ndarray, num_groups: int) -> np.ndarray:
    """Reduce a count vector to `num_groups` hash groups."""
    return (
        counts
        if len(counts) == num_groups
        else counts.reshape(-1, num_groups).sum(axis=0, dtype=int)
    )


def counter_indices(shingles: np.ndarray) -> np.ndarray:
    """Map each shingle to one of a fixed number of corpus-wide frequency counters."""
    return (shingles & (NUM_COUNTERS - 1)).astype(np.intp)


def compute_frequency_levels(counters: np.ndarray) -> np.ndarray:
    """Quantize counters: 0 if within noise of the median, plus 1 per doubling of the excess."""
    median = np.median(counters)
    excess = (counters - median) / (4 * math.sqrt(median + 1))
    return np.log2(np.maximum(excess, 1)).astype(np.uint8)


def select_rarest_shingles(
    shingles: np.ndarray, count: int, frequency_levels: np.ndarray
) -> np.ndarray:
    """Return the `count` rarest shingles of a sorted set, by frequency level and then hash."""
    return shingles[
        np.argsort(frequency_levels[counter_indices(shingles)], kind="stable")[:count]
    ]
