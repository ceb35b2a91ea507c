"""Vectorized tokenization of text batches, with word and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
NON_ALNUM_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += _HASH_STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix64(ngram_hashes * _HASH_STEP + word_hashes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at `starts[i]`."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with their UTF-8 bytes concatenated in `data`.

    Text `i` begins at byte `text_starts[i]` and is followed by one space. Its word indices are
    `bounds[i]` up to but excluding `bounds[i + 1]`, and word `j` is `data[starts[j]:ends[j]]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        separators: bytes = WHITESPACE_BYTES,
        fold_case: bool = True,
    ) -> "Words":
        """Tokenize `texts`, which must not contain nulls. `fold_case` lowercases ASCII only."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        _, offsets, content = padded.buffers()
        text_starts = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
        # Trailing padding lets `hashes` load eight bytes from any offset in a word.
        raw = content[: text_starts[-1]].to_pybytes() + b" " * 8
        word_mask = raw.translate(bytes(code not in separators for code in range(256)))
        edges = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        data = np.frombuffer(raw.lower() if fold_case else raw, np.uint8)
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, ends
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return concat_ranges(np.zeros_like(self.counts()), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            tail_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, tail_counts)
            offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
            tail_blocks = self._eight_bytes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            tail_blocks = extend_hashes(mix64(offsets), tail_blocks)
            hashes[long_words] += np.add.reduceat(
                tail_blocks, np.cumsum(tail_counts) - tail_counts
            )
        return hashes + lengths.astype(np.uint64)

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Load eight bytes at each start offset as a uint64, discarding those beyond `lengths`."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )
