"""Document fingerprinting with polynomial prefix hashes.

A text is hashed as a polynomial over its code points, modulo two primes. Prefix hashes give the
hash of any span in constant time, and the longest common prefix of two texts from any pair of
offsets by binary search. Offsets are zero-based; offsets and lengths are in code points.

The bases are fixed so that fingerprints can be persisted; they do not resist crafted collisions.
All functions operate row by row, without a shuffle, so duplicate rows produce duplicate results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skyrisk.llm.batches import Columns, map_chunks
from skyrisk.llm.corpus import readable

# (prime, polynomial base) pairs, using the two largest primes below 2**32.
HASH_PARAMS = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))

_POWER_TABLE_SIZE = 1024


class _ModularPowers:
    """Powers of a base modulo a prime, computed as products from two small lookup tables."""

    def __init__(self, base: int, prime: int, max_exponent: int) -> None:
        self._prime = np.uint64(prime)
        self._low = self._first(base, _POWER_TABLE_SIZE)
        self._high = self._first(
            pow(base, _POWER_TABLE_SIZE, prime), max_exponent // _POWER_TABLE_SIZE + 1
        )

    def at(self, exponents: np.ndarray) -> np.ndarray:
        return (
            self._high[exponents // _POWER_TABLE_SIZE]
            * self._low[exponents % _POWER_TABLE_SIZE]
            % self._prime
        )

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Return `coefficients[i] * base ** i` modulo the prime, for coefficients below 2**32."""
        terms = self._reduce(
            np.outer(self._high, self._low).ravel()[: len(coefficients)]
        )
        terms *= coefficients
        return self._reduce(terms)

    def _first(self, base: int, count: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < count:
            factor = np.uint64(pow(base, len(powers), int(self._prime)))
            powers = np.concatenate([powers, powers * factor % self._prime])
        return powers[:count]

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a scalar is several times faster than modulo.
        multiples = values // self._prime
        multiples *= self._prime
        values -= multiples
        return values


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods are vectorized and return one result per text."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self._origins = np.cumsum(self.lengths) - self.lengths
        coefficients = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ) + np.uint32(1)
        self._fields = []
        for prime, base in HASH_PARAMS:
            prefixes = np.zeros(len(coefficients) + 1, np.uint64)
            np.cumsum(
                _ModularPowers(base, prime, len(coefficients)).times(coefficients),
                out=prefixes[1:],
            )
            inverses = _ModularPowers(pow(base, -1, prime), prime, len(coefficients))
            self._fields.append((np.uint64(prime), prefixes, inverses))

    def of_spans(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent 64-bit hash of one span per text."""
        offsets = self._origins + starts
        hashes = np.zeros(len(offsets), np.uint64)
        for prime, prefixes, inverses in self._fields:
            shifted = (prefixes[offsets + lengths] - prefixes[offsets]) % prime
            hashes = hashes << 32 | shifted * inverses.at(offsets) % prime
        return hashes

    def fingerprints(self) -> list[str]:
        """Return the length and hash of each full text, in hexadecimal."""
        hashes = self.of_spans(0, self.lengths).tolist()
        return [
            f"{length:x}-{value:016x}"
            for length, value in zip(self.lengths.tolist(), hashes)
        ]

    def extensions(
        self,
        starts: np.ndarray | int,
        other: "PrefixHashes",
        other_starts: np.ndarray | int,
    ) -> np.ndarray:
        """Return the longest common prefix length of each text pair, from the given offsets."""
        return _search_longest_match(
            np.minimum(self.lengths - starts, other.lengths - other_starts),
            lambda lengths: self.of_spans(starts, lengths)
            == other.of_spans(other_starts, lengths),
        )

    def common_endings(
        self, other: "PrefixHashes", max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common suffix length of each text pair, up to `max_lengths`."""
        return _search_longest_match(
            max_lengths,
            lambda lengths: self._of_ending(lengths) == other._of_ending(lengths),
        )

    def _of_ending(self, lengths: np.ndarray) -> np.ndarray:
        return self.of_spans(self.lengths - lengths, lengths)


def _search_longest_match(
    max_lengths: np.ndarray, spans_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find the longest matching span length for each row with a vectorized binary search."""
    low = np.zeros_like(max_lengths)
    high = max_lengths
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = spans_match(mid)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def fingerprint_documents(
    documents: DataFrame, compare_with: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `doc_id`, `n_chars` and `fingerprint`; equal texts have equal fingerprints.

    Each text column in `compare_with` becomes a struct of its `fingerprint`, the lengths of the
    non-overlapping `common_prefix` and `common_suffix` it shares with `text`, and `likeness`, the
    fraction of the longer text that they cover. Null texts are treated as empty, and two empty
    texts have a `likeness` of 1. Columns in `keep` are passed through unchanged.
    """
    comparison_schema = (
        "fingerprint string, common_prefix long, common_suffix long, likeness double"
    )
    fields = ["doc_id long", "n_chars long", "fingerprint string"]
    fields += [f"`{name}` struct<{comparison_schema}>" for name in compare_with]
    fields += [f"`{name}` {dtype}" for name, dtype in documents.select(*keep).dtypes]

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        hashes = PrefixHashes(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "n_chars": hashes.lengths,
            "fingerprint": hashes.fingerprints(),
            **{
                name: _compare_texts(hashes, PrefixHashes(chunk[name]))
                for name in compare_with
            },
            **{name: chunk[name] for name in keep},
        }

    input_df = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        *(readable(name).alias(name) for name in ("text", *compare_with)),
        *keep,
    )
    return map_chunks(input_df, fingerprint_chunk, ", ".join(fields))


def _compare_texts(left: PrefixHashes, right: PrefixHashes) -> pa.StructArray:
    prefix_len = left.extensions(0, right, 0)
    suffix_len = left.common_endings(
        right, np.minimum(left.lengths, right.lengths) - prefix_len
    )
    max_len = np.maximum(left.lengths, right.lengths)
    similarity = np.divide(
        prefix_len + suffix_len, max_len, out=np.ones(len(max_len)), where=max_len > 0
    )
    return pa.StructArray.from_arrays(
        [right.fingerprints(), prefix_len, suffix_len, similarity],
        ["fingerprint", "common_prefix", "common_suffix", "likeness"],
    )


def compare_spans(span_pairs: DataFrame) -> DataFrame:
    """Compare spans given as `doc_id`, `text`, `start`, `other_text`, `other_start` and `length`.

    Returns the id, both offsets and `length`, plus `extension`, the longest common prefix length
    from those offsets, and `equal`, whether it is at least `length`. Null offsets and lengths
    default to 0, and out-of-range offsets are clamped to the bounds of the text.
    """
    numeric_cols = ("start", "other_start", "length")

    def compare_chunk(chunk: pa.RecordBatch) -> Columns:
        hashes = PrefixHashes(chunk["text"])
        other_hashes = PrefixHashes(chunk["other_text"])
        starts = np.clip(chunk["start"].to_numpy(), 0, hashes.lengths)
        other_starts = np.clip(chunk["other_start"].to_numpy(), 0, other_hashes.lengths)
        passthrough = {name: chunk[name] for name in ("doc_id", *numeric_cols)}
        return {
            **passthrough,
            "extension": hashes.extensions(starts, other_hashes, other_starts),
        }

    input_df = span_pairs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        *(readable(name).alias(name) for name in ("text", "other_text")),
        *(coalesce(name, lit(0)).cast("long").alias(name) for name in numeric_cols),
    )
    schema = "doc_id long, start long, other_start long, length long, extension long"
    result_df = map_chunks(input_df, compare_chunk, schema)
    return result_df.withColumn("equal", col("extension") >= col("length"))
