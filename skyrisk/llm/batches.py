"""Running NumPy code in tasks, on pieces of text that are small enough to keep memory flat."""

import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CHUNK_BYTES = 1 << 20
MAX_CHUNK_ROWS = 4096

_SUM_SLICES = 64
# The number of packed integers, and the bytes that the largest needs.
_PACK_HEADER = "<IB"

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_CHUNK_BYTES,
    max_rows: int = MAX_CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `max_bytes` of text.

    A row that is larger than that is a piece by itself.
    """
    for batch in batches:
        sizes = np.zeros(batch.num_rows + 1, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                sizes[1:] += pc.binary_length(column).fill_null(0).to_numpy()
        before, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            fitting = (
                np.searchsorted(before, before[start] + max_bytes, "right") - 1 - start
            )
            count = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(start, count)
            start += count


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = MAX_CHUNK_BYTES,
    max_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Replace every piece of `rows` by the columns that `compute` makes of it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in split_batches(batches, max_bytes, max_rows):
            yield pa.RecordBatch.from_pydict(dict(compute(piece)), arrow_schema)

    return rows.mapInArrow(run, schema)


def map_text_to_double(
    compute: Callable[[pa.Array], np.ndarray], text: Column
) -> Column:
    """A column of the doubles that `compute` gives for pieces of texts."""

    @arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        parts = [
            compute(piece["text"])
            for piece in split_batches(pa.table({"text": texts}).to_batches())
        ]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return run(text)


def aggregate_text_counters(
    texts: DataFrame, add: Callable[[np.ndarray, pa.Array], None], size: int
) -> np.ndarray:
    """Fill `size` counters from all texts; `add(counters, piece_of_texts)` counts in place.

    Each task fills its own counters. They are summed slice by slice across the cluster, so that
    `size` numbers are collected however large the corpus is.
    """
    schema = "slice int, counters binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for piece in split_batches(batches):
            add(counters, piece["text"])
        yield _build_slice_batch(
            range(_SUM_SLICES), np.array_split(counters, _SUM_SLICES)
        )

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack_integers(part.as_py())
            for batch in batches
            for part in batch["counters"]
        )
        yield _build_slice_batch([key[0].as_py()], [total])

    partial = texts.select("text").mapInArrow(count, schema)
    merged = sorted(partial.groupBy("slice").applyInArrow(merge, schema).collect())
    return np.concatenate(
        [unpack_integers(row.counters) for row in merged] or [np.zeros(size, np.int64)]
    )


def _build_slice_batch(
    numbers: Iterable[int], counters: Iterable[np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": pa.array(numbers, pa.int32()),
            "counters": [pack_integers(part) for part in counters],
        }
    )


def pack_integers(numbers: np.ndarray) -> bytes:
    """Integers as compact bytes for a shuffle: split into byte planes, then compressed."""
    signed = numbers.astype("<i8")
    folded = ((signed << 1) ^ (signed >> 63)).view("<u8")
    width = (int(folded.max(initial=1)).bit_length() + 7) // 8
    planes = folded.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    header = struct.pack(_PACK_HEADER, len(numbers), width)
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack_integers(packed: bytes) -> np.ndarray:
    """The integers that `pack` was given."""
    count, width = struct.unpack_from(_PACK_HEADER, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_PACK_HEADER) :], count * width, "zstd"
    )
    digits = np.zeros((count, 8), np.uint8)
    digits[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    folded = digits.view("<u8").ravel()
    return (folded >> 1).astype(np.int64) ^ -(folded & 1).astype(np.int64)


def serialize_matrix(matrix: np.ndarray) -> list[bytes]:
    """A matrix as a binary column."""
    return [row.tobytes() for row in matrix]


def deserialize_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """The matrix that `rows_as_bytes` was given."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)
