"""Stable, balanced assignment of documents to shards using Maglev consistent hashing.

Each shard ranks the slots of a prime-sized lookup table in an order derived only from its name,
and shards claim their best free slot round-robin (Eisenbud et al., NSDI 2016). Slot counts differ
by at most one, and adding or removing a shard moves few documents between the other shards.

Documents are hashed by id, so large sources and large groups of duplicates do not cause skew.
"""

import math
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

TABLE_SIZE = 65_537
# The table is broadcast, so its size is limited: enough for 10,000 shards of 100 slots each.
MAX_TABLE_SIZE = 1_000_003


def generate_shard_names(count: int) -> list[str]:
    """Generate shard names that remain stable as `count` grows."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. The order of `shards` does not matter."""
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError(
            f"there must be 1 to {size} shards, each with a name of its own"
        )
    shard_by_slot: dict[int, str] = {}
    permutations = [(name, _slot_permutation(name, size)) for name in sorted(shards)]
    for name, preferred_slots in islice(cycle(permutations), size):
        shard_by_slot[
            next(slot for slot in preferred_slots if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(size)]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. Any step visits every slot because `size` is prime."""
    digest = int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "big")
    offset = digest % size
    step = digest // size % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def assign_shards(
    documents: DataFrame, shards: Sequence[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add `slot` and `shard` columns, replacing any existing columns with those names.

    Does not shuffle or read the text. Duplicate rows are preserved and go to the same shard.
    Rows with a null `doc_id` are also preserved and all share one shard.
    """
    slot_mapping = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    lookup = broadcast(documents.sparkSession.createDataFrame(slot_mapping))
    with_slot = documents.drop("slot", "shard").withColumn(
        "slot", _hash_to_slot(table_size)
    )
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def _hash_to_slot(table_size: int) -> Column:
    return pmod(xxhash64(col("doc_id").cast("long")), lit(table_size))


def write_shards(
    documents: DataFrame, path: str, shards: Sequence[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard, and read it back.

    A large shard is split across multiple tasks and files.
    """
    sharded = assign_shards(documents, shards, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def plan_shard_moves(
    documents: DataFrame,
    old_shards: Sequence[str],
    new_shards: Sequence[str],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `old_shard` and `new_shard` for the rows that resharding would move."""
    before = assign_shards(documents.select("doc_id"), old_shards, table_size)
    after = assign_shards(
        before.withColumnRenamed("shard", "old_shard"), new_shards, table_size
    )
    moved = after.filter(col("old_shard") != col("shard"))
    return moved.select("doc_id", "old_shard", col("shard").alias("new_shard"))
