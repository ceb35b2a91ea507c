"""Stupid Backoff language-model scoring by joining n-grams to hash-partitioned count tables.

A word's score is count(n-gram) / count(its first n - 1 words) for the longest observed n-gram
ending at that word, multiplied by `discount` for each dropped context word (Brants et al.,
EMNLP 2007). Unigrams are smoothed as (count + 1) / (total words + 1), so no score is zero.

The job has three relational steps:

1. Explode blocks of documents into n-grams and pre-aggregate the counts, so that even the most
   frequent n-gram is emitted only once per block.
2. Hash-partition the partial counts. Each partition sums them into its slice of the count table
   and joins the totals to the n-grams it received.
3. Shuffle the totals back to their blocks and sum the word scores per document.

Data shuffled between blocks and partitions is packed by column, at a few bytes per n-gram. The
numbers of blocks and partitions scale with the corpus, and no count is pruned or broadcast. Within
a partition of a few million n-grams, each is keyed by 40 bits of its hash, so about two in a
million collide and share a count.

Each task writes to at most `fan_out` tasks and reads from at most twice as many. Tables with more
partitions use tree aggregation through relays, each of which sums one key range for a subset of
blocks. This keeps the packed rows large and stops any task from receiving a row from every block.
Relays do not affect the counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, try_divide, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from skyrisk.llm.batches import pack_integers, unpack_integers
from skyrisk.llm.corpus import select_texts
from skyrisk.llm.words import Words, extend_hashes

_KEYS_PER_PARTITION = 1 << 40
_MAX_KEYS = (1 << 63) - 1
_BLOCKS_PER_PARTITION = 2
_ROW_OVERHEAD_BYTES = 16

# Each row holds one block's or relay's partial counts for one n-gram order and key range.
_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "order": pa.int32(),
        "partition": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_TOTALS_SCHEMA = "block long, order int, partition long, totals binary"


@dataclass(frozen=True)
class BackoffConfig:
    """Maximum n-gram order, backoff discount and per-task size limits.

    With the defaults, one relay stage is needed from 48 GiB of text, and a second from 192 TiB.
    """

    order: int = 3
    discount: float = 0.4
    block_bytes: int = 6 << 20
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount <= 1:
            raise ValueError("need order >= 1 and 0 < discount <= 1")
        if self.block_bytes < 1 or self.fan_out < 2:
            raise ValueError("need block_bytes >= 1 and fan_out >= 2")


class _Layout(NamedTuple):
    """Partitioning plan of `hops` shuffles, each splitting a key range into `fan` subranges."""

    fan: int
    hops: int

    @classmethod
    def of(cls, num_blocks: int, fan_out: int) -> "_Layout":
        num_partitions = math.ceil(num_blocks / _BLOCKS_PER_PARTITION)
        hops = next(hops for hops in count(1) if fan_out**hops >= num_partitions)
        return cls(next(fan for fan in count(1) if fan**hops >= num_partitions), hops)

    def width(self, hop: int) -> int:
        """Return the key range size after `hop` shuffles; hop 0 spans the whole key space."""
        partition_width = min(_KEYS_PER_PARTITION, _MAX_KEYS // self.fan**self.hops)
        return partition_width * self.fan ** (self.hops - hop)


class _NgramBlock:
    """One block of documents, deduplicated by `doc_id` and exploded into n-grams."""

    def __init__(self, rows: pa.Table, layout: _Layout) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids, first_indices = np.unique(
            rows["doc_id"].to_numpy(), return_index=True
        )
        words = Words.of(rows["text"].take(first_indices).combine_chunks())
        self.n_words = words.counts()
        self.owners = words.owners()
        self.places = words.places()
        self._hashes = words.hashes()
        self._layout = layout

    def ngrams(self, max_order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each order with the end positions and keys of its n-grams.

        The n-gram of order 0 ends at every word, so its count is the size of the corpus.
        """
        ngram_hashes = np.zeros_like(self._hashes)
        for order in range(max_order + 1):
            ends = np.flatnonzero(self.places >= order - 1)
            yield order, ends, (
                ngram_hashes[ends] % np.uint64(self._layout.width(0))
            ).astype(np.int64)
            ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), self._hashes)

    def counts(self, max_order: int, block_id: int, weight: int) -> pa.Table:
        """Return the block's partial counts. A `weight` of 0 requests totals without adding to them."""
        partial_counts = []
        for order, _, keys in self.ngrams(max_order):
            keys, counts = np.unique(keys, return_counts=True)
            partial_counts.append(
                _cells(block_id, order, keys, weight * counts, self._layout.width(1))
            )
        return pa.concat_tables(partial_counts)

    def scores(
        self, totals: pa.Table, model: BackoffConfig, leave_own_out: bool
    ) -> pa.Table:
        """Score every word from the corpus totals of the block's n-grams, and sum by document."""
        ratios = np.ones(len(self.places))
        matched_order = np.zeros(len(self.places), np.int8)
        prev_counts = np.zeros(len(self.places), np.int64)
        for order, ends, keys in self.ngrams(model.order):
            counts = np.zeros_like(prev_counts)
            if len(keys):
                key_indices = np.unique(keys, return_inverse=True)[1]
                counts[ends] = _unpack_totals(
                    totals.filter(pc.field("order") == order)
                )[key_indices]
                if leave_own_out:
                    counts[ends] -= _count_occurrences(
                        key_indices * len(self.doc_ids) + self.owners[ends]
                    )
            if order > 1:
                # An n-gram's count can exceed that of its prefix or suffix only through a hash collision.
                counts = np.minimum(
                    counts, np.minimum(prev_counts, np.roll(prev_counts, 1))
                )
            observed = np.flatnonzero(counts)
            matched_order[observed] = order
            if order == 1:
                ratios = (counts + 1) / (prev_counts + 1)
            elif order > 1:
                ratios[observed] = counts[observed] / prev_counts[observed - 1]
            prev_counts = counts
        backoff_steps = np.minimum(self.places + 1, model.order) - np.maximum(
            matched_order, 1
        )
        log_scores = np.log10(ratios) + backoff_steps * math.log10(model.discount)
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": self.n_words,
                "n_backed_off": self._sum(backoff_steps > 0).astype(np.int64),
                "n_unseen": self._sum(matched_order == 0).astype(np.int64),
                "log10_score": self._sum(log_scores),
            }
        )

    def _sum(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, word_values, len(self.doc_ids)).astype(
            np.float64
        )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _cells(
    source_id: int, order: int, keys: np.ndarray, counts: np.ndarray, width: int
) -> pa.Table:
    """Pack sorted keys (delta-encoded) and their counts into one row per range of `width` keys."""
    records = []
    partitions, starts = np.unique(keys // width, return_index=True)
    for partition, start, end in zip(partitions, starts, [*starts[1:], len(keys)]):
        deltas = np.diff(keys[start:end], prepend=partition * width)
        record = (
            source_id,
            order,
            partition,
            pack_integers(deltas),
            pack_integers(counts[start:end]),
        )
        records.append(dict(zip(_COUNTS_SCHEMA.names, record)))
    return pa.Table.from_pylist(records, _COUNTS_SCHEMA)


def _unpack_totals(totals: pa.Table) -> np.ndarray:
    """Unpack the totals for rows built by `_cells` into one total per key, in key order."""
    packed = totals.sort_by("partition")["totals"].to_pylist()
    return np.concatenate([unpack_integers(part) for part in packed])


class _CountTable:
    """Summed partial counts for one order and key range. `keys` are relative to the range start."""

    def __init__(self, partial_counts: pa.Table) -> None:
        keys = [
            np.cumsum(unpack_integers(deltas))
            for deltas in partial_counts["keys"].to_pylist()
        ]
        self.keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate(
            [unpack_integers(part) for part in partial_counts["counts"].to_pylist()]
        )
        self.counts = np.bincount(key_indices, counts).astype(np.int64)
        self._senders = partial_counts.select(["block", "order", "partition"])
        self._asked = np.split(
            key_indices, np.cumsum([len(part) for part in keys])[:-1]
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Join each input row to `totals`, which holds one value per key in this table."""
        packed = pa.array(
            [pack_integers(totals[key_indices]) for key_indices in self._asked]
        )
        return self._senders.append_column("totals", packed)


def _join_totals(counts_df: DataFrame, layout: _Layout, hop: int = 1) -> DataFrame:
    """Join each row of partial counts to the corpus totals of its n-grams."""

    def compute_totals(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return table.answers(table.counts)

    def merge_and_repartition(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        relay_id, order, partition = (
            rows[name][0].as_py() for name in ("relay", "order", "partition")
        )
        keys = table.keys + partition * layout.width(hop)
        return _cells(relay_id, order, keys, table.counts, layout.width(hop + 1))

    def propagate_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _CountTable(rows).answers(_unpack_totals(totals))

    if hop == layout.hops:
        return counts_df.groupBy("order", "partition").applyInArrow(
            compute_totals, _TOTALS_SCHEMA
        )
    # With N key ranges, each group of N consecutive sources shares one relay per range.
    group_start = col("block") - col("block") % layout.fan**hop
    relays = counts_df.withColumn("relay", group_start + col("partition")).groupBy(
        "relay", "order"
    )
    totals_df = _join_totals(
        relays.applyInArrow(merge_and_repartition, counts_df.schema), layout, hop + 1
    )
    return relays.cogroup(totals_df.groupBy("block", "order")).applyInArrow(
        propagate_totals, _TOTALS_SCHEMA
    )


def _group_into_blocks(
    documents: DataFrame, block_bytes: int
) -> tuple[GroupedData, int]:
    """Group documents by id hash into blocks of about `block_bytes`; also return the block count."""
    texts_df = select_texts(documents)
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    blocked_df = texts_df.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    return blocked_df.groupBy("block"), num_blocks


def score_documents(
    documents: DataFrame,
    training: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
) -> DataFrame:
    """Return `n_words`, `n_backed_off`, `n_unseen`, `log10_score` and `perplexity` per `doc_id`.

    N-grams are counted over all of `training`. If it is omitted, each document is scored against
    all the other documents (leave-one-out), since its own n-grams would always match. Text is split
    on ASCII whitespace with A-Z lowercased; its first words use whatever context is available.
    Duplicate rows count once. A null or empty text scores 0 and has a null perplexity.
    """
    doc_blocks, num_doc_blocks = _group_into_blocks(documents, model.block_bytes)
    train_blocks, num_train_blocks = (
        (None, 0)
        if training is None
        else _group_into_blocks(training, model.block_bytes)
    )
    layout = _Layout.of(num_doc_blocks + num_train_blocks, model.fan_out)
    leave_one_out = training is None

    def count_document_ngrams(rows: pa.Table) -> pa.Table:
        return _NgramBlock(rows, layout).counts(
            model.order, rows["block"][0].as_py(), int(leave_one_out)
        )

    def count_training_ngrams(rows: pa.Table) -> pa.Table:
        return _NgramBlock(rows, layout).counts(
            model.order, num_doc_blocks + rows["block"][0].as_py(), 1
        )

    def score_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _NgramBlock(rows, layout).scores(
            totals, model, leave_own_out=leave_one_out
        )

    counts_df = doc_blocks.applyInArrow(
        count_document_ngrams, from_arrow_schema(_COUNTS_SCHEMA)
    )
    if train_blocks is not None:
        counts_df = counts_df.union(
            train_blocks.applyInArrow(count_training_ngrams, counts_df.schema)
        )
    totals_df = _join_totals(counts_df, layout).where(col("block") < num_doc_blocks)
    scores_df = doc_blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        score_block,
        "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double",
    )
    mean_log_score = try_divide("log10_score", "n_words")
    return scores_df.withColumn("perplexity", F.pow(10.0, -mean_log_score))
