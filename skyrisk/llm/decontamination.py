"""Detect and remove training documents that contain benchmark text, using suffix arrays.

The corpus is split into shards within its existing partitions, without a shuffle. Each shard is
indexed with a suffix array and searched for every suffix of every benchmark item. The benchmark is
sent to the executors in size-bounded blocks, with one corpus scan per block.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
indexed from 0. A window is `window` consecutive words of an item, or all words of a shorter
item. Items with a null `item_id` or no words match nothing; duplicate items count once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from skyrisk.llm.batches import Columns, map_chunks
from skyrisk.llm.corpus import readable, select_texts, exclude_ids
from skyrisk.llm.suffix_array import SEPARATOR_TOKEN, SuffixArray
from skyrisk.llm.words import NON_ALNUM_BYTES, Words, concat_ranges

SHARD_BYTES = 4 << 20
SHARD_ROWS = 100_000


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for benchmark overlap detection.

    A document is contaminated if matching windows cover at least one word and at least
    `min_share` of its words.
    """

    window: int = 13
    min_share: Fraction = Fraction(1, 20)
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.window < 1 or self.block_bytes < 1:
            raise ValueError("window and block_bytes must be positive")


class _TokenizedTexts:
    """Texts encoded as token ids and concatenated, with a separator token after each text."""

    def __init__(self, words: Words, vocabulary: np.ndarray) -> None:
        self.counts = words.counts()
        self.origins = words.bounds[:-1] + np.arange(len(self.counts))
        self.word_places = concat_ranges(self.origins, self.counts)
        self.values = np.full(
            len(self.word_places) + len(self.counts), SEPARATOR_TOKEN, np.int32
        )
        token_ids = pc.index_in(pa.array(words.hashes()), pa.array(vocabulary))
        self.values[self.word_places] = token_ids.fill_null(SEPARATOR_TOKEN).to_numpy()

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and word offset within that text."""
        text_indices = np.searchsorted(self.origins, positions, "right") - 1
        return text_indices, positions - self.origins[text_indices]


class _BenchmarkSuffixes:
    """All suffixes of a block of benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items["text"].combine_chunks(), NON_ALNUM_BYTES)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = np.unique(words.hashes())
        self.tokens = _TokenizedTexts(words, self.vocabulary)
        self.items = words.owners()
        self.first_words = words.places()
        self.windows = np.minimum(window, words.counts())[self.items]


class _ShardMatches:
    """A document shard's suffix array and its matches against a block of benchmark suffixes."""

    def __init__(self, shard: pa.RecordBatch, suffixes: _BenchmarkSuffixes) -> None:
        self.doc_ids = shard["doc_id"]
        self.suffixes = suffixes
        self.tokens = _TokenizedTexts(
            Words.of(shard["text"], NON_ALNUM_BYTES), suffixes.vocabulary
        )
        self.index = SuffixArray(self.tokens.values)
        queries = suffixes.tokens
        self.matches = self.index.search(
            queries.values, queries.word_places, suffixes.windows
        )

    def passages(self) -> Columns:
        """Return, per document, the word spans covered by each item's matching windows."""
        items, starts, ends = self._covered_runs()
        order = np.argsort(starts, kind="stable")
        doc_indices, word_offsets = self.tokens.locate(starts[order])
        item_ids = self.suffixes.item_ids.take(items[order])
        lengths = (ends - starts)[order]
        spans = pa.StructArray.from_arrays(
            [word_offsets, word_offsets + lengths, item_ids],
            ["start", "end", "item_id"],
        )
        list_offsets = np.searchsorted(
            doc_indices, np.arange(len(self.doc_ids) + 1)
        ).astype(np.int32)
        passages = pa.ListArray.from_arrays(list_offsets, spans)
        return {
            "doc_id": self.doc_ids,
            "n_words": self.tokens.counts,
            "passages": passages,
        }

    def longest(self) -> Columns:
        """Return the longest match for each item that shares a word with the shard."""
        matched = np.flatnonzero(self.matches.longest)
        matched = matched[np.argsort(-self.matches.longest[matched], kind="stable")]
        items, first_indices = np.unique(
            self.suffixes.items[matched], return_index=True
        )
        best = matched[first_indices]
        doc_indices, word_offsets = self.tokens.locate(self.matches.place[best])
        return {
            "item_id": self.suffixes.item_ids.take(items),
            "n_words": self.matches.longest[best],
            "item_start": self.suffixes.first_words[best],
            "doc_id": self.doc_ids.take(doc_indices),
            "doc_start": word_offsets,
        }

    def _covered_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent window matches per item; return items, starts and ends."""
        matches, suffixes = self.matches, self.suffixes
        match_ranges = np.column_stack(
            [suffixes.items, matches.first, matches.count, suffixes.windows]
        )
        items, first_ranks, counts, lengths = np.unique(
            match_ranges[matches.count > 0], axis=0
        ).T
        starts = self.index.order[concat_ranges(first_ranks, counts)]
        items = np.repeat(items, counts)
        lengths = np.repeat(lengths, counts)
        order = np.lexsort((starts, items))
        items, starts, ends = items[order], starts[order], (starts + lengths)[order]
        is_span_start = np.ones(len(items), bool)
        is_span_start[1:] = (items[1:] != items[:-1]) | (starts[1:] > ends[:-1])
        return (
            items[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: OverlapConfig
) -> Iterator[_BenchmarkSuffixes]:
    """Measure the benchmark, then collect it to the driver in blocks of about `block_bytes`."""
    items_df = benchmark.filter(col("item_id").isNotNull())
    items_df = items_df.select("item_id", readable("text").alias("text"))
    total_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    for block_id in range(num_blocks):
        yield _BenchmarkSuffixes(
            items_df.filter(block_col == block_id).distinct().toArrow(), config.window
        )


def _search_shards(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    report_fn: Callable[[_ShardMatches], Columns],
    schema: str,
) -> DataFrame:
    """Search every shard for every benchmark block and union the results of `report_fn`.

    The `{item_id}` placeholder in `schema` is replaced with that column's data type.
    """

    def search_shard(suffixes: _BenchmarkSuffixes, shard: pa.RecordBatch) -> Columns:
        return report_fn(_ShardMatches(shard, suffixes))

    texts_df = select_texts(documents)
    schema = schema.format(item_id=benchmark.schema["item_id"].dataType.simpleString())
    report_dfs = (
        map_chunks(
            texts_df, partial(search_shard, suffixes), schema, SHARD_BYTES, SHARD_ROWS
        )
        for suffixes in _iter_benchmark_blocks(benchmark, config)
    )
    return reduce(DataFrame.union, report_dfs)


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_words`, `passages`, `n_hit` and `contaminated`.

    `passages` lists the word spans [`start`, `end`) covered by each `item_id`'s windows, and `n_hit`
    counts the words in any passage. A null or empty text has no words and is never contaminated.
    If the benchmark is empty, no document is contaminated.
    """
    schema = "doc_id long, n_words long, passages array<struct<start long, end long, item_id {item_id}>>"
    matches_df = _search_shards(
        documents, benchmark, config, _ShardMatches.passages, schema
    )
    merged_df = matches_df.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        sort_array(flatten(collect_set("passages"))).alias("passages"),
    )
    n_hit = col("n_hit")
    min_share = config.min_share
    meets_threshold = (
        n_hit * min_share.denominator >= col("n_words") * min_share.numerator
    )
    coverage_df = merged_df.withColumn("n_hit", _count_covered_words(col("passages")))
    return coverage_df.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def _count_covered_words(passages: Column) -> Column:
    """Count the words in the union of `passages`, which must be sorted by start."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc.reach, passage.end)
        word_count = acc.words + max_end - greatest(acc.reach, passage.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        passages, struct(zero.alias("words"), zero.alias("reach")), merge_passage
    ).words


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each `item_id`'s longest word sequence found in any document, with no minimum length.

    The match spans `n_words` words from `item_start` in the item; ties go to the earliest start.
    `doc_id` and `doc_start` identify one occurrence. Items with no matching word are omitted.
    """
    schema = (
        "item_id {item_id}, n_words long, item_start long, doc_id long, doc_start long"
    )
    matches_df = _search_shards(
        documents, benchmark, config, _ShardMatches.longest, schema
    )
    position_cols = ("item_start", "doc_id", "doc_start")
    best_match = min_by(
        struct("n_words", *position_cols), struct(-col("n_words"), *position_cols)
    )
    return (
        matches_df.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop contaminated documents. Other rows, including duplicates and null ids, are unchanged."""
    report_df = measure_contamination(documents, benchmark, config)
    return exclude_ids(documents, report_df.filter("contaminated"))
