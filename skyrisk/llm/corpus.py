"""Corpus table access and transformations shared by several operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
)

from skyrisk.session import truncate_lineage, get_shared_folder
from skyrisk.sources.folders import Folder
from skyrisk.sources.tables import table_path

# Broadcast threshold: this many ids take about 30 MB as a hash table.
BROADCAST_IDS = 1_000_000

Materializer = Callable[[DataFrame], DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def readable(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text` from rows with a non-null id."""
    valid_df = documents.filter(col("doc_id").isNotNull())
    return valid_df.select(col("doc_id").cast("long"), readable("text").alias("text"))


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, a deterministic third of all ids."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def filter_to_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` appears in `ids`."""
    return _filter_by_id(rows, ids, "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is null or does not appear in `ids`."""
    return _filter_by_id(rows, ids, "left_anti")


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping all rows with a null id. Only duplicates are shuffled."""
    counts_df = rows.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids_df = truncate_lineage(counts_df.filter(col("count") > 1))
    if duplicate_ids_df.count() == 0:
        return rows
    deduplicated_df = filter_to_ids(rows, duplicate_ids_df).dropDuplicates(["doc_id"])
    return exclude_ids(rows, duplicate_ids_df).union(deduplicated_df)


def _filter_by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`. Count `ids` first and broadcast a small set to avoid shuffling wide rows."""
    lookup_df = truncate_lineage(ids.select(col("doc_id").alias("listed_id")))
    if lookup_df.count() <= BROADCAST_IDS:
        lookup_df = broadcast(lookup_df)
    return rows.join(lookup_df, rows["doc_id"] == lookup_df["listed_id"], how)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame as Parquet to the shared folder and reads it back.

    Tables are written to a temporary folder that is deleted on exit, so truncate the lineage of
    any result that must outlive the context.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    temp_name = f"{purpose}-{uuid.uuid4().hex}"

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{shared_folder / temp_name}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        shared_folder.remove(temp_name)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for each element `func` iterates over."""
    return transform(array(value), lambda x: func(x))[0]
