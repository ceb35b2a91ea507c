"""Tests for executor-side array helpers and shared corpus utilities."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from skyrisk.llm import corpus
from skyrisk.llm.batches import pack_integers, split_batches, unpack_integers
from skyrisk.llm.words import WHITESPACE_BYTES, NON_ALNUM_BYTES, Words
from skyrisk.session import get_shared_folder
from tests.compare import assert_rows
from tests.llm.corpora import blank_words, documents, plain_words, add_dirty_data

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts_strategy = st.lists(st.text("aAb9é😀\x00.-_ \n\x0b ", max_size=40), max_size=6)


@pytest.mark.parametrize(
    "separators, split",
    [(WHITESPACE_BYTES, blank_words), (NON_ALNUM_BYTES, plain_words)],
)
@deterministic_settings
@given(texts_strategy)
def test_tokenization_matches_regex(separators, split, texts):
    words = Words.of(pa.array(["skipped", *texts]).slice(1), separators)
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == [word for text in texts for word in split(text)]
    assert words.counts().tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    mutated_words = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    length_variants = [char * length for char in "a\x00" for length in range(1, 100)]
    hashes = Words.of(pa.array(mutated_words + length_variants)).hashes()
    assert len(set(hashes)) == len(mutated_words + length_variants)


@deterministic_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_integers_round_trip(numbers):
    assert (
        unpack_integers(pack_integers(np.array(numbers, np.int64))).tolist() == numbers
    )


def test_split_batches_respects_limits_without_splitting_rows():
    batch = pa.record_batch({"text": ["ab", "cd", "e" * 9, None, "", "", "", "f"]})
    sizes = [
        chunk.num_rows for chunk in split_batches([batch], max_bytes=4, max_rows=3)
    ]
    assert sizes == [2, 1, 3, 2]


@pytest.mark.parametrize("limit", [0, 10])
def test_id_filters_match_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", limit)
    docs_df = add_dirty_data(documents(spark, "abc"))
    ids_df = docs_df.filter("doc_id = 0")
    assert_rows(
        corpus.exclude_ids(docs_df, ids_df).select("doc_id"), [(None,), (1,), (2,)]
    )
    assert_rows(corpus.filter_to_ids(docs_df, ids_df).select("doc_id"), [(0,), (0,)])


def test_workspace_is_cleaned_up_on_failure(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    with pytest.raises(ZeroDivisionError), corpus.workspace(spark, "trial") as store:
        assert store(spark.range(3)).count() == 3 and list(shared_dir.glob("trial-*"))
        raise ZeroDivisionError
    assert not list(shared_dir.glob("trial-*"))


def test_invalid_utf8_bytes_are_replaced(spark):
    # The invalid text is synthetic test data.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    assert_rows(corpus.select_texts(invalid_df), [(0, "a�")])
